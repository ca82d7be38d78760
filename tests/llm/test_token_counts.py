"""Counts against the offsets of the tokenizer library."""

import os

import pytest
from tokenizers import Tokenizer

from tillcast.llm.token_counts import section_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


@pytest.mark.parametrize("rule", ["first", "last"])
def test_lines_of_two_fields(spark, prose, rule):
    rows = [("a", "b"), (None, None), ("", "x"), ("x\n\n\n  y\n", "z\n"), ("one two\n", "\n\nthree"), (prose(1, 2000).replace(" the", "\nthe"), "é\né")]
    table = spark.createDataFrame([(i, *r, "mine") for i, r in enumerate(rows)], "doc_id long, title string, text string, line string")
    found = {}
    for r in section_tokens(table, PATH, ["title", "text"], "\n", rule).collect():
        found.setdefault(r["doc_id"], []).append(r)
    reference = Tokenizer.from_file(PATH)
    for i, (title, text) in enumerate(rows):
        whole = f"{title or ''}\n{text or ''}"
        spans = reference.encode(whole, add_special_tokens=False).offsets
        lines = sorted(found[i], key=lambda r: (r["field"] == "text", r["line"]))
        assert "".join(whole[r["start"] : r["end"]] for r in lines) == whole
        assert sum(r["tokens"] for r in lines) == len(spans)
        if whole.isascii():
            inside = lambda r, at: r["start"] <= at < r["end"]
            assert [r["tokens"] for r in lines] == [sum(inside(r, a if rule == "first" else b - 1) for a, b in spans) for r in lines]
            assert [r["crossing"] for r in lines] == [sum(inside(r, a) and b > r["end"] for a, b in spans) for r in lines]


def test_odd_tables(documents):
    assert section_tokens(documents([]), PATH).count() == 0
    assert [(r["tokens"], r["start"], r["end"]) for r in section_tokens(documents([None, None]), PATH).collect()] == [(0, 0, 0)] * 2
    with pytest.raises(ValueError):
        section_tokens(documents([]), PATH, rule="both")
