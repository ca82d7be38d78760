import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import seen_passages as sp
from tillcast.llm.hash_filter import HashFilter


def plain(rows, size):
    """Words, removed words and kept text of each row, by a search of all windows."""
    split = [(key, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text in rows]
    first = {}
    for key, words in split:
        for i in range(len(words) - size + 1):
            if key is not None:
                window = tuple(words[i : i + size])
                first[window] = min(key, first.get(window, key))
    out = []
    for key, words in split:
        gone = {i + j for i in range(len(words) - size + 1) if key is not None and first[tuple(words[i : i + size])] < key for j in range(size)}
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


@pytest.fixture()
def rows(prose):
    shared, other = prose(1, 60), prose(2, 14)
    texts = [prose(10, 80), f"{prose(11, 30)} {shared} {prose(12, 5)}", f"{shared} {other}", f"{prose(13, 9)}\n\n {other}\t{shared.replace(' ', '  ', 20)}", None, "", "short", prose(10, 80)]
    texts += [f"{shared[:150]} {other} {shared[100:]} é{i}" for i in range(12)]
    texts += ["la " * 40, "la " * 50, f"{other} {other} {other}", " ".join(prose(20, 400).split()[:300]), prose(20, 400)]
    found = [(3 * i % 31, t) for i, t in enumerate(texts)]
    return [*found, (3, f"{shared} again"), found[1], (None, shared), (40, shared)]


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_equals_search_of_all_windows(spark, rows, monkeypatch, crowd):
    monkeypatch.setattr(sp, "CROWD", crowd)
    monkeypatch.setattr(sp, "BLOCK_BYTES", 3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit(1), "anchor": F.lit("clash")}).repartition(4)
    found = sp.cut_seen(docs)
    assert found.columns == ["doc_id", "text", "anchor", "n_words", "n_removed", "kept"]
    assert sorted((tuple(r) for r in found.select("doc_id", "n_words", "n_removed", "kept").collect()), key=str) == plain(rows, 13)


def test_text_keys_and_empty_table(spark, prose):
    docs = spark.createDataFrame([("b", prose(1, 30)), ("a", prose(1, 30))], "doc_id string, text string")
    assert {r["doc_id"]: r["n_removed"] for r in sp.cut_seen(docs).collect()} == {"a": 0, "b": 30}
    assert sp.cut_seen(docs.limit(0)).count() == 0


def test_factors_cross_from_one_source_to_the_next():
    # Windows of 3 words; the third piece follows the first one, then the second.
    words = [1, 2, 3, 4, 5, 4, 5, 6, 7, 8, 2, 3, 4, 5, 6, 7, 9]
    owner = np.repeat([0, 1, 2], [5, 5, 7])
    piece, start, windows = sp.factorize(np.array(words, np.uint64), owner, np.arange(3), 3)
    assert list(zip(piece.tolist(), start.tolist(), windows.tolist())) == [(2, 0, 2), (2, 2, 2)]


def test_filter_holds_what_was_added(spark):
    hashes = spark.range(1000).select(F.xxhash64("id").alias("hash"))
    first, others = (np.array([r["hash"] for r in d.collect()]).view(np.uint64) for d in (hashes.limit(500), hashes.offset(500)))
    some = HashFilter().add(hashes.limit(500), "hash")
    both = some.add(hashes.offset(500), "hash")
    assert some.holds(first).all() and some.holds(others).mean() < 0.1
    assert both.holds(first).all() and both.holds(others).all()
