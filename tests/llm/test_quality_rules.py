"""Measures against plain Python, and verdicts on clean and on made-up junk texts."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillcast.llm.quality_rules import fit_votes, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words, seen, repeated, covered = WORD.findall(text or ""), set(), 0, set()
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    for i in range(len(words) - 2):
        if runs[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered)


def test_measures_equal_plain_python(documents, prose):
    texts = [None, "", " ", "\n", "a", "a\n\na\n a\nb", "x y z " * 40, "\n\nx y\n\nx y", "\nA\nA", "#a|é\v日本 <b>\x0c&", "a b c a b c", "a\r\na\r\n", prose(1, 20_000)]
    texts += [prose(i, i).replace(" the", "\n") for i in range(60, 90)]
    for r in judge_quality(documents(texts)).collect():
        found = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == measures(r["text"]), r["doc_id"]
        assert r["base_failed"] == (found[0] < 50 or 100 * found[4] > 50 * found[0])


def test_keeps_clean_texts_and_rejects_junk(documents, prose):
    # Every tenth text is junk made up for this test.
    junk = [lambda t: t.replace(" ", "$$$ "), lambda t: t.replace(" ", "!! ").upper(), lambda t: t.replace(" ", " | ")]
    texts = [junk[i // 10 % 3](prose(i, 80)) if i % 10 == 0 else prose(i, 80) for i in range(600)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(documents(texts)).collect()}
    assert all(kept[i] == (i % 10 != 0) for i in kept)
    clean = judge_quality(documents([t for i, t in enumerate(texts) if i % 10]))
    assert clean.where(F.col("kept")).count() == 540


def test_odd_tables(documents):
    assert judge_quality(documents([])).count() == 0
    assert len(fit_votes(np.zeros((0, 3)), np.zeros(0))) == 0
    table = documents(["a b"]).withColumn("n_words", F.lit("mine")).withColumn("_m", F.lit(1))
    assert judge_quality(table).first()["n_words"] == 2
