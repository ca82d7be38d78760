"""Cuts against a search for every window of every text, and suffix arrays against sorting."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import repeated_passages as rp
from tillcast.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 200


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        out.append((int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), bytes(c for c, g in zip(d, gone, strict=False) if not g)))
    return out


@pytest.fixture(scope="module")
def texts(prose):
    passage, other = prose(1, 60), prose(2, 50)
    exact = "x" * 10 + prose(3, 90).encode()[:LENGTH].decode(errors="ignore")
    out = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "ab" * 150, "ab" * 99 + "c"]
    out += [prose(9, 40) + exact[10:], exact[10:] + prose(8, 40), exact[11:] + "é" + prose(7, 40)]
    out += [prose(s, 30) + " " + passage + " " + prose(s + 50, 30 + s) for s in range(100, 112)]
    out += [other + prose(70, 20) + other[:-1] + "!" + other, prose(71, 80), prose(71, 80)]
    out += ["\u00e9" + passage[1:], "\u00ea" + passage[1:]]  # the first letters share their first byte
    return [*out, prose(72, 20_000) + passage[5:]]


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_cuts_equal_a_search_for_every_window(documents, texts, monkeypatch, crowd):
    monkeypatch.setattr(rp, "CROWD", crowd)
    monkeypatch.setattr(rp, "SHARD_BYTES", 20_000)
    docs = documents(texts)
    found = docs.withColumn("copy", rp.text_key("text")).join(rp.cut_repeats(docs), "copy", "left")
    got = {r["doc_id"]: (r["removed"], r["spans"], bytes(r["kept"])) if r["removed"] else (0, 0, (r["text"] or "").encode()) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)


def test_documents_keep_their_columns(documents, texts):
    docs = documents(texts).withColumn("copy", F.lit("mine"))
    left = rp.drop_repeats(docs).orderBy("doc_id").collect()
    assert left[0].__fields__ == docs.columns
    assert [r["text"] or "" for r in left] == [kept.decode(errors="ignore") for _, _, kept in brute(texts)]
    assert all(r["n_chars"] == len(r["text"]) for r in left if r["text"] is not None)
    assert rp.cut_repeats(documents([])).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for case in range(400):
        text = np.tile(rng.integers(0, rng.integers(1, 6), rng.integers(1, 50)).astype(np.uint8), 1 + case % 3)
        data, found = text.tobytes(), suffix_array(text)
        assert found.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        before, shared = common_prefixes(text, found, 16)
        for a, b in zip(found[:-1], found[1:], strict=True):
            same = 0
            while same < min(16, len(data) - max(a, b)) and data[a + same] == data[b + same]:
                same += 1
            assert (before[b], shared[b]) == (a, same)
