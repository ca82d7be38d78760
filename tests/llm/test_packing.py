"""Packed pieces against the tokenizer library, and how little padding they leave."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillcast.llm.packing import pack, plan_patterns
from tillcast.llm.tokens import load

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


@pytest.fixture(scope="module")
def texts(prose):
    odd = [None, "", " ", "\n\n\t  x", "a<|endoftext|>b", "日本語 ½ ²³ ٣٤ 👩‍👩‍👧 é   x", "don't WE'LL 12345", "x" * 3000, " " * 5000, "\x00\x1a\r\n"]
    return odd + [prose(s, 5 + 37 * s % 900) for s in range(150)] + [prose(1, 30_000)] + [prose(2, 300)] * 40


@needs_file
def test_pieces_hold_every_token_once(documents, texts):
    reference = Tokenizer.from_file(PATH)
    rows = pack(documents(texts), PATH).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at : at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert sum(r["length"] for r in rows) > 0.95 * 2048 * len(sequences)


@needs_file
def test_odd_tables(spark, documents):
    assert pack(documents([]), PATH).count() == 0
    rows = spark.createDataFrame([(None, "a", 1), (None, "a", 1)], "length string, text string, other int")
    assert [(r["length"], r["other"]) for r in pack(rows, PATH).collect()] == [(2, 1), (2, 1)]
    assert load(PATH).ids(None).tolist() == []


@needs_file
def test_short_texts_leave_little_padding(documents):
    rows = pack(documents(["", "a", "a b c d e f g h", "so it is"] * 3000), PATH).select("sequence_id", "offset", "length").collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) > 0.95 * 2048 * len(sequences)
    assert all(sum(n for _, n in places) <= 2048 for places in sequences.values())


def test_patterns_hold_all_pieces_near_the_bound():
    rng = np.random.default_rng(4)
    for scale in (3, 3000):
        sizes = np.arange(1, 129)
        demand = np.ceil(rng.integers(1, scale, len(sizes)) * 20 / sizes)  # short pieces can fill every gap
        patterns, times = plan_patterns(demand, sizes, 128)
        assert (times @ patterns == demand).all() and (patterns @ sizes <= 128).all()
        bound = demand @ sizes / 128
        assert times.sum() <= 1.01 * bound + 6
