"""The highest scores against a comparison of every query with every row."""

import math

import numpy as np
import pytest

from tillcast.llm import vector_search as vs


def brute(rows, k):
    sound = [(i, key, [math.floor(64 * x) for x in v]) for i, (key, v) in enumerate(rows) if key is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, key, v in sound:
        if key % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), other) for j, other, w in sound if j != i and len(v) == len(w))
            out += [(key, rank, other, -s) for rank, (s, other) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    out = [(i, rng.normal(0, 0.3, 16).astype(np.float32).tolist()) for i in range(500)]
    out += [(1000 + i, out[40][1]) for i in range(60)] + [(40, out[40][1]), (60, out[61][1]), (2000, [0.0] * 16)]
    out += [(2020, None), (2040, [None] * 16), (2060, [float("nan")] * 16), (2080, [float("inf")] * 16), (None, out[0][1]), (2100, []), (2120, [1.0, 2.0]), (2121, [3.0, -4.0])]
    return out


@pytest.mark.parametrize(("block", "bins"), [(8192, 1024), (100, 7)])
def test_equals_comparing_everything(spark, rows, monkeypatch, block, bins):
    monkeypatch.setattr(vs, "BLOCK", block)
    monkeypatch.setattr(vs, "BINS", bins)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vs.top_scores(table, table["vec_id"] % 20 == 0).collect()
    assert sorted(map(tuple, found)) == brute(rows, 20)


def test_odd_tables(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vs.top_scores(table, table["vec_id"] % 20 == 0).count() == 0
    table = spark.createDataFrame([(0, [1e6, 2.0]), (1, [3e6, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vs.top_scores(table, table["vec_id"] == 0).collect()] == [(0, 1, 1, 3 * 64 * 64 * 10**12 + 2 * 64 * 64)]
