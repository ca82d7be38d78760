import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import hard_negatives as hn
from tillcast.llm.strassen import multiply

VECTORS = "vec_id long, embedding array<float>, label int"


def plain(rows, every):
    """The same search over all pairs, in plain Python."""
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    rows = [(key, [math.floor(256 * float(np.float32(x))) for x in v], label) for key, v, label in rows]
    out = []
    for i, (anchor, v, label) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), other, kind) for j, (other, w, kind) in enumerate(rows) if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (40, 17, 35), (20, 0, 20), (100, 63, 51)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    left, right = rng.integers(-(2**40), 2**40, shape[:2]), rng.integers(-(2**40), 2**40, shape[1:])
    assert (multiply(left, right) == left @ right).all()


def test_percent_rounds_down():
    scores = np.array([-101, -1, 0, 1, 99, 101, 2**62])
    assert hn.percent(scores, 95).tolist() == [95 * int(s) // 100 for s in scores]


def test_equals_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "TILE", 40)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.3, 0.7]) for _ in range(20)], 0 if i % 3 else rng.randrange(4)) for i in range(150)]
    rows += [(200, None, 1), (205, [0.1] * 19 + [None], 1), (210, [0.1] * 19 + [float("nan")], 1), (215, [0.5] * 20, None), (None, [0.5] * 20, 1), (300, [0.0] * 20, 2)]
    df = spark.createDataFrame(rows, VECTORS).withColumn("row", F.lit("a clashing name")).repartition(5)
    found = hn.hard_negatives(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 5)


def test_one_label_and_empty_table(spark):
    rows = [(i, [1.0, 0.5], 7) for i in range(6)]
    assert hn.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
