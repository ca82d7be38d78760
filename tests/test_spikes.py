"""Spike flags against a brute-force rule, and training with spike labels replaced."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from tillcast.operators import windows as win
from tillcast.plans import model_jobs


def brute_force(values, n, z):
    out = []
    for t, y in enumerate(values):
        prev = np.array(values[max(0, t - n):t], float)
        if len(prev) < n:
            out.append(False)
            continue
        m, s = prev.mean(), prev.std(ddof=1)
        out.append(bool(s > 0 and y > m + z * s))
    return out


def test_flags_match_brute_force(spark):
    rng = np.random.default_rng(3)
    series = {
        "noisy": [int(v) for v in rng.poisson(5, 60)],
        # A flat series: no spread, so nothing is a spike, not even a jump.
        "flat": [4] * 20 + [400] + [4] * 5,
        "short": [1, 2, 50],
    }
    series["noisy"][45] = 90
    rows = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for k, vs in series.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, ds date, y long")
    got = {(r.k, r.ds): r.is_spike for r in win.flag_spikes(df, ["k"], n=7, z=2.5).collect()}
    for k, vs in series.items():
        want = brute_force(vs, 7, 2.5)
        assert [got[(k, dt.date(2024, 1, 1) + dt.timedelta(days=i))] for i in range(len(vs))] == want, k
    assert got[("noisy", dt.date(2024, 2, 15))]
    assert not any(v for (k, _), v in got.items() if k == "flat")


def test_spike_adjusted_training_scores_both_variants(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "spikes")
    res = {r.variant: r for r in model_jobs.spike_adjusted_training(spark, d, out=out).collect()}
    assert set(res) == {"raw", "spike_adjusted"}
    raw, adj = res["raw"], res["spike_adjusted"]
    assert raw.n_train == adj.n_train and raw.n_test == adj.n_test and raw.n_test > 0
    assert raw.n_adjusted == 0 and adj.n_adjusted > 0
    labelled = spark.read.parquet(f"{out}/labelled")
    train = labelled.where(~F.col("is_test"))
    assert train.where(F.col("y_adj") != F.col("y").cast("double")).count() == adj.n_adjusted
    assert labelled.where(F.col("is_test") & (F.col("y_adj") != F.col("y").cast("double"))).count() == 0
    # Held-out accuracy: both variants beat predicting zero on the raw test labels.
    zero_mae = labelled.where(F.col("is_test")).agg(F.avg(F.abs(F.col("y")))).first()[0]
    assert raw.mae < zero_mae and adj.mae < zero_mae
