"""Features that a model doesn't use have no influence, and settings are chosen without held-out days."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tillcast.operators import models as mdl
from tillcast.operators.features import FORECAST_FEATURES
from tillcast.operators.importance import shuffled_errors
from tillcast.plans import selection_jobs as jobs


def test_only_used_features_matter(spark, scratch):
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int"))
    rows = spark.range(0, 1000, 1, 7).select(F.lit("s").alias("store"), day.alias("ds"), F.col("id").alias("y"), F.col("id").alias("a"), (F.col("id") % 9).alias("b"))
    found = {r.feature: r for r in shuffled_errors(rows, ["store"], mdl.ColumnModel("a", 2.0), ["a", "b"], scratch).collect()}
    assert {r.mae_model for r in found.values()} == {2.0}
    assert found["b"].rise == pytest.approx(0) and found["a"].mae_shuffled == pytest.approx(found["all"].mae_shuffled)
    # Two random numbers below 1000 are a third of that apart on average.
    assert 300 < found["a"].mae_shuffled < 366
    dealt = spark.read.parquet(f"{scratch}/dealt")
    assert sorted(r.dealt_a for r in dealt.collect()) == list(range(1000))


def test_settings_are_chosen_before_held_out_days_count(spark, data_root, scratch, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    tried = [mdl.BoostParams(rounds=r, max_depth=2) for r in (1, 2)]
    found = jobs.choose_model_settings(spark, folder, tried, f"{scratch}/a").orderBy("candidate").collect()
    best = min(found, key=lambda r: (r.mae_valid, r.candidate))
    assert [r.chosen for r in found] == [r is best for r in found]
    assert [r.mae_test is not None for r in found] == [r.chosen for r in found]
    saved = spark.read.text(f"{scratch}/a/settings").first().value
    assert saved == best.settings and json.loads(saved)["rounds"] == tried[best.candidate - 1].rounds
    assert mdl.TreeEnsemble.load(spark, f"{scratch}/a/chosen").feature_cols == FORECAST_FEATURES

    split = jobs.split_features
    monkeypatch.setattr(jobs, "split_features", lambda *a: split(*a).withColumn("y", F.when(F.col("is_test"), 10**6).otherwise(F.col("y"))))
    other = jobs.choose_model_settings(spark, folder, tried, f"{scratch}/b").orderBy("candidate").collect()
    assert [(r.mae_valid, r.chosen) for r in other] == [(r.mae_valid, r.chosen) for r in found]
    assert other[best.candidate - 1].mae_test > 10 * best.mae_test


def test_candidates_share_their_training(spark, data_root, scratch, monkeypatch):
    fit, together = mdl.fit_boosted, []
    monkeypatch.setattr(mdl, "fit_boosted", lambda *a: together.append(len(a[-1])) or fit(*a))
    tried = [mdl.BoostParams(rounds=r, max_depth=2, min_instances=m) for r, m in ((1, 5), (2, 50))]
    jobs.choose_model_settings(spark, os.path.join(data_root, "sf0.001"), tried, scratch)
    assert together == [2, 1]
    train = spark.read.parquet(f"{scratch}/train").where(~F.col("is_test"))
    for i, params in enumerate(tried, 1):
        alone = mdl.fit_pinball(spark, train, FORECAST_FEATURES, "y", 0.5, params, f"{scratch}/alone_{i}")
        assert alone.to_json() == mdl.TreeEnsemble.load(spark, f"{scratch}/candidate_{i}").to_json()
