"""Training and forecast jobs on small feeds that the tests write."""

import datetime as dt
import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.functions.text import coerce_amount
from tillcast.operators import incremental as inc
from tillcast.operators import ledger as led
from tillcast.operators import models as mdl
from tillcast.operators import series as ser
from tillcast.plans import model_jobs
from tillcast.plans.folder_jobs import forecast_folder
from tillcast.sources import logs


def feed(series, date="%d/%m/%Y"):
    """Log lines of ``{(store, sku): days}``; weekends sell more."""
    rng, start = np.random.default_rng(1), dt.date(2023, 1, 2)
    for (store, sku), days in series.items():
        for i in range(days):
            day = start + dt.timedelta(days=i)
            yield f"{day.strftime(date)},{store},{sku},thing,{20 + 15 * (day.weekday() > 4) + rng.integers(0, 5)}"


@pytest.fixture()
def table(spark, scratch):
    lengths = {("s1", f"k{i}"): 200 for i in range(4)} | {("s2", "one"): 1, ("s2", "five"): 5}
    rows = [("a.txt", i + 1, line) for i, line in enumerate(feed(lengths, "%Y-%m-%d"))]
    spark.createDataFrame(rows, "path string, line_no int, line string").write.parquet(f"{scratch}/log_lines.parquet")
    return scratch


@pytest.mark.parametrize("job", [model_jobs.baseline_training, model_jobs.baseline_training_no_leak])
def test_baseline_keeps_short_series(spark, table, job):
    found = {r["sku"]: r for r in job(spark, table, mdl.BoostParams(rounds=3, min_instances=5)).collect()}
    assert {k: (r["n_train"], r["n_test"]) for k, r in found.items()} == {f"k{i}": (160, 40) for i in range(4)} | {"one": (0, 1), "five": (4, 1)}
    assert all(r["rmse"] is not None for r in found.values())


@pytest.mark.parametrize(("job", "beats"), [(model_jobs.baseline_training, "all"), (model_jobs.baseline_training_no_leak, "series")])
def test_baseline_beats_the_mean(spark, data_root, scratch, job, beats):
    found = job(spark, os.path.join(data_root, "sf0.01"), out=scratch)
    rmse = found.agg(F.sqrt(F.sum(F.col("mse") * F.col("n_test")) / F.sum("n_test"))).first()[0]
    rows = spark.read.parquet(f"{scratch}/features")
    train = rows.where(~F.col("is_test"))
    overall = train.agg(F.avg("y")).first()[0]
    mean = train.groupBy("store", "sku").agg(F.avg("y").alias("m")) if beats == "series" else train.select("store", "sku").distinct().withColumn("m", F.lit(overall))
    test = rows.where("is_test").join(mean, ["store", "sku"], "left")
    assert rmse < test.agg(F.sqrt(F.avg((F.col("y") - F.coalesce("m", F.lit(overall))) ** 2))).first()[0]


def test_baseline_boosts_until_its_error_levels_off(spark, data_root):
    def rmse(params):
        found = model_jobs.baseline_training(spark, os.path.join(data_root, "sf0.01"), params)
        return found.agg(F.sqrt(F.sum(F.col("mse") * F.col("n_test")) / F.sum("n_test"))).first()[0]

    assert rmse(mdl.QUICK_BASELINE) < 0.9 * rmse(replace(mdl.QUICK_BASELINE, rounds=12))


def test_mean_model_beats_the_constant(spark, data_root):
    found = model_jobs.mean_model_training(spark, os.path.join(data_root, "sf0.01")).first()
    assert found["rmse_model"] < found["rmse_constant"]


def test_folder_to_forecast(spark, scratch):
    lines = list(feed({("s 1", "k"): 60, ("", "k"): 60, ("s 1", "short"): 9}))
    names = ["a b/x y.txt", "é/100%+1.TXT", "plain.txt"]
    for i, name in enumerate(names):
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines[i::3]) + "\n")
    found = forecast_folder(spark, f"{scratch}/in", f"{scratch}/out", dt.date(2023, 3, 10))
    assert {(r["store"], r["sku"]) for r in found.collect()} == {("s 1", "k"), ("", "k")}
    assert {r["path"] for r in spark.read.parquet(f"{scratch}/out/ledger").collect()} == set(names)
    assert spark.read.parquet(f"{scratch}/out/failed_files").count() == 0
    assert [r["sku"] for r in spark.read.parquet(f"{scratch}/out/skipped").collect()] == ["short"]
    assert logs.listed_files(spark, f"{scratch}/in").count() == 3
    with pytest.raises(FileNotFoundError):
        forecast_folder(spark, f"{scratch}/none", f"{scratch}/out")


def test_corrected_files_equal_a_rebuild(spark, scratch):
    schema = "path string, line_no int, line string"
    first = [("a.txt", 1, "01/01/2024,s,k1,x,5"), ("a.txt", 2, "01/01/2024,s,k2,x,7"), ("b.txt", 1, "02/01/2024,s,k2,x,1"), ("c.txt", 1, "02/01/2024,s,k3,x,4")]
    inc.merge_files(spark, scratch, led.ingest_lines(spark.createDataFrame(first, schema)))
    again = spark.createDataFrame([("a.txt", 1, "01/01/2024,s,k1,x,6")], schema)
    files = spark.createDataFrame([("a.txt",), ("c.txt",)], "path string")  # nothing is left in c.txt
    inc.merge_files(spark, scratch, led.ingest_lines(again), files=files)
    assert sorted((r["sku"], r["y"]) for r in inc.read_series(spark, scratch).collect()) == [("k1", 6), ("k2", 1)]


def test_amounts_and_sums_at_the_edges(spark):
    texts = {"1.99999999999e0": 1, "-9223372036854775808": -(2**63), "9223372036854775808": 0, "1.25e1": 12, "-5e-1": 0, "12e3": 12000, "0e999": 0, "1e19": 0, "+7": 7, "-.5": 0, ".5e1": 5}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("v", coerce_amount("t"))
    assert {r["t"]: r["v"] for r in rows.collect()} == texts
    days = spark.createDataFrame([("k", dt.date(2024, 1, 1), 2**62)] * 3 + [("k", dt.date(2024, 1, 2), 5)], "k string, ds date, y long")
    assert sorted(r["y"] for r in ser.daily_totals(days, ["k"]).collect()) == [0, 5]


def test_trees_grow_without_labels_and_predictions(spark, scratch, monkeypatch):
    rows = spark.range(0, 3000, 1, 3).select((F.col("id") % 50).alias("a"), (F.col("id") % 7).alias("b"), (F.col("id") % 50 + F.col("id") % 11).alias("y"))
    fits = lambda name: [mdl.Fit(q, mdl.BoostParams(rounds=2, max_depth=3), f"{scratch}/{name}{i}") for i, q in enumerate((0.1, None, 0.5))]
    expected = mdl.fit_boosted(spark, rows, ["a", "b"], "y", fits("all"))
    grow = mdl._grow_trees
    monkeypatch.setattr(mdl, "_grow_trees", lambda cur, *a: grow(cur.drop("y", "f"), *a))
    found = mdl.fit_boosted(spark, rows, ["a", "b"], "y", fits("few"))
    assert [m.to_json() for m in found] == [m.to_json() for m in expected]
    assert all(len(m.trees) == 2 and len(m.trees[0]["feature"]) > 1 for m in found)
