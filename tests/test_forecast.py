"""Recursive forecasting with fixed formula models, models on learnable series, and metrics."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillcast.operators import forecast as fc
from tillcast.operators import models as mdl
from tillcast.operators import metrics
from tillcast.operators.metrics import regression_metrics


def history(spark):
    rows = [("a", dt.date(2024, 1, 1) + dt.timedelta(days=i), i + 1) for i in range(40)]
    return spark.createDataFrame(rows, "k string, ds date, y long")


@pytest.mark.parametrize(
    "column,mode,expected",
    [
        ("y_lag_3", "previous", [37, 38, 39, 40, 37, 38]),
        ("y_lag_3", "target", [38, 39, 40, 38, 39, 40]),
        ("day_of_week", "previous", [4, 5, 6, 0, 1, 2]),
        ("day_of_week", "target", [5, 6, 0, 1, 2, 3]),
    ],
)
def test_stub_recursion(spark, column, mode, expected):
    models = {"pred_q50": mdl.ColumnModel(column), "pred_mean": mdl.ConstantModel(1000.0)}
    state = fc.forecast_state(history(spark), ["k"], horizon=6)
    out = fc.recursive_forecast(state, ["k"], models, mode).orderBy("ds").collect()
    assert [r.ds for r in out] == [dt.date(2024, 2, 10) + dt.timedelta(days=i) for i in range(6)]
    assert [r.pred_q50 for r in out] == expected
    assert all(r.pred_mean == 1000.0 for r in out)


def test_many_tasks_forecast_series_of_different_horizons(spark):
    days = spark.range(31 * 64).select(F.floor(F.col("id") / 31).alias("k"), F.expr("date_add(date'2024-01-01', int(id % 31))").alias("ds"), (F.col("id") % 31).alias("y"))
    state = fc.forecast_state(days, ["k"], horizon=1).withColumn("horizon", (F.col("k") % 5 + 1).cast("int"))
    out = fc.recursive_forecast(state, ["k"], {"pred_q50": mdl.ColumnModel("y_lag_3", 100.0)}, "target")
    rows = out.withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in rows}) > 1
    expected = [128, 129, 130, 228, 229]
    assert sorted((r.k, r.ds, r.pred_q50) for r in rows) == [(k, dt.date(2024, 2, 1 + i), expected[i]) for k in range(64) for i in range(k % 5 + 1)]


@pytest.mark.parametrize("mode", ["previous", "target"])
def test_calendar_of_many_steps_is_worked_out_together(monkeypatch, mode):
    class Seen:
        """Predicts from calendar, position and values, and keeps the features it was given."""

        def __init__(self):
            self.frames = []

        def predict(self, frame):
            self.frames.append(frame.copy())
            return frame["y_lag_3"].to_numpy() + frame["day_of_week"].to_numpy()

    days = [dt.date(2023, 12, 30), dt.date(2024, 2, 27)]
    state = pd.DataFrame({"sku": ["a", "b"], "last_ds": days, "n": [40, 90], "first_year": [2023, 2022], "horizon": [5, 70], "tail": [np.arange(31.0), np.arange(31.0) ** 2]})
    calls, work_out = [], fc.calendar_features
    monkeypatch.setattr(fc, "calendar_features", lambda *args: calls.append(1) or work_out(*args))
    monkeypatch.setattr(fc, "COMING_ROWS", 40)
    seen = Seen()
    found = fc.run_recursion(state, ["sku"], {"pred_q50": seen}, mode)
    assert len(calls) == 4  # 70 steps, 20 at once
    assert found["sku"].value_counts().to_dict() == {"a": 5, "b": 70}
    last = found[found["sku"] == "b"]
    assert last["ds"].tolist() == [days[1] + dt.timedelta(days=h) for h in range(1, 71)]
    feature_days = [d - dt.timedelta(days=mode == "previous") for d in last["ds"]]
    assert [f["day_of_month"].iloc[0] for f in seen.frames] == [d.day for d in feature_days]
    values = [*(np.arange(31.0) ** 2), *last["pred_q50"]]
    back = 3 + (mode == "previous")
    assert last["pred_q50"].tolist() == [values[31 + h - back] + d.weekday() for h, d in enumerate(feature_days)]


def test_mean_fed_back_without_median(spark):
    models = {"pred_mean": mdl.ConstantModel(1000.0), "pred_q10": mdl.ColumnModel("y_lag_3")}
    state = fc.forecast_state(history(spark), ["k"], horizon=6)
    out = fc.recursive_forecast(state, ["k"], models).orderBy("ds").collect()
    assert [r.pred_q10 for r in out] == [37, 38, 39, 40, 1000, 1000]


def test_short_series_are_skipped_and_horizons_follow_end_date(spark):
    short = spark.createDataFrame([("b", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1) for i in range(30)], "k string, ds date, y long")
    state = fc.forecast_state(history(spark).unionByName(short), ["k"], end_date=dt.date(2024, 2, 19))
    rows = state.collect()
    assert [(r.k, r.horizon) for r in rows] == [("a", 10)]


def test_metrics_hand_worked(spark):
    df = spark.createDataFrame([(3.0, 2.0), (5.0, 5.0), (7.0, 9.0)], "y double, p double")
    r = regression_metrics(df, [], "y", "p").first()
    assert (r.n_test, r.mae) == (3, 1.0)
    assert abs(r.mse - 1.666667) < 1e-6 and abs(r.rmse - 1.290994) < 1e-6 and abs(r.r2 - 0.375) < 1e-12


def learnable(spark, keys=20, days=730):
    rnd = np.random.default_rng(5)
    rows = []
    for k in range(keys):
        for i in range(days):
            d = dt.date(2022, 1, 1) + dt.timedelta(days=i)
            weekend = d.weekday() >= 5
            rows.append((f"s{k}", d, int(200 + 60 * weekend + rnd.normal(0, 10))))
    return spark.createDataFrame(rows, "k string, ds date, y long")


def test_tree_ensemble_matches_mllib_and_learns(spark, scratch):
    from tillcast.operators import features as feat
    from tillcast.operators import series as ser
    from tillcast.operators.training import quantile_report, train_forecast_models

    f = ser.chronological_split(feat.forecast_features(learnable(spark), ["k"]), ["k"], 0.2).persist()
    train = f.where(~F.col("is_test"))
    params = mdl.BoostParams(rounds=6, learning_rate=0.3, max_depth=4, min_instances=15)
    models = train_forecast_models(spark, train, scratch + "/models", quantile_params=params, mean_params=params)
    scored = mdl.score(f.where(F.col("is_test")), models, keep=["k", "ds", "y", "day_of_week"]).toPandas()
    rep = {r.quantile: r for r in quantile_report(mdl.score(f.where(F.col("is_test")), models, keep=["y"]), train).collect()}
    for q, r in rep.items():
        assert r.pinball_model < r.pinball_constant
        assert abs(r.coverage - q) < 0.1
    mean_train = train.agg(F.avg("y")).first()[0]
    rmse = float(np.sqrt(((scored.y - scored.pred_mean) ** 2).mean()))
    rmse_const = float(np.sqrt(((scored.y - mean_train) ** 2).mean()))
    assert rmse < rmse_const
    weekend = scored.groupby(scored.day_of_week >= 5).pred_mean.mean()
    assert weekend[True] > weekend[False] + 30
    saved = mdl.TreeEnsemble.load(spark, scratch + "/models/pred_mean")
    assert saved.feature_cols == feat.FORECAST_FEATURES
    frame = f.where(F.col("is_test")).select(*feat.FORECAST_FEATURES).toPandas()
    np.testing.assert_allclose(saved.predict(frame), models["pred_mean"].predict(frame), rtol=1e-12)


def test_numpy_trees_follow_mllib_leaves(spark):
    from pyspark.ml.regression import DecisionTreeRegressor

    df = spark.range(3000).select((F.col("id") % 17).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"))
    df = df.withColumn("y", F.col("a") * 2 + F.col("b") ** 2)
    data = mdl.assemble(df, ["a", "b"])
    tree = DecisionTreeRegressor(labelCol="y", maxDepth=4, leafCol="leaf").fit(data)
    found = tree.transform(data)
    leaves = found.groupBy("leaf").agg(F.first("prediction").alias("p")).orderBy("leaf").toPandas()
    ens = mdl.TreeEnsemble(["a", "b"], 0.0, [1.0], [mdl._tree_arrays(tree._call_java("rootNode"), leaves.p.to_numpy())])
    pdf = found.select("a", "b", "prediction").toPandas()
    np.testing.assert_allclose(ens.predict(pdf), pdf.prediction.to_numpy())


def test_accuracy_by_horizon_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for s in range(6):
        for d in range(1, 5):
            y = int(rng.integers(0, 20)) if (s, d) != (2, 3) else 0
            q10, q50, q90 = sorted(float(v) for v in rng.normal(10, 5, 3))
            rows.append((f"s{s}", d, y, q10, q50, q90, float(rng.normal(10, 4))))
    # An odd row: a band that is inverted, which no actual can fall inside.
    rows.append(("s9", 1, 5, 8.0, 6.0, 4.0, 5.0))
    df = spark.createDataFrame(rows, "k string, days_ahead int, y long, pred_q10 double, pred_q50 double, pred_q90 double, pred_mean double")
    got = {r.days_ahead: r for r in metrics.accuracy_by_horizon(df).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    for d in range(1, 5):
        sel = [r for r in rows if r[1] == d]
        y = np.array([r[2] for r in sel], float)
        q = {0.1: np.array([r[3] for r in sel]), 0.5: np.array([r[4] for r in sel]), 0.9: np.array([r[5] for r in sel])}
        m = np.array([r[6] for r in sel])
        g = got[d]
        assert g.series == len(sel)
        assert g.mae_mean == pytest.approx(np.mean(np.abs(y - m)))
        assert g.rmse_mean == pytest.approx(np.sqrt(np.mean((y - m) ** 2)))
        assert g.mae_median == pytest.approx(np.mean(np.abs(y - q[0.5])))
        for qq, name in [(0.1, "pinball_q10"), (0.5, "pinball_q50"), (0.9, "pinball_q90")]:
            diff = y - q[qq]
            assert g[name] == pytest.approx(np.mean(np.maximum(qq * diff, (qq - 1) * diff)))
        assert g.band_coverage == pytest.approx(np.mean((y >= q[0.1]) & (y <= q[0.9])))


def test_r_squared_of_high_levels(spark):
    df = spark.createDataFrame([(100000.0, 100000.0), (100001.0, 100001.0), (100002.0, 100001.0)], "y double, p double")
    assert regression_metrics(df, [], "y", "p").first().r2 == pytest.approx(0.5)


def test_features_of_the_day_share_a_code(spark):
    day, noise = np.arange(30_000) % 700, np.random.default_rng(1).random((2, 30_000))
    values = np.column_stack([day % 7, day // 30, noise[0], day % 365, noise[1]]).astype("float64")
    rows = spark.createDataFrame(values, "a double, b double, c double, d double, e double")
    coding = mdl._feature_codes(rows, values, mdl.feature_edges(values, 32))
    assert coding.groups == [[0, 1, 3], [2, 4]]
    codes = coding.codes(rows.toArrow().combine_chunks().to_batches()[0])
    for column, edges, (group, bins) in zip(values.T, coding.edges, coding.bins()):
        assert (bins[codes[group]] == np.searchsorted(edges, column)).all()
