"""Forecast runs: from the log feed to daily quantile and mean forecasts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import features as feat
from tillcast.operators import forecast as fc
from tillcast.operators import ledger as led
from tillcast.operators import metrics
from tillcast.operators import models as mdl
from tillcast.operators import series as ser
from tillcast.operators import training as trn
from tillcast.plans.common import SERIES_KEYS, dense, ledger_rows, table
from tillcast.session import new_run_dir
from tillcast.sources.tables import read_csv, write_csv, write_table

K = SERIES_KEYS


def stub_models() -> dict:
    """Fixed formula models: lag 7 minus 1, plus 0, plus 1, and a constant mean of 1000."""
    return {
        "pred_q10": mdl.ColumnModel("y_lag_7", -1.0),
        "pred_q50": mdl.ColumnModel("y_lag_7", 0.0),
        "pred_q90": mdl.ColumnModel("y_lag_7", 1.0),
        "pred_mean": mdl.ConstantModel(1000.0),
    }


def forecast_series(
    spark: SparkSession,
    series: DataFrame,
    keys: list[str],
    out: str,
    end_date: dt.date = ser.DEFAULT_END_DATE,
    feature_day: str = "previous",
    quantile_params: mdl.BoostParams = mdl.QUICK_QUANTILE,
    mean_params: mdl.BoostParams = mdl.QUICK_MEAN,
) -> DataFrame:
    """The full run on dense series: persist, features, train, forecast, write.

    Writes below ``out``: ``series`` (the dense table), ``features``,
    ``skipped`` (series of 30 days or fewer), ``models`` and ``forecast``
    (CSV with header, ordered by series and date). Raises when no series is
    long enough to train on.
    """
    write_table(series, f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    write_table(feat.forecast_features(series, keys), f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    lengths = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.max("ds").alias("last_ds"))
    write_table(lengths.where(F.col("days") < fc.TAIL), f"{out}/skipped")
    if not features.limit(1).take(1):
        raise ValueError("no series has more than 30 days; nothing to train or forecast")
    models = trn.train_forecast_models(spark, features, f"{out}/models", quantile_params=quantile_params, mean_params=mean_params)
    state = fc.forecast_state(series, keys, end_date=end_date)
    result = fc.recursive_forecast(state, keys, models, feature_day)
    write_table(result, f"{out}/forecast_rows")  # sorting reads its input twice
    write_csv(spark.read.parquet(f"{out}/forecast_rows"), f"{out}/forecast", [*keys, "ds"])
    return read_csv(spark, f"{out}/forecast", result.schema)


def recursive_forecast_stub(spark: SparkSession, data_dir: str, horizon: int = 14, feature_day: str = "previous") -> DataFrame:
    """Recursive forecast of every dense series of more than 30 days with fixed formula models."""
    state = fc.forecast_state(dense(spark, data_dir), K, horizon=horizon)
    return fc.recursive_forecast(state, K, stub_models(), feature_day)


def forecast_job(spark: SparkSession, data_dir: str, end_date: dt.date = ser.DEFAULT_END_DATE, feature_day: str = "previous", out: str | None = None) -> DataFrame:
    """Full forecast per (store, sku) to ``end_date``, features of the day before (the original behaviour)."""
    out = out or new_run_dir(spark, "forecast")
    return forecast_series(spark, dense(spark, data_dir), K, out, end_date, feature_day)


def forecast_job_target_day(spark: SparkSession, data_dir: str, end_date: dt.date = ser.DEFAULT_END_DATE, out: str | None = None) -> DataFrame:
    """Full forecast per (store, sku), each day predicted from its own calendar features."""
    return forecast_job(spark, data_dir, end_date, "target", out)


def total_forecast(spark: SparkSession, data_dir: str, end_date: dt.date = ser.DEFAULT_END_DATE, feature_day: str = "previous", out: str | None = None) -> DataFrame:
    """Forecast of the single series of all amounts together."""
    out = out or new_run_dir(spark, "total_forecast")
    return forecast_series(spark, dense(spark, data_dir, []), [], out, end_date, feature_day)


def store_forecast(spark: SparkSession, data_dir: str, end_date: dt.date = ser.DEFAULT_END_DATE, feature_day: str = "previous", out: str | None = None) -> DataFrame:
    """Forecast of daily totals per store, all products together."""
    out = out or new_run_dir(spark, "store_forecast")
    return forecast_series(spark, dense(spark, data_dir, ["store"]), ["store"], out, end_date, feature_day)


def compare_levels(stores: DataFrame, skus: DataFrame) -> DataFrame:
    """Each store forecast next to the sum of its products' forecasts of that day.

    Gaps are the products' sum minus the store's value, null where no product has a forecast.
    """
    sums = skus.groupBy("store", "ds").agg(F.count(F.lit(1)).alias("skus"), F.sum("pred_q50").alias("skus_q50"), F.sum("pred_mean").alias("skus_mean"))
    return stores.join(sums, ["store", "ds"], "left").select(
        "store",
        "ds",
        F.coalesce("skus", F.lit(0)).cast("bigint").alias("skus"),
        F.col("pred_q50").alias("store_q50"),
        "skus_q50",
        (F.col("skus_q50") - F.col("pred_q50")).alias("gap_q50"),
        F.col("pred_mean").alias("store_mean"),
        "skus_mean",
        (F.col("skus_mean") - F.col("pred_mean")).alias("gap_mean"),
    )


def store_sku_coherence(spark: SparkSession, data_dir: str, end_date: dt.date = ser.DEFAULT_END_DATE, feature_day: str = "previous", out: str | None = None) -> DataFrame:
    """How far the forecasts of stores and of their products disagree, per store and day."""
    out = out or new_run_dir(spark, "coherence")
    # The log feed is parsed once; the sums of products add up to those of their store.
    write_table(ser.exact_sums(led.forecast_records(ledger_rows(spark, data_dir), K), K, drop_null_ds=False), f"{out}/daily_sums")
    sums = spark.read.parquet(f"{out}/daily_sums").where(F.col("ds").isNotNull())
    stores = forecast_series(spark, ser.series_of_sums(ser.exact_sums(sums, ["store"]), ["store"]), ["store"], f"{out}/stores", end_date, feature_day)
    return compare_levels(stores, forecast_series(spark, ser.series_of_sums(sums, K), K, f"{out}/skus", end_date, feature_day))


def forecast_for_requests(spark: SparkSession, data_dir: str, feature_day: str = "previous", out: str | None = None) -> DataFrame:
    """Daily forecasts answering each request up to its own end date.

    Each series is forecast once, to the longest horizon any of its requests
    needs; every request then takes its own prefix of that path, so two
    requests for one series agree on shared days.
    """
    out = out or new_run_dir(spark, "request_forecast")
    series = dense(spark, data_dir)
    write_table(series, f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    requests = table(spark, data_dir, "forecast_requests")
    horizons = ser.forecast_horizon(requests, series, K).where(F.col("horizon").isNotNull())
    write_table(feat.forecast_features(series, K), f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    models = trn.train_forecast_models(spark, features, f"{out}/models")
    need = horizons.groupBy(*K).agg(F.max("horizon").alias("_h"))
    state = fc.forecast_state(series, K, horizon=1).drop("horizon")
    state = state.join(need, K).withColumnRenamed("_h", "horizon")
    paths = fc.recursive_forecast(state, K, models, feature_day)
    h = horizons.alias("h")
    p = paths.alias("p")
    joined = h.join(p, ser.keys_match(h, p, K) & (F.col("p.ds") <= F.date_add(F.col("h.last_ds"), F.col("h.horizon"))))
    return joined.select("h.request_id", "p.ds", *[f"p.{c}" for c in fc.PRED_COLS])


def backtest_forecast(spark: SparkSession, data_dir: str, h: int = 28, feature_day: str = "previous", out: str | None = None) -> DataFrame:
    """Hold out each series' last ``h`` days, forecast them from models trained before, next to the actuals."""
    return backtest_rows(spark, data_dir, h, feature_day, out).drop("window", "days_ahead")


def forecast_accuracy_by_horizon(
    spark: SparkSession, data_dir: str, h: int = 28, feature_day: str = "previous", out: str | None = None
) -> DataFrame:
    """Backtest errors grouped by days ahead: how the recursive forecast's error grows with the horizon."""
    return metrics.accuracy_by_horizon(backtest_rows(spark, data_dir, h, feature_day, out))


def backtest_rows(spark: SparkSession, data_dir: str, h: int, feature_day: str, out: str | None) -> DataFrame:
    """Held-out days with actuals, predictions and ``days_ahead`` (1 = first forecast day)."""
    return backtest_series(spark, dense(spark, data_dir), K, h, out or new_run_dir(spark, "backtest"), feature_day)


def backtest_series(
    spark: SparkSession,
    series: DataFrame,
    keys: list[str],
    h: int,
    out: str,
    feature_day: str = "previous",
    windows: int = 1,
    quantiles: tuple[float, ...] = trn.QUANTILES,
    with_mean: bool = True,
) -> DataFrame:
    """Forecast the last ``windows`` windows of ``h`` days of each series, each from the days before it.

    All windows share models that are trained on the days before the first of them. Shorter
    series only help to train. Returns one row per series, ``window`` (1 is the latest) and
    day, with ``y``, the predictions and ``days_ahead`` in its window.
    """
    n = F.count(F.lit(1)).over(ser.series_group(keys))
    back = n - F.row_number().over(ser.series_window(keys))
    write_table(series.select(*keys, "ds", "y", n.alias("n"), back.alias("back")), f"{out}/series")
    marked = spark.read.parquet(f"{out}/series")
    write_table(feat.forecast_features(marked.where(F.col("back") >= windows * h).select(*keys, "ds", "y"), keys), f"{out}/features")
    models = trn.train_forecast_models(spark, spark.read.parquet(f"{out}/features"), f"{out}/models", quantiles=quantiles, with_mean=with_mean)
    found = []
    for window in range(1, windows + 1):
        long = marked.where(F.col("n") > 30 + window * h)
        state = fc.forecast_state(long.where(F.col("back") >= window * h).select(*keys, "ds", "y"), keys, horizon=h)
        ahead = (window * h - F.col("back")).cast("int")
        actual = long.where(ahead.between(1, h)).select(*keys, "ds", "y", F.lit(window).alias("window"), ahead.alias("days_ahead"))
        found.append(actual.join(fc.recursive_forecast(state, keys, models, feature_day), [*keys, "ds"]))
    return reduce(DataFrame.unionByName, found).select(*keys, "ds", "y", *fc.PRED_COLS, "window", "days_ahead")


def forecast_band(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Actuals, median, mean and the 10-90 band on one timeline per series (the table behind a chart)."""
    series = dense(spark, data_dir)
    state = fc.forecast_state(series, K, horizon=horizon)
    preds = fc.recursive_forecast(state, K, stub_models(), "previous")
    return band_table(series, preds, K)


def band_table(series: DataFrame, preds: DataFrame, keys: list[str]) -> DataFrame:
    hist = series.select(
        *keys, "ds", F.lit("actual").alias("kind"), F.col("y").cast("double").alias("actual"),
        *[F.lit(None).cast("double").alias(c) for c in ("median", "mean", "lower", "upper")],
    )
    fut = preds.select(
        *keys, "ds", F.lit("forecast").alias("kind"), F.lit(None).cast("double").alias("actual"),
        F.col("pred_q50").alias("median"), F.col("pred_mean").alias("mean"),
        F.col("pred_q10").alias("lower"), F.col("pred_q90").alias("upper"),
    )
    return hist.unionByName(fut)
