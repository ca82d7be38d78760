"""Jobs that build daily series and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions import calendar as cal
from tillcast.operators import features as feat
from tillcast.operators import ledger as led
from tillcast.operators import series as ser
from tillcast.operators import windows as win
from tillcast.plans.common import SERIES_KEYS, dense, ledger_rows, month_start, observed, signed_sparse, table
from tillcast.session import new_run_dir
from tillcast.sources.tables import write_table

K = SERIES_KEYS


def dense_daily_series(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Gap-free daily series per (store, sku), persisted as a table for features and models."""
    out = out or new_run_dir(spark, "dense_series")
    write_table(dense(spark, data_dir), out)
    return spark.read.parquet(out)


def signed_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed sums per series and observed day (lenient dates)."""
    return signed_sparse(spark, data_dir)


def store_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series per store, all products together."""
    return dense(spark, data_dir, ["store"])


def region_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series per store region; unknown stores and null regions form region null."""
    rows = ledger_rows(spark, data_dir)
    stores = table(spark, data_dir, "stores").select(F.col("store").alias("_s"), "region")
    with_region = rows.join(stores, rows["store"] == stores["_s"], "left")
    recs = led.forecast_records(with_region, ["region"])
    return ser.dense_series(recs, ["region"])


def fill_calendar(spark: SparkSession, data_dir: str, fill: int = 0) -> DataFrame:
    """Signed sparse series with every missing day inserted as ``fill``."""
    return ser.fill_calendar(signed_sparse(spark, data_dir), K, fill)


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row position ``t`` of each day in its dense series."""
    return ser.order_series(dense(spark, data_dir), K)


def chronological_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Last fifth of each sparse signed series marked as test rows."""
    return ser.chronological_split(signed_sparse(spark, data_dir), K, test_size).select(*K, "ds", "is_test")


def latest_rows(spark: SparkSession, data_dir: str, n: int = 31) -> DataFrame:
    """The ``n`` latest days of each dense series."""
    return ser.latest_rows(dense(spark, data_dir), K, n).select(*K, "ds", "y", "rank")


def extend_future(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Dense history plus ``horizon`` empty future days per series."""
    return ser.extend_future(dense(spark, data_dir), K, horizon)


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast request: the series' last day, the end date and the horizon."""
    return ser.forecast_horizon(table(spark, data_dir, "forecast_requests"), dense(spark, data_dir), K)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each dense series: span, length, zero days, total and largest day."""
    return dense(spark, data_dir).groupBy(*K).agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("y") == 0, 1)).alias("zero_days"),
        F.sum("y").cast("bigint").alias("total_y"),
        F.max("y").cast("bigint").alias("max_y"),
    )


def short_series(spark: SparkSession, data_dir: str, min_days: int = 31) -> DataFrame:
    """Series with fewer than ``min_days`` days, which the forecast run skips."""
    s = dense(spark, data_dir).groupBy(*K).agg(F.count(F.lit(1)).alias("days"), F.max("ds").alias("last_ds"))
    return s.where(F.col("days") < min_days)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily amount per weekday of each dense series."""
    d = dense(spark, data_dir).withColumn("day_of_week", cal.day_of_week(F.col("ds")))
    return d.groupBy(*K, "day_of_week").agg(F.count(F.lit(1)).alias("days"), F.avg("y").alias("mean_y"))


def top_skus_per_store(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` skus with the largest total per store, ties by sku."""
    totals = observed(spark, data_dir).groupBy(*K).agg(F.sum("y").cast("bigint").alias("total"))
    w = Window.partitionBy("store").orderBy(F.col("total").desc(), F.col("sku").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("store", "rank", "sku", "total")


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per series, per store and overall in one table.

    Days are first reduced to series-months; the store and overall levels
    are a rollup over that small table.
    """
    d = dense(spark, data_dir).withColumn("month", month_start(F.col("ds")))
    series_month = d.groupBy("store", "sku", "month").agg(
        F.sum("y").alias("total"), F.count(F.lit(1)).alias("days")
    )
    rolled = series_month.rollup("month", "store", "sku").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("days").cast("bigint").alias("days"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "series").when(F.col("_gid") == 1, "store").when(F.col("_gid") == 3, "all")
    )
    return rolled.select(level.alias("level"), "store", "sku", "month", "total", "days").where(
        F.col("level").isNotNull()
    )


def approx_distinct_skus(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate count of distinct skus sold per store and month (HyperLogLog++)."""
    d = observed(spark, data_dir).where(F.col("y") > 0).withColumn("month", month_start(F.col("ds")))
    return d.groupBy("store", "month").agg(F.approx_count_distinct("sku", rsd).cast("bigint").alias("skus"))


def approx_series_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each dense series' daily amounts."""
    q = F.percentile_approx("y", [0.1, 0.5, 0.9], accuracy)
    s = dense(spark, data_dir).groupBy(*K).agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    return s.select(
        *K,
        "days",
        F.col("_q")[0].cast("bigint").alias("p10"),
        F.col("_q")[1].cast("bigint").alias("p50"),
        F.col("_q")[2].cast("bigint").alias("p90"),
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of each series next to the previous calendar year's."""
    d = dense(spark, data_dir).withColumn("year", F.year("ds").cast("int"))
    yearly = d.groupBy(*K, "year").agg(F.sum("y").cast("bigint").alias("total"), F.count(F.lit(1)).alias("days"))
    w = Window.partitionBy(*K).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total").over(w))
    out = yearly.withColumn("prev_total", prev.cast("bigint"))
    growth = F.when(F.col("prev_total").isNull() | (F.col("prev_total") == 0), F.lit(None)).otherwise(
        F.col("total") / F.col("prev_total") - 1
    )
    return out.select(*K, "year", "total", "days", "prev_total", growth.cast("double").alias("growth"))


def sales_spikes(spark: SparkSession, data_dir: str, n: int = 28, z: float = 3.0) -> DataFrame:
    """Days far above the mean of the ``n`` previous days, in standard deviations."""
    flagged = win.flag_spikes(dense(spark, data_dir), K, n, z).where(F.col("is_spike"))
    return flagged.select(
        *K, "ds", "y", "mean_prev", "std_prev", ((F.col("y") - F.col("mean_prev")) / F.col("std_prev")).alias("score")
    )


def holdout_metrics(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Same-weekday-last-week forecast scored on each dense series' last fifth."""
    from tillcast.operators.metrics import regression_metrics

    d = ser.chronological_split(dense(spark, data_dir), K, test_size)
    d = d.withColumns(win.lag_columns(K, [7]))
    scored = d.where(F.col("is_test") & F.col("y_lag_7").isNotNull())
    return regression_metrics(scored, K, "y", "y_lag_7")


def constant_quantile_baseline(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Per series, exact training quantiles (linear interpolation) of the forecast features' y."""
    f = ser.chronological_split(feat.forecast_features(dense(spark, data_dir), K), K, test_size)
    train = f.where(~F.col("is_test"))
    q = F.percentile(F.col("y").cast("double"), [0.1, 0.5, 0.9])
    s = train.groupBy(*K).agg(F.count(F.lit(1)).alias("n_train"), q.alias("_q"))
    return s.select(*K, "n_train", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))
