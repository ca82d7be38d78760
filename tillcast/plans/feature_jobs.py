"""Jobs that derive feature columns from the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import calendar as cal
from tillcast.operators import features as feat
from tillcast.operators import series as ser
from tillcast.operators import windows as win
from tillcast.plans.common import SERIES_KEYS, dense, signed_sparse
from tillcast.session import new_run_dir
from tillcast.sources.tables import write_table

K = SERIES_KEYS


def _with(df: DataFrame, cols: dict) -> DataFrame:
    return df.select(*K, "ds", *[c.alias(n) for n, c in cols.items()])


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month (twice), day of year, month, year and weekday of each dense series day."""
    return _with(dense(spark, data_dir), cal.calendar_part_columns(F.col("ds")))


def period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-year, quarter, four-month block and week of month of each day."""
    return _with(dense(spark, data_dir), cal.period_bucket_columns(F.col("ds")))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend, Wednesday and August flags of each day."""
    return _with(dense(spark, data_dir), cal.calendar_flag_columns(F.col("ds")))


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month and four-month block as sine and cosine pairs."""
    return _with(dense(spark, data_dir), cal.cyclical_columns(F.col("ds")))


def weekly_fourier(spark: SparkSession, data_dir: str, harmonics: int = 2) -> DataFrame:
    """Weekly Fourier terms of the weekday on the sparse signed series."""
    return _with(signed_sparse(spark, data_dir), cal.weekly_fourier_columns(F.col("ds"), harmonics))


def yearly_fourier(spark: SparkSession, data_dir: str, harmonics: int = 3, period: int = 365) -> DataFrame:
    """Yearly Fourier terms of each day's row position in its dense series."""
    d = ser.order_series(dense(spark, data_dir), K).withColumn("t", F.col("t").cast("bigint"))
    return d.select(*K, "ds", "t", *[c.alias(n) for n, c in cal.yearly_fourier_columns(F.col("t"), harmonics, period).items()])


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months counted from January of each series' first year."""
    first = F.year(F.min("ds").over(ser.series_group(K)))
    return dense(spark, data_dir).select(*K, "ds", cal.month_index_column(F.col("ds"), first).alias("month_index"))


def multi_month_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-month cycle of the month index with its peak-or-trough flag."""
    first = F.year(F.min("ds").over(ser.series_group(K)))
    d = dense(spark, data_dir).withColumn("_mi", cal.month_index_column(F.col("ds"), first))
    return _with(d, cal.multi_month_columns(F.col("_mi")))


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend x month and weekday x quarter."""
    return _with(dense(spark, data_dir), cal.interaction_columns(F.col("ds")))


def lags(spark: SparkSession, data_dir: str, ks=(3, 7, 14, 30)) -> DataFrame:
    """Lagged values of each dense series."""
    return _with(dense(spark, data_dir), win.lag_columns(K, ks))


def diffs(spark: SparkSession, data_dir: str, ks=(3, 7), shift: int = 0) -> DataFrame:
    """Differences to earlier observations of the sparse signed series, current value included."""
    return _with(signed_sparse(spark, data_dir), win.diff_columns(K, ks, shift))


def rolling_mean_partial(spark: SparkSession, data_dir: str, ns=(7, 14)) -> DataFrame:
    """Mean of up to n previous observations of the sparse signed series."""
    cols = win.rolling_columns(K, ns, full=False)
    return _with(signed_sparse(spark, data_dir), {f"y_roll_mean_{n}": cols[f"y_roll_mean_{n}"] for n in ns})


def rolling_std_partial(spark: SparkSession, data_dir: str, ns=(7, 14)) -> DataFrame:
    """Sample standard deviation of up to n previous observations of the sparse signed series."""
    cols = win.rolling_columns(K, ns, full=False)
    return _with(signed_sparse(spark, data_dir), {f"y_roll_std_{n}": cols[f"y_roll_std_{n}"] for n in ns})


def rolling_mean_full(spark: SparkSession, data_dir: str, ns=(3,)) -> DataFrame:
    """Mean of exactly the n previous days of each dense series."""
    cols = win.rolling_columns(K, ns, full=True)
    return _with(dense(spark, data_dir), {f"y_roll_mean_{n}": cols[f"y_roll_mean_{n}"] for n in ns})


def rolling_std_full(spark: SparkSession, data_dir: str, ns=(3,)) -> DataFrame:
    """Sample standard deviation of exactly the n previous days of each dense series."""
    cols = win.rolling_columns(K, ns, full=True)
    return _with(dense(spark, data_dir), {f"y_roll_std_{n}": cols[f"y_roll_std_{n}"] for n in ns})


def ewma(spark: SparkSession, data_dir: str, spans=(7, 14)) -> DataFrame:
    """Exponentially weighted means of the sparse signed series, current value included."""
    return win.ewma(signed_sparse(spark, data_dir), K, spans).select(*K, "ds", *[f"y_ewm_{s}" for s in spans])


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 3 and 7 of the sparse signed series with nulls replaced by the series mean."""
    d = signed_sparse(spark, data_dir).withColumns(win.lag_columns(K, (3, 7)))
    return ser.impute_mean(d, K, ["y_lag_3", "y_lag_7"]).select(*K, "ds", "y_lag_3", "y_lag_7")


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline model's 23 features on the sparse signed series, mean-imputed."""
    return feat.baseline_features(signed_sparse(spark, data_dir), K)


def forecast_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The forecast model's 35 features on the dense series, warm-up rows dropped; written for training."""
    out = out or new_run_dir(spark, "forecast_features")
    write_table(feat.forecast_features(dense(spark, data_dir), K), out)
    return spark.read.parquet(out)
