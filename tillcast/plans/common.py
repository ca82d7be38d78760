"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import ledger as led
from tillcast.operators import series as ser
from tillcast.sources import logs

SERIES_KEYS = ["store", "sku"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scanned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the ``.txt`` files of the feed (the line table stands for the tree)."""
    return logs.log_lines_table(spark, f"{data_dir.rstrip('/')}/log_lines.parquet")


def ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.ingest_lines(scanned_lines(spark, data_dir))


def dense(spark: SparkSession, data_dir: str, keys=None) -> DataFrame:
    """Gap-free daily series per ``keys`` (default store and sku) from the log feed."""
    keys = SERIES_KEYS if keys is None else keys
    recs = led.forecast_records(ledger_rows(spark, data_dir), keys)
    return ser.dense_series(recs, keys)


def observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days of ``dense`` that have ledger rows, for reports that zero days can't change."""
    return ser.daily_totals(led.forecast_records(ledger_rows(spark, data_dir), SERIES_KEYS), SERIES_KEYS)


def signed_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed days with signed sums, lenient dates: the baseline model's input."""
    recs = led.baseline_records(ledger_rows(spark, data_dir), SERIES_KEYS)
    return ser.daily_totals(recs, SERIES_KEYS)


def strict_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of the feed with their strict day-first date as ``ds``."""
    from tillcast.functions.dates import parse_date_strict

    return ledger_rows(spark, data_dir).withColumn("ds", parse_date_strict("date_raw"))


def month_start(ds) -> "F.Column":
    return F.trunc(ds, "month")
