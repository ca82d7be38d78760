"""Runs on raw log files: a folder of them to a forecast, and one very large file to a ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import ledger as led
from tillcast.operators import series as ser
from tillcast.plans.common import SERIES_KEYS
from tillcast.plans.forecast_jobs import forecast_series
from tillcast.sources import logs
from tillcast.sources.tables import write_table


def forecast_folder(spark: SparkSession, folder: str, out: str, end_date: dt.date = ser.DEFAULT_END_DATE, feature_day: str = "previous") -> DataFrame:
    """From the ``.txt`` files below ``folder`` to a written forecast of every (store, sku).

    Leaves below ``out``: ``ledger``, ``failed_files`` (those that can't be read; may be
    empty), ``series``, ``features``, ``skipped`` (short series), ``models`` and ``forecast``
    (CSV). Raises if the folder is missing, has no log file, or no series is long enough.
    """
    write_table(led.ingest_lines(logs.read_log_tree(spark, folder)), f"{out}/ledger")
    write_table(logs.unreadable_files(spark, folder), f"{out}/failed_files")
    ledger = spark.read.parquet(f"{out}/ledger")
    series = ser.dense_series(led.forecast_records(ledger, SERIES_KEYS), SERIES_KEYS)
    return forecast_series(spark, series, SERIES_KEYS, out, end_date, feature_day)


def ingest_large_file(spark: SparkSession, file: str, out: str) -> DataFrame:
    """The ledger of one log file of any size, with each row's line number; replaces the table at ``out``."""
    rows = led.ingest_lines(logs.read_large_file(spark, file))
    write_table(rows.select("line_no", "date_raw", "store", "sku", "value_raw"), out)
    return spark.read.parquet(out)
