"""Merging newly arrived log files into stored daily series.

A merge only adds rows to the store, all under the merge's number, and readers take the
latest. The store's tables are:

* ``files``: ``(path)``, the merged files, also those without ledger rows.
* ``contributions``: ``(store, sku, ds, path, y)``, each file's daily sums. Rows without a date
  have a null day and count for no series; they show that their file was read.
* ``touched``: ``(store, sku)``, the series that gained or lost contributions.
* ``series``: ``(store, sku, ds, y)``, the dense daily series of those, rebuilt.
* ``merges``: one row per finished merge. Rows of other merges are ignored, so a merge
  that fails changes nothing and can be run again.

The contributions of a file replace those of its earlier merges. Running a merge twice
therefore gives the same series, equal to a full rebuild. Merges into one store must run
one after another.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import ledger as led
from tillcast.operators import series as ser
from tillcast.sources.logs import path_exists

KEYS = ["store", "sku"]


def file_contributions(ledger: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Daily sums of every file (strict day-first dates, sign stripped), rows without a date under a null day."""
    return ser.exact_sums(led.forecast_records(ledger, ["path", *keys]), ["path", *keys], drop_null_ds=False)


def _current(spark: SparkSession, store: str, name: str, log: str, by: list[str]) -> DataFrame:
    """Rows of the table ``name`` from the last finished merge that ``log`` lists for them."""
    finished = spark.read.parquet(f"{store}/merges")
    listed = spark.read.parquet(f"{store}/{log}").join(finished, "merge", "left_semi")
    last = listed.groupBy(*by).agg(F.max("merge").alias("merge"))
    return spark.read.parquet(f"{store}/{name}").join(last, [*by, "merge"], "left_semi").drop("merge")


def merge_files(spark: SparkSession, store: str, ledger: DataFrame, keys: list[str] = KEYS, files: DataFrame | None = None) -> DataFrame:
    """Merge the ledger rows of some files into the store at ``store``; returns the touched series keys.

    ``files`` lists the merged files (``path``); by default those with ledger rows. Name them
    when a delivered file may have no rows left.
    """
    number, known = time.time_ns(), path_exists(spark, f"{store}/merges")
    if known:
        number = max(number, 1 + spark.read.parquet(f"{store}/merges").agg(F.max("merge")).first()[0])

    def add(df: DataFrame, name: str) -> DataFrame:
        df.withColumn("merge", F.lit(number)).write.mode("append").parquet(f"{store}/{name}")
        return spark.read.parquet(f"{store}/{name}").where(F.col("merge") == number).drop("merge")

    # The ledger is parsed once, for its sums; these also name its files.
    contributions = add(file_contributions(ledger, keys), "contributions")
    paths = add((contributions if files is None else files).select("path").distinct(), "files")
    contributions = contributions.where(F.col("ds").isNotNull())
    touched = contributions.select(*keys)
    if known:
        old = _current(spark, store, "contributions", "files", ["path"]).where(F.col("ds").isNotNull())
        # A corrected file may have lost series that it held before.
        touched = touched.unionByName(old.join(paths, "path", "left_semi").select(*keys))
        contributions = contributions.unionByName(old.join(paths, "path", "left_anti"))
    touched = add(touched.distinct(), "touched")
    daily = ser.exact_sums(contributions.join(touched, keys, "left_semi"), keys)
    add(ser.series_of_sums(daily, keys), "series")
    add(spark.range(0, 1, 1, 1).select(), "merges")
    return touched


def withdraw_files(spark: SparkSession, store: str, files: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Take the files that ``files`` lists (``path``) back out of the store; returns the touched series keys.

    Withdrawing files again, or files that the store never held, changes nothing.
    """
    no_rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["path", *keys, "date_raw", "value_raw"]))
    return merge_files(spark, store, no_rows, keys, files)


def read_series(spark: SparkSession, store: str, keys: list[str] = KEYS) -> DataFrame:
    """The dense daily series after the last finished merge."""
    return _current(spark, store, "series", "touched", keys).select(*keys, "ds", "y")
