"""Jobs over the exported ledger feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.operators import ledger as led
from tillcast.operators import series as ser
from tillcast.plans.common import SERIES_KEYS, ledger_rows, table
from tillcast.session import new_run_dir
from tillcast.sources.tables import write_table


def load_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exported ledger: lenient dates, signed whole amounts, every entry kept."""
    return led.load_ledger_entries(table(spark, data_dir, "ledger_entries"))


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day of each exported entry by the ordered default formats."""
    return table(spark, data_dir, "ledger_entries").select(
        "entry_id", dates.parse_date_lenient("date_raw").alias("ds")
    )


def ledger_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed sums and row counts of the exported ledger per series and day."""
    typed = led.load_ledger_entries(table(spark, data_dir, "ledger_entries"))
    return ser.daily_totals(typed, SERIES_KEYS, extra_counts=True)


def ledger_entry_dedup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per logical exported entry (latest export kept), written as a table."""
    out = out or new_run_dir(spark, "ledger_dedup")
    write_table(led.dedup_entries(table(spark, data_dir, "ledger_entries")), out)
    return spark.read.parquet(out)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series days where log totals and exported-ledger totals disagree.

    Both sides are reduced to daily sums first (partial aggregates), then
    joined with a null-safe full outer join on the series day.
    """
    logs_side = ser.daily_totals(led.strict_signed_records(ledger_rows(spark, data_dir)), SERIES_KEYS)
    ledger_side = ser.daily_totals(led.load_ledger_entries(table(spark, data_dir, "ledger_entries")), SERIES_KEYS)
    a = logs_side.alias("a")
    b = ledger_side.alias("b")
    cond = ser.keys_match(a, b, SERIES_KEYS + ["ds"])
    j = a.join(b, cond, "full")
    y_logs = F.col("a.y")
    y_ledger = F.col("b.y")
    diff = F.coalesce(y_logs, F.lit(0)) - F.coalesce(y_ledger, F.lit(0))
    return j.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in SERIES_KEYS + ["ds"]],
        y_logs.alias("y_logs"),
        y_ledger.alias("y_ledger"),
        diff.cast("bigint").alias("diff"),
    ).where(F.col("diff") != 0)
