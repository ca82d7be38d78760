"""Jobs over the raw log feed: scanning, cleaning, ingest, failures and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from tillcast.functions import dates, text
from tillcast.operators import ledger as led
from tillcast.operators import quality
from tillcast.plans.common import ledger_rows, scanned_lines, strict_ledger, table
from tillcast.session import new_run_dir
from tillcast.sources import logs, tables
from tillcast.sources.tables import write_table


def scan_text_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every ``.txt`` file (suffix in any case) of the feed, unchanged."""
    return scanned_lines(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of each line; lines left empty are dropped."""
    return led.clean_lines(scanned_lines(spark, data_dir))


def ingest_log_tree(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ledger of the feed, written as a table together with the failure list.

    Both tables are replaced on every run, the failure list even when empty.
    Returns the written ledger.
    """
    out = out or new_run_dir(spark, "ledger")
    lines = scanned_lines(spark, data_dir)
    write_table(led.ingest_lines(lines), f"{out}/ledger")
    listing = table(spark, data_dir, "log_files")
    write_table(logs.incomplete_files(listing, table(spark, data_dir, "log_lines")), f"{out}/failed_files")
    return spark.read.parquet(f"{out}/ledger")


def export_ledger_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The feed's ledger exported as a headed CSV (keys, ``DATE``, ``TARGET_VALUE``), read back as text."""
    out = out or new_run_dir(spark, "ledger_csv")
    tables.write_ledger_csv(led.ingest_lines(scanned_lines(spark, data_dir)), out)
    return tables.read_ledger_csv(spark, out)


def failed_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Listed ``.txt`` files whose delivered bytes differ from the listed size.

    The list is written (replacing any earlier one, even when empty) and returned.
    """
    out = out or new_run_dir(spark, "failed_files")
    listing = table(spark, data_dir, "log_files")
    write_table(logs.incomplete_files(listing, table(spark, data_dir, "log_lines")), out)
    return spark.read.parquet(out)


def rejected_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine of lines with no usable daily amount, with the reason; written as a table."""
    out = out or new_run_dir(spark, "rejected_lines")
    write_table(quality.rejected_lines(scanned_lines(spark, data_dir)), out)
    return spark.read.parquet(out)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once with identical content."""
    return quality.duplicate_files(scanned_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str, max_lag_days: int = 35) -> DataFrame:
    """Ledger rows whose file arrived more than ``max_lag_days`` after their day."""
    return quality.late_lines(strict_ledger(spark, data_dir), table(spark, data_dir, "log_files"), max_lag_days)


def file_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed log file, the span of sale days it holds and its arrival lag."""
    return quality.file_freshness(strict_ledger(spark, data_dir), table(spark, data_dir, "log_files"))


def data_quality_summary(spark: SparkSession, data_dir: str, max_lag_days: int = 35) -> DataFrame:
    """Per file of the feed: line counts by rejection reason, late rows and store-date violations."""
    return quality.file_quality_summary(
        scanned_lines(spark, data_dir),
        table(spark, data_dir, "log_files"),
        table(spark, data_dir, "stores"),
        max_lag_days=max_lag_days,
    )


def sku_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skus whose log lines carry more than one description."""
    return quality.sku_description_variants(led.clean_lines(scanned_lines(spark, data_dir)))


def sales_outside_store_dates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Dated ledger rows outside their store's open dates or of unknown stores; written as a quarantine."""
    out = out or new_run_dir(spark, "store_date_quarantine")
    flagged = quality.sales_outside_store_dates(strict_ledger(spark, data_dir), table(spark, data_dir, "stores"))
    write_table(flagged, out)
    return spark.read.parquet(out)


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict day-first date of each ledger row."""
    return ledger_rows(spark, data_dir).select("path", "line_no", dates.parse_date_strict("date_raw").alias("ds"))


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number amount of each ledger row, sign kept."""
    return ledger_rows(spark, data_dir).select("path", "line_no", text.coerce_amount("value_raw").alias("y"))


def strip_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount text of each ledger row with one leading minus removed."""
    return ledger_rows(spark, data_dir).select(
        "path", "line_no", text.strip_sign("value_raw").alias("value_unsigned")
    )


def ingest_only_columns(df: DataFrame) -> DataFrame:
    """The ledger's columns in their published order."""
    return df.select("path", "line_no", "store", "sku", "date_raw", "value_raw")


__all__ = [
    "scan_text_tree", "clean_lines", "ingest_log_tree", "failed_files", "rejected_lines",
    "duplicate_files", "late_lines", "file_freshness", "sku_description_variants",
    "sales_outside_store_dates", "parse_date_strict", "coerce_amount", "strip_sign",
]
