"""Writers for the tables jobs produce: ledgers, quarantines, series and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Without these the CSV writer and reader trim fields, and keys with outer white space change.
_AS_IS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Header of the exported ledger CSV after the key columns: date text, amount text.
LEDGER_CSV_COLUMNS = ("DATE", "TARGET_VALUE")


def write_table(df: DataFrame, out: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace whatever is at ``out`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(out)


def write_csv(df: DataFrame, out: str, order_by: list[str]) -> None:
    """A CSV folder with a header line, rows ordered by ``order_by`` across its part files."""
    df.orderBy(*order_by).write.mode("overwrite").option("header", "true").options(**_AS_IS).csv(out)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A CSV folder that ``write_csv`` wrote; empty text stays empty text.

    The null marker is a comma, which stands for no value here, so a quoted empty field
    is not taken for null.
    """
    return spark.read.option("header", "true").option("nullValue", ",").option("multiLine", "true").options(**_AS_IS).schema(schema).csv(path)


def write_ledger_csv(ledger: DataFrame, out: str, keys: list[str] | None = None) -> None:
    """The ledger as a UTF-8 CSV folder headed by ``keys``, ``DATE`` and ``TARGET_VALUE``.

    Text is written as extracted, untyped, and repeated rows are kept. White
    space is never trimmed by the writer, so :func:`read_ledger_csv` gives back
    exactly the written text. Each task writes its own part file (no ordering
    shuffle).
    """
    keys = ["store", "sku"] if keys is None else keys
    date_col, value_col = LEDGER_CSV_COLUMNS
    rows = ledger.select(*keys, F.col("date_raw").alias(date_col), F.col("value_raw").alias(value_col))
    (
        rows.write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(out)
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ledger CSV with a header, every column as text.

    A quoted empty field reads as empty text and a bare empty field as null.
    (The null marker is set to a comma, which no field split on commas can
    equal, so empty text is never taken for null.)
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("nullValue", ",")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
