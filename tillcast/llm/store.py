"""Tables that a job writes between its steps, on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs one step, not the whole job.
    Spark also learns the table's true size, from which it picks join methods.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str) -> Column:
    """A 16-byte name for a text, the same for all its copies; null texts are empty ones."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
