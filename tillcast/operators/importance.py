"""How much worse a model gets when a feature's values are dealt out at random."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.tables import write_table


def _numbered(df: DataFrame, path: str) -> DataFrame:
    """``df``, written to ``path``, with ``row`` from 0 without gaps in the order of its rows.

    Only the row count of each written partition reaches the driver.
    """
    write_table(df.withColumn("_at", F.monotonically_increasing_id()), path)
    stored = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    sizes = stored.groupBy("_part").count().orderBy("_part").collect()
    starts = accumulate((r["count"] for r in sizes), initial=0)
    offsets = df.sparkSession.createDataFrame([(r["_part"], s) for r, s in zip(sizes, starts)], "_part BIGINT, _start BIGINT")
    row = F.col("_start") + F.col("_at").bitwiseAND(F.lit(2**33 - 1))
    return stored.join(offsets, "_part").withColumn("row", row).drop("_part", "_at", "_start")


def shuffled_errors(test: DataFrame, keys: list[str], model, feature_cols: list[str], path: str, seed: int = 42) -> DataFrame:
    """Mean absolute error of ``model`` with each feature's values dealt out at random among all rows.

    One row per feature and one named ``all``, for which each row gets all features of another.
    ``mae_model`` is the error with the features as they are. All features use the same random
    order, so the rows are sorted and joined once, however many features there are. Works in
    tables below ``path``.
    """
    cols = [F.col(c).cast("double").alias(c) for c in feature_cols]
    own = _numbered(test.select(F.col("y").cast("double").alias("y"), *cols), f"{path}/rows")
    in_random_order = test.orderBy(F.xxhash64(*keys, "ds", F.lit(seed))).select(*[c.alias(f"dealt_{n}") for n, c in zip(feature_cols, cols)])
    dealt = _numbered(in_random_order, f"{path}/dealt")

    def errors(batches):
        for rows in batches:
            y, given = rows["y"].to_numpy(), rows[feature_cols]
            others = rows[[f"dealt_{c}" for c in feature_cols]].set_axis(feature_cols, axis=1)
            error = lambda features: float(np.abs(y - model.predict(features)).sum())
            sums = [error(given.assign(**{c: others[c]})) for c in feature_cols]
            out = rows.iloc[:0][[]].reindex(range(len(feature_cols) + 1))
            yield out.assign(feature=[*feature_cols, "all"], n=len(rows), as_is=error(given), shuffled=[*sums, error(others)])

    write_table(own.join(dealt, "row").mapInPandas(errors, "feature STRING, n BIGINT, as_is DOUBLE, shuffled DOUBLE"), f"{path}/errors")
    parts = test.sparkSession.read.parquet(f"{path}/errors")
    as_is = parts.where("feature = 'all'").agg(F.sum("as_is") / F.sum("n")).first()[0]
    found = parts.groupBy("feature").agg((F.sum("shuffled") / F.sum("n")).alias("mae_shuffled"))
    return found.select("feature", F.lit(as_is).cast("double").alias("mae_model"), "mae_shuffled", (F.col("mae_shuffled") - F.lit(as_is)).alias("rise"))
