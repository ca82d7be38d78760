"""Forecast ranges of a series' total over several days, measured on earlier totals.

Daily ranges can't be added up: high and low days even out. So the range comes from how far
totals of earlier periods, of all series, lay from what was expected then.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.series import series_group, series_window

QUANTILES = (0.1, 0.5, 0.9)
# Quantiles of a normal error, for feeds without any earlier period to measure.
NORMAL = (-1.2816, 0.0, 1.2816)


def expected_totals(series: DataFrame, keys: list[str], h: int, periods: int) -> DataFrame:
    """The last ``periods`` full periods of ``h`` days of each dense series, and the one after its last day.

    ``period`` counts back from 0, the last one; -1 is the one to come, whose ``total`` is null.
    ``expected`` is the median of the ``h``-day totals that ended in the three periods before, and
    ``spread`` how far a total would lie from it if days varied independently. ``before`` is
    the number of days before the period.
    """
    group, until_now = series_group(keys), series_window(keys).rowsBetween(1 - h, 0)
    last = F.max("ds").over(group)
    days = series.select(
        *keys, "ds", "y", last.alias("last"), F.count("*").over(group).alias("days"), F.avg("y").over(until_now).alias("usual"), F.floor(F.datediff(last, "ds") / h).cast("int").alias("own")
    ).where(F.col("own") < periods + 3)
    used = days.withColumn("period", F.explode(F.sequence(F.greatest(F.col("own") - 3, F.lit(-1)), "own"))).where(F.col("period") < periods)
    inside = F.col("own") == F.col("period")
    earlier = lambda value: F.when(~inside, value)
    found = used.groupBy(*keys, "period").agg(
        F.sum(F.when(inside, F.col("y"))).cast("bigint").alias("total"),
        F.percentile(earlier(F.col("usual") * h), F.lit(0.5)).alias("expected"),
        F.greatest(F.avg(earlier(F.abs(F.col("y") - F.col("usual")))) * math.sqrt(h), F.lit(1.0)).alias("spread"),
        F.first("last").alias("last"),
        F.first("days").alias("days"),
    )
    start = F.date_sub("last", (F.col("period") + 1) * h - 1)
    return found.select(*keys, "period", start.alias("from_ds"), F.date_add(start, h - 1).alias("to_ds"), "total", "expected", "spread", (F.col("days") - (F.col("period") + 1) * h).alias("before"))


def error_quantiles(totals: DataFrame) -> list[float]:
    """Quantiles of the errors of all expected totals, in units of their spread."""
    error = (F.col("total") - F.col("expected")) / F.col("spread")
    return totals.agg(F.percentile_approx(error, list(QUANTILES), 10000)).first()[0] or list(NORMAL)


def total_quantiles(errors: list[float]) -> dict[str, Column]:
    """Columns ``total_q10``, ``total_q50`` and ``total_q90``; amounts are never negative."""
    return {f"total_q{round(100 * q)}": F.greatest(F.col("expected") + F.col("spread") * e, F.lit(0.0)) for q, e in zip(QUANTILES, errors)}
