"""Daily totals, calendar filling and row-position operators over series.

Plan shape at scale: :func:`daily_totals` is a partial + final hash aggregate
on ``(keys, ds)``, so a hot key is combined map-side before the shuffle. After
it a series has at most one row per calendar day, which bounds every window
that follows by the length of the calendar, not by the volume of raw rows.
Windows partition by ``keys`` only; ``keys=[]`` deliberately puts the single
series in one partition, which is fine because it holds one row per day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_END_DATE = dt.date(2026, 12, 31)


def series_window(keys: list[str]):
    """Rows of a series in date order."""
    return Window.partitionBy(*keys).orderBy("ds") if keys else Window.orderBy("ds")


def series_group(keys: list[str]):
    """All rows of a series, unordered."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def keys_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column | None:
    """Null-safe equality on ``keys``: a null key matches a null key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def daily_totals(records: DataFrame, keys: list[str], extra_counts: bool = False, drop_null_ds: bool = True) -> DataFrame:
    """Sum ``y`` per series and day; rows with a null ``ds`` are dropped.

    Null keys form series of their own. With ``extra_counts`` an ``entries``
    column counts the rows of each day. The null-date group is removed after
    the aggregate (one row per series), so the date parse is not repeated in
    a filter; ``drop_null_ds=False`` keeps it for callers that drop it anyway.
    A day whose sum leaves the BIGINT range counts as 0, like an amount that does.
    """
    aggs = [F.coalesce(F.try_sum(F.col("y").cast("bigint")), F.lit(0)).cast("bigint").alias("y")]
    if extra_counts:
        aggs.append(F.count(F.lit(1)).alias("entries"))
    out = records.groupBy(*keys, "ds").agg(*aggs)
    return out.where(F.col("ds").isNotNull()) if drop_null_ds else out


def exact_sums(records: DataFrame, keys: list[str], drop_null_ds: bool = True) -> DataFrame:
    """Daily sums that can be added up further, as decimals that don't overflow; undated rows are dropped.

    ``drop_null_ds=False`` keeps them as a group, for callers that drop it once the sums are
    written. A filter before that parses every date a second time.
    """
    dated = records.where(F.col("ds").isNotNull()) if drop_null_ds else records
    return dated.groupBy(*keys, "ds").agg(F.sum(F.col("y").cast("decimal(38,0)")).alias("y"))


def whole_amount(total) -> Column:
    """An exact sum as BIGINT; one outside its range is 0, as in :func:`daily_totals`."""
    return F.coalesce(F.col(total).try_cast("bigint"), F.lit(0)).cast("bigint")


def fill_calendar(totals: DataFrame, keys: list[str], fill: int = 0) -> DataFrame:
    """Insert every missing day between a series' first and last day with value ``fill``.

    Each observed row expands to itself plus the gap up to the next observed
    day (``lead`` over the series window), so no spine table and no join are
    needed, and the output keeps the window's partitioning by ``keys``.
    """
    w = series_window(keys)
    nxt = F.lead("ds").over(w)
    spans = totals.select(
        *keys,
        "y",
        F.sequence(F.col("ds"), F.coalesce(F.date_sub(nxt, 1), F.col("ds"))).alias("_days"),
    )
    exploded = spans.select(*keys, "y", F.posexplode("_days").alias("_i", "ds"))
    return exploded.select(
        *keys,
        "ds",
        F.when(F.col("_i") == 0, F.col("y")).otherwise(F.lit(fill)).cast(totals.schema["y"].dataType).alias("y"),
    )


def order_series(series: DataFrame, keys: list[str], name: str = "t") -> DataFrame:
    """Number each series' rows from 0 in date order."""
    return series.withColumn(name, (F.row_number().over(series_window(keys)) - 1).cast("int"))


def chronological_split(series: DataFrame, keys: list[str], test_size: float = 0.2) -> DataFrame:
    """Mark the last ``ceil(test_size * n)`` rows of each series as test rows.

    The product is computed in decimal arithmetic, so ``0.2 * 15`` is exactly 3.
    """
    frac = F.lit(Decimal(str(test_size)))
    n = F.count(F.lit(1)).over(series_group(keys))
    t = F.row_number().over(series_window(keys)) - 1
    n_test = F.ceil(n.cast("decimal(20,0)") * frac)
    return series.withColumn("is_test", t >= (n - n_test))


def latest_rows(series: DataFrame, keys: list[str], n: int = 31) -> DataFrame:
    """The ``n`` latest rows of each series with ``rank`` 1 for the last day.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so only ``n`` rows per series travel.
    """
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(F.col("ds").desc())
    return series.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def last_days(series: DataFrame, keys: list[str]) -> DataFrame:
    """First and last day and row count of each series."""
    return series.groupBy(*keys).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("days")
    )


def extend_future(series: DataFrame, keys: list[str], horizon: int = 30) -> DataFrame:
    """History with ``y`` as a double plus ``horizon`` empty days after each series' last day."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    hist = series.select(*keys, "ds", F.col("y").cast("double").alias("y"), F.lit(False).alias("is_future"))
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    future = last.select(
        *keys,
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("ds"),
        F.lit(None).cast("double").alias("y"),
        F.lit(True).alias("is_future"),
    )
    return hist.unionByName(future)


def horizon_expr(last_ds: Column, end_date: Column, fallback: int = 30) -> Column:
    """Days from ``last_ds`` to ``end_date``; ``fallback`` when that is zero or negative."""
    days = F.datediff(end_date, last_ds)
    return F.when(last_ds.isNull(), F.lit(None)).when(days <= 0, F.lit(fallback)).otherwise(days).cast("int")


def forecast_horizon(
    requests: DataFrame,
    series: DataFrame,
    keys: list[str],
    default_end: dt.date = DEFAULT_END_DATE,
    fallback: int = 30,
) -> DataFrame:
    """Per request: the series' last day, its end date (default when null) and the horizon."""
    last = series.groupBy(*keys).agg(F.max("ds").alias("last_ds"))
    r = requests.alias("r")
    joined = r.join(last.alias("l"), keys_match(r, last.alias("l"), keys), "left")
    end = F.coalesce(F.col("r.end_date"), F.lit(default_end))
    return joined.select(
        "r.request_id",
        *[F.col(f"r.{k}").alias(k) for k in keys],
        F.col("l.last_ds").alias("last_ds"),
        end.alias("end_date"),
        horizon_expr(F.col("l.last_ds"), end, fallback).alias("horizon"),
    )


def impute_mean(df: DataFrame, keys: list[str], cols: list[str], fit_on: Column | None = None) -> DataFrame:
    """Replace nulls in ``cols`` by the series mean of each column.

    The mean is over the rows where ``fit_on`` holds (all rows by default); a
    column with no value in a series stays null.
    """
    g = series_group(keys)
    out = df
    for c in cols:
        source = F.col(c) if fit_on is None else F.when(fit_on, F.col(c))
        out = out.withColumn(c, F.coalesce(F.col(c), F.avg(source.cast("double")).over(g)))
    return out


def dense_series(records: DataFrame, keys: list[str]) -> DataFrame:
    """Daily totals with every gap filled with 0.

    The null-date group needs no filter: its day sequence is null and
    expands to no row.
    """
    return fill_calendar(daily_totals(records, keys, drop_null_ds=False), keys)


def series_of_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The series of :func:`dense_series` from stored :func:`exact_sums`."""
    return fill_calendar(sums.withColumn("y", whole_amount("y")), keys)
