"""Row-based window features: lags, differences, rolling statistics and EWMA.

Frames count rows of a series in date order, not days. Except for the EWMA, all expressions
of one call share a single window specification, so Spark sorts each series once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.series import series_window


def lag_columns(keys: list[str], ks, target: str = "y") -> dict[str, Column]:
    w = series_window(keys)
    return {f"{target}_lag_{k}": F.lag(F.col(target).cast("double"), k).over(w) for k in ks}


def diff_columns(keys: list[str], ks, shift: int = 0, target: str = "y") -> dict[str, Column]:
    """``y[t - shift] - y[t - shift - k]``; with ``shift=0`` the current value is included."""
    w = series_window(keys)
    y = F.col(target).cast("double")
    base = y if shift == 0 else F.lag(y, shift).over(w)
    return {f"{target}_diff_{k}": base - F.lag(y, shift + k).over(w) for k in ks}


def rolling_columns(keys: list[str], ns, full: bool, target: str = "y") -> dict[str, Column]:
    """Mean and sample standard deviation of the ``n`` previous rows, current excluded.

    ``full=False``: over the previous rows that exist (mean needs one, spread two).
    ``full=True``: null until all ``n`` previous rows exist.
    """
    base = series_window(keys)
    y = F.col(target).cast("double")
    out: dict[str, Column] = {}
    for n in ns:
        frame = base.rowsBetween(-n, -1)
        mean = F.avg(y).over(frame)
        std = F.stddev_samp(y).over(frame)
        if full:
            enough = F.count(y).over(frame) == n
            mean = F.when(enough, mean)
            std = F.when(enough, std)
        out[f"{target}_roll_mean_{n}"] = mean
        out[f"{target}_roll_std_{n}"] = std
    return out


def lags(df: DataFrame, keys: list[str], ks=(3, 7, 14, 30)) -> DataFrame:
    return df.withColumns(lag_columns(keys, ks))


def diffs(df: DataFrame, keys: list[str], ks=(3, 7), shift: int = 0) -> DataFrame:
    return df.withColumns(diff_columns(keys, ks, shift))


def rolling_partial(df: DataFrame, keys: list[str], ns=(7, 14)) -> DataFrame:
    return df.withColumns(rolling_columns(keys, ns, full=False))


def rolling_full(df: DataFrame, keys: list[str], ns=(3,)) -> DataFrame:
    return df.withColumns(rolling_columns(keys, ns, full=True))


def _ewma_blocks(spans) -> list[tuple[int, list[float]]]:
    """Block lengths for :func:`ewma`, each with the spans whose weights vanish over such a block."""
    found: list[tuple[int, list[float]]] = []
    for span in sorted(s for s in set(spans) if s > 1):
        keep = 1.0 - 2.0 / (span + 1.0)
        if not found or keep ** found[-1][0] > 1e-17:
            found.append((math.ceil(math.log(1e-200) / math.log(keep)), []))
        found[-1][1].append(span)
    return found


def ewma(df: DataFrame, keys: list[str], spans=(7, 14), shift: int = 0, target: str = "y") -> DataFrame:
    """Exponentially weighted means: ``e[0] = y[0]``, ``e[t] = (1 - a) e[t-1] + a y[t]``, ``a = 2/(span+1)``.

    With ``shift`` each row gets the value ``shift`` rows earlier. A null leaves the mean as it was.

    ``e[t]`` is the sum of all values so far, weighted by ``a (1 - a)^(t - i)`` (the first by
    ``(1 - a)^t``). As the weight is a product of a factor of ``i`` and one of ``t``, a running sum
    gives it with the same work for every row. So that the factors stay within a double, series
    are cut into blocks over which a weight shrinks to 1e-200. Each row adds up its own block so
    far and the whole block before; older values no longer count.
    """
    w = series_window(keys)
    y, past = F.col(target).cast("double"), w.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("_t", F.count(y).over(past) - 1)
    out = out.withColumns({f"{target}_ewm_{s}": F.last(y, ignorenulls=True).over(past) for s in spans if s <= 1})
    for length, shared in _ewma_blocks(spans):
        keep = {s: 1.0 - 2.0 / (s + 1.0) for s in shared}
        place = F.pmod("_t", F.lit(length))
        weights = {s: F.pow(F.lit(k), -place) * F.when(F.col("_t") == 0, 1.0).otherwise(1.0 - k) for s, k in keep.items()}
        out = out.withColumns({"_block": F.floor(F.col("_t") / length)} | {f"_part_{i}": y * weights[s] for i, s in enumerate(shared)})
        block = Window.partitionBy(*keys, "_block").orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumns({f"_own_{i}": F.sum(f"_part_{i}").over(block) for i in range(len(shared))})
        before = Window.partitionBy(*keys).orderBy("_block").rangeBetween(-1, -1)
        out = out.withColumns({f"_before_{i}": F.coalesce(F.sum(f"_part_{i}").over(before), F.lit(0.0)) for i in range(len(shared))})
        sums = {s: F.col(f"_own_{i}") + F.col(f"_before_{i}") * keep[s] ** length for i, s in enumerate(shared)}
        out = out.withColumns({f"{target}_ewm_{s}": total * F.pow(F.lit(keep[s]), place) for s, total in sums.items()})
        out = out.drop("_block", *[f"_{c}_{i}" for c in ("part", "own", "before") for i in range(len(shared))])
    out = out.drop("_t")
    if shift:
        names = [f"{target}_ewm_{s}" for s in spans]
        out = out.withColumns({n: F.lag(n, shift).over(w) for n in names})
    return out


def flag_spikes(series: DataFrame, keys: list[str], n: int = 28, z: float = 3.0) -> DataFrame:
    """Add ``mean_prev``, ``std_prev`` and ``is_spike`` to a dense daily series.

    ``mean_prev`` and ``std_prev`` cover exactly the ``n`` previous days (null
    until ``n`` exist); a day is a spike when its amount exceeds
    ``mean_prev + z * std_prev`` with a positive spread. One window pass per
    series; a series holds one row per day, so the window is bounded by the
    calendar.
    """
    roll = rolling_columns(keys, [n], full=True)
    d = series.withColumns({"mean_prev": roll[f"y_roll_mean_{n}"], "std_prev": roll[f"y_roll_std_{n}"]})
    spike = (
        F.col("mean_prev").isNotNull()
        & F.col("std_prev").isNotNull()
        & (F.col("std_prev") > 0)
        & (F.col("y") > F.col("mean_prev") + z * F.col("std_prev"))
    )
    return d.withColumn("is_spike", F.coalesce(spike, F.lit(False)))
