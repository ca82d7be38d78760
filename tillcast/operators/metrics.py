"""Error metrics computed as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, keys: list[str], label: str, prediction: str) -> DataFrame:
    """MAE, MSE, RMSE and R squared per group of ``keys`` (one row overall for ``keys=[]``).

    R squared is ``1 - SSE / SST`` with SST around the mean label of the
    group's rows; null when SST is 0. One pass: variance of y and sums
    of errors, combined map-side.
    """
    y = F.col(label).cast("double")
    e = y - F.col(prediction).cast("double")
    grouped = scored.groupBy(*keys) if keys else scored.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(F.abs(e)).alias("_sae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(y).alias("_var"),
    )
    n = F.col("n_test")
    sst = F.col("_var") * n
    mse = F.col("_sse") / n
    return agg.select(
        *keys,
        n.cast("bigint").alias("n_test"),
        (F.col("_sae") / n).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
    )


def pinball_loss(y, pred, q: float):
    """Mean-able pinball loss of one prediction at quantile ``q``."""
    d = y - pred
    return F.when(d >= 0, d * q).otherwise(d * (q - 1))


def accuracy_by_horizon(backtest: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Backtest errors per number of days ahead, to show how recursive error grows.

    ``backtest`` holds one row per held-out series day with ``days_ahead``
    (1 for the first forecast day), the actual ``y``, ``pred_mean`` and one
    ``pred_qNN`` column per quantile. Per ``days_ahead``: the number of series,
    MAE and RMSE of the mean, MAE of the median, mean pinball loss per quantile
    and the share of actuals inside the outer quantile band. One grouped
    aggregate with partial sums per task; the group count is the horizon.
    """
    y = F.col("y").cast("double")
    e = y - F.col("pred_mean")
    names = [f"pred_q{round(q * 100):02d}" for q in quantiles]
    lo, hi = F.col(names[0]), F.col(names[-1])
    agg = backtest.groupBy("days_ahead").agg(
        F.count(F.lit(1)).cast("bigint").alias("series"),
        F.avg(F.abs(e)).alias("mae_mean"),
        F.sqrt(F.avg(e * e)).alias("rmse_mean"),
        F.avg(F.abs(y - F.col("pred_q50"))).alias("mae_median"),
        *[F.avg(pinball_loss(y, F.col(c), q)).alias(f"pinball_{c[5:]}") for c, q in zip(names, quantiles)],
        F.avg(F.when((y >= lo) & (y <= hi), 1.0).otherwise(0.0)).alias("band_coverage"),
    )
    return agg.orderBy("days_ahead")
