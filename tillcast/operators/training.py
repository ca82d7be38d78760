"""Training and evaluation of the forecast and baseline models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import models as mdl
from tillcast.operators.features import FORECAST_FEATURES
from tillcast.operators.metrics import pinball_loss

QUANTILES = (0.1, 0.5, 0.9)


def pred_name(q: float) -> str:
    return f"pred_q{int(round(q * 100)):02d}"


def train_forecast_models(
    spark: SparkSession,
    train: DataFrame,
    out: str,
    quantiles=QUANTILES,
    quantile_params: mdl.BoostParams = mdl.QUICK_QUANTILE,
    mean_params: mdl.BoostParams = mdl.QUICK_MEAN,
    feature_cols: list[str] = FORECAST_FEATURES,
    with_mean: bool = True,
) -> dict[str, mdl.TreeEnsemble]:
    """One pinball model per quantile and one squared-loss mean model, saved under ``out``.

    The models train at the same time and share their passes over the rows.
    """
    data = train.select(*feature_cols, F.col("y").cast("double").alias("y"))
    fits = {pred_name(q): mdl.Fit(q, quantile_params, f"{out}/{pred_name(q)}") for q in quantiles}
    if with_mean:
        fits["pred_mean"] = mdl.Fit(None, mean_params, f"{out}/pred_mean", "mean")
    return dict(zip(fits, mdl.fit_boosted(spark, data, feature_cols, "y", list(fits.values()))))


def load_forecast_models(spark: SparkSession, out: str, names=("pred_q10", "pred_q50", "pred_q90", "pred_mean")):
    return {n: mdl.TreeEnsemble.load(spark, f"{out}/{n}") for n in names}


def quantile_report(scored: DataFrame, train: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Per quantile: test rows, mean pinball loss of the model and of the constant train quantile, calibration.

    ``below`` and ``coverage`` are the shares of rows below, and at or below, the prediction
    rounded to a whole number, as amounts are. Where many days are 0, a right prediction of 0
    has few rows below it and many at it.
    """
    consts = train.agg(*[F.percentile_approx(F.col("y").cast("double"), q, 10000).alias(pred_name(q)) for q in quantiles]).first()
    parts = []
    y = F.col("y").cast("double")
    for q in quantiles:
        name = pred_name(q)
        c = float(consts[name])
        parts.append(
            scored.agg(
                F.count(F.lit(1)).alias("n_test"),
                F.avg(pinball_loss(y, F.col(name), q)).alias("pinball_model"),
                F.avg(pinball_loss(y, F.lit(c), q)).alias("pinball_constant"),
                F.avg((y < F.round(name)).cast("double")).alias("below"),
                F.avg((y <= F.round(name)).cast("double")).alias("coverage"),
            ).select(F.lit(q).cast("double").alias("quantile"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
