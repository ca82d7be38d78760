"""Jobs that train and evaluate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import features as feat
from tillcast.operators import models as mdl
from tillcast.operators import series as ser
from tillcast.operators import training as trn
from tillcast.operators import windows as win
from tillcast.operators.metrics import regression_metrics
from tillcast.plans.common import SERIES_KEYS, dense, signed_sparse
from tillcast.session import new_run_dir
from tillcast.sources.tables import write_table

K = SERIES_KEYS


def split_features(spark: SparkSession, series: DataFrame, out: str, test_size: float = 0.2) -> DataFrame:
    """Forecast features of dense series with the last fifth of each series marked, written once and read back."""
    f = ser.chronological_split(feat.forecast_features(series, K), K, test_size)
    write_table(f, f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def quantile_model_training(
    spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.QUICK_QUANTILE, out: str | None = None
) -> DataFrame:
    """Pinball models for 0.1, 0.5 and 0.9 trained on every series' first four fifths; test-row calibration."""
    out = out or new_run_dir(spark, "quantile_models")
    f = split_features(spark, dense(spark, data_dir), out)
    train = f.where(~F.col("is_test"))
    models = trn.train_forecast_models(spark, train, f"{out}/models", quantile_params=params, with_mean=False)
    scored = mdl.score(f.where(F.col("is_test")), models, keep=["y"])
    return trn.quantile_report(scored, train)


def mean_model_training(
    spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.QUICK_MEAN, out: str | None = None
) -> DataFrame:
    """Squared-loss mean model on the forecast features; test RMSE against the train mean."""
    out = out or new_run_dir(spark, "mean_model")
    f = split_features(spark, dense(spark, data_dir), out)
    train = f.where(~F.col("is_test"))
    model = mdl.fit_squared(spark, train, feat.FORECAST_FEATURES, "y", params, f"{out}/pred_mean")
    scored = mdl.score(f.where(F.col("is_test")), {"pred_mean": model}, keep=["y"])
    mean_y = train.agg(F.avg(F.col("y").cast("double"))).first()[0]
    n_train = train.count()
    y = F.col("y").cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((y - F.col("pred_mean")) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((y - F.lit(mean_y)) ** 2)).alias("rmse_constant"),
    ).select(F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"), "rmse_model", "rmse_constant")


def spike_adjusted_training(
    spark: SparkSession,
    data_dir: str,
    params: mdl.BoostParams = mdl.QUICK_MEAN,
    n: int = 28,
    z: float = 3.0,
    out: str | None = None,
) -> DataFrame:
    """The mean model trained on raw labels and on labels with spike days tamed, on the same raw test rows.

    Spike days of each series' training part (amount above the mean of the
    ``n`` previous days by more than ``z`` standard deviations) get that mean
    as their label; features and test rows stay raw. One row per variant:
    training rows, replaced labels, test rows, test RMSE and MAE.
    """
    out = out or new_run_dir(spark, "spike_adjusted")
    write_table(dense(spark, data_dir), f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    f = split_features(spark, series, out)
    spikes = win.flag_spikes(series, K, n, z).where(F.col("is_spike")).select(*K, "ds", "mean_prev")
    adjusted = F.when(F.col("mean_prev").isNotNull() & ~F.col("is_test"), F.col("mean_prev")).otherwise(
        F.col("y").cast("double")
    )
    write_table(f.join(spikes, [*K, "ds"], "left").withColumn("y_adj", adjusted), f"{out}/labelled")
    f = spark.read.parquet(f"{out}/labelled")
    train = f.where(~F.col("is_test"))
    test = f.where(F.col("is_test"))
    n_train = train.count()
    n_adjusted = train.where(F.col("mean_prev").isNotNull()).count()
    y = F.col("y").cast("double")
    parts = []
    for variant, label, replaced in [("raw", "y", 0), ("spike_adjusted", "y_adj", n_adjusted)]:
        model = mdl.fit_squared(spark, train, feat.FORECAST_FEATURES, label, params, f"{out}/{variant}")
        scored = mdl.score(test, {"pred_mean": model}, keep=["y"])
        e = y - F.col("pred_mean")
        parts.append(
            scored.agg(
                F.count(F.lit(1)).cast("bigint").alias("n_test"),
                F.sqrt(F.avg(e * e)).alias("rmse"),
                F.avg(F.abs(e)).alias("mae"),
            ).select(
                F.lit(variant).alias("variant"),
                F.lit(n_train).cast("bigint").alias("n_train"),
                F.lit(replaced).cast("bigint").alias("n_adjusted"),
                "n_test",
                "rmse",
                "mae",
            )
        )
    return parts[0].unionByName(parts[1])


def _baseline(spark: SparkSession, data_dir: str, shift: int, params: mdl.BoostParams, out: str | None) -> DataFrame:
    """One model of how far a day lies above its series' mean train day; every test row is scored.

    Each series has a test row, so the result has a row for each. Series without train
    rows take the mean of all train rows.
    """
    out = out or new_run_dir(spark, "baseline_model")
    split = ser.chronological_split(signed_sparse(spark, data_dir), K, 0.2)
    fit_on = None if shift == 0 else ~F.col("is_test")
    f = feat.baseline_features(split, K, shift=shift, fit_on=fit_on, carry=("is_test",))
    write_table(f, f"{out}/features")
    f = spark.read.parquet(f"{out}/features")
    train = f.where(~F.col("is_test"))
    levels = train.groupBy(*K).agg(F.avg("y").alias("level"), F.count("*").alias("n_train"))
    write_table(levels, f"{out}/levels")
    levels, everything = spark.read.parquet(f"{out}/levels"), train.agg(F.avg("y")).first()[0]
    left, right = f.alias("f"), levels.alias("l")
    f = left.join(right, ser.keys_match(left, right, K), "left").select("f.*", F.coalesce("l.level", F.lit(everything)).alias("level"), F.coalesce("l.n_train", F.lit(0)).alias("n_train"))
    above = f.where(~F.col("is_test")).withColumn("above", F.col("y") - F.col("level"))
    model = mdl.fit_squared(spark, above, feat.BASELINE_FEATURES, "above", params, f"{out}/model", kind="baseline")
    scored = mdl.score(f.where(F.col("is_test")), {"prediction": model}, keep=[*K, "y", "level", "n_train"])
    scored = scored.withColumn("prediction", F.col("prediction") + F.col("level"))
    metrics = regression_metrics(scored, [*K, "n_train"], "y", "prediction")
    return metrics.select(*K, F.col("n_train").cast("bigint"), "n_test", "mae", "mse", "rmse", "r2")


def baseline_training(spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.QUICK_BASELINE, out: str | None = None) -> DataFrame:
    """Squared-loss baseline on the sparse series' first four fifths; holdout errors per series."""
    return _baseline(spark, data_dir, 0, params, out)


def baseline_training_no_leak(spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.HONEST_BASELINE, out: str | None = None) -> DataFrame:
    """The baseline with the current value kept out of its EWMA and differences, imputed from train rows."""
    return _baseline(spark, data_dir, 1, params, out)


def score_models(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train the quantile and mean models on all feature rows, then score those rows."""
    out = out or new_run_dir(spark, "scored_features")
    f = feat.forecast_features(dense(spark, data_dir), K)
    write_table(f, f"{out}/features")
    f = spark.read.parquet(f"{out}/features")
    models = trn.train_forecast_models(spark, f, f"{out}/models")
    return mdl.score(f, models, keep=[*K, "ds", "y"])
