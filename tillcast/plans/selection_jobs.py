"""Jobs that choose a model's settings and show what the model depends on."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import models as mdl
from tillcast.operators import series as ser
from tillcast.operators import training as trn
from tillcast.operators.features import FORECAST_FEATURES
from tillcast.operators.importance import shuffled_errors
from tillcast.plans.common import SERIES_KEYS, dense
from tillcast.plans.model_jobs import split_features
from tillcast.session import new_run_dir
from tillcast.sources.tables import write_table

K = SERIES_KEYS
MEDIAN_CANDIDATES = (
    mdl.QUICK_QUANTILE,
    mdl.BoostParams(rounds=15, learning_rate=0.2, max_depth=4, min_instances=50),
    mdl.BoostParams(rounds=10, learning_rate=0.3, max_depth=3, min_instances=100),
    mdl.BoostParams(rounds=20, learning_rate=0.3, max_depth=4, min_instances=30),
)


def _median_model(spark: SparkSession, train: DataFrame, params: mdl.BoostParams, path: str) -> mdl.TreeEnsemble:
    return mdl.fit_pinball(spark, train, FORECAST_FEATURES, "y", 0.5, params, path)


def _mean_errors(rows: DataFrame, models: dict[str, mdl.TreeEnsemble]) -> dict[str, float]:
    scored = mdl.score(rows, models, keep=["y"])
    return scored.agg(*[F.avg(F.abs(F.col("y") - F.col(name))).alias(name) for name in models]).first().asDict()


def choose_model_settings(spark: SparkSession, data_dir: str, candidates=MEDIAN_CANDIDATES, out: str | None = None) -> DataFrame:
    """Error of the median model by its settings, on later days than it was trained on, and the best settings.

    The last fifth of each series is held out and the last fifth of the rest decides. Only the
    chosen settings, trained again on both parts of the rest, are tried on the held-out days.
    Writes below ``out``: ``chosen``, that model with its feature order, and ``settings``, as JSON.
    """
    out = out or new_run_dir(spark, "model_settings")
    features = split_features(spark, dense(spark, data_dir), out)
    train = features.where(~F.col("is_test"))
    write_table(ser.chronological_split(train, K), f"{out}/train")
    marked = spark.read.parquet(f"{out}/train")
    names = [f"candidate_{i}" for i in range(1, len(candidates) + 1)]
    # Trained together, the candidates share their passes over the rows.
    fits = [mdl.Fit(0.5, params, f"{out}/{name}") for name, params in zip(names, candidates)]
    models = dict(zip(names, mdl.fit_boosted(spark, marked.where(~F.col("is_test")), FORECAST_FEATURES, "y", fits)))
    errors = _mean_errors(marked.where("is_test"), models)
    best = min(range(len(names)), key=lambda i: errors[names[i]])
    texts = [json.dumps(asdict(p)) for p in candidates]
    write_table(spark.createDataFrame([(texts[best],)], "value STRING").coalesce(1), f"{out}/settings", "text")
    chosen = _median_model(spark, train, candidates[best], f"{out}/chosen")
    held_out = _mean_errors(features.where("is_test"), {"chosen": chosen})["chosen"]
    rows = [(i + 1, texts[i], errors[n], i == best, held_out if i == best else None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "candidate INT, settings STRING, mae_valid DOUBLE, chosen BOOLEAN, mae_test DOUBLE")


def feature_importance(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How much the median model's error on held-out days rises without the information of each feature."""
    out = out or new_run_dir(spark, "feature_importance")
    features = split_features(spark, dense(spark, data_dir), out)
    model = trn.train_forecast_models(spark, features.where(~F.col("is_test")), f"{out}/models", quantiles=(0.5,), with_mean=False)["pred_q50"]
    return shuffled_errors(features.where("is_test"), K, model, FORECAST_FEATURES, f"{out}/shuffled")
