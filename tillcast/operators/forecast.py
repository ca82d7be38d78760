"""Recursive day-by-day forecasting of many series at once.

Time is sequential, so the parallelism is across series. Each series is
reduced to one *state* row: its last day, its row count, the year of its
first day, its horizon and the last 31 values. A ``mapInPandas`` task takes
a batch of state rows and steps all of them forward together with NumPy:
complete the feature row of the feature day, score every model, append the
median (or the mean when there is no 0.5 model) to the values, repeat. The
loop never touches history beyond the state, so a step costs O(series) and
a forecast O(series x horizon), whatever the length of the history.

``feature_day="previous"`` scores the features of day d - 1 to predict day d,
as the original single-series script does (its forecast is one day late);
``"target"`` scores day d's own calendar features with values up to d - 1.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.features import FORECAST_FEATURES, FORECAST_LAGS, FORECAST_WINDOWS
from tillcast.operators.series import horizon_expr

TAIL = max(max(FORECAST_LAGS), max(FORECAST_WINDOWS)) + 1
TWO_PI = 2.0 * math.pi
PRED_COLS = ["pred_q10", "pred_q50", "pred_q90", "pred_mean"]
EPOCH = np.datetime64("1970-01-01", "D")
COMING_ROWS = 50_000  # feature rows, over all series, whose calendar part is worked out together


def forecast_state(dense: DataFrame, keys: list[str], horizon=None, end_date=None, fallback: int = 30, min_days: int = TAIL) -> DataFrame:
    """One row per series with at least ``min_days`` days: ``keys, last_ds, n, first_year, horizon, tail``.

    ``tail`` holds the last ``TAIL`` values, oldest first. The horizon is a
    fixed number, or the days to ``end_date`` (a column or date) with the
    ``fallback`` when that is not positive. ``latest_rows``-style top-k keeps
    only the tail rows per series before they are gathered.
    """
    single = not keys
    if single:
        # One series: a constant key keeps the same plan without a cross join.
        dense = dense.withColumn("_series", F.lit(0))
        keys = ["_series"]
    w_desc = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    ranked = dense.select(
        *keys,
        "ds",
        F.col("y").cast("double").alias("y"),
        F.row_number().over(w_desc).alias("_rank"),
    ).where(F.col("_rank") <= TAIL)
    stats = dense.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("ds").alias("last_ds"),
        F.year(F.min("ds")).alias("first_year"),
    )
    tails = ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("_t"))
    st = stats.join(tails, keys, "inner").where(F.col("n") >= min_days)
    if horizon is not None:
        h = F.lit(int(horizon))
    else:
        end = end_date if hasattr(end_date, "alias") else F.lit(end_date)
        h = horizon_expr(F.col("last_ds"), end, fallback)
    return st.select(
        *([] if single else keys),
        "last_ds",
        F.col("n").cast("long").alias("n"),
        F.col("first_year").cast("int").alias("first_year"),
        h.cast("int").alias("horizon"),
        F.transform("_t", lambda s: s["y"]).alias("tail"),
    )


def calendar_features(days: np.ndarray, t: np.ndarray, first_year: np.ndarray) -> dict[str, np.ndarray]:
    """The date- and position-dependent forecast features, as NumPy arrays.

    Mirrors the Spark expressions of :func:`tillcast.operators.features.forecast_feature_columns`.
    """
    idx = pd.DatetimeIndex(days.astype("datetime64[ns]"))
    dow = ((days - EPOCH).astype("int64") + 3) % 7
    month = idx.month.to_numpy().astype("int64")
    year = idx.year.to_numpy().astype("int64")
    dom = idx.day.to_numpy().astype("int64")
    doy = idx.dayofyear.to_numpy().astype("int64")
    quarter = (month - 1) // 3 + 1
    quad = (month - 1) // 4 + 1
    mi = (year - first_year) * 12 + month
    sin8 = np.sin(TWO_PI * mi / 8)
    weekend = np.isin(dow, (5, 6)).astype("int64")
    out = {
        "day_of_week": dow,
        "month": month,
        "year": year,
        "quarter": quarter,
        "week_of_month": dom // 7 + 1,
        "day_of_month": dom,
        "day_of_year": doy,
        "quad": quad,
        "sin_day_of_week": np.sin(TWO_PI * dow / 7),
        "cos_day_of_week": np.cos(TWO_PI * dow / 7),
        "sin_month": np.sin(TWO_PI * month / 12),
        "cos_month": np.cos(TWO_PI * month / 12),
        "sin_quad": np.sin(TWO_PI * quad / 3),
        "cos_quad": np.cos(TWO_PI * quad / 3),
        "month_index": mi,
        "sin_8m": sin8,
        "cos_8m": np.cos(TWO_PI * mi / 8),
        "is_peak_8m": ((sin8 > 0.9) | (sin8 < -0.9)).astype("int64"),
        "is_weekend": weekend,
        "is_wednesday": (dow == 2).astype("int64"),
        "is_month_08": (month == 8).astype("int64"),
        "weekend_x_month": weekend * month,
        "dayofweek_x_quarter": dow * quarter,
    }
    for k in range(1, 4):
        out[f"sin_year_{k}"] = np.sin(TWO_PI * k * t / 365)
        out[f"cos_year_{k}"] = np.cos(TWO_PI * k * t / 365)
    return out


def value_features(values: np.ndarray, end: int) -> dict[str, np.ndarray]:
    """Lag and rolling features of the day right after ``values[:, :end]``.

    ``values[:, end - 1]`` is the value of the day before the feature day.
    """
    out = {}
    for k in FORECAST_LAGS:
        out[f"y_lag_{k}"] = values[:, end - k]
    for n in FORECAST_WINDOWS:
        win = values[:, end - n:end]
        out[f"y_roll_mean_{n}"] = win.mean(axis=1)
        out[f"y_roll_std_{n}"] = win.std(axis=1, ddof=1)
    return out


def coming_features(last_days, n, first_year, first, steps, feature_day) -> np.ndarray:
    """Features of ``steps`` forecast steps from step ``first`` (1-based) on, by step, series and feature.

    Those that follow from the date and position are filled in; the others need the values before.
    """
    if feature_day not in ("previous", "target"):
        raise ValueError("feature_day must be 'previous' or 'target'")
    ahead = np.arange(first, first + steps)[:, None] - (feature_day == "previous")
    days, t = (last_days + ahead).ravel(), (n - 1 + ahead).ravel()
    known = calendar_features(days, t.astype("float64"), np.tile(first_year, steps))
    out = np.empty((steps, len(n), len(FORECAST_FEATURES)))
    for i, c in enumerate(FORECAST_FEATURES):
        if c in known:
            out[:, :, i] = known[c].reshape(steps, -1)
    return out


def step_features(last_days, n, first_year, values, end, h, feature_day, coming=None):
    """Days and feature frame of forecast step ``h`` (1-based) of every series in a batch.

    ``coming`` is the step's part of :func:`coming_features`, if these are at hand.
    """
    features = coming_features(last_days, n, first_year, h, 1, feature_day)[0] if coming is None else coming
    for c, v in value_features(values, end - (feature_day == "previous")).items():
        features[:, FORECAST_FEATURES.index(c)] = v
    return last_days + h, pd.DataFrame(features, columns=FORECAST_FEATURES)


def run_recursion(state: pd.DataFrame, keys: list[str], models: dict, feature_day: str) -> pd.DataFrame:
    """Forecast every series of a pandas state batch to its own horizon.

    The series with the longest horizons come first, so a step works on those that still need it.
    """
    if state.empty:
        return pd.DataFrame(columns=[*keys, "ds", *PRED_COLS])
    state = state.sort_values("horizon", ascending=False, kind="stable", ignore_index=True)
    last_days = pd.to_datetime(state["last_ds"]).to_numpy().astype("datetime64[D]")
    n = state["n"].to_numpy().astype("int64")
    first_year = state["first_year"].to_numpy().astype("int64")
    horizon = state["horizon"].to_numpy().astype("int64")
    h_max = int(horizon.max())
    values = np.empty((len(state), TAIL + h_max), dtype="float64")
    values[:, :TAIL] = np.stack([np.asarray(t, dtype="float64") for t in state["tail"]])
    feed = "pred_q50" if "pred_q50" in models else "pred_mean"
    at_once = max(COMING_ROWS // len(state), 1)
    rows, days, found = [], [], {c: [] for c in PRED_COLS}
    for h in range(1, h_max + 1):
        going = np.count_nonzero(horizon >= h)
        end = TAIL + h - 1
        step = (h - 1) % at_once
        if step == 0:
            coming = coming_features(last_days[:going], n[:going], first_year[:going], h, min(at_once, h_max - h + 1), feature_day)
        ds, frame = step_features(last_days[:going], n[:going], first_year[:going], values[:going], end, h, feature_day, coming[step, :going])
        preds = {name: np.asarray(m.predict(frame), dtype="float64") for name, m in models.items()}
        values[:going, end] = preds[feed]
        rows.append(np.arange(going))
        days.append(ds)
        for c in PRED_COLS:
            found[c].append(preds[c] if c in preds else np.full(going, np.nan))
    out = state[keys].take(np.concatenate(rows)).reset_index(drop=True)
    out["ds"] = pd.Series(np.concatenate(days).astype("datetime64[s]")).dt.date
    for c in PRED_COLS:
        out[c] = np.concatenate(found[c])
    return out


def recursive_forecast(state: DataFrame, keys: list[str], models: dict, feature_day: str = "previous", series_per_batch: int = 2000) -> DataFrame:
    """Forecast rows ``keys, ds, pred_q10, pred_q50, pred_q90, pred_mean`` for every state row.

    ``models`` maps prediction names (``pred_q10``, ``pred_q50``, ``pred_q90``,
    ``pred_mean``) to objects with ``predict(frame) -> array``. The state is
    hash-partitioned by series, into one part for each core: a state is small but
    takes long to forecast, so parts must not be merged by their size. Models are
    broadcast once.
    """
    bc = state.sparkSession.sparkContext.broadcast(models)
    key_fields = [state.schema[k] for k in keys]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields] + ["ds DATE"] + [f"{c} DOUBLE" for c in PRED_COLS])

    def run(batches):
        ms = bc.value
        for pdf in batches:
            for start in range(0, len(pdf), series_per_batch):
                yield run_recursion(pdf.iloc[start:start + series_per_batch].reset_index(drop=True), keys, ms, feature_day)

    # By a hash of the keys: Spark would leave out an exchange by the keys themselves if there was one before.
    spread = state.repartition(state.sparkSession.sparkContext.defaultParallelism, F.hash(*keys)) if keys else state
    return spread.mapInPandas(run, schema)
