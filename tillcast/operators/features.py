"""Feature tables of the two models: the baseline's 23 features and the forecast's 35."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import calendar as cal
from tillcast.operators import windows
from tillcast.operators.series import impute_mean, series_group, series_window

# Feature order of the baseline model.
BASELINE_FEATURES = [
    "day", "day_of_month", "day_of_year", "month", "year", "day_of_week", "is_weekend",
    "half_year", "quarter", "y_lag_3", "y_lag_7", "y_roll_mean_7", "y_roll_std_7", "y_ewm_7",
    "y_roll_mean_14", "y_roll_std_14", "y_ewm_14", "y_diff_3", "y_diff_7",
    "sin_week_1", "cos_week_1", "sin_week_2", "cos_week_2",
]

# Feature order of the forecast models.
FORECAST_FEATURES = [
    "day_of_week", "month", "year", "quarter", "week_of_month", "day_of_month", "day_of_year",
    "quad", "sin_day_of_week", "cos_day_of_week", "sin_month", "cos_month", "sin_quad",
    "cos_quad", "month_index", "sin_8m", "cos_8m", "is_peak_8m", "is_weekend", "is_wednesday",
    "is_month_08", "y_lag_3", "y_lag_7", "y_lag_14", "y_lag_30", "y_roll_mean_3",
    "y_roll_std_3", "sin_year_1", "cos_year_1", "sin_year_2", "cos_year_2", "sin_year_3",
    "cos_year_3", "weekend_x_month", "dayofweek_x_quarter",
]

# Lags and rolling windows of the forecast features.
FORECAST_LAGS = (3, 7, 14, 30)
FORECAST_WINDOWS = (3,)
YEARLY_HARMONICS = 3
YEARLY_PERIOD = 365


def baseline_features(
    series: DataFrame,
    keys: list[str],
    lags=(3, 7),
    windows_=(7, 14),
    harmonics: int = 2,
    shift: int = 0,
    fit_on=None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The baseline's features on a sparse series, nulls filled with series means.

    ``shift=0`` keeps the current value in the EWMA and differences (the
    baseline's label leak); ``shift=1`` uses values up to the previous row only.
    ``fit_on`` restricts the rows whose means fill the nulls; ``carry`` names
    extra input columns kept in the output.
    """
    ds = F.col("ds")
    parts = cal.calendar_part_columns(ds)
    buckets = cal.period_bucket_columns(ds)
    flags = cal.calendar_flag_columns(ds)
    df = series.withColumns(
        {
            **parts,
            "is_weekend": flags["is_weekend"],
            "half_year": buckets["half_year"],
            "quarter": buckets["quarter"],
        }
    )
    df = df.withColumns(windows.lag_columns(keys, lags))
    roll = windows.rolling_columns(keys, windows_, full=False)
    df = df.withColumns(roll)
    df = windows.ewma(df, keys, windows_, shift=shift)
    df = df.withColumns(windows.diff_columns(keys, lags, shift=shift))
    df = df.withColumns(cal.weekly_fourier_columns(ds, harmonics))
    names = (
        list(parts)
        + ["is_weekend", "half_year", "quarter"]
        + [f"y_lag_{k}" for k in lags]
        + [c for w in windows_ for c in (f"y_roll_mean_{w}", f"y_roll_std_{w}", f"y_ewm_{w}")]
        + [f"y_diff_{k}" for k in lags]
        + [c for k in range(1, harmonics + 1) for c in (f"sin_week_{k}", f"cos_week_{k}")]
    )
    double_cols = [n for n in names if n.startswith("y_")]
    df = impute_mean(df, keys, double_cols, fit_on=fit_on)
    return df.select(*keys, "ds", "y", *names, *carry)


def forecast_feature_columns(ds, t, first_year) -> dict:
    """The date- and position-dependent forecast features of a day.

    ``t`` is the row position in the series and ``first_year`` the year of the
    series' first day.
    """
    parts = cal.calendar_part_columns(ds)
    buckets = cal.period_bucket_columns(ds)
    mi = cal.month_index_column(ds, first_year)
    out = {
        "day_of_week": parts["day_of_week"],
        "month": parts["month"],
        "year": parts["year"],
        "quarter": buckets["quarter"],
        "week_of_month": buckets["week_of_month"],
        "day_of_month": parts["day_of_month"],
        "day_of_year": parts["day_of_year"],
        "quad": buckets["quad"],
        **cal.cyclical_columns(ds),
        "month_index": mi,
        **cal.multi_month_columns(mi),
        **cal.calendar_flag_columns(ds),
    }
    out.update(cal.yearly_fourier_columns(t, YEARLY_HARMONICS, YEARLY_PERIOD))
    out.update(cal.interaction_columns(ds))
    return out


def forecast_features_all(dense: DataFrame, keys: list[str]) -> DataFrame:
    """All 35 forecast features on every row of a dense series, warm-up rows included."""
    w = series_window(keys)
    base = dense.withColumns(
        {
            "_t": (F.row_number().over(w) - 1),
            "_first_year": F.year(F.min("ds").over(series_group(keys))),
        }
    )
    feats = forecast_feature_columns(F.col("ds"), F.col("_t"), F.col("_first_year"))
    feats.update(windows.lag_columns(keys, FORECAST_LAGS))
    feats.update(windows.rolling_columns(keys, FORECAST_WINDOWS, full=True))
    df = base.withColumns(feats)
    return df.select(*keys, "ds", "y", *FORECAST_FEATURES, F.col("_t").alias("t"))


def forecast_features(dense: DataFrame, keys: list[str], keep_position: bool = False) -> DataFrame:
    """The forecast features with warm-up rows (any null feature) dropped.

    Positions and month index are taken on the whole series before the drop,
    so they start at the series' first day.
    """
    df = forecast_features_all(dense, keys).dropna(subset=FORECAST_FEATURES)
    cols = [*keys, "ds", "y", *FORECAST_FEATURES] + (["t"] if keep_position else [])
    return df.select(*cols)
