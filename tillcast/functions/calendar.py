"""Calendar parts, period buckets, flags and cyclical encodings of a date column.

All values depend on the date alone (or, for ``month_index``, on the first
year of the series), so they are plain projections.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def day_of_week(ds: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(ds).cast("int")


def calendar_part_columns(ds: Column) -> dict[str, Column]:
    """Day of month (twice, as ``day`` and ``day_of_month``), day of year, month, year, weekday."""
    return {
        "day": F.dayofmonth(ds).cast("int"),
        "day_of_month": F.dayofmonth(ds).cast("int"),
        "day_of_year": F.dayofyear(ds).cast("int"),
        "month": F.month(ds).cast("int"),
        "year": F.year(ds).cast("int"),
        "day_of_week": day_of_week(ds),
    }


def period_bucket_columns(ds: Column) -> dict[str, Column]:
    """Half-year 1-2, quarter 1-4, four-month block 1-3 and week of month 1-5.

    Week of month is ``day div 7 + 1``: days 1-6 are week 1 and day 7 starts week 2.
    """
    m = F.month(ds)
    return {
        "half_year": (F.floor((m - 1) / 6) + 1).cast("int"),
        "quarter": (F.floor((m - 1) / 3) + 1).cast("int"),
        "quad": (F.floor((m - 1) / 4) + 1).cast("int"),
        "week_of_month": (F.floor(F.dayofmonth(ds) / 7) + 1).cast("int"),
    }


def calendar_flag_columns(ds: Column) -> dict[str, Column]:
    """0/1 flags for Saturday or Sunday, for Wednesday and for August."""
    dow = day_of_week(ds)
    return {
        "is_weekend": dow.isin(5, 6).cast("int"),
        "is_wednesday": (dow == 2).cast("int"),
        "is_month_08": (F.month(ds) == 8).cast("int"),
    }


def cyclical_columns(ds: Column) -> dict[str, Column]:
    """Sine and cosine of weekday/7, month/12 and four-month block/3."""
    dow = day_of_week(ds)
    m = F.month(ds)
    quad = F.floor((m - 1) / 4) + 1
    return {
        "sin_day_of_week": F.sin(TWO_PI * dow / 7),
        "cos_day_of_week": F.cos(TWO_PI * dow / 7),
        "sin_month": F.sin(TWO_PI * m / 12),
        "cos_month": F.cos(TWO_PI * m / 12),
        "sin_quad": F.sin(TWO_PI * quad / 3),
        "cos_quad": F.cos(TWO_PI * quad / 3),
    }


def weekly_fourier_columns(ds: Column, harmonics: int = 2) -> dict[str, Column]:
    """Sine and cosine of 2*pi*k*weekday/7 for k = 1..harmonics."""
    dow = day_of_week(ds)
    out: dict[str, Column] = {}
    for k in range(1, harmonics + 1):
        out[f"sin_week_{k}"] = F.sin(TWO_PI * k * dow / 7)
        out[f"cos_week_{k}"] = F.cos(TWO_PI * k * dow / 7)
    return out


def yearly_fourier_columns(t: Column, harmonics: int = 3, period: int = 365) -> dict[str, Column]:
    """Sine and cosine of 2*pi*k*t/period on the row position ``t``."""
    out: dict[str, Column] = {}
    for k in range(1, harmonics + 1):
        out[f"sin_year_{k}"] = F.sin(TWO_PI * k * t / period)
        out[f"cos_year_{k}"] = F.cos(TWO_PI * k * t / period)
    return out


def month_index_column(ds: Column, first_year: Column) -> Column:
    """Months counted from January of ``first_year``, which is 1."""
    return ((F.year(ds) - first_year) * 12 + F.month(ds)).cast("int")


def multi_month_columns(month_index: Column, period: int = 8, threshold: float = 0.9) -> dict[str, Column]:
    """Sine and cosine of 2*pi*month_index/period, and a flag for |sine| above ``threshold``."""
    s = F.sin(TWO_PI * month_index / period)
    return {
        f"sin_{period}m": s,
        f"cos_{period}m": F.cos(TWO_PI * month_index / period),
        f"is_peak_{period}m": ((s > threshold) | (s < -threshold)).cast("int"),
    }


def interaction_columns(ds: Column) -> dict[str, Column]:
    """Weekend flag times month, and weekday times quarter."""
    dow = day_of_week(ds)
    m = F.month(ds)
    return {
        "weekend_x_month": (dow.isin(5, 6).cast("int") * m).cast("int"),
        "dayofweek_x_quarter": (dow * (F.floor((m - 1) / 3) + 1)).cast("int"),
    }
