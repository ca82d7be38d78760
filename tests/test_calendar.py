"""Calendar parts, buckets, cyclical terms and the forecast feature table."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tillcast.operators import features as feat
from tillcast.operators import forecast as fc

D = dt.date
EXPECTED = {
    # ds: day_of_week, day_of_year, week_of_month, quarter, half_year, quad, month_index, is_peak_8m, weekend_x_month, dayofweek_x_quarter
    D(2023, 12, 31): (6, 365, 5, 4, 2, 3, 12, 0, 12, 24),
    D(2024, 1, 6): (5, 6, 1, 1, 1, 1, 13, 0, 1, 5),
    D(2024, 1, 7): (6, 7, 2, 1, 1, 1, 13, 0, 1, 6),
    D(2024, 2, 29): (3, 60, 5, 1, 1, 1, 14, 1, 0, 3),
    D(2024, 6, 30): (6, 182, 5, 2, 1, 2, 18, 1, 6, 12),
    D(2024, 8, 28): (2, 241, 5, 3, 2, 2, 20, 0, 0, 6),
    D(2024, 12, 31): (1, 366, 5, 4, 2, 3, 24, 0, 0, 4),
}


def dense_days(spark, start, n, key="a"):
    return spark.createDataFrame([(key, start + dt.timedelta(days=i), (i * 7) % 13) for i in range(n)], "k string, ds date, y long")


def test_calendar_values(spark):
    df = dense_days(spark, D(2023, 12, 31), 367)
    allf = feat.forecast_features_all(df, ["k"])
    half = {r.ds: r.half_year for r in feat.baseline_features(df, ["k"]).collect()}
    rows = {r.ds: r for r in allf.where(F.col("ds").isin(list(EXPECTED))).collect()}
    for d, exp in EXPECTED.items():
        r = rows[d]
        got = (r.day_of_week, r.day_of_year, r.week_of_month, r.quarter, half[d], r.quad, r.month_index, r.is_peak_8m, r.weekend_x_month, r.dayofweek_x_quarter)
        assert got == exp, d


def test_forecast_features_drop_warmup(spark):
    for n, rows in ((30, 0), (31, 1), (40, 10)):
        assert feat.forecast_features(dense_days(spark, D(2024, 1, 1), n), ["k"]).count() == rows
    out = feat.forecast_features(dense_days(spark, D(2024, 1, 1), 40), ["k"])
    assert out.columns == ["k", "ds", "y", *feat.FORECAST_FEATURES]


def test_state_features_equal_table_features(spark):
    df = dense_days(spark, D(2023, 11, 20), 120)
    table = feat.forecast_features_all(df, ["k"]).orderBy("ds").toPandas()
    ys = table["y"].to_numpy(dtype="float64")
    n, first_year = len(table), 2023
    last = np.datetime64(table["ds"].iloc[-1], "D")
    # The state of the first n - 10 rows predicts row n - 10 onwards; its
    # "target" features for step h must equal the table's row n - 10 + h - 1.
    cut = n - 10
    tail = ys[cut - fc.TAIL:cut]
    values = np.concatenate([tail, ys[cut:]])[None, :]
    last_day = np.array([last - 10], dtype="datetime64[D]")
    for h in range(1, 6):
        for mode, row in (("target", cut + h - 1), ("previous", cut + h - 2)):
            _, frame = fc.step_features(last_day, np.array([cut]), np.array([first_year]), values, fc.TAIL + h - 1, h, mode)
            expect = table.iloc[row][feat.FORECAST_FEATURES].to_numpy(dtype="float64")
            np.testing.assert_allclose(frame.iloc[0].to_numpy(dtype="float64"), expect, rtol=1e-9, atol=1e-9)
