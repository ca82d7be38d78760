"""Row-based window features on hand-worked values."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillcast.operators import series as ser
from tillcast.operators import windows as win

Y = [10, 20, 0, 40, 30]


def frame(spark, ys, key="a", gap=1, start=dt.date(2024, 1, 1)):
    rows = [(key, start + dt.timedelta(days=i * gap), y) for i, y in enumerate(ys)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "k string, ds date, y long")


@pytest.mark.parametrize("gap", [1, 3])
def test_hand_worked_windows(spark, gap):
    df = frame(spark, Y, gap=gap).unionByName(frame(spark, [5] * 5, key="b"))
    keys = ["k"]
    out = df.withColumns(win.lag_columns(keys, [3]))
    out = out.withColumns(win.diff_columns(keys, [3]))
    part = win.rolling_columns(keys, [3], full=False)
    out = out.withColumns({"mp": part["y_roll_mean_3"], "sp": part["y_roll_std_3"]})
    full = win.rolling_columns(keys, [3], full=True)
    out = out.withColumns({"mf": full["y_roll_mean_3"], "sf": full["y_roll_std_3"]})
    out = win.ewma(out, keys, [3])
    rows = [r for r in out.where(F.col("k") == "a").orderBy("ds").collect()]
    assert [r.y_lag_3 for r in rows] == [None, None, None, 10, 20]
    assert [r.y_diff_3 for r in rows] == [None, None, None, 30, 10]
    assert [r.mp for r in rows] == [None, 10, 15, 10, 20]
    assert [None if r.sp is None else round(r.sp, 6) for r in rows] == [None, None, 7.071068, 10, 20]
    assert [r.mf for r in rows] == [None, None, None, 10, 20]
    assert [r.sf for r in rows] == [None, None, None, 10, 20]
    assert [r.y_ewm_3 for r in rows] == [10, 15, 7.5, 23.75, 26.875]


def test_impute_mean(spark):
    df = frame(spark, Y).withColumns(win.lag_columns(["k"], [3]))
    df = df.withColumns(win.diff_columns(["k"], [3])).withColumns(win.rolling_columns(["k"], [3], full=False))
    out = ser.impute_mean(df, ["k"], ["y_lag_3", "y_diff_3", "y_roll_mean_3"]).orderBy("ds").collect()
    assert out[0].y_lag_3 == 15 and out[0].y_diff_3 == 20 and out[0].y_roll_mean_3 == 13.75


@pytest.mark.parametrize("keys", [["k"], []])
def test_ewma_of_long_series_matches_recurrence(spark, keys):
    """Over 1,000 rows the shorter spans fill several blocks; some values are missing, the first one too."""
    rnd = random.Random(7)
    ys = [None, *(rnd.choice([None, 0, rnd.randint(-100, 100), 10**9]) for _ in range(1000))]
    spans = (1, 1.5, 3, 7, 14, 1000)
    got = win.ewma(frame(spark, ys), keys, spans).orderBy("ds").collect()
    late = win.ewma(frame(spark, ys), keys, (3,), shift=1).orderBy("ds").collect()
    assert [r["y_ewm_3"] for r in late[:2]] == [None, None]
    assert [r["y_ewm_3"] for r in late[2:]] == pytest.approx([r["y_ewm_3"] for r in got[1:-1]], rel=1e-9)
    for span in spans:
        a, e = 2 / (span + 1), None
        for row, y in zip(got, ys, strict=True):
            e = e if y is None else y if e is None else (1 - a) * e + a * y
            assert row[f"y_ewm_{span}"] == (None if e is None else pytest.approx(e, rel=1e-9, abs=1e-6))


def test_fill_calendar_and_split(spark):
    rows = [("a", dt.date(2024, 1, 1), 3), ("a", dt.date(2024, 1, 4), 5), ("b", dt.date(2024, 1, 2), 7), (None, dt.date(2024, 1, 1), 1), (None, dt.date(2024, 1, 3), 2)]
    df = spark.createDataFrame(rows, "k string, ds date, y long")
    filled = ser.fill_calendar(df, ["k"])
    got = sorted((r.k or "", r.ds.day, r.y) for r in filled.collect())
    assert got == [("", 1, 1), ("", 2, 0), ("", 3, 2), ("a", 1, 3), ("a", 2, 0), ("a", 3, 0), ("a", 4, 5), ("b", 2, 7)]
    for n, n_test in ((10, 2), (11, 3), (1, 1), (15, 3)):
        s = frame(spark, list(range(n)))
        marked = ser.chronological_split(s, ["k"], 0.2)
        assert marked.where("is_test").count() == n_test
        last = marked.orderBy("ds").collect()
        assert all(r.is_test for r in last[n - n_test:]) and not any(r.is_test for r in last[: n - n_test])


def test_horizon(spark):
    req = spark.createDataFrame([(1, "a", dt.date(2026, 12, 31)), (2, "b", None), (3, "c", None), (4, "z", None)], "request_id long, k string, end_date date")
    series = spark.createDataFrame([("a", dt.date(2026, 12, 21), 1), ("b", dt.date(2026, 12, 31), 1), ("c", dt.date(2027, 1, 5), 1)], "k string, ds date, y long")
    got = {r.request_id: r.horizon for r in ser.forecast_horizon(req, series, ["k"]).collect()}
    assert got == {1: 10, 2: 30, 3: 30, 4: None}
