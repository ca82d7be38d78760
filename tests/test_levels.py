"""Store forecasts next to the sum of their products'."""

import datetime as dt

from tillcast.plans.forecast_jobs import compare_levels


def test_gaps_between_levels(spark):
    day, next_day = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    stores = spark.createDataFrame([("a", day, 5.0, 6.0), ("a", next_day, 5.0, 6.0), ("", day, 1.0, 1.0)], "store string, ds date, pred_q50 double, pred_mean double")
    skus = spark.createDataFrame(
        [("a", "x", day, 2.0, 3.0), ("a", "y", day, 4.0, 4.0), ("", "x", day, 1.5, 0.5), ("A", "x", day, 9.0, 9.0)],
        "store string, sku string, ds date, pred_q50 double, pred_mean double",
    )
    found = {(r[0], r[1]): tuple(r[2:]) for r in compare_levels(stores, skus).collect()}
    assert found == {
        ("a", day): (2, 5.0, 6.0, 1.0, 6.0, 7.0, 1.0),
        ("a", next_day): (0, 5.0, None, None, 6.0, None, None),
        ("", day): (1, 1.0, 1.5, 0.5, 1.0, 0.5, -0.5),
    }
