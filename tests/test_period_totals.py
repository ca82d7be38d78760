"""Ranges of totals hold as often as they should and use no later days."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import period_totals as pt


def series(spark, amounts):
    day = dt.date(2023, 1, 1)
    rows = [(k, day + dt.timedelta(days=i), int(y)) for k, ys in amounts.items() for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "sku string, ds date, y bigint")


def test_periods_and_their_expected_totals(spark):
    found = {(r.sku, r.period): r for r in pt.expected_totals(series(spark, {"week": [1, 2, 3, 4, 5, 6, 7] * 5 + [9], "new": [4]}), ["sku"], 7, 2).collect()}
    assert set(found) == {("week", p) for p in (-1, 0, 1)} | {("new", -1), ("new", 0)}
    last = found["week", 0]
    assert (last.from_ds, last.to_ds, last.total, last.before) == (dt.date(2023, 1, 30), dt.date(2023, 2, 5), 2 + 3 + 4 + 5 + 6 + 7 + 9, 29)
    assert last.expected == pytest.approx(28)
    ahead = found["new", -1]
    assert (ahead.from_ds, ahead.total, ahead.expected, ahead.before) == (dt.date(2023, 1, 2), None, 28.0, 1)


def test_range_holds_four_totals_in_five(spark):
    rng = np.random.default_rng(5)
    amounts = {str(i): rng.poisson(rng.gamma(2, 5), 400) for i in range(60)}
    totals = pt.expected_totals(series(spark, amounts), ["sku"], 28, 12)
    errors = pt.error_quantiles(totals.where("period >= 6"))
    held = totals.where("period between 0 and 5").withColumns(pt.total_quantiles(errors)).toPandas()
    inside = ((held.total >= held.total_q10) & (held.total <= held.total_q90)).mean()
    assert len(held) == 360 and 0.7 < inside < 0.9

    changed = {k: np.concatenate([ys[:-28], ys[-28:] + 1000]) for k, ys in amounts.items()}
    other = pt.expected_totals(series(spark, changed), ["sku"], 28, 12)
    cols = ["sku", "period", F.round("expected", 6), F.round("spread", 6)]
    assert totals.where("period >= 0").select(*cols).exceptAll(other.select(*cols)).isEmpty()


def test_feeds_without_earlier_periods_take_normal_errors(spark):
    assert pt.error_quantiles(pt.expected_totals(series(spark, {"a": [1, 2]}), ["sku"], 7, 2)) == list(pt.NORMAL)
