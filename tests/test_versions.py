"""Stored versions of the series equal rebuilds from their own files and survive failed writes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tillcast.operators.versions import SeriesVersions
from tillcast.plans.common import dense, scanned_lines, table

K = ["store", "sku"]
BIG = 2**62


def records(spark, *rows):
    return spark.createDataFrame([("s", k, dt.date(2024, 1, d) if d else None, y) for k, d, y in rows], "store string, sku string, ds date, y bigint")


def rows(df):
    return sorted((r.version, r.sku, r.ds.day, r.y) for r in df.collect())


def test_late_amounts_change_only_new_versions(spark, scratch):
    store = SeriesVersions(spark, scratch, K)
    store.add(records(spark, ("a", 3, 1), ("a", 3, 2), ("a", None, 9), ("b", 1, BIG)), dt.datetime(2024, 2, 1))
    store.add(records(spark))
    store.add(records(spark, ("a", 1, 5), ("b", 1, BIG)))
    first = [("a", 3, 3), ("b", 1, BIG)]
    last = [("a", 1, 5), ("a", 2, 0), ("a", 3, 3), ("b", 1, 0)]
    assert rows(store.read()) == [(v, *r) for v, found in ((1, first), (2, first), (3, last)) for r in found]
    assert {(r.version, r.as_of) for r in store.read().collect()} == {(1, dt.datetime(2024, 2, 1)), (2, None), (3, None)}


def test_dropped_versions_leave_the_disk_and_keep_their_numbers(spark, scratch):
    store = SeriesVersions(spark, scratch, K)
    for day in (1, 2, 3):
        store.add(records(spark, ("a", day, day)))
    store.keep_newest(1)
    assert rows(store.read()) == [(3, "a", 1, 1), (3, "a", 2, 2), (3, "a", 3, 3)]
    assert len([f for f in os.listdir(scratch) if f.startswith("version")]) == 1 and not store.unused()
    later = SeriesVersions(spark, scratch, K)
    assert later.add(records(spark, ("a", 1, 1))) == 4
    later.keep_newest(1)
    assert rows(later.read()) == [(4, "a", 1, 2), (4, "a", 2, 2), (4, "a", 3, 3)]
    assert [os.path.basename(p)[:9] for p in later.unused()] == ["version-3"]
    with pytest.raises(ValueError):
        later.keep_newest(0)


def test_failed_write_leaves_the_last_version(spark, scratch):
    store = SeriesVersions(spark, scratch, K)
    store.add(records(spark, ("a", 1, 1)))
    broken = records(spark, ("a", 1, 1)).withColumn("y", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        store.add(broken)
    assert rows(store.read()) == [(1, "a", 1, 1)]
    assert store.add(records(spark, ("a", 1, 1))) == 2


@pytest.fixture(scope="module")
def feed(data_root):
    return os.path.join(data_root, "sf0.001")
