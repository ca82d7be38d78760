"""Merging new files into stored series equals a full rebuild and is idempotent."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillcast.operators import incremental as inc
from tillcast.operators import ledger as led
from tillcast.operators import series as ser


def ledger(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no int, store string, sku string, date_raw string, value_raw string")


def test_merge_equals_rebuild(spark, scratch):
    early = [("a.txt", 1, "s", "k", "05/01/2024", "2"), ("a.txt", 2, "s", "k", "07/01/2024", "3"), ("b.txt", 1, "s", "j", "01/01/2024", "1")]
    late = [("c.txt", 1, "s", "k", "01/01/2024", "4"), ("c.txt", 2, "s", "k", "10/01/2024", "-5"), ("d.txt", 1, "t", "k", "02/01/2024", "9")]
    inc.merge_files(spark, scratch, ledger(spark, early))
    inc.merge_files(spark, scratch, ledger(spark, late))
    once = sorted(tuple(r) for r in inc.read_series(spark, scratch).collect())
    inc.merge_files(spark, scratch, ledger(spark, late))
    twice = sorted(tuple(r) for r in inc.read_series(spark, scratch).collect())
    full = ser.dense_series(led.forecast_records(ledger(spark, early + late)), ["store", "sku"])
    assert once == twice == sorted(tuple(r) for r in full.collect())
    k = {r.ds: r.y for r in inc.read_series(spark, scratch).where(F.col("sku") == "k").where(F.col("store") == "s").collect()}
    assert k[dt.date(2024, 1, 1)] == 4 and k[dt.date(2024, 1, 10)] == 5 and len(k) == 10


def test_failed_merge_changes_nothing_and_can_run_again(spark, scratch, monkeypatch):
    first = [("a.txt", 1, "s", "k", "05/01/2024", "2"), ("a.txt", 2, "s", "j", "05/01/2024", "3"), ("b.txt", 1, "s", "j", "06/01/2024", "1")]
    corrected = [("a.txt", 1, "s", "k", "05/01/2024", "7")]
    read = lambda: sorted((r.sku, r.ds.day, r.y) for r in inc.read_series(spark, scratch).collect())
    inc.merge_files(spark, scratch, ledger(spark, first))
    with monkeypatch.context() as m:
        m.setattr(ser, "fill_calendar", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            inc.merge_files(spark, scratch, ledger(spark, corrected))
    assert read() == [("j", 5, 3), ("j", 6, 1), ("k", 5, 2)]
    inc.merge_files(spark, scratch, ledger(spark, corrected))
    assert read() == [("j", 6, 1), ("k", 5, 7)]


def test_sums_beyond_the_range_count_as_in_a_rebuild(spark, scratch):
    rows = [(f"{p}.txt", 1, "s", "k", "05/01/2024", str(2**62)) for p in "abc"] + [("a.txt", 2, "s", "k", "06/01/2024", "1")]
    inc.merge_files(spark, scratch, ledger(spark, rows[:1] + rows[3:]))
    inc.merge_files(spark, scratch, ledger(spark, rows[1:3]))
    full = ser.dense_series(led.forecast_records(ledger(spark, rows)), ["store", "sku"])
    read = lambda df: sorted((r.ds.day, r.y) for r in df.collect())
    assert read(inc.read_series(spark, scratch)) == read(full) == [(5, 0), (6, 1)]
    inc.withdraw_files(spark, scratch, ledger(spark, rows[1:3]).select("path"))
    assert read(inc.read_series(spark, scratch)) == [(5, 2**62), (6, 1)]
    inc.withdraw_files(spark, scratch, ledger(spark, rows).select("path"))
    assert read(inc.read_series(spark, scratch)) == []


def test_merge_reads_the_ledger_once_and_lists_files_without_dates(spark, scratch):
    read = spark.sparkContext.accumulator(0)
    rows = ledger(spark, [("a.txt", 1, "s", "k", "05/01/2024", "2"), ("b.txt", 1, "s", "j", "no date", "3")])

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    touched = inc.merge_files(spark, scratch, rows.mapInArrow(counted, rows.schema))
    assert read.value == 2
    assert [tuple(r) for r in touched.collect()] == [("s", "k")]
    assert sorted(r.path for r in spark.read.parquet(f"{scratch}/files").collect()) == ["a.txt", "b.txt"]
    assert [(r.sku, r.y) for r in inc.read_series(spark, scratch).collect()] == [("k", 2)]
