"""Per-file quality summary checked against the per-line quality checks on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from tillcast.operators import ledger as led
from tillcast.operators import quality
from tillcast.functions import dates

D = dt.date
T = dt.datetime

# Made-up feed lines: a blank line, a short line, an impossible date, an unknown
# store, a sale before opening and after closing, a late row, a repeated line
# and a file listed with no lines at all.
LINES = [
    ("a.txt", 1, "01/03/2024,s1,k1,tea,5"),
    ("a.txt", 2, "01/03/2024,s1,k1,tea,5"),
    ("a.txt", 3, "   "),
    ("a.txt", 4, "02/03/2024,s1,short"),
    ("a.txt", 5, "31/02/2024,s1,k1,tea,1"),
    ("a.txt", 6, "01/01/2024,s1,k2,early,2"),
    ("b.txt", 1, "05/03/2024,zz,k1,nobody,3"),
    ("b.txt", 2, "10/06/2024,s2,k1,closed,4"),
    ("b.txt", 3, "01/05/2024,s2,k1,open,4"),
    ("c.txt", 1, "01/03/2024,s1,k1,unlisted,1"),
]
FILES = [
    ("a.txt", 10, T(2024, 3, 2)),
    ("b.txt", 10, T(2024, 7, 30)),
    ("empty.txt", 0, T(2024, 3, 1)),
    ("notes.csv", 5, T(2024, 3, 1)),
]
STORES = [
    ("s1", "one", "north", D(2024, 2, 1), None),
    ("s2", "two", "south", D(2024, 1, 1), D(2024, 5, 31)),
]


def frames(spark):
    lines = spark.createDataFrame(LINES, "path string, line_no int, line string")
    files = spark.createDataFrame(FILES, "path string, size_bytes long, arrived_at timestamp")
    stores = spark.createDataFrame(STORES, "store string, name string, region string, opened_on date, closed_on date")
    return lines, files, stores


def test_summary_counts(spark):
    lines, files, stores = frames(spark)
    got = {r["path"]: r.asDict() for r in quality.file_quality_summary(lines, files, stores).collect()}
    assert set(got) == {"a.txt", "b.txt", "c.txt", "empty.txt"}
    a = got["a.txt"]
    assert (a["lines"], a["blank"], a["short"], a["bad_date"], a["dated_rows"]) == (6, 1, 1, 1, 3)
    assert (a["late_rows"], a["before_open"], a["unknown_store"], a["after_close"]) == (1, 1, 0, 0)
    b = got["b.txt"]
    assert (b["lines"], b["dated_rows"], b["unknown_store"], b["after_close"], b["late_rows"]) == (3, 3, 1, 1, 3)
    assert got["c.txt"]["arrived_at"] is None and got["c.txt"]["late_rows"] == 0
    e = got["empty.txt"]
    assert e["lines"] == 0 and e["arrived_at"] == T(2024, 3, 1)


def test_summary_matches_line_checks(spark):
    lines, files, stores = frames(spark)
    summary = quality.file_quality_summary(lines, files, stores)
    ledger = led.ingest_lines(lines).withColumn("ds", dates.parse_date_strict("date_raw"))
    expected = {}
    for name, df, col in [
        ("rejected", quality.rejected_lines(lines), "reason"),
        ("outside", quality.sales_outside_store_dates(ledger, stores), "reason"),
    ]:
        for r in df.groupBy("path", col).count().collect():
            expected[(r["path"], r[col])] = r["count"]
    for r in quality.late_lines(ledger, files).groupBy("path").count().collect():
        expected[(r["path"], "late_rows")] = r["count"]
    cols = ["blank", "short", "bad_date", "late_rows", "unknown_store", "before_open", "after_close"]
    for r in summary.collect():
        for c in cols:
            assert r[c] == expected.get((r["path"], c), 0), (r["path"], c)
    totals = summary.agg(F.sum("lines"), F.sum("dated_rows")).first()
    assert totals[0] == lines.count()
    assert totals[1] == ledger.where(F.col("ds").isNotNull()).count()
