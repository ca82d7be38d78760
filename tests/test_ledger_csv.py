"""Ledger CSV export: an exact round trip of the extracted text, odd rows included."""

import os

from tillcast.operators import ledger as led
from tillcast.plans import ingest_jobs
from tillcast.sources import tables

# Made-up feed lines: a repeated line, an empty amount, text that looks like a
# header, inner spaces, non-ASCII text and a sign with a space after it.
LINES = [
    ("a.txt", 1, "01/03/2024,s1,k1,tea,5"),
    ("a.txt", 2, "01/03/2024,s1,k1,tea,5"),
    ("a.txt", 3, "DATE,store,sku,descr,TARGET_VALUE"),
    ("a.txt", 4, "02/03/2024,s1,k2,café au lait,"),
    ("b.txt", 1, "03/03/2024,s 2,k1,two words,- 7"),
    ("b.txt", 2, "2024-03-04,s2,k3,iso date,1.9"),
]


def test_round_trip_keeps_text_and_copies(spark, scratch):
    lines = spark.createDataFrame(LINES, "path string, line_no int, line string")
    ledger = led.ingest_lines(lines)
    out = os.path.join(scratch, "ledger_csv")
    tables.write_ledger_csv(ledger, out)
    back = tables.read_ledger_csv(spark, out)
    assert back.columns == ["store", "sku", "DATE", "TARGET_VALUE"]
    expected = sorted(tuple(r) for r in ledger.select("store", "sku", "date_raw", "value_raw").collect())
    got = sorted(tuple(r) for r in back.collect())
    assert got == expected
    assert len(got) == len(LINES)


def test_export_job_matches_ledger(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    back = ingest_jobs.export_ledger_csv(spark, d, os.path.join(scratch, "export"))
    ledger = ingest_jobs.ingest_log_tree(spark, d, os.path.join(scratch, "ledger"))
    cols = ["store", "sku", "date_raw", "value_raw"]
    assert back.exceptAll(ledger.select(*cols)).count() == 0
    assert ledger.select(*cols).exceptAll(back).count() == 0
