"""Log tree reading, cleaning, field extraction and typed daily totals on a hand-made dirty tree."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tillcast.functions import dates, text
from tillcast.operators import ledger as led
from tillcast.operators import quality
from tillcast.operators import series as ser
from tillcast.sources import logs

D = dt.date

# A made-up dirty feed: header, quotes, padding, signs, a short line, CRLF
# endings, a quoted comma, an empty amount, an impossible date and stray bytes.
FILE_A = (
    "DATE,STORE,SKU,DESC,QTY\n"
    "01/01/2024,s1,k1,plain,10\n"
    '"01/01/2024","s1","k2","quoted","5"\n'
    " 02/01/2024 ,s1,k1,padded, 7 ,extra\n"
    "02/01/2024,s1,k1,negative,-3\n"
    "02/01/2024,s1,k1,spaced sign,- 4\n"
    "\n"
    "03/01/2024,s1,short,9\n"
).encode()
FILE_B = (
    b"05/01/2024,s2,k1,fraction,2.9\r\n"
    b"5/1/2024,s2,k1,fraction,2.9\r\n"
    b'05/01/2024,s2,k1,"big, red",8\r\n'
    b"06/01/2024,s2,k1,empty,\r\n"
    b"31/02/2024,s2,k1,bad date,99\r\n"
    b"07/01/2024,s2,k1,bad byte,1\xff2\x1a\r\n"
    b"\x1a"
)


@pytest.fixture()
def tree(scratch):
    root = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(root, "2024", "jan"))
    with open(os.path.join(root, "2024", "jan", "a.txt"), "wb") as fh:
        fh.write(FILE_A)
    with open(os.path.join(root, "B.TXT"), "wb") as fh:
        fh.write(FILE_B)
    with open(os.path.join(root, "skip.csv"), "wb") as fh:
        fh.write(b"01/01/2024,s3,k1,ignored,1000\n")
    return root


def test_tree_lines_and_ledger(spark, tree):
    lines = logs.read_log_tree(spark, tree)
    assert lines.count() == 15
    assert {r.path for r in lines.select("path").distinct().collect()} == {"2024/jan/a.txt", "B.TXT"}
    ledger = led.ingest_lines(lines)
    assert ledger.count() == 12
    recs = led.forecast_records(ledger, [])
    assert recs.where(F.col("ds").isNull()).count() == 2


def test_dense_and_signed_totals(spark, tree):
    ledger = led.ingest_lines(logs.read_log_tree(spark, tree))
    dense = ser.dense_series(led.forecast_records(ledger, []), [])
    got = {r.ds: r.y for r in dense.collect()}
    assert got == {
        D(2024, 1, 1): 15, D(2024, 1, 2): 14, D(2024, 1, 3): 0, D(2024, 1, 4): 0,
        D(2024, 1, 5): 4, D(2024, 1, 6): 0, D(2024, 1, 7): 12,
    }
    signed = ser.daily_totals(led.strict_signed_records(ledger, []), [])
    got = {r.ds: r.y for r in signed.collect()}
    assert got == {D(2024, 1, 1): 15, D(2024, 1, 2): 4, D(2024, 1, 5): 4, D(2024, 1, 6): 0, D(2024, 1, 7): 12}


def test_missing_and_empty_roots_fail(spark, scratch):
    with pytest.raises(FileNotFoundError):
        logs.read_log_tree(spark, os.path.join(scratch, "nope"))
    os.makedirs(os.path.join(scratch, "empty"))
    with open(os.path.join(scratch, "empty", "x.csv"), "w") as fh:
        fh.write("a\n")
    with pytest.raises(ValueError):
        logs.read_log_tree(spark, os.path.join(scratch, "empty"))


def test_clean_and_strip_rules(spark):
    rows = [("﻿ x \t",), ('"a,"b""',), ('" "',), ('""',), ("\x1a",), (" x\u0085",), ("\x1cq\x1f",), ("a�b",)]
    df = spark.createDataFrame(rows, "line string").select(text.clean_line("line").alias("c"))
    got = [r.c for r in df.collect()]
    assert got == ["﻿ x", "a,b", " ", "", "", "x", "q", "ab"]


def test_amount_rules(spark):
    cases = {
        "2.9": 2, "-2.9": -2, "1e3": 1000, "- 4": 0, "1,200": 0, "NaN": 0, "seven": 0, "": 0,
        "+5": 5, ".5": 0, "12345678901234567890": 0, "9223372036854775807": 9223372036854775807,
        "1e30": 0, "Infinity": 0, "٣": 0, " 7 ": 7,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.y for r in df.select("s", text.coerce_amount("s").alias("y")).collect()}
    assert got == cases
    signs = {"-3": "3", "- 4": "4", "--3": "-3", "+5": "+5", "3-": "3-", "": ""}
    df = spark.createDataFrame([(k,) for k in signs], "s string")
    assert {r.s: r.u for r in df.select("s", text.strip_sign("s").alias("u")).collect()} == signs


def test_date_rules(spark):
    strict = {
        "31/02/2024": None, "29/02/2024": D(2024, 2, 29), "1/2/2024": D(2024, 2, 1), "2O/07/2023": None,
        "15/13/2022": None, "2024-01-05": None, "n/a": None, "1/2/202": None, "31/12/2261": D(2261, 12, 31),
        "31/12/1677": None, "01/01/9999": None, "DATE": None,
    }
    df = spark.createDataFrame([(k,) for k in strict], "s string")
    assert {r.s: r.d for r in df.select("s", dates.parse_date_strict("s").alias("d")).collect()} == strict
    lenient = {
        "2024-01-05": D(2024, 1, 5), "2024-01-05 10:11:12": D(2024, 1, 5), " 2024-01-05T10:11:12Z ": D(2024, 1, 5),
        "5/4/2024": D(2024, 5, 4), "13/04/2024": None, "2024-02-30": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in lenient] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", dates.parse_date_lenient("s").alias("d")).collect()}
    assert got == {**lenient, None: None}


def test_incomplete_files(spark):
    listing = spark.createDataFrame([("a.txt", 4), ("b.txt", 3), ("c.TXT", 9), ("d.csv", 1)], "path string, size_bytes long")
    lines = spark.createDataFrame([("a.txt", 1, "abc"), ("b.txt", 1, "abc"), ("e.txt", 1, "x")], "path string, line_no int, line string")
    got = sorted(r.path for r in logs.incomplete_files(listing, lines).collect())
    assert got == ["b.txt", "c.TXT"]


def test_rejected_lines_are_cleaned_once(spark):
    lines = spark.createDataFrame([("a.txt", 1, "13/01/2024,s,k,d,2")], "path string, line_no int, line string")
    assert quality.rejected_lines(lines)._jdf.queryExecution().optimizedPlan().toString().count("makeValid") == 1


def test_lenient_dates_are_parsed_once_and_without_errors(spark):
    lines = spark.createDataFrame([("a.txt", 1, "13/01/2024,s,k,d,2")], "path string, line_no int, line string")
    plan = led.baseline_records(led.ingest_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan and plan.count("^[0-9]{1,2}/[0-9]{1,2}/") == 1


@pytest.mark.parametrize("records", [led.baseline_records, led.forecast_records])
def test_java_compiles_the_loop_that_parses(spark, capsys, records):
    lines = spark.createDataFrame([("a.txt", 1, "01/02/2024,s,k,x,5")], "path string, line_no int, line string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ser.daily_totals(records(led.ingest_lines(lines)), ["store", "sku"]).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = re.findall(r"maxMethodCodeSize:\s*([0-9]+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000
