"""Line numbers don't depend on how files are divided for reading."""

import os

import pytest

from tillcast.plans.folder_jobs import ingest_large_file
from tillcast.sources import logs


@pytest.fixture()
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_tree_of_divided_files(spark, scratch, small_ranges):
    files = {"a b+c/x.txt": [f"line {i}\r" * (i % 3 > 0) for i in range(900)], "y.TXT": ["only"], "z.txt": ["é" * 2000, "", "end"]}
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n" * (name != "z.txt"))
    found = logs.read_log_tree(spark, scratch)
    assert found.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, found.collect())) == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_ledger_of_one_large_file(spark, scratch, small_ranges):
    # Made-up lines with every kind of line end, blank and short ones included.
    ends, lines = ["\n", "\r\n", "\r"], [f"0{i % 9 + 1}/01/2024,s,k{i},x,{i}" if i % 7 else "" if i % 2 else "a,b" for i in range(800)]
    with open(f"{scratch}/all.txt", "w", encoding="utf-8", newline="") as f:
        f.writelines(line + ends[i % 3 if i % 7 else 1] for i, line in enumerate(lines))
    for _ in range(2):
        found = ingest_large_file(spark, f"{scratch}/all.txt", f"{scratch}/ledger")
    expected = sorted((i, *(line.split(",")[j] for j in (0, 1, 2, 4))) for i, line in enumerate(lines, 1) if line.count(",") > 3)
    assert sorted(map(tuple, found.collect())) == expected


def test_lines_of_a_range_need_not_meet_in_one_task(spark, scratch, capsys):
    with open(f"{scratch}/all.txt", "w", encoding="utf-8") as f:
        f.write("a\nb\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a file of many gigabytes
    try:
        logs.read_large_file(spark, f"{scratch}/all.txt").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
