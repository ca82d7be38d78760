"""Streaming ingest equals the batch ledger across stops, restarts and late files."""

import os
import time

from pyspark.sql import functions as F
from tillcast.sources import logs

# Made-up log files; the last one arrives late with old dates.
FILES = {
    "s1/2024/jan/a.txt": "DATE,STORE,SKU,DESC,QTY\n01/01/2024,s1,k1,x,3\n02/01/2024,s1,k1,x,-2\n",
    "s1/2024/feb/b.TXT": "01/02/2024,s1,k1,x,5\r\n01/02/2024,s1,k2,x,1\r\n",
    "s2/c.Txt": "03/01/2024,s2,k1,y,7\nshort,line\n",
    "s2/ignored.csv": "03/01/2024,s2,k1,y,700\n",
    "s1/2024/mar/late.txt": "02/01/2024,s1,k1,late,10\n",
}


def write(root, names, t0):
    for i, name in enumerate(names):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(FILES[name])
        os.utime(path, (t0 + i, t0 + i))


def test_streamed_files_are_split_once(spark, scratch, capsys):
    # Made-up endings: with and without a line break, several of them, nothing at all, and a byte that isn't UTF-8.
    files = {"a.txt": (b"x\n\ny\n", ["x", "", "y"]), "b.txt": (b"x\ny", ["x", "y"]), "c.txt": (b"x\n\n", ["x", ""]), "d.txt": (b"\n", [""]), "e.txt": (b"", []), "f.txt": (b"caf\xe9\n", ["caf\ufffd"])}
    for name, (data, _) in files.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(data)
    whole = spark.read.format("text").options(**logs.TEXT_TREE_OPTIONS).load(scratch)
    lines = logs.file_lines(whole, logs.qualified_uri(spark, scratch) + "/")
    assert sorted(map(tuple, lines.collect())) == [(name, i, line) for name, (_, found) in files.items() for i, line in enumerate(found, 1)]
    lines.explain()
    # Once for each file, not again for each of its lines.
    plan = capsys.readouterr().out
    assert plan.count("split(value") == 1 and plan.index("Generate") < plan.index("split(value")
