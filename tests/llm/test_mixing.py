"""Targets, repetition and clean results on odd rows."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillcast.llm.mixing import mix_sources, plan_mix


def targets(sizes, weights, most):
    """Share out the total step by step; full sources leave, the others share the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, open_, found = {s: weights[i % len(weights)] for i, s in enumerate(names)}, set(names), {}
    left = float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return found | share
        for s in full:
            found[s] = most * sizes[s]
            left -= found[s]
        open_ -= full
    return found


def test_mix_follows_targets(spark, documents, prose):
    source = ["a", "b", None, "Z", "é", ""] * 100 + ["big"] * 600
    docs = documents([prose(i, 1 + i % 90) for i in range(1200)], source)
    sizes, taken, want = defaultdict(int), defaultdict(int), {}
    for r in plan_mix(docs).collect():
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) and 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        want[r["source"]] = r["target"]
    assert want == pytest.approx(targets(sizes, [1, 2, 3], 3))
    assert all(taken[s] == pytest.approx(want[s], rel=0.05) for s in want)
    assert sum(sizes.values()) == pytest.approx(sum(want.values()))


def test_copies_are_real_rows_and_reruns_agree(documents, prose):
    docs = documents([prose(i, 40) for i in range(60)], ["a", "b", "c"] * 20).withColumn("size", F.lit("mine"))
    plan = {r["doc_id"]: r["copies"] for r in plan_mix(docs).collect()}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    found = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in plan.items() if n}


def test_odd_tables(spark, documents):
    assert plan_mix(documents([])).count() == 0
    rows = plan_mix(documents([None, "", "a b"], [None, "x", None])).collect()
    assert sorted((r["size"], r["source_size"]) for r in rows) == [(0, 0), (0, 2), (2, 2)]
    same = spark.createDataFrame([(None, "one two", "a")] * 4, "doc_id long, text string, source string")
    assert len({r["copies"] for r in plan_mix(same).collect()}) == 1
