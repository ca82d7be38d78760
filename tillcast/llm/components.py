"""Connected groups of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.store import stored


def connected(edges: DataFrame) -> DataFrame:
    """The group of every node of ``edges`` (columns ``a`` and ``b``), as ``node`` and ``root``.

    Each round merges every node into its smallest neighbour and keeps the edges between
    what is left. With hashed node names the number of rounds grows as the logarithm of a
    group's width. Two nodes are in one group exactly if they have the same root. No edges
    give an empty table; edges with a null end are ignored.
    """
    edges, merged = stored(edges.select("a", "b").where("a != b").distinct(), "edges"), []
    while not merged or not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "merged")
        merged.append(step)
        left, right = (step.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
        edges = stored(edges.join(left, "a").join(right, "b").where("a_root != b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "edges")
    groups = merged[0]
    for step in merged[1:]:
        following = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        groups = groups.join(following, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return groups
