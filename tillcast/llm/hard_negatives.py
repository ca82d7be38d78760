"""For each anchor vector, rows of other labels that score almost as high as its positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.store import stored
from tillcast.llm.strassen import multiply

TILE = 8192  # most anchors, and most candidates, that meet in one task
_CHUNK = 256
_NONE = np.iinfo(np.int64).min


def _scores(tile: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, pa.Table]]:
    """Yield (anchors, scores, same label, candidates) of a tile, a few anchors at a time.

    Candidates are in order of their keys. An anchor's own row gets a score of ``_NONE``.
    """
    tile = tile.combine_chunks()
    is_anchor, label = tile["anchor"], tile["label"].combine_chunks().dictionary_encode().indices
    tile = tile.set_column(tile.column_names.index("label"), "label", label)
    anchors, others = tile.filter(is_anchor), tile.filter(pa.array(~is_anchor.to_numpy())).sort_by([("key", "ascending"), ("row", "ascending")])
    if not len(anchors) or not len(others):
        return
    matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
    left, right = matrix(anchors), matrix(others).T
    own, kind = others["row"].to_numpy(), others["label"].to_numpy()
    for at in range(0, len(anchors), _CHUNK):
        part = anchors.slice(at, _CHUNK)
        scores = multiply(left[at : at + _CHUNK], right)
        scores[part["row"].to_numpy()[:, None] == own] = _NONE
        yield part, scores, part["label"].to_numpy()[:, None] == kind, others


def _heap(scores: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``size`` highest scores of each row; ties go to the first columns."""
    if scores.shape[1] > size:
        least = np.partition(scores, -size, axis=1)[:, -size:].min(axis=1)
        row, column = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
    else:
        row, column = np.nonzero(scores > _NONE)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < size
    return row[best], column[best]


def percent(score: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of each score, rounded down, without leaving 64 bits."""
    return score // 100 * share + score % 100 * share // 100


def _positives(size: int) -> Callable[[pa.Table], pa.Table]:
    def heaps(tile: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        for anchors, scores, same, others in _scores(tile):
            row, column = _heap(np.where(same, scores, _NONE), size)
            found.append((anchors["row"].to_numpy()[row], others["row"].to_numpy()[column], others["key"].to_numpy()[column], scores[row, column]))
        return pa.table(dict(zip(("row", "other", "key", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return heaps


def _negatives(size: int, low: int, high: int) -> Callable[[pa.Table], pa.Table]:
    def heaps(tile: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        for anchors, scores, same, others in _scores(tile):
            scores = np.where(same, _NONE, scores)
            goals = anchors["goals"].combine_chunks()
            first, goal = goals.offsets.to_numpy(), goals.values.to_numpy()
            for place in range(int(np.diff(first).max(initial=0))):
                has = np.flatnonzero(np.diff(first) > place)
                aim = goal[first[has] + place]
                mine = scores[has]
                row, column = _heap(np.where((mine <= percent(aim, high)[:, None]) & (mine >= -percent(-aim, low)[:, None]), mine, _NONE), size)
                found.append((anchors["row"].to_numpy()[has[row]], np.full(len(row), place), others["row"].to_numpy()[column], others["key"].to_numpy()[column], mine[row, column]))
        return pa.table(dict(zip(("row", "place", "other", "key", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return heaps


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Negatives of each anchor that lie just below one of its positives.

    A row's score is its inner product with the anchor, over components
    ``floor(scale * x)``, so it is an exact integer. An anchor's positives are the
    ``positives`` rows of its label that score highest, without its own row. For each of
    them, the ``negatives`` highest rows of other labels are returned whose scores lie
    between ``low`` and ``high`` percent of the positive's. Ties go to the smaller key.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Anchors and candidates meet in tiles of up to ``TILE`` rows each. A tile keeps only its
    best rows of each anchor, and the best of all tiles are the best of all rows. A first
    pass finds the positives, a second the negatives below them. No label, however
    frequent, is gathered in one task.

    Rows with a null key or label, and vectors that are null or hold null or non-finite
    components, take no part. Vectors of different length don't meet. Rows that repeat a
    key are different rows. A positive of a negative score has no negatives. Scores beyond
    64 bits wrap around. An empty table gives an empty one.
    """
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & sound).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.col(label).alias("label"), parts.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    )
    rows = stored(rows.withColumn("size", F.size("vector")), "labelled-vectors")
    seen = rows.agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors")).first()
    across, down = seen["n"] // TILE + 1, seen["anchors"] // TILE + 1

    deal = lambda n, salt: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    no_goals = F.lit(None).cast("array<long>")
    columns = ["row", "key", "label", "vector", "size"]
    others = rows.select(*columns, F.lit(False).alias("anchor"), no_goals.alias("goals"), deal(across, 1).alias("across")).withColumn("down", each(down))

    def tiles(anchors: DataFrame) -> DataFrame:
        mine = anchors.select(*columns, "anchor", "goals", deal(down, 2).alias("down")).withColumn("across", each(across))
        return others.unionByName(mine).groupBy("size", "across", "down")

    def best(heaps: DataFrame, group: list[str], size: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "key", "other"))
        return heaps.withColumn("rank", rank).where(F.col("rank") <= size)

    anchors = rows.where("anchor")
    heaps = tiles(anchors.withColumn("goals", no_goals)).applyInArrow(_positives(positives), "row long, other long, key long, score long")
    ranked = best(heaps, ["row"], positives).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "key", "score"))).alias("found"))
    known = stored(anchors.join(ranked, "row").withColumn("goals", F.col("found.score")), "positives")

    heaps = tiles(known).applyInArrow(_negatives(negatives, low, high), "row long, place long, other long, key long, score long")
    mined = best(heaps, ["row", "place"], negatives).withColumnsRenamed({"key": "negative_id", "score": "negative_score"})
    found = mined.join(known.select("row", F.col("key").alias("anchor_id"), "found"), "row").withColumn("positive", F.get("found", F.col("place").cast("int")))
    return found.select("anchor_id", F.col("positive.key").alias("positive_id"), "rank", "negative_id", F.col("positive.score").alias("positive_score"), "negative_score")
