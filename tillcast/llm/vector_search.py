"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.store import stored

BLOCK = 8192
BINS = 1024
_CHUNK = 256
_EXACT = 2**53


def _block_scores(block: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, pa.Table]]:
    """Yield (queries, scores, candidates) of a block, a few queries at a time.

    A query's own row gets a score of the smallest 64-bit number.
    """
    is_query = block["query"].to_numpy()
    queries, others = block.filter(pa.array(is_query)), block.filter(pa.array(~is_query))
    if not len(queries) or not len(others):
        return
    matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
    left, right = matrix(queries), matrix(others)
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < _EXACT else np.int64
    left, right, own = left.astype(kind), right.astype(kind).T, others["row"].to_numpy()
    order = np.argsort(own)
    for at in range(0, len(queries), _CHUNK):
        part = queries.slice(at, _CHUNK)
        scores = (left[at : at + _CHUNK] @ right).astype(np.int64)
        row = part["row"].to_numpy()
        place = order[np.minimum(np.searchsorted(own, row, sorter=order), len(own) - 1)]
        same = np.flatnonzero(own[place] == row)
        scores[same, place[same]] = np.iinfo(np.int64).min
        yield part, scores, others


def _histogram(k: int, width: int) -> Callable[[pa.Table], pa.Table]:
    """Count each query's scores in ``BINS`` steps of ``width`` from ``low`` on.

    Only bins that can hold one of the block's ``k`` highest are returned. The global kth
    score is no lower than any block's, so the counts above it are complete.
    """

    bins = BINS

    def count(block: pa.Table) -> pa.Table:
        out = []
        for queries, scores, _ in _block_scores(block):
            above_low = scores - queries["low"].to_numpy()[:, None]
            row, column = np.nonzero((scores > np.iinfo(np.int64).min) & (above_low >= 0) & (above_low < bins * width))
            found = np.bincount(row * bins + above_low[row, column] // width, minlength=len(queries) * bins).reshape(-1, bins)
            above = np.cumsum(found[:, ::-1], axis=1)[:, ::-1] - found
            row, step = np.nonzero((found > 0) & (above < k))
            out.append((queries["row"].to_numpy()[row], step, found[row, step]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("row", "bin", "n"), columns, strict=True)))

    return count


def _select(k: int) -> Callable[[pa.Table], pa.Table]:
    """The block's candidates from ``low`` on, at most its ``k`` best of each query."""

    def select(block: pa.Table) -> pa.Table:
        out = []
        for queries, scores, others in _block_scores(block):
            key = others["key"].to_numpy()
            row, column = np.nonzero((scores > np.iinfo(np.int64).min) & (scores >= queries["low"].to_numpy()[:, None]))
            score = scores[row, column]
            order = np.lexsort((others["row"].to_numpy()[column], key[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, column = row[best], column[best]
            out.append((queries["row"].to_numpy()[row], queries["key"].to_numpy()[row], key[column], others["row"].to_numpy()[column], score[best]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("row", "query_id", "key", "other", "score"), columns, strict=True)))

    return select


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products with all other rows.

    Components become ``floor(scale * x)``, so scores are exact integers. ``is_query`` is a
    condition on ``vectors``. Returns ``query_id``, ``rank`` (from 1), the other row's key and
    ``score``; ties go to the smaller key.

    Queries and candidates meet in blocks of up to ``BLOCK`` rows each. A first pass counts
    scores in a coarse histogram of each query, and every further pass in a finer one of
    the bin that holds the kth score, until that score is known. Then only scores from
    there on leave their block.

    Vectors that are null, or hold null or non-finite components, and rows without a key
    take no part. Vectors of different length don't meet. Rows that repeat a key are
    different rows. Scores beyond 64 bits wrap around. An empty table gives an empty one.
    """
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & sound)
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), parts.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    seen = rows.agg(F.count("*").alias("n"), F.count_if("query").alias("queries"), F.max(square).alias("square")).first()
    reach = min(int((seen["square"] or 0) * 1.000001) + 1, 2**62)

    deal = lambda n, salt: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    across, down = seen["n"] // BLOCK + 1, seen["queries"] // BLOCK + 1
    columns = ["row", "key", "vector", F.size("vector").alias("size")]
    others = rows.select(*columns, F.lit(False).alias("query"), F.lit(0).cast("long").alias("low"), deal(across, 1).alias("across")).withColumn("down", each(down))
    queries = rows.where("query")

    def blocks(low: DataFrame) -> DataFrame:
        mine = queries.join(low, "row").select(*columns, "query", "low", deal(down, 2).alias("down")).withColumn("across", each(across))
        return others.unionByName(mine).groupBy("size", "across", "down")

    found, width = queries.select("row", F.lit(-reach).alias("low"), F.lit(k).cast("long").alias("left")), BINS
    while width < 2 * reach + 1:
        width *= BINS
    while width > 1:
        width //= BINS
        counts = blocks(found.select("row", "low")).applyInArrow(_histogram(k, width), "row long, bin long, n long").groupBy("row", "bin").agg(F.sum("n").alias("n"))
        down_to = F.sum("n").over(Window.partitionBy("row").orderBy(F.desc("bin")))
        reached = counts.withColumn("to", down_to).join(found, "row").where("to >= left").groupBy("row").agg(F.max(F.struct("bin", (F.col("left") - F.col("to") + F.col("n")).alias("left"))).alias("at"))
        # A query with fewer than k candidates keeps its low bound and takes them all.
        low, left = F.col("low") + F.coalesce(F.col("at.bin"), F.lit(0)) * width, F.coalesce("at.left", "left")
        found = stored(found.join(reached, "row", "left").select("row", low.alias("low"), left.alias("left")), "score-bounds")

    best = blocks(found.select("row", "low")).applyInArrow(_select(k), "row long, query_id long, key long, other long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "key", "other"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
