"""Pack tokenized documents into sequences of fixed length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillcast.llm.store import stored
from tillcast.llm.tokens import load

UNITS = 256
SHORT = 64
GAP = 1e-3
PIECE = ["start", "length", "ids_crc32", "doc_tokens"]


def _cutter(tokenizer: str, max_tokens: int, end_id: int) -> Callable[[Column], Column]:
    @arrow_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def cut(text: pa.Array) -> pa.Array:
        encode, rows, ends = load(tokenizer).ids, [], [0]
        for t in text:
            ids = np.append(encode(t.as_py()), end_id).astype("<u4")
            for at in range(0, len(ids), max_tokens):
                piece = ids[at : at + max_tokens]
                rows.append((at, len(piece), zlib.crc32(piece), len(ids)))
            ends.append(len(rows))
        columns = np.array(rows, np.int64).reshape(-1, len(PIECE)).T
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], PIECE))

    return cut


def _best_pattern(price: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest price that fits, by dynamic programming over the capacity."""
    worth, took = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if fits:
            value = worth[room - sizes[:fits]] + price[:fits]
            best = int(np.argmax(value))
            if value[best] > worth[room]:
                worth[room], took[room] = value[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if took[room] < 0:
            room -= 1
        else:
            pattern[took[room]] += 1
            room -= sizes[took[room]]
    return worth[capacity], pattern


def plan_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row: how many pieces of each size) and how often to use each.

    A linear program picks patterns that hold all pieces in the fewest sequences. It
    starts with one size per pattern; its dual prices show which pattern to add, until no
    pattern could save more than ``gap`` of the sequences. Uses are rounded down, and the
    few pieces left fill sequences largest first.
    """
    if not len(sizes):
        return np.zeros((0, 0), np.int64), np.zeros(0, np.int64)
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    for step in range(50 * len(sizes)):
        if step % 50 == 49:  # Newton's step takes out the rounding errors of the updates
            inverse = inverse @ (2 * np.eye(len(sizes)) - basis @ inverse)
        worth, pattern = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + gap:
            break
        used, change = inverse @ demand, inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    times = np.maximum(np.floor(np.linalg.solve(basis, demand) + 1e-6), 0).astype(np.int64)
    patterns = np.rint(basis.T).astype(np.int64)
    left = demand.astype(np.int64) - times @ patterns
    for i in np.flatnonzero(left < 0):  # rounding errors of a use
        for p in np.flatnonzero((patterns[:, i] > 0) & (times > 0)):
            while left[i] < 0 and times[p]:
                times[p] -= 1
                left += patterns[p]

    rest = []
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        often = int((left[pattern > 0] // pattern[pattern > 0]).min())
        rest.append((pattern, often))
        left -= often * pattern
    if rest:
        patterns, times = np.concatenate([patterns, [p for p, _ in rest]]), np.append(times, [n for _, n in rest])
    return patterns[times > 0], times[times > 0]


def _bundles(totals: dict[int, int], unit: int, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put short pieces of equal length together until they fill whole units.

    Returns how many bundles there are of each size in units, and two tables by length: one
    for full bundles (pieces in each, size, and number of bundles of that size before), and
    one for the few pieces left over, which stand alone and are rounded up.
    """
    demand = np.zeros(capacity + 1, np.int64)
    full, left = np.ones((capacity * unit + 1, 3), np.int64), np.ones((capacity * unit + 1, 3), np.int64)
    for length, n in sorted(totals.items()):
        each = unit // np.gcd(length, unit) if length <= min(SHORT, capacity) else 1
        size = -(-each * length // unit)
        full[length] = each, size, demand[size]
        demand[size] += n // each
        alone = -(-length // unit)
        left[length] = n // each * each, alone, demand[alone]
        demand[alone] += n % each
    return demand, full, left


def _seater(patterns: np.ndarray, times: np.ndarray, sizes: np.ndarray, full: np.ndarray, left: np.ndarray) -> Callable[[Column, Column], Column]:
    """The sequence of a piece, from its length and its rank among the pieces of that length."""
    base = np.cumsum(times) - times
    size, pattern = np.nonzero(patterns.T)
    each = patterns[pattern, size]
    ranks = each * times[pattern]
    before = np.cumsum(ranks) - ranks
    begins = before[np.searchsorted(size, np.arange(patterns.shape[1]))] if len(size) else before

    @arrow_udf("long")
    def seat(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        bundled = rank < left[length, 0]
        units = np.where(bundled, full[length, 1], left[length, 1])
        rank = np.where(bundled, full[length, 2] + rank // full[length, 0], left[length, 2] + rank - left[length, 0])
        place = begins[np.searchsorted(sizes, units)] + rank
        at = np.searchsorted(before, place, "right") - 1
        return pa.array(base[pattern[at]] + (place - before[at]) // each[at])

    return seat


def pack(docs: DataFrame, tokenizer: str, text: str = "text", max_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``max_tokens`` tokens.

    A document's tokens, with ``end_id`` after the last, are cut every ``max_tokens``. Each
    piece gets ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its
    ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its
    place there). The other columns of ``docs`` stay, without the text.

    Sequences are planned in up to ``UNITS`` units. Pieces of up to ``SHORT`` tokens are put
    together with others of their length until they fill whole units, so that they waste
    nothing; longer ones and the last few of a length are rounded up. The driver sees only the number of pieces of each
    length, from which ``plan_patterns`` derives what to put together. Pieces are ranked
    within their length, first in each input partition and then across them, so a common
    length never meets in one task.

    Null texts are empty and have only ``end_id``. Repeated rows are packed one by one. An
    empty table gives an empty one. Input columns named like the added ones are replaced.
    """
    unit = -(-max_tokens // UNITS)
    others = [c for c in docs.columns if c not in (text, *PIECE, "sequence_id", "offset")]
    cut = docs.select(*others, F.inline(_cutter(tokenizer, max_tokens, end_id)(F.col(text))))
    pieces = stored(cut.select(F.struct(*others).alias("_doc") if others else F.lit(None).alias("_doc"), *PIECE, F.monotonically_increasing_id().alias("_row")), "pieces")
    part = F.shiftright("_row", 33).alias("_part")

    counts = stored(pieces.groupBy("length", part).agg(F.count("*").alias("_n")), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    demand, full, left = _bundles(totals, unit, -(-max_tokens // unit))
    sizes = np.flatnonzero(demand)
    patterns, times = plan_patterns(demand[sizes].astype(float), sizes, max_tokens // unit)

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = pieces.withColumn("_part", part).withColumn("_rank", within).join(before, ["length", "_part"])
    seated = ranked.withColumn("sequence_id", _seater(patterns, times, sizes, full, left)(F.col("length"), F.col("_rank") + F.col("_before")))
    ahead = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset")
    return seated.select(*[F.col("_doc")[c].alias(c) for c in others], *PIECE, "sequence_id", offset)
