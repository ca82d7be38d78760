"""Cut out of each document what an earlier document already said, by relative Lempel-Ziv parsing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillcast.llm import textblocks as tb
from tillcast.llm.hash_filter import HashFilter, shipped
from tillcast.llm.store import stored

GRAM = 5
BLOCK_BYTES = 4_000_000
CROWD = 20_000
_PLACE = np.uint64(2**31 - 1)
_BASE = np.uint64(tb._BASE)


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    start, end, owner = tb.words(data, bounds)
    return start, end, owner, tb.span_hash(tb.prefix_hash(data), start, end)


def _runs(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut each text's windows of ``size`` words into runs that share one anchor.

    A window's anchor is its gram of ``GRAM`` words with the smallest hash, so equal windows
    have equal anchors wherever they occur. Returns for each run its text, anchor, digest,
    first word in the text, number of windows, and first and last byte.
    """
    start, end, owner, hashes = _word_hashes(data, bounds)
    n = len(hashes) - size + 1
    window = np.flatnonzero(owner[:n] == owner[size - 1 :]) if n > 0 else np.zeros(0, np.int64)
    if not len(window):
        return window, *(np.zeros(0, np.uint64),) * 2, *(window,) * 4
    grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = grams * _BASE + hashes[i : i + len(grams)]
    grams = tb.mix(grams)
    slot = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (np.minimum.reduce([slot[i : i + n] for i in range(size - GRAM + 1)]) & _PLACE).astype(np.int64)[window]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[window][1:] != owner[window][:-1])))
    count, first = np.diff(np.append(new, len(window))), window[new]
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * tb.powers(len(hashes)), out=sums[1:])
    text = owner[first]
    opens = np.searchsorted(owner, text)
    return text, grams[anchor[new]], tb.span_hash(sums, first, first + count + size - 1), first - opens, count, start[first], end[first + count + size - 2]


def _anchors(size: int) -> Callable[[Column], Column]:
    """The distinct anchors of each text."""

    @arrow_udf("array<long>")
    def anchors(text: pa.Array) -> pa.Array:
        found = []
        for row, data, bounds in tb.blocks(text):
            of, anchor, *_ = _runs(data, bounds, size)
            order = np.lexsort((anchor, of))
            of, anchor = of[order], anchor[order]
            new = np.append(True, (of[1:] != of[:-1]) | (anchor[1:] != anchor[:-1]))[: len(of)]
            found.append((row + of[new], anchor[new]))
        owner, anchor = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *found, strict=True))
        ends = np.searchsorted(owner, np.arange(len(text) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(anchor.view(np.int64)))

    return anchors


def _shared_runs(size: int, shared: Broadcast) -> Callable[[Column], Column]:
    """Runs whose anchor is in the filter ``shared``."""

    @arrow_udf("array<struct<anchor:long,run:long,start:int,windows:int>>")
    def runs(text: pa.Array) -> pa.Array:
        found = [(np.zeros(0, np.int64), *(np.zeros(0, np.uint64),) * 2, *(np.zeros(0, np.int64),) * 2)]
        for row, data, bounds in tb.blocks(text):
            of, anchor, run, start, count, *_ = _runs(data, bounds, size)
            keep = shared.value.holds(anchor)
            found.append((row + of[keep], anchor[keep], run[keep], start[keep], count[keep]))
        owner, anchor, run, start, count = (np.concatenate(x) for x in zip(*found, strict=True))
        ends = np.searchsorted(owner, np.arange(len(text) + 1)).astype(np.int32)
        items = [pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(items, ["anchor", "run", "start", "windows"]))

    return runs


def _spelled_runs(size: int, wanted: Broadcast) -> Callable[[Column], Column]:
    """The words of runs whose digest is in the filter ``wanted``, each once among nearby texts."""

    @arrow_udf("array<struct<anchor:long,run:long,piece:binary>>")
    def runs(text: pa.Array) -> pa.Array:
        found, pieces = [(np.zeros(0, np.int64), *(np.zeros(0, np.uint64),) * 2)], [pa.array([], pa.large_binary())]
        for row, data, bounds in tb.blocks(text):
            of, anchor, run, _, _, start, end = _runs(data, bounds, size)
            keep = np.sort(np.unique(run, return_index=True)[1])
            keep = keep[wanted.value.holds(run[keep])]
            found.append((row + of[keep], anchor[keep], run[keep]))
            pieces.append(tb.slices(data, start[keep], end[keep]))
        owner, anchor, run = (np.concatenate(x) for x in zip(*found, strict=True))
        ends = np.searchsorted(owner, np.arange(len(text) + 1)).astype(np.int32)
        items = [pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), pa.concat_arrays(pieces).cast(pa.binary())]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(items, ["anchor", "run", "piece"]))

    return runs


def factorize(hashes: np.ndarray, owner: np.ndarray, document: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse every piece greedily into factors that occur in pieces of earlier documents.

    ``hashes`` are the words of all pieces one after another, pieces in the order of their
    ``document`` number; ``owner`` is each word's piece. All pieces are the reference, and its
    index holds the first place of every window of ``size`` words. Each piece is read from
    its start: a window known from an earlier document opens a factor, which runs on as long
    as the words agree with that place. The windows across the factor's end are looked up
    again, because another place may hold them. Returns the factors' pieces, first windows
    and numbers of windows.
    """
    windows, at = tb.windows(hashes, owner, size)
    order = np.argsort(windows, kind="stable")
    new = np.append(True, windows[order][1:] != windows[order][:-1])[: len(order)]
    known, source = windows[order][new], at[order][new]
    piece = owner[at]
    opens = np.flatnonzero(np.append(True, piece[1:] != piece[:-1])[: len(piece)])
    closes, cursor = np.append(opens[1:], len(piece))[: len(opens)], opens.copy()
    first, last = opens, closes
    found = [(np.zeros(0, np.int64),) * 3]
    while len(cursor):
        word, place = at[cursor], source[np.searchsorted(known, windows[cursor])]
        covered = np.ones(len(cursor), np.int64)
        factor = document[owner[place]] < document[piece[cursor]]
        going = np.flatnonzero(factor)
        while len(going):
            mine, theirs = word[going] + size - 1 + covered[going], place[going] + size - 1 + covered[going]
            inside = np.flatnonzero((cursor[going] + covered[going] < last[going]) & (theirs < len(owner)))
            going, mine, theirs = going[inside], mine[inside], theirs[inside]
            going = going[(owner[theirs] == owner[place[going]]) & (hashes[mine] == hashes[theirs])]
            covered[going] += 1
        found.append((piece[cursor[factor]], (cursor - first)[factor], covered[factor]))
        cursor = cursor + covered
        more = cursor < last
        cursor, first, last = cursor[more], first[more], last[more]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _parser(size: int) -> Callable[[pa.Table], pa.Table]:
    """Factorize all pieces of a reference block against each other."""

    def parse(block: pa.Table) -> pa.Table:
        block = block.sort_by("first").combine_chunks()
        hashes, owner = [], []
        for row, data, bounds in tb.blocks(block["piece"].combine_chunks()):
            _, _, of, found = _word_hashes(data, bounds)
            hashes.append(found)
            owner.append(row + of)
        document = pc.rank(block["first"].combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int64)
        piece, start, windows = factorize(np.concatenate(hashes), np.concatenate(owner), document, size)
        order = np.lexsort((start, piece))
        ends = np.searchsorted(piece[order], np.arange(len(block) + 1)).astype(np.int32)
        spans = [pa.array(x[order].astype(np.int32)) for x in (start, windows)]
        return block.select(["anchor", "run"]).append_column("seen", pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(spans, ["start", "windows"])))

    return parse


def _window_names(size: int) -> Callable[[Column], Column]:
    @arrow_udf("array<long>")
    def names(piece: pa.Array) -> pa.Array:
        found = []
        for row, data, bounds in tb.blocks(piece):
            _, _, owner, hashes = _word_hashes(data, bounds)
            name, at = tb.windows(hashes, owner, size)
            found.append((row + owner[at], name))
        owner, name = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *found, strict=True))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(piece) + 1)).astype(np.int32)), pa.array(name.view(np.int64)))

    return names


def _count_crowds(pieces: DataFrame, size: int) -> DataFrame:
    """The parser's result for anchors with a crowd of different pieces, window by window.

    The first document of each window is found by a sum that starts before the shuffle, so
    no task gathers a crowd.
    """
    windows = pieces.select("anchor", "run", "first", F.posexplode(_window_names(size)("piece")).alias("start", "window"))
    known = windows.groupBy("anchor", "window").agg(F.min("first").alias("known"))
    span = F.when(F.col("known") < F.col("first"), F.struct("start", F.lit(1).alias("windows")))
    return windows.join(known, ["anchor", "window"]).groupBy("anchor", "run").agg(F.collect_list(span).alias("seen"))


def _cutter(size: int) -> Callable[..., Column]:
    @arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(text: pa.Array, seen: pa.Array) -> pa.Array:
        """Take the words of all ``seen`` windows out of a text and join the others by spaces."""
        owner_of = np.repeat(np.arange(len(seen)), pc.list_value_length(seen).fill_null(0).to_numpy(zero_copy_only=False))
        spans = seen.flatten()
        first, count = (spans.field(i).to_numpy() for i in range(2))
        words, removed, kept = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [pa.array([], pa.large_binary())]
        for row, data, bounds in tb.blocks(text):
            n = len(bounds) - 1
            start, end, owner = tb.words(data, bounds)
            opens = np.searchsorted(owner, np.arange(n + 1))
            mine = slice(*np.searchsorted(owner_of, [row, row + n]))
            at = opens[owner_of[mine] - row] + first[mine]
            change = np.bincount(at, minlength=len(start) + 1) - np.bincount(at + count[mine] + size - 1, minlength=len(start) + 1)
            left = np.cumsum(change[:-1]) == 0
            words.append(np.diff(opens))
            removed.append(np.bincount(owner[~left], minlength=n))
            start, end, owner = start[left], end[left], owner[left]
            # Each word takes the byte after it along, which becomes a space, but for a text's last word.
            inner = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
            joined = tb.slices(np.append(data, np.uint8(32)), start, end + inner)
            taken, ends = np.frombuffer(joined.buffers()[2], np.uint8).copy(), np.frombuffer(joined.buffers()[1], np.int64)
            taken[ends[1:][inner] - 1] = 32
            of_text = ends[np.searchsorted(owner, np.arange(n + 1))]
            kept.append(pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(of_text), pa.py_buffer(taken)]))
        texts = pa.concat_arrays(kept).cast(pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array(np.concatenate(words)), pa.array(np.concatenate(removed)), texts], ["n_words", "n_removed", "kept"])

    return cut


def cut_seen(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 13) -> DataFrame:
    """``docs`` with ``kept``: each text without what documents of a smaller key already hold.

    A word goes if a window of ``size`` consecutive words covers it whose words also stand,
    in this order, in a document with a smaller key. So the first copy of every passage
    stays. Windows are judged on the texts as they came. ``kept`` has the other words, joined
    by single spaces; ``n_words`` and ``n_removed`` count all and removed words.

    Only windows around equal anchors can be equal, so the runs of words around each anchor
    are compared. A later copy of a whole run goes at once. If an anchor has different runs,
    these are dealt into reference blocks by anchor, and each is parsed against all runs of
    earlier documents (``factorize``). Filters of bounded size keep most runs that occur once
    out of the shuffles; without them only the work would grow. Anchors with over ``CROWD``
    different runs are resolved window by window.

    Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``. Null texts have
    none. Texts of fewer than ``size`` words lose nothing. Rows with equal keys don't count as
    earlier than one another. Rows with a null key lose nothing, and count for no other row.
    An empty table gives an empty one. Input columns named like the added ones are replaced.
    """
    spark = docs.sparkSession
    body, copy = F.col(text), F.xxhash64(text)
    keyed = docs.where(F.col(key).isNotNull())
    shared = stored(keyed.select(F.explode(_anchors(size)(body)).alias("anchor")).groupBy("anchor").count().where("count > 1"), "shared-anchors")
    with shipped(spark, HashFilter().add(shared, "anchor")) as sent:
        runs = stored(keyed.select(F.col(key).alias("key"), copy.alias("copy"), F.inline(_shared_runs(size, sent)(body))), "shared-runs")

    distinct = stored(runs.groupBy("anchor", "run").agg(F.min("key").alias("first"), F.max("key").alias("last")), "distinct-runs")
    contested = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first").alias("least"), F.max("first").alias("most")).where("n > 1 and least < most")
    contested = stored(distinct.join(contested, "anchor").select("anchor", "run", "first", (F.col("n") > CROWD).alias("crowded")), "contested-runs")
    with shipped(spark, HashFilter().add(contested, "run")) as sent:
        spelled = keyed.select(F.inline(_spelled_runs(size, sent)(body))).groupBy("anchor", "run").agg(F.first("piece").alias("piece"))
        pieces = stored(spelled.join(contested, ["anchor", "run"]), "pieces")
    blocks = (pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0) // BLOCK_BYTES + 1
    parsed = (
        pieces.where("not crowded")
        .select("anchor", "run", "first", "piece", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block"))
        .groupBy("block")
        .applyInArrow(_parser(size), "anchor long, run long, seen array<struct<start:int,windows:int>>")
        .unionByName(_count_crowds(pieces.where("crowded"), size))
    )

    found = distinct.join(parsed.where(F.size("seen") > 0), ["anchor", "run"], "left").where("first < last or seen is not null")
    span = lambda s: F.struct((F.col("start") + s["start"]).alias("start"), s["windows"].alias("windows"))
    whole = F.array(F.struct("start", "windows"))
    seen = runs.join(found, ["anchor", "run"]).select("key", "copy", F.when(F.col("key") > F.col("first"), whole).otherwise(F.transform("seen", span)).alias("seen"))
    seen = seen.where("seen is not null").groupBy("key", "copy").agg(F.flatten(F.collect_list("seen")).alias("_seen"))
    added = ["n_words", "n_removed", "kept"]
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(key).alias("key"), copy.alias("copy")).join(seen, ["key", "copy"], "left")
    cut = rows.withColumn("_cut", _cutter(size)(F.col("_doc")[text], F.coalesce("_seen", F.array().cast("array<struct<start:int,windows:int>>"))))
    return cut.select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c not in added], "_cut.*")
