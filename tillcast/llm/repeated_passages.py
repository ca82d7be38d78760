"""Remove passages that occur more than once in a corpus, found with suffix arrays."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillcast.llm import textblocks as tb
from tillcast.llm.store import stored, text_key
from tillcast.llm.suffix_array import common_prefixes, suffix_array
from tillcast.session import new_run_dir

GRAM = 32
SHARD_BYTES = 1_000_000
CROWD = 20_000
_PLACE = np.uint64(2**31 - 1)


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest key of every ``width`` consecutive ones."""
    n = len(keys) - width + 1
    blocks = np.concatenate([keys, np.full(-len(keys) % width, keys[-1])]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut each text's windows of ``length`` bytes into runs that share one anchor.

    A window's anchor is its gram with the smallest hash, so equal windows have equal
    anchors wherever they occur. Returns text number, anchor, digest, start and count.
    """
    size = np.maximum(np.diff(bounds) - length + 1, 0)
    owner = np.repeat(np.arange(len(size)), size)
    if not len(owner):
        return owner, *(np.zeros(0, np.uint64),) * 2, owner, owner
    window = np.arange(len(owner)) + np.repeat(bounds[:-1] - (np.cumsum(size) - size), size)
    prefix = tb.prefix_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = tb.span_hash(prefix, at, at + GRAM)
    least = _window_minima((grams & ~_PLACE) | at.astype(np.uint64), length - GRAM + 1)[window]
    anchor = (least & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
    count = np.diff(np.append(new, len(owner)))
    start = window[new]
    return owner[new], grams[anchor[new]], tb.span_hash(prefix, start, start + count + length - 1), start - bounds[owner[new]], count


def _segmenter(length: int) -> Callable[[Column], Column]:
    @arrow_udf("array<struct<anchor:long,segment:long,start:int,windows:int>>")
    def segments(text: pa.Array) -> pa.Array:
        runs = [(row + found[0], *found[1:]) for row, data, bounds in tb.blocks(text) for found in [_segments(data, bounds, length)]]
        owner, anchor, segment, start, count = (np.concatenate(x) for x in zip(*runs, strict=True)) if runs else (np.zeros(0, np.int64),) * 5
        items = [pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]
        ends = np.searchsorted(owner, np.arange(len(text) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(items, ["anchor", "segment", "start", "windows"]))

    return segments


def _shard_searcher(length: int) -> Callable[[pa.Table], pa.Table]:
    """Find the repeated windows of all pieces of a shard with one suffix array."""

    def search(shard: pa.Table) -> pa.Table:
        pieces = shard["piece"].combine_chunks().cast(pa.large_binary())
        joined = pa.array([b"\xff".join(pieces.to_pylist()) + b"\xff"], pa.large_binary())  # 0xFF occurs in no UTF-8 text
        text = np.frombuffer(joined.buffers()[2], np.uint8)
        before, shared = common_prefixes(text, suffix_array(text, length), length)
        again = shared >= length
        repeated = again.copy()
        repeated[before[again]] = True

        size = pc.binary_length(pieces).to_numpy()
        start = np.cumsum(size + 1) - size - 1
        windows = size - length + 1
        owner = np.repeat(np.arange(len(size)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = repeated[start[owner] + offset] | shard["copied"].to_numpy()[owner]
        opens = found & np.append(True, ~found[:-1] | (owner[1:] != owner[:-1]))
        closes = found & np.append(~found[1:] | (owner[1:] != owner[:-1]), True)
        of = pa.array(owner[opens])
        return pa.table({"anchor": shard["anchor"].take(of), "segment": shard["segment"].take(of), "first": pa.array(offset[opens].astype(np.int32)), "last": pa.array(offset[closes].astype(np.int32))})

    return search


def _count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The same result for anchors with a crowd of different pieces, by counting windows.

    Equal windows are summed up before the shuffle, so no task gathers a crowd.
    """
    at = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("first")
    windows = pieces.select("anchor", "segment", "copied", "piece", at)
    windows = windows.select("anchor", "segment", "first", "copied", F.md5(F.substring("piece", F.col("first") + 1, F.lit(length))).alias("window"))
    counted = windows.groupBy("window").agg(F.count("*").alias("n"), F.max("copied").alias("any_copied")).where("n > 1 or any_copied").select("window")
    return windows.join(counted, "window").select("anchor", "segment", "first", F.col("first").alias("last"))


def _cutter() -> Callable[..., Column]:
    @arrow_udf("struct<removed:long,spans:long,kept:binary>")
    def cut(text: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        """Take the bytes from each ``first`` to before ``last`` out of a text."""
        out = []
        for t, a, b in zip(text, first, last, strict=True):
            data = np.frombuffer(t.as_buffer(), np.uint8)
            change = np.zeros(len(data) + 2, np.int64)
            np.add.at(change, a.values.to_numpy() + 1, 1)
            np.add.at(change, b.values.to_numpy() + 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            out.append((int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), data[~gone[1:]].tobytes()))
        removed, spans, kept = zip(*out, strict=True) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["removed", "spans", "kept"])

    return cut


def _decoder() -> Callable[[Column], Column]:
    @arrow_udf("string")
    def decode(kept: pa.Array) -> pa.Array:
        return pa.array([k if k is None else k.decode(errors="ignore") for k in kept.to_pylist()], pa.string())

    return decode


def _distinct_texts(docs: DataFrame, text: str, length: int) -> DataFrame:
    """All texts that can hold a passage, one row each, stored in buckets of their key.

    Later joins on the key then leave the texts where they are. Only the returned table
    knows of the buckets; nothing stays in the catalog.
    """
    spark = docs.sparkSession
    name, buckets = f"texts_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.octet_length(text) >= length).groupBy(text_key(text).alias("copy")).agg(F.first(text).alias("text"), F.count("*").alias("copies"))
    texts.write.bucketBy(buckets, "copy").option("path", new_run_dir(spark, "distinct-texts")).option("compression", "zstd").saveAsTable(name)
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay
    return bucketed


def cut_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """The distinct texts of ``docs`` that lose bytes, without their repeated passages.

    A byte goes if it lies in any ``length``-byte string that also starts elsewhere in the
    corpus, in the same or another document; all occurrences go. Returns ``copy`` (the
    text's ``text_key``), ``removed`` (bytes), ``spans`` (maximal removed runs) and ``kept``
    (the other bytes, which may break a character).

    Every window of ``length`` bytes has an anchor, and only windows with equal anchors can
    be equal. Pieces of text around anchors that occur twice or more are collected, equal
    ones once, and dealt by anchor into shards. Each shard's suffix array brings equal
    windows together. Anchors with over ``CROWD`` different pieces, such as the edge of a
    licence text, would overfill a shard; their windows are counted instead.

    Null and short texts lose nothing. Repeated rows count as occurrences. An empty table
    gives an empty one.
    """
    if length < GRAM:
        raise ValueError(f"length must be {GRAM} or more")
    texts = _distinct_texts(docs, text, length)
    segments = stored(texts.select("copy", (F.col("copies") > 1).alias("copied"), F.inline(_segmenter(length)("text"))), "segments")
    shared = segments.groupBy("anchor").agg(F.count("*").alias("n"), F.max("copied").alias("any_copied")).where("n > 1 or any_copied").select("anchor")
    # Stored first, so that a join with a frequent anchor can still be split.
    segments = stored(segments.join(stored(shared, "shared-anchors"), "anchor"), "shared-segments")

    at = F.struct("copy", "start", "windows")
    distinct = segments.groupBy("anchor", "segment").agg(F.min(at).alias("at"), (F.max("copied") | (F.count("*") > 1)).alias("copied"))
    wanted = distinct.groupBy("at.copy").agg(F.collect_list(F.struct("anchor", "segment", "copied", "at.start", "at.windows")).alias("wanted"))
    piece = lambda w: F.struct(w["anchor"].alias("anchor"), w["segment"].alias("segment"), w["copied"].alias("copied"), F.substring(F.col("bytes"), w["start"] + 1, w["windows"] + length - 1).alias("piece"))
    pieces = texts.join(wanted, "copy").select(F.col("text").cast("binary").alias("bytes"), "wanted").select(F.inline(F.transform("wanted", piece)))
    pieces = stored(pieces, "pieces")

    crowds = stored(pieces.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowds")
    shards = (pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0) // SHARD_BYTES + 1
    found = (
        pieces.join(crowds, "anchor", "left_anti")
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_shard_searcher(length), "anchor long, segment long, first int, last int")
        .unionByName(_count_windows(pieces.join(crowds, "anchor"), length))
    )
    runs = (
        segments.join(found, ["anchor", "segment"])
        .groupBy("copy")
        .agg(F.collect_list(F.col("start") + F.col("first")).alias("first"), F.collect_list(F.col("start") + F.col("last") + length).alias("last"))
    )
    return texts.join(runs, "copy").select("copy", _cutter()(F.col("text").cast("binary"), "first", "last").alias("cut")).select("copy", "cut.*")


def drop_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, as in ``cut_repeats``.

    Characters that a cut breaks are dropped. ``n_chars``, if there is such a column,
    counts the characters left. All documents stay, even those with nothing left.
    """
    cut = cut_repeats(docs, text, length).select(F.col("copy").alias("_copy"), _decoder()("kept").alias("_kept"))
    left = docs.withColumn("_copy", text_key(text)).join(cut, "_copy", "left").withColumn(text, F.coalesce("_kept", text))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length(text)))
    return left.select(*docs.columns)
