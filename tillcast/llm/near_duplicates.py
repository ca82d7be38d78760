"""Find documents whose sets of word n-grams are nearly the same."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillcast.llm import textblocks as tb
from tillcast.llm.components import connected
from tillcast.llm.store import stored, text_key

GROUP_SETS = 500
MAX_HASHES = 128
_COLUMNS = 4096


def band_layout(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows of a MinHash signature.

    A pair at ``similarity`` then agrees on a whole band with a chance of ``recall`` or
    more. Of the layouts that need at most ``max_hashes`` hashes it is the one with the
    longest bands, which brings the fewest dissimilar pairs together.
    """
    fits = []
    for rows in range(1, max_hashes + 1):
        chance = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - chance)) if chance < 1 else 1
        if bands * rows <= max_hashes:
            fits.append((bands, rows))
    if not fits:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall} at {similarity}")
    return fits[-1]


def gram_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text: hashes, and where each text's begin.

    A text of fewer than ``size`` words has one gram that holds them all.
    """
    start, end, owner = tb.words(data, bounds)
    hashes = tb.span_hash(tb.prefix_hash(data), start, end)
    n_words = np.bincount(owner, minlength=len(bounds) - 1)
    found = []
    for n in range(1, size + 1):
        mine = slice(None) if n == size else n_words[owner] == n
        grams, at = tb.windows(hashes[mine], owner[mine], n)
        found.append((owner[mine][at], grams * np.uint64(2 * n + 1)))
    owner, grams = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def _sketcher(size: int, bands: int, rows: int) -> Callable[[Column], Column]:
    """A function of a text column: digest of its n-gram set, and a hash for each band."""
    factors = np.random.default_rng(5).integers(1, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def one_run(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grams, at = gram_sets(data, bounds, size)
        has, sums = at[1:] > at[:-1], np.zeros((len(bounds) - 1, 2), np.uint64)
        bucket = np.zeros((len(bounds) - 1, bands), np.uint64)
        if len(grams):
            starts = at[:-1][has]
            sums[has] = np.stack([np.add.reduceat(tb.mix(grams + np.uint64(i)), starts) for i in (1, 2)], axis=1)
            for band, factor in enumerate(factors):
                code = np.zeros(len(starts), np.uint64)
                for f in factor:
                    code = tb.mix(code + np.minimum.reduceat(grams * f, starts))
                bucket[has, band] = code
        return sums, bucket

    @arrow_udf("struct<grams:binary,bands:array<long>>")
    def sketch(text: pa.Array) -> pa.Array:
        runs = [one_run(data, bounds) for _, data, bounds in tb.blocks(text)] or [(np.zeros((0, 2), np.uint64), np.zeros((0, bands), np.uint64))]
        sums, bucket = (np.ascontiguousarray(np.concatenate(x)) for x in zip(*runs, strict=True))
        digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(sums), [None, pa.py_buffer(sums.tobytes())]).cast(pa.binary())
        each = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1) * bands, pa.int32()), pa.array(bucket.view(np.int64).ravel()))
        return pa.StructArray.from_arrays([digests, each], ["grams", "bands"])

    return sketch


def _overlaps(owner: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
    """Number of grams that each two of ``n`` sets share."""
    _, gram, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[shared] = np.arange(len(shared))
    place, common = place[gram], np.zeros((n, n), np.float32)
    for first in range(0, len(shared), _COLUMNS):
        mine = (place >= first) & (place < first + _COLUMNS)
        has = np.zeros((n, min(_COLUMNS, len(shared) - first)), np.float32)
        has[owner[mine], place[mine] - first] = 1
        common += has @ has.T
    return common


def _earlier_bands(sets: pa.Table, lo: int, hi: int) -> np.ndarray:
    """Hashes of the bands before the one whose bucket the rows ``lo`` to ``hi`` form; none for whole clusters."""
    band = sets["band"][lo].as_py()
    if not band:
        return np.zeros((0, hi - lo), np.int64)
    codes = sets["bands"].slice(lo, hi - lo).combine_chunks().flatten().to_numpy()
    return codes.reshape(hi - lo, -1).T[:band]


def _verifier(size: int, similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compare the full n-gram sets of all members of each ``part`` of a table."""

    def links(sets: pa.Table) -> pa.Table:
        sets = sets.combine_chunks().sort_by("part")
        part, side, copies = (sets[c].to_numpy() for c in ("part", "side", "copies"))
        pieces = [gram_sets(data, bounds, size) for _, data, bounds in tb.blocks(sets["text"].combine_chunks())]
        count = np.concatenate([np.diff(at) for _, at in pieces])
        grams, at = np.concatenate([g for g, _ in pieces]), np.concatenate([[0], np.cumsum(count)])
        edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
        linked, root = np.zeros(len(part), np.int64), np.arange(len(part))
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            n = hi - lo
            if n < 2:
                continue
            common = _overlaps(np.repeat(np.arange(n), count[lo:hi]), grams[at[lo] : at[hi]], n)
            total = count[lo:hi]
            near = common >= similarity * (total[:, None] + total[None, :] - common) - 1e-6
            np.fill_diagonal(near, False)
            if side[lo:hi].any():  # two blocks of a large group: each has its own part for pairs inside it
                near &= side[lo:hi][:, None] != side[lo:hi][None, :]
            for codes in _earlier_bands(sets, lo, hi):  # such pairs meet, and count, in that band's bucket
                near &= codes[:, None] != codes[None, :]
            linked[lo:hi] = near @ copies[lo:hi]
            label, old = np.arange(n), None
            while old is None or (label != old).any():
                old, label = label, np.minimum(label, np.where(near, label[None, :], n).min(axis=1))
            root[lo:hi] = lo + label
        return pa.table({"grams": sets["grams"], "links": pa.array(linked), "root": sets["grams"].take(pa.array(root))})

    return links


def _clusters(sets: DataFrame) -> DataFrame:
    """Groups of sets that a chain of equal bands connects; others are left out."""
    banded = sets.select("grams", F.posexplode("bands").alias("band", "code"))
    centres = banded.groupBy("band", "code").agg(F.min("grams").alias("centre"), F.count("*").alias("n")).where("n > 1")
    return connected(banded.join(centres, ["band", "code"]).select(F.col("grams").alias("a"), F.col("centre").alias("b")))


def _groups(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """What is compared with what: ``node``, ``group``, and ``band`` and ``bands`` where a group is one band's bucket.

    A cluster that fits one part is one group. A larger one can be a long chain of texts that
    hardly resemble each other, so it falls into its buckets wherever these hold fewer pairs.
    """
    large = clusters.groupBy("root").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_SETS)
    banded = clusters.join(large, "root").join(sets.select(F.col("grams").alias("node"), "bands"), "node")
    banded = banded.select("root", "n", "node", "bands", F.posexplode("bands").alias("band", "code"))
    buckets = banded.groupBy("root", "n", "band", "code").agg(F.count("*").alias("size")).where("size > 1")
    pairs = F.sum(F.col("size").cast("double") * F.col("size"))
    split = stored(buckets.groupBy("root", "n").agg(pairs.alias("pairs")).where("pairs < double(n) * n").select("root"), "split-clusters")
    whole = clusters.join(split, "root", "left_anti").select("node", F.xxhash64("root").alias("group"), F.lit(None).cast("int").alias("band"), F.lit(None).cast("array<long>").alias("bands"))
    if split.isEmpty():
        return whole
    met = buckets.join(split, "root", "left_semi").select("root", "band", "code")
    return whole.unionByName(banded.join(met, ["root", "band", "code"]).select("node", F.xxhash64("root", "band", "code").alias("group"), "band", "bands"))


def _parts(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of each group, once for every pair of blocks that they take part in."""
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).alias("blocks"))
    members = groups.join(sets.select(F.col("grams").alias("node"), "copies", "copy"), "node").join(blocks, "group")
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return members.select(
        "copy",
        F.col("node").alias("grams"),
        "copies",
        "band",
        "bands",
        F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
        F.when(F.col("own") > F.col("other"), 2).when(F.col("own") < F.col("other"), 1).otherwise(0).alias("side"),
    )


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8, recall: float = 0.9999, size: int = 5) -> DataFrame:
    """Groups and links of near-duplicate documents.

    Returns one row per document: its key, ``copy`` (digest of its text), ``grams`` (digest
    of its n-gram set), ``class_id`` (smallest key of its group), ``links`` (number of other
    documents whose n-gram sets have a Jaccard similarity of ``similarity`` or more) and
    ``kept_copy`` (digest of the one text that stands for the group).

    Documents with equal sets are joined first, so copies never meet as pairs. Texts that
    agree on a MinHash band form clusters; a cluster's texts travel once, and their full
    sets are compared there. Clusters of over ``GROUP_SETS`` sets are compared within each
    band's buckets if that is less work, so a long chain of weakly similar texts costs no more
    than its links. What is still larger is compared in blocks, each pair of blocks in a part
    of its own.

    Null texts count as empty, and texts without words are copies of each other. Texts of
    fewer than ``size`` words are near only to those of the same words. Rows that repeat a
    key stay separate. Null keys are left out of ``class_id`` unless a group has no other.
    An empty table gives an empty one.
    """
    bands, rows = band_layout(similarity, recall)
    sketch = _sketcher(size, bands, rows)
    sketched = stored(docs.select(F.col(key).alias("id"), text_key(text).alias("copy"), sketch(F.col(text)).alias("s")).select("id", "copy", "s.*"), "sketches")
    first = F.struct(F.col("id").isNull(), "id", "copy")
    sets = stored(sketched.groupBy("grams").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by("copy", first).alias("copy"), F.first("bands").alias("bands")), "gram-sets")

    parts = stored(_parts(_groups(stored(_clusters(sets), "clusters"), sets), sets), "cluster-parts")
    tasks = parts.count() // (2 * GROUP_SETS) + 1
    texts = docs.groupBy(text_key(text).alias("copy")).agg(F.first(text).alias("text"))
    compared = stored(
        parts.join(texts, "copy")
        .select(F.pmod("part", F.lit(tasks)).alias("task"), "part", "side", "band", "bands", "grams", "copies", "text")
        .groupBy("task")
        .applyInArrow(_verifier(size, similarity), "grams binary, links long, root binary"),
        "compared-sets",
    )

    groups = connected(compared.select(F.col("grams").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("grams").agg(F.sum("links").alias("near"))
    grouped = stored(
        sets.join(groups.withColumnRenamed("node", "grams"), "grams", "left")
        .join(links, "grams", "left")
        .select("grams", "id", "copy", F.coalesce("root", "grams").alias("root"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "grouped-sets",
    )
    named = grouped.groupBy("root").agg(F.min("id").alias("class_id"), F.min_by("copy", first).alias("kept_copy"))
    named = grouped.join(named, "root").select("grams", "links", "class_id", "kept_copy")
    return sketched.join(named, "grams").select(F.col("id").alias(key), "copy", "grams", "class_id", "links", "kept_copy")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """One document of each group: of the text that stands for it, the one with the smallest key.

    Copies are thinned out before they are shuffled. Options and the treatment of odd
    rows are those of ``near_duplicates``.
    """
    found = near_duplicates(docs, text, key, **options)
    kept = found.select(F.col("kept_copy").alias("_copy")).distinct()
    one_each = docs.groupBy(text_key(text).alias("_copy")).agg(F.min_by(F.struct(*docs.columns), F.col(key)).alias("_row"), F.first(F.struct(*docs.columns)).alias("_any"))
    return one_each.join(kept, "_copy", "left_semi").select(F.coalesce("_row", "_any").alias("_row")).select("_row.*")
