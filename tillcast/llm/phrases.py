"""Find the phrases whose words stand together more often than apart, by Toivonen's sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillcast.llm import textblocks as tb
from tillcast.llm.hash_filter import HashFilter, shipped
from tillcast.llm.store import stored

SAMPLE = 1 / 8
_BASE = np.uint64(tb._BASE)
_PLAIN = np.arange(256, dtype=np.uint8)  # each byte as it counts: lower case, one kind of break
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\v\f\r")] = 10


def _phrases(data: np.ndarray, bounds: np.ndarray, seed: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Words of a run of texts, and for each length the 64-bit names of its phrases.

    The phrase of ``n`` words from word ``i`` on has name ``names[n - 1][i]``, which also depends
    on its text's ``seed``. ``inside`` tells which phrases have no break in them.
    """
    data = _PLAIN[data]
    start, end, owner = tb.words(data, bounds)
    hashes = tb.span_hash(tb.prefix_hash(data), start, end)
    piece = np.cumsum(data == 10)[start] + owner
    names = [tb.mix(hashes + seed[owner])]
    for n in range(1, longest):
        names.append(tb.mix(names[-1][:-1] * _BASE + hashes[n:]))
    inside = [piece[: max(len(piece) - n, 0)] == piece[n:] for n in range(longest)]
    return data, start, end, owner, names, inside


def _admitted(names: list[np.ndarray], inside: list[np.ndarray], proposed: HashFilter) -> list[np.ndarray]:
    """Phrases to count: all words, and whatever consists of two shorter phrases that are proposed."""
    held = [proposed.holds(n) for n in names[:-1]]
    return [inside[0], *(ok & h[:-1] & h[1:] for ok, h in zip(inside[1:], held, strict=True))]


def _blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple]:
    for batch in batches:
        seed = batch["seed"].to_numpy().view(np.uint64)
        for row, data, bounds in tb.blocks(batch["text"]):
            yield batch.slice(row, len(bounds) - 1), *_phrases(data, bounds, seed[row : row + len(bounds) - 1], longest)


def _count(texts: DataFrame, longest: int, least: int, proposed: HashFilter, before: HashFilter | None = None, shortest: int = 1) -> DataFrame:
    """Phrases with ``least`` occurrences or more, of all that ``proposed`` admits and ``before`` did not.

    ``known`` tells if a phrase was proposed itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, before = sent.value
        for *_, names, inside in _blocks(batches, longest):
            wanted = _admitted(names, inside, proposed)
            if before:
                wanted = [new & ~old for new, old in zip(wanted, _admitted(names, inside, before), strict=True)]
            for size, (name, ok) in list(enumerate(zip(names, wanted, strict=True), 1))[shortest - 1 :]:
                found, n = np.unique(name[ok], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.full(len(n), size)), pa.array(n)], ["name", "size", "n"])

    with shipped(texts.sparkSession, (proposed, before)) as sent:
        counted = texts.mapInArrow(count, "name long, size long, n long").groupBy("name", "size").agg(F.sum("n").alias("n"))
        return stored(counted.where(F.col("n") >= least).withColumn("known", _known(sent)("name")), "frequent-phrases")


def _known(sent: Broadcast) -> Callable[[Column], Column]:
    @arrow_udf("boolean")
    def known(name: pa.Array) -> pa.Array:
        return pa.array(sent.value[0].holds(name.to_numpy().view(np.uint64)))

    return known


def _propose(sample: DataFrame, longest: int, least: int) -> HashFilter:
    """Phrases that occur ``least`` times in the sample, found length by length."""
    proposed = HashFilter()
    for size in range(1, longest):
        proposed = proposed.add(_count(sample, size, least, proposed, shortest=size), "name")
    return proposed


def _frequent_names(texts: DataFrame, longest: int, least: int, sample: float) -> HashFilter:
    """A filter that holds the name of every phrase of ``least`` or more occurrences."""
    proposed, before = _propose(texts.sample(sample, seed=11), longest, max(2, int(least * sample / 2))), None
    frequent = HashFilter()
    while True:
        counted = _count(texts, longest, least, proposed, before)
        frequent = frequent.add(counted, "name")
        missed = counted.where((F.col("size") < longest) & ~F.col("known"))
        if missed.isEmpty():
            return frequent
        before, proposed = proposed, proposed.add(missed, "name")


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, sample: float = SAMPLE) -> DataFrame:
    """Every phrase of 1 to ``longest`` words that occurs ``least`` times or more in its language.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``size`` (number of words) and ``n``
    (occurrences, overlapping ones included). A phrase of size 0 counts all words of a language.

    A phrase can only be frequent if its parts are. A sample of the texts proposes phrases.
    A pass over all texts counts these and their border: phrases that weren't proposed, but
    whose parts were. If one from the border turns out frequent, longer phrases around it
    may be too, and a further pass counts those, until no pass finds any. So the result does
    not depend on the sample. These passes count 64-bit names, which no phrase can have
    fewer of than occurrences; a last pass counts the phrases themselves.

    What to count is told by a filter of bounded size. If the corpus outgrows it, more rare
    phrases are counted along, and the result stays the same.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("seed", F.xxhash64("lang"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows, data, start, end, owner, names, inside in _blocks(iter([batch]), longest):
                spelled = tb.slices(np.append(data, np.uint8(32)), start, end + 1)
                at, letters = np.frombuffer(spelled.buffers()[1], np.int64), np.frombuffer(spelled.buffers()[2], np.uint8).copy()
                letters[at[1:] - 1] = 32
                words = pa.array(np.bincount(owner, minlength=len(rows)))
                yield pa.record_batch([rows["lang"], pa.array([""] * len(rows)), pa.array(np.zeros(len(rows), np.int64)), words], columns)
                for size, (name, ok) in enumerate(zip(names, inside, strict=True), 1):
                    mine = np.flatnonzero(ok)
                    mine = mine[sent.value.holds(name[mine])]
                    name, one, n = np.unique(name[mine], return_index=True, return_counts=True)
                    first = mine[one]
                    phrase = tb.slices(letters, at[first], at[first + size] - 1)
                    found.append((name, n, np.full(len(n), size), rows["lang"].take(pa.array(owner[first])), phrase))
            if found:  # add up what the blocks of a batch have in common
                name, n, size, langs, spelled = zip(*found, strict=True)
                _, one, group = np.unique(np.concatenate(name), return_index=True, return_inverse=True)
                n = np.bincount(group, np.concatenate(n), len(one)).astype(np.int64)
                phrase = pa.concat_arrays(spelled).take(pa.array(one)).cast(pa.binary()).cast(pa.string())
                yield pa.record_batch([pa.concat_arrays(langs).take(pa.array(one)), phrase, pa.array(np.concatenate(size)[one]), pa.array(n)], columns)

    columns = ["lang", "phrase", "size", "n"]
    with shipped(docs.sparkSession, _frequent_names(texts, longest, least, sample)) as sent:
        counted = texts.mapInArrow(spell, "lang string, phrase string, size long, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
        return stored(counted.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def _parts(longest: int) -> Column:
    """Each phrase of two or more words inside a longer one."""
    part = lambda at, size: F.when((F.col("size") > size) & (F.col("size") >= at + size), F.array_join(F.slice(F.split("phrase", " "), at + 1, size), " "))
    return F.explode(F.array_compact(F.array(*[part(at, size) for size in range(2, longest) for at in range(longest - size + 1)])))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    A phrase of 2 to ``longest`` words that occurs ``a`` >= ``least`` times is cut in two where
    its parts, with ``l`` and ``r`` occurrences, fit worst: ``score`` is the smallest
    ``floor(2000000 * a / (l + r))``, up to a million for words that never stand apart. The
    first such cut counts. A phrase is left out if a longer one around it has at least
    ``covered`` percent of its occurrences. Ties go to the more frequent phrase, then to the
    smaller one in byte order. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.

    A to Z count as lower case. Phrases don't cross ``. , ; : ! ?`` or line breaks; words are
    separated by spaces and tabs. Null texts are empty, and texts of a null language belong
    to ``und``. Repeated rows count each time. An empty table gives an empty one.
    """
    known = frequent_phrases(docs, text, lang, longest, least, sample)
    exact = lambda factor, n: F.lit(factor).cast("decimal(10,0)") * F.col(n).cast("decimal(20,0)")
    candidates = known.where("size > 1").withColumnRenamed("n", "a")
    around = candidates.where("size > 2").select("lang", "a", _parts(longest).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = candidates.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact(100, "longer") < exact(covered, "a")))

    part = lambda side, n: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', int(k))").alias("left"), F.expr("substring_index(phrase, ' ', int(k - size))").alias("right")
    )
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("doubled", exact(2_000_000, "a")).withColumn("score", F.expr("doubled div (cast(l as decimal(20,0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst")).select("lang", "phrase", "a", "worst.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    total = known.where("size = 0").select("lang", "n")
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
