"""Keep or reject documents by rules that vote, weighted by how reliable each proves."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillcast.llm import textblocks as tb

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted", "n_doubled_marks", "n_plain_words"]
ADDED = [*MEASURES, "base_failed", "quality", "kept"]
MIN_WORDS = 50
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTERS = np.isin(np.arange(256), [*b"'-", *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_UPPER = np.isin(np.arange(256), range(65, 91))
_LOWER = np.isin(np.arange(256), range(97, 123))


def _repeats(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of values found twice or more in their text, and of those seen there before."""
    order = np.lexsort((value, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (value[order][1:] == value[order][:-1])
    again, before = np.zeros(len(order), bool), np.zeros(len(order), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def measure(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``MEASURES`` of each text, one row per measure."""
    n = len(bounds) - 1
    per_text = lambda at: np.bincount(np.searchsorted(bounds, at, "right") - 1, minlength=n)
    start, end, owner = tb.words(data, bounds)
    if not len(start):
        return np.zeros((len(MEASURES), n), np.int64)
    prefix = tb.prefix_hash(data)
    running = lambda mask: np.concatenate([[0], np.cumsum(mask)])
    points, upper, lower, letters = running((data & 0xC0) != 0x80), running(_UPPER[data]), running(_LOWER[data]), running(_LETTERS[data])
    lettered = letters[end] - letters[start]

    _, at = tb.windows(hashes := tb.span_hash(prefix, start, end), owner, 3)
    again, _ = _repeats(owner[at], tb.windows(hashes, owner, 3)[0])
    covered = np.zeros(len(start), bool)
    for i in range(3):
        covered[at[again] + i] = True

    line_start = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1])
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end -= data[line_end - 1] == 10
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_owner = np.searchsorted(bounds, line_start, "right") - 1
    _, seen = _repeats(line_owner, tb.span_hash(prefix, line_start, line_end))

    count = lambda mask: np.bincount(owner[mask], minlength=n)
    marks = np.flatnonzero((data[1:] == data[:-1]) & np.isin(data[1:], list(b"!?")))
    return np.stack([
        count(slice(None)),
        np.bincount(owner, points[end] - points[start], minlength=n).astype(np.int64),
        per_text(np.flatnonzero(_SYMBOLS[data])),
        np.bincount(line_owner[seen], minlength=n),
        count(covered),
        np.bincount(line_owner, minlength=n),
        count((upper[end] - upper[start] > 1) & (lower[end] == lower[start])),
        per_text(marks),
        count((lettered > 0) & (lettered >= end - start - 1)),
    ])


def _measurer() -> Callable[[Column], Column]:
    @arrow_udf("struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">")
    def measures(text: pa.Array) -> pa.Array:
        parts = [measure(data, bounds) for _, data, bounds in tb.blocks(text)]
        found = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], MEASURES)

    return measures


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 if it abstains. None rejects alone.

    Most rules know one kind of junk and abstain where they don't see it. Plain words are
    letters with at most one other mark.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    bad_if = lambda seen: F.when(seen, -1).otherwise(0)
    length, plain = F.col("word_chars") / words, F.col("n_plain_words") / words
    return {
        "symbols": bad_if(F.col("n_symbols") / words >= 0.1),
        "repeats": bad_if(F.col("n_repeat_words") / words >= 0.3),
        "lines": bad_if((F.col("n_lines") >= 4) & (F.col("n_dup_lines") / lines >= 0.3)),
        "shouting": bad_if(F.col("n_shouted") / words >= 0.15),
        "marks": bad_if(F.col("n_doubled_marks") / words >= 0.05),
        "word_length": bad_if((length < 2.5) | (length > 15)),
        "plain_words": F.when(plain >= 0.9, 1).when(plain < 0.7, -1).otherwise(0),
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, prior: float = 20.0) -> np.ndarray:
    """Probability that a document with each pattern of votes is good, by expectation-maximisation.

    For good and for bad documents it estimates how often each rule votes each way. The
    prior counts as ``prior`` documents: good ones seldom get a bad vote, bad ones get
    more. It keeps the two classes apart where a corpus has no bad documents.
    """
    if not len(patterns):
        return np.zeros(0)
    votes_are = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    expected = prior * np.array([[0.35, 0.15, 0.5], [0.01, 0.09, 0.9]])
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        chance = []
        for share, start in zip((1 - good, good), expected, strict=True):
            weight = share * counts
            seen = np.einsum("p,prv->rv", weight, votes_are) + start
            rates = seen / seen.sum(axis=1, keepdims=True)
            chance.append(np.log(weight.sum() + prior / 2) + np.einsum("prv,rv->p", votes_are, np.log(rates)))
        good, old = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -700, 700))), good
        if np.abs(good - old).max() < 1e-9:
            break
    return good


def judge_quality(docs: DataFrame, text: str = "text", min_quality: float = 0.5) -> DataFrame:
    """Add the ``MEASURES``, ``base_failed``, ``quality`` and ``kept`` to every document.

    Documents under ``MIN_WORDS`` words, or with over half their words in repeated
    three-word runs, fail the base check. For the others the rules' votes give a
    probability of good quality, which must reach ``min_quality``. Only the counts of
    vote patterns reach the driver, at most 3 to the number of rules.

    Null texts are empty and fail. Repeated rows get equal results. An empty table gives
    an empty one. Input columns named like the added ones are replaced.
    """
    measured = docs.drop(*ADDED).withColumn("_m", _measurer()(F.col(text))).select("*", "_m.*").drop("_m")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = votes()
    pattern = F.concat_ws(",", *rules.values())
    seen = measured.groupBy(pattern.alias("pattern")).count().collect()
    good = fit_votes(np.array([[int(v) for v in r["pattern"].split(",")] for r in seen]), np.array([r["count"] for r in seen], float))
    known = {r["pattern"]: float(g) for r, g in zip(seen, good, strict=True)}
    table = F.from_json(F.lit(json.dumps(known)), "map<string,double>")
    return measured.withColumn("base_failed", failed).withColumn("quality", F.element_at(table, pattern)).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))
