"""Score documents for quality by their passages, with attention learned from document labels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillcast.llm import textblocks as tb

PASSAGE_WORDS = 32
HIDDEN = 12
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.full(256, 4)  # bytes of characters beyond ASCII
_KIND[:33] = 3
_KIND[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
_KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KIND[list(b"0123456789")] = 2
_KIND[_MARKS] = 5 + np.arange(len(_MARKS))
FEATURES = 5 + len(_MARKS) + 3


def encode(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of the text that it belongs to.

    A passage has ``PASSAGE_WORDS`` words, and goes on to the next one or the end of its text.
    A text without words has one passage of zeros. Features are shares of letters, digits,
    space and each mark among its bytes, and of short, long and repeated words.
    """
    n_texts = len(bounds) - 1
    start, end, owner = tb.words(data, bounds)
    n_words = np.bincount(owner, minlength=n_texts)
    per_text = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    text = np.repeat(np.arange(n_texts), per_text)
    out = np.zeros((len(text), FEATURES), np.float32)
    if not len(start):
        return out, text
    passage = (np.cumsum(per_text) - per_text)[owner] + (np.arange(len(owner)) - (np.cumsum(n_words) - n_words)[owner]) // PASSAGE_WORDS
    kinds, n = 5 + len(_MARKS), len(text)
    opens = np.append(True, passage[1:] != passage[:-1])
    first = start[opens]
    reach = np.minimum(np.append(first[1:], len(data)), bounds[owner[opens] + 1]) - first
    of_byte = np.repeat(passage[opens], reach)
    at = np.repeat(first - (np.cumsum(reach) - reach), reach) + np.arange(len(of_byte))
    counts = np.bincount(of_byte * kinds + _KIND[data[at]], minlength=n * kinds).reshape(n, kinds)
    out[:, :kinds] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    words = np.maximum(np.bincount(passage, minlength=n), 1)
    hashes = tb.span_hash(tb.prefix_hash(data), start, end)
    order = np.lexsort((hashes, passage))
    again = order[1:][(hashes[order][1:] == hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])]
    for i, which in enumerate((passage[end - start < 4], passage[end - start > 12], passage[again])):
        out[:, kinds + i] = np.bincount(which, minlength=n) / words
    return out, text


class PassageModel:
    """Gated attention over the passages of a text, and a logistic score of their weighted sum."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.spread = mean, spread
        self.weights = [draw(len(mean), HIDDEN), np.zeros(HIDDEN), draw(HIDDEN, HIDDEN), draw(HIDDEN, HIDDEN), draw(HIDDEN), draw(HIDDEN), np.zeros(1)]

    def forward(self, features: np.ndarray, text: np.ndarray) -> tuple:
        """Scores of texts 0, 1, ... whose passages lie together, and the steps towards them."""
        encoder, bias, tone, gate, focus, head, base = self.weights
        first = np.searchsorted(text, np.arange(text[-1] + 1 if len(text) else 0))
        inputs = np.clip((features - self.mean) / self.spread, -8, 8)
        hidden = np.tanh(inputs @ encoder + bias)
        toned, gated = np.tanh(hidden @ tone), 1 / (1 + np.exp(-(hidden @ gate)))
        drawn = (toned * gated) @ focus
        drawn = np.exp(drawn - np.maximum.reduceat(drawn, first)[text]) if len(text) else drawn
        attention = drawn / np.add.reduceat(drawn, first)[text] if len(text) else drawn
        pooled = np.add.reduceat(attention[:, None] * hidden, first) if len(text) else hidden
        score = 1 / (1 + np.exp(-(pooled @ head + base)))
        return score, pooled, attention, toned, gated, hidden, inputs

    def gradient(self, features: np.ndarray, text: np.ndarray, label: np.ndarray, decay: float) -> list[np.ndarray]:
        """Derivatives of the mean log loss by all weights."""
        score, pooled, attention, toned, gated, hidden, inputs = self.forward(features, text)
        encoder, _, tone, gate, focus, head, _ = self.weights
        miss = (score - label) / len(label)
        to_pooled = (miss[:, None] * head)[text]
        pull = (to_pooled * hidden).sum(axis=1)
        to_drawn = attention * (pull - (to_pooled * pooled[text]).sum(axis=1))
        to_toned = to_drawn[:, None] * focus * gated * (1 - toned**2)
        to_gated = to_drawn[:, None] * focus * toned * gated * (1 - gated)
        to_hidden = (attention[:, None] * to_pooled + to_toned @ tone.T + to_gated @ gate.T) * (1 - hidden**2)
        found = [inputs.T @ to_hidden, to_hidden.sum(axis=0), hidden.T @ to_toned, hidden.T @ to_gated, (toned * gated).T @ to_drawn, pooled.T @ miss, miss.sum(keepdims=True)]
        return [g + decay * w for g, w in zip(found, self.weights, strict=True)]

    def fit(self, features: np.ndarray, text: np.ndarray, label: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> PassageModel:
        """Minimise the loss with Adam over all given texts at once."""
        pace, size = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            for i, g in enumerate(self.gradient(features, text, label, decay)):
                pace[i] = 0.9 * pace[i] + 0.1 * g
                size[i] = 0.999 * size[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - rate * (pace[i] / (1 - 0.9**step)) / (np.sqrt(size[i] / (1 - 0.999**step)) + 1e-8)
        return self


def _encoder() -> Callable[[Column], Column]:
    @arrow_udf("binary")
    def features(text: pa.Array) -> pa.Array:
        found = [encode(data, bounds) for _, data, bounds in tb.blocks(text)]
        return pa.array([f[np.searchsorted(of, i) : np.searchsorted(of, i, "right")].tobytes() for f, of in found for i in range(of[-1] + 1)], pa.binary())

    return features


def _scorer(model: PassageModel) -> Callable[[Column], Column]:
    @arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.forward(*encode(data, bounds))[0] for _, data, bounds in tb.blocks(text))]))

    return score


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", max_labels: int = 4000, max_passages: int = 400_000) -> PassageModel:
    """Learn from the texts of labelled documents what marks those with label 1.

    Of the ``labels`` (one row per key) at most ``max_labels`` are used, in the order of a hash
    of the key, and no more once their texts have ``max_passages`` passages; this bounds what
    reaches the driver. Rows with a null key or label are ignored. Without any labels every
    text scores 0.5.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
    known = F.broadcast(known.orderBy(F.xxhash64("_key"), "_key", "_label").limit(max_labels))
    rows = docs.join(known, F.col(key) == F.col("_key")).select("_key", "_label", _encoder()(F.col(text)).alias("features")).orderBy(F.xxhash64("_key"), "_key", "_label", "features").limit(max_labels)
    bags, passages = [], 0
    for r in rows.toLocalIterator():
        bags.append((np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES), r["_label"]))
        passages += len(bags[-1][0])
        if passages >= max_passages:
            break
    if not bags:
        model = PassageModel(np.zeros(FEATURES), np.ones(FEATURES))
        model.weights[5] = np.zeros(HIDDEN)
        return model
    bags, marks = zip(*bags, strict=True)
    features = np.concatenate(bags).astype(np.float64)
    model = PassageModel(features.mean(axis=0), features.std(axis=0) + 0.01)
    return model.fit(features, np.repeat(np.arange(len(bags)), [len(b) for b in bags]), np.array(marks))


def score_quality(docs: DataFrame, model: PassageModel, text: str = "text") -> DataFrame:
    """Add ``score``, the chance of label 1, from 0 to 1.

    Every word of a text lies in one of its passages, which are equally short in texts of
    any length. Null and empty texts are scored as a
    passage without words. Repeated rows get equal scores. An empty table gives an empty one.
    An input column named ``score`` is replaced.
    """
    return docs.withColumn("score", _scorer(model)(F.col(text)))
