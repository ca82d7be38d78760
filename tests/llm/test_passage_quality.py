"""Gradients against differences, accuracy on texts the model has not seen, and odd texts."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import passage_quality as pq


def test_gradient():
    rng = np.random.default_rng(0)
    features, text, label = rng.normal(size=(9, pq.FEATURES)), np.array([0, 0, 1, 2, 2, 2, 2, 3, 3]), np.array([0.0, 1, 1, 0])
    model = pq.PassageModel(np.zeros(pq.FEATURES), np.ones(pq.FEATURES))

    def loss():
        score = model.forward(features, text)[0]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    for w, g in zip(model.weights, model.gradient(features, text, label, 0), strict=True):
        for at in [tuple(rng.integers(0, w.shape)) for _ in range(5)]:
            kept, sides = w[at], []
            for step in (1e-5, -1e-5):
                w[at] = kept + step
                sides.append(loss())
            w[at] = kept
            assert (sides[0] - sides[1]) / 2e-5 == pytest.approx(g[at], abs=1e-6)


def test_finds_a_bad_passage_in_texts_it_has_not_seen(documents, prose):
    # Made-up junk: one passage in every third text has marks after each word.
    texts = [prose(i, 100 + i) + (" " + prose(i + 999, 30).replace(" ", "%% ") if i % 3 == 0 else "") + " " + prose(i + 500, 60) for i in range(300)]
    docs = documents(texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = pq.fit_quality(docs, labels.where("doc_id < 200"))
    scored = pq.score_quality(docs, model).where("doc_id >= 200").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in scored]) > 0.97


def test_passages_of_long_texts_are_as_short_as_others(prose):
    long = prose(1, 20_000)
    encoded = [pq.encode(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0] for t in (long, " ".join(long.split(" ")[:320]))]
    assert [len(e) for e in encoded] == [625, 10]
    assert np.array_equal(encoded[0][:9], encoded[1][:9])


def plain_features(text):
    """Features of a text's passages, word by word in plain Python."""
    data = text.encode()
    words = [(m.start(), m.end()) for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    out = []
    for i in range(0, len(words), pq.PASSAGE_WORDS):
        mine = words[i : i + pq.PASSAGE_WORDS]
        end = words[i + pq.PASSAGE_WORDS][0] if i + pq.PASSAGE_WORDS < len(words) else len(data)
        counts = np.bincount(pq._KIND[list(data[mine[0][0] : end])], minlength=5 + len(pq._MARKS))
        spelled = [data[a:b] for a, b in mine]
        shares = [sum(len(w) < 4 for w in spelled), sum(len(w) > 12 for w in spelled), len(spelled) - len(set(spelled))]
        out.append([*(counts / counts.sum()), *(s / len(mine) for s in shares)])
    return np.array(out or [[0.0] * pq.FEATURES])


def test_features_depend_on_nothing_but_the_text(prose):
    texts = [" \n a, B7 é!", prose(3, 100) + "  \n", "\n \n " * 30, "", " " + prose(4, 33), "la " * 40]
    data = "".join(texts).encode()
    encoded, text = pq.encode(np.frombuffer(data, np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)]))
    for i, t in enumerate(texts):
        assert np.allclose(encoded[text == i], plain_features(t), atol=1e-6)


def test_odd_tables(spark, documents, prose):
    docs = documents([None, "", " \n", "one", prose(1, 30_000)])
    model = pq.fit_quality(docs, spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int"))
    assert {r["score"] for r in pq.score_quality(docs, model).collect()} == {0.5}
    model = pq.fit_quality(docs, spark.createDataFrame([(1, 0), (3, 1), (3, 1)], "doc_id long, quality int"))
    scores = [r["score"] for r in pq.score_quality(docs, model).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)
    assert pq.score_quality(documents([]), model).count() == 0
