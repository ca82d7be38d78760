"""Groups and links against a comparison of all pairs, with copies, near copies and odd texts."""

import random
import re

import pytest

from tillcast.llm import near_duplicates as nd


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text, changes, seed):
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def brute(texts):
    sets = [grams(t) for t in texts]
    near = [[i != j and (a == b or len(a & b) >= 0.8 * len(a | b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j, x in enumerate(row) if x)]) for i, row in enumerate(near)]
    return {i: (group[i], sum(row)) for i, row in enumerate(near)}


@pytest.fixture(scope="module")
def texts(prose):
    out = [None, "", " \n\t", "one two", "one  two", "one two three", "", prose(1, 30_000)]
    out.append(edited(out[-1], 40, 3))
    for seed in range(12):
        base = prose(100 + seed, 120 + 30 * seed)
        out += [base, base, edited(base, 1, seed), edited(base, 2, seed + 50), edited(base, 4, seed + 99), edited(base, 12, seed)]
    return out


@pytest.mark.parametrize("group_sets", [500, 3])
def test_groups_and_links_equal_all_pairs(documents, texts, monkeypatch, group_sets):
    monkeypatch.setattr(nd, "GROUP_SETS", group_sets)
    found = nd.near_duplicates(documents(texts)).collect()
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in found} == brute(texts)


def test_long_chains_are_compared_link_by_link(spark, documents, prose, monkeypatch):
    """Each text shares two thirds of its grams with the next: bands often agree, and no pair is near but the copies."""
    monkeypatch.setattr(nd, "GROUP_SETS", 20)
    compared = []
    parts = nd._parts

    def seen(groups, sets):
        found = parts(groups, sets)
        compared.append(found.groupBy("part").count().selectExpr("sum(count * count)").first()[0])
        return found

    monkeypatch.setattr(nd, "_parts", seen)
    words = prose(9, 60 * 300 + 300).split(" ")
    texts = [" ".join(words[60 * i : 60 * i + 300]) for i in range(300)]
    texts += [edited(t, 1, i) for i, t in enumerate(texts[:40])]
    for n in (100, 300):
        chosen = texts[:n] + texts[300:]
        found = nd.near_duplicates(documents(chosen)).collect()
        assert {r["doc_id"]: (r["class_id"], r["links"]) for r in found} == brute(chosen)
    assert compared[1] < 5 * compared[0]


def test_one_document_of_each_group_stays(documents, texts):
    docs = documents(texts)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for c, _ in brute(texts).values()})


def test_odd_tables(spark, documents):
    assert nd.near_duplicates(documents([])).count() == 0
    assert nd.drop_near_duplicates(documents([])).count() == 0
    rows = spark.createDataFrame([(None, "a b", 1), (None, "a b", 2), (7, "a b", 3), (7, "c", 4), (None, "d", 5)], "doc_id long, text string, grams int")
    found = sorted(((r["doc_id"], r["class_id"], r["links"]) for r in nd.near_duplicates(rows).collect()), key=str)
    assert found == sorted([(None, 7, 2), (None, 7, 2), (7, 7, 2), (7, 7, 0), (None, None, 0)], key=str)
    assert sorted(r["text"] for r in nd.drop_near_duplicates(rows).collect()) == ["a b", "c", "d"]


def test_band_layout_reaches_the_recall():
    bands, rows = nd.band_layout(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999 and bands * rows <= nd.MAX_HASHES
    with pytest.raises(ValueError):
        nd.band_layout(0.1, 0.9999, 8)
