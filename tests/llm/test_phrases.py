import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillcast.llm import phrases as ph


def plain(rows, least, top=2000):
    """The same phrases from counts of everything, in plain Python."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {}
    for (lang, *words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i : i + n])
                inner[part] = max(a, inner.get(part, 0))
    out = {}
    for (lang, *words), a in frequent.items():
        if 100 * inner.get((lang, *words), 0) < 80 * a:
            cuts = [(2000000 * a // (x + y), k, x, y) for k in range(1, len(words)) for x, y in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])]]
            score, _, x, y = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), x, y))
    return sorted((lang, rank, p.decode(), -a, x, y, total[lang], -s) for lang, found in out.items() for rank, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1))


@pytest.fixture()
def rows():
    rng = random.Random(9)
    words = ["the", "old", "Mill", "of", "RIVER", "é", "zß", "stone", "b-c", "'t"]
    texts = []
    for i in range(300):
        parts = [rng.choice([*words, *words[:3], "new york city hall", "new  york\tcity", "in spite of", f"w{i}"]) + rng.choice([" "] * 9 + [". ", ",", "\n", " \t "]) for _ in range(40)]
        texts.append("".join(parts))
    texts += [None, "", " .,", "one", "la " * 70, texts[0], texts[0]]
    return [(t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("sample", [0.3, 0.01])
def test_equals_counts_of_everything(spark, rows, sample):
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("seed", F.lit("clash")).repartition(3)
    assert sorted(map(tuple, ph.collocations(docs, least=20, sample=sample).collect())) == plain(rows, 20)


def test_passes_go_on_until_no_longer_phrase_is_missed(spark, rows, monkeypatch):
    passes, count = [], ph._count
    monkeypatch.setattr(ph, "_count", lambda *a, **b: passes.append(a) or count(*a, **b))
    monkeypatch.setattr(ph, "_propose", lambda *_: ph.HashFilter())  # a sample that shows nothing
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = ph.frequent_phrases(docs, least=20).where("size = 4")
    assert found.count() > 0 and len(passes) == 4


def test_top_and_empty_table(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, ph.collocations(docs, least=20, top=7).collect())) == plain(rows, 20, 7)
    assert ph.collocations(docs.limit(0)).count() == 0
