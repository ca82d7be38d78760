import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from texts; doc_id counts from 0."""

    def make(texts, source="a"):
        rows = [(i, t, "en", source if isinstance(source, str) else source[i], None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose: ``prose(seed, n)`` has n words."""

    def make(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(["an", "the", "or", "ti", "é", "sh", "ou"]) for _ in range(rng.randint(1, 4))) for _ in range(n))

    return make
