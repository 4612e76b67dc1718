"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, group_id string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = "changed" + words[i]
    return " ".join(words)


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Texts made up for the tests: copies, near copies, shared passages, empty,
    null, very long and non-ASCII ones."""
    rng = random.Random(5)
    base, passage = sentence(rng, 300), sentence(rng, 60)
    texts: dict[int, str | None] = {i: sentence(rng, rng.randint(1, 200)) for i in range(10, 60)}
    texts |= {1: None, 2: "", 3: " \n\n ", 4: "!!! ???", 5: "Übergröße 猫 naïve\ncafé"}
    texts |= {100: base, 101: base, 102: base.upper(), 103: edited(rng, base, 3), 104: edited(rng, base, 60)}
    texts |= {110 + i: sentence(rng, 40) + "\n" + passage + "\n" + sentence(rng, 40) for i in range(4)}
    texts |= {120: "word " * 30_000, 121: "x" * 300_000, 122: "one line\n" * 50}
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as a table whose extra columns clash with result names."""
    sources = [None, "b", "a", "c", ""]
    rows = [
        (i, t, None if i % 7 == 0 else "xx", sources[i % 5], None if t is None else len(t), "own slot", None)
        for i, t in odd_texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
