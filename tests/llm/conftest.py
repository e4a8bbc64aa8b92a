"""Small documents with odd rows, shared by the tests of this package."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, score string, quality string"  # extra columns with names the operators use
WORDS = "the river and old house of stone is near a green hill that was in for to with bread water light morning".split()


def prose(seed: int, words: int) -> str:
    """Made-up sentences, the same for a seed."""
    draw = random.Random(seed)
    return ". ".join(" ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ing"]) for _ in range(8))
                     for _ in range(words // 8)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULL, empty, blank, control-character, repeated, tied, non-ASCII and very long texts."""
    texts = [None, "", " \t\n", "one", prose(1, 80), prose(1, 80), "It's 12² İstanbul ΣΑΣ\x1cab <|endoftext|>É", "\x00 é é",
             prose(2, 40_000), prose(3, 80).upper(), "a b c d e f g h " * 30]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)] + [(4, prose(1, 80), "x", "y"), (None, "lost id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
