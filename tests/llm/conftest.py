"""Small documents with the oddities that real corpora have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, doc string, id string, node long"


def prose(seed: int, words: int) -> str:
    """Made-up sentences for the tests."""
    pick = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ten", "ru", "sa", "vor", "el", "du", "pin"]
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, repeated rows and ids, and columns named like working ones."""
    base = prose(1, 120)
    texts = [
        (1, base), (2, base.replace(" ", "\n\t ", 5)), (3, base), (3, base), (4, None), (5, ""), (6, " \n"), (None, base), (None, None),
        (7, prose(2, 30_000)), (8, prose(2, 30_000) + " more"), (9, "one"), (10, "One"), (11, "one two"), (12, "é" * 500 + " ß"),
        (13, base + " " + prose(3, 4)), (13, prose(4, 80)),
    ]
    return [(i, text, None, "a" if (i or 0) % 3 else None, None, 7, "doc", "id", 1) for i, text in texts]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def folder(spark, odd_docs, tmp_path) -> str:
    """A corpus folder that holds the odd documents."""
    odd_docs.select("doc_id", "text", "source").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)
