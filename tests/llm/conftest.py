"""Small document tables made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, start long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from ``(doc_id, text)``, with columns whose names the operators use themselves."""

    def make(rows):
        full = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, len(t or ""), 0.5, 1) for i, t in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def words():
    """A function from a number to that many invented words."""
    source = random.Random(3)
    known = ["".join(source.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(source.randint(2, 9))) for _ in range(400)]
    return lambda count: " ".join(source.choice(known) for _ in range(count))
