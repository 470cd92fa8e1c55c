"""A small documents table with odd rows. All texts are invented for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Row string"


@pytest.fixture(scope="session")
def prose():
    """Different texts of made-up words, the same at each run."""
    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else "".join(
            rng.choices("abcdefgilmnoprstu", k=rng.randint(3, 9))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def table(spark):
    """Build a table of texts; keys count from 0, and a column name clashes with the operators' own."""
    def build(texts):
        rows = [(i, t, "en", "web" if i % 3 else None, 0, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows(spark, prose):
    long = prose(99, 20_000)
    return spark.createDataFrame([
        (None, None, None, None, None, None), (1, None, "en", None, 0, "x"), (2, "", None, "web", 0, None),
        (3, " \n\t ", "xx", "web", 3, "x"), (4, long, "en", "web", 0, "x"), (4, long, "en", "web", 0, "x"),
        (None, "Ünïcödé ✓ \U0001F600", "de", "web", 0, "x")], SCHEMA)
