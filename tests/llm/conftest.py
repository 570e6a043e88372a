from __future__ import annotations

import pytest

# Made up for the tests.
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "the quick brown fox jumps over the lazy dog near the old river bank today.",
    None,
    "",
    " \n\t ",
    "one",
    "Ünïcode wörds  and\n\nlines 日本 語 <|endoftext|> it's",
    "a b c " * 3000,
    "a b c " * 3000,
]
ODD_SCHEMA = "doc_id long, text string, source string, lang string, place string, score string, n_replaced int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, repeated rows and ids, empty and long texts, and columns with clashing names."""
    rows = [(i if i != 5 else None, t, None if i % 3 == 0 else "s", None, "x", "y", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None,) * 7], ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
