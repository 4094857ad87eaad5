"""Made-up rows that every text job has to cope with."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, fp int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, clashing names."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, "the quick brown fox jumps over the lazy dog", "en", "a", 43, "x", 1),
        (1, "the quick brown fox jumps over the lazy dog", "en", "a", 43, "x", 1),
        (2, None, None, None, None, None, None), (3, "", "en", "a", 0, "x", 2), (4, " \t\n ", None, "b", 4, "y", 3),
        (None, "a text without a number of its own", "en", "a", 34, "x", 4), (None, None, None, None, None, None, None),
        (5, long, "en", "a", len(long), "x", 5), (6, long, "en", "b", len(long), "x", 6),
        (7, "äöü   ß x 漢字 \U0001f600", "de", "b", 15, "x", 7),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
