import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: nulls, empty and blank texts, repeated rows and texts that differ in white space alone.
ODD_ROWS = [
    (5, "one two\tthree", "en", "b", 13),
    (3, "one two three", "en", "a", 13),
    (9, "one  two \n three", "en", "a", 16),
    (9, "one  two \n three", "en", "a", 16),
    (4, None, "en", "a", None),
    (2, "", None, None, 0),
    (6, " \n\t ", "en", "c", 4),
    (7, " ", "en", "c", 1),
    (None, "one two three", "en", "a", 13),
    (8, "naïve 𝒳 words\x0bhere", "fr", "é", 18),
    (10, "x " * 30_000, "en", "b", 60_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
