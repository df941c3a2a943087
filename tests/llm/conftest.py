"""Small document tables with the odd rows every operator must handle."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, score double, line string, keep_lines string"

#: Made up for the tests: missing ids and texts, blanks only, a repeated row,
#: ties, a very long text and one without any blank.
ODD_ROWS = [
    (1, "The cat sat on the mat and looked at the moon for a long long time.\nShared line.\nIts own line one."),
    (2, "the cat sat on the mat and looked at the moon for a long long time.\nshared line.  \nIts own line one."),
    (3, None),
    (4, ""),
    (5, " \t\n\n  "),
    (6, "word"),
    (6, "word"),
    (7, "ñandú 日本 👍🏽 naïve\r\n" * 3),
    (8, "again and again and again " * 4000),
    (9, "x" * 30_000),
    (None, "A text without an id.\nShared line."),
    (10, "Shared line."),
    (11, "<|endoftext|> is ordinary here, isn't it?  Yes!! 1234 #*$"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, 0.5, "clash", None) for i, text in ODD_ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
