from __future__ import annotations

import pytest

# Rows made up for the tests: nulls, an empty text, equal rows, and a column that clashes with results.
ODD = """values (1L, 'One two three. Four five six seven eight nine ten.', 'a'), (2L, null, null), (3L, '', 'b'),
    (null, 'No id here, but words.', 'c'), (5L, 'Twice the same row.', 'd'), (5L, 'Twice the same row.', 'd'),
    (6L, concat(repeat('A very long text goes on and on. ', 3000), 'End.'), null)"""


@pytest.fixture(scope="session")
def odd(spark):
    return spark.sql(f"select * from {ODD} as t(doc_id, text, score)")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("doc_id = -1")
