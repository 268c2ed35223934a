"""Each query with reference SQL matches DuckDB row for row on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.helpers import diff, duck_rows, rows_of
from weft.plans import baskets, corpus, files, graph, reference_sql, reference_sql_names, streams

QUERIES = {}
for module in (corpus, graph, baskets, files, streams):
    for name in reference_sql_names():
        if hasattr(module, name) and name not in QUERIES:
            QUERIES[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(QUERIES[name](spark, sf001))
    want = duck_rows(reference_sql(name), sf001)
    assert sum(got.values()) == sum(want.values()), diff(got, want)
    assert got == want, diff(got, want)


def test_every_reference_has_a_query():
    missing = [n for n in reference_sql_names() if n not in QUERIES]
    assert not missing
