"""Test that every named query with reference SQL returns the same result as that SQL."""

import pytest

from tests.support import assert_matches_sql
from waxledger.queries import discover_queries, get_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, side_by_side, name):
    side_by_side(
        lambda name: assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir),
            data_dir,
            get_reference_sql(QUERIES_WITH_SQL[name]),
        )
    )
