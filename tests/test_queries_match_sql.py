"""Compare each named query with its reference SQL, where available."""

from __future__ import annotations

import pytest

from junctura.plans.catalog import QUERIES, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_generated_tables(spark, generated_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, generated_dir), get_reference_sql(name), generated_dir
    )
