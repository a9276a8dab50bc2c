"""Test that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from strata.queries.catalog import discover_queries, get_query_sql
from tests.odd_tables import run_sql
from tests.query_cases import SETTINGS_BY_EXPORT
from tests.support import as_multiset

SQL_BY_QUERY = {
    name: get_query_sql(query)
    for name, query in discover_queries().items()
    if get_query_sql(query)
}
# Columns the reference SQL cannot reproduce: scratch paths, free text and race-dependent values.
COLUMNS_NOT_IN_SQL = {
    "backlog_runs": ["ruta_gcs", "error"],
    "overlapping_runs": ["status", "unmerged_keys"],
}


@pytest.mark.parametrize("export", SETTINGS_BY_EXPORT)
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(name, export, exports, query_results):
    expected = run_sql(SQL_BY_QUERY[name], exports[export])
    actual = (
        query_results[name, export]
        .result()
        .drop_columns(COLUMNS_NOT_IN_SQL.get(name, []))
    )
    assert actual.column_names == expected.column_names
    assert as_multiset(actual.to_pylist()) == as_multiset(expected.to_pylist())
