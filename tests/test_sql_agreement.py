"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from cytolake.queries import celltypes, inputs, markers, normalization, qc, reports
from tests.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    pytest.param(getattr(module, name), getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (celltypes, inputs, markers, normalization, qc, reports)
    for name in dir(module)
    if name.islower()
    and hasattr(module, f"{name.upper()}_SQL")
    and getattr(module, name).__module__ == module.__name__
]


@pytest.mark.parametrize("study", ["small_study", "odd_study"])
@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, study, query, sql):
    study_dir = request.getfixturevalue(study)
    result = query(spark, study_dir).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(sql, study_dir))
