"""Verify that every deterministic analysis matches its reference SQL query."""

import pytest

from farfield.queries import (
    clustering,
    clustering_sql,
    files,
    files_sql,
    frequent,
    frequent_sql,
    grid,
    grid_sql,
    outliers,
    outliers_sql,
    streams,
    streams_sql,
)
from tests.support import (
    assert_tables_equal,
    get_selected_param_values,
    run_concurrently,
)

SQL_MODULE_PAIRS = {
    files: files_sql,
    outliers: outliers_sql,
    grid: grid_sql,
    clustering: clustering_sql,
    frequent: frequent_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in SQL_MODULE_PAIRS.items()
    for name, sql in vars(sql_module).items()
    if name.isupper() and callable(getattr(query_module, name.lower(), None))
]


@pytest.fixture(scope="session")
def results(request, spark, dataset):
    analyses = get_selected_param_values(request, test_result_equals_sql, "analysis")
    return run_concurrently(
        lambda analysis: analysis(spark, dataset.folder).toArrow(), analyses
    )


@pytest.mark.parametrize(("analysis", "sql"), CASES)
def test_result_equals_sql(results, dataset, analysis, sql):
    assert_tables_equal(results[analysis].result(), dataset.table(sql))
