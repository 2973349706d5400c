"""Check that each packaged query with reference SQL matches the result of that SQL in DuckDB."""

import pytest

from tarnworks.reports import discover_queries
from tests import sql_check

QUERIES = {
    name: q
    for name, q in discover_queries().items()
    if sql_check.get_sql_path(q).exists()
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return sql_check.copy_with_nulls_and_duplicates(
        sql_check.data_dir("sf0.01"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="module")
def results(spark, folder, request):
    test_items = [
        item
        for item in request.session.items
        if item.function is test_result_matches_sql
    ]
    selected_names = [item.callspec.params["name"] for item in test_items]
    with sql_check.results_of(
        spark, {name: QUERIES[name] for name in selected_names}, folder
    ) as futures:
        yield futures


def test_every_sql_file_has_matching_query():
    sql_dirs = {
        sql_check.get_sql_path(query).parent for query in discover_queries().values()
    }
    assert {path.stem for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")} == set(
        QUERIES
    )


@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_sql(name, results, folder):
    expected = sql_check.run_sql(
        sql_check.get_sql_path(QUERIES[name]).read_text(), folder
    )
    assert expected.num_rows > 0
    sql_check.assert_same_table(results[name].result(), expected)
