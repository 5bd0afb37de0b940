"""Compare every exact query with an independent SQL or brute-force reference implementation on full tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.brute_force import BRUTE_FORCE_QUERIES, brute_force
from tests.support import (
    QUERIES,
    SQL_STATEMENTS,
    as_if_large,
    assert_same_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir(request, tables):
    dataset_name = tables.removesuffix("+large")
    if dataset_name in ("awkward", "empty"):
        return request.getfixturevalue(f"{dataset_name}_dir")
    return str(request.getfixturevalue("data_root") / dataset_name)


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir):
    """Yield a mapping from each selected query name to a future of its columns and rows.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with (
        as_if_large(spark) if tables.endswith("+large") else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_query_matches_reference_sql(tables, data_dir, results, name):
    expected_columns, expected_rows = run_sql(SQL_STATEMENTS[name], data_dir)
    actual_columns, actual_rows = results[name].result()
    assert expected_rows or tables == "empty"
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(tables, data_dir, results, name):
    expected_rows = getattr(brute_force(data_dir), name)
    _, actual_rows = results[name].result()
    assert expected_rows or tables == "empty"
    assert_same_rows(actual_rows, expected_rows)
