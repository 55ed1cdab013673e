"""Compare every catalog query that has an exact result with a DuckDB or plain Python reference.

Each query runs on the sample feeds, a copy of them with nulls and duplicates, small feeds of
edge-case values, and empty feeds.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cupel.queries.catalog import QUERIES
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, run_sql

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
INEXACT_QUERIES = [
    name for name in QUERIES if name not in (*WITH_SQL, *by_hand.REFERENCE_QUERIES)
]


@pytest.fixture(scope="module", params=["sample", "dirty", "odd", "empty"])
def folder(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    if request.param == "dirty":
        if not Path(data_dir, "odd").exists():
            pytest.skip("the samples come without their dirty copy")
        return f"{data_dir}/odd"
    if request.param == "odd":
        return request.getfixturevalue("odd_folder")
    return made_up.write_feeds(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a (columns, rows) future per selected query, run concurrently as they mostly wait."""

    def run_query(name):
        result_df = QUERIES[name].run(spark, folder)
        return result_df.columns, result_df.collect()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in module_items)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_reference(name, folder, results):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(QUERIES[name].sql, folder)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", by_hand.REFERENCE_QUERIES)
def test_matches_python_reference(name, folder, results):
    _, rows = results[name].result()
    assert_same_rows(rows, by_hand.compute_expected(name, folder))


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_estimates_are_finite(name, results):
    _, rows = results[name].result()
    numbers = [value for row in rows for value in row if isinstance(value, float)]
    assert all(abs(number) < float("inf") for number in numbers)
