"""Compare each plan with its equivalent SQL in DuckDB on sample, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens.plans.catalog import PLANS, get_equivalent_sql
from tests.compare import TABLES, assert_matches_sql
from tests.samples import append_rows

WITH_SQL = [name for name in PLANS if get_equivalent_sql(name)]
WITHOUT_SQL = [name for name in PLANS if not get_equivalent_sql(name)]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_rows(data_dir, table, [])
    return data_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_tables, empty_tables):
    """Submit the selected tests' comparisons to a thread pool, since each spends most time blocked."""
    data_dirs = {"odd": odd_tables, "empty": empty_tables}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = request.getfixturevalue("data_root") / "sf0.01"

    def compare(tables: str, name: str) -> int:
        result_df = PLANS[name](spark, str(data_dirs[tables]))
        return assert_matches_sql(
            result_df, get_equivalent_sql(name), data_dirs[tables]
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_plan_matches_equivalent_sql(request, comparisons, tables, name):
    if tables == "sample":
        request.getfixturevalue("data_root")
    row_count = comparisons[request.node].result()
    assert row_count <= 1 if tables == "empty" else row_count > 0


@pytest.mark.parametrize("name", sorted(set(WITHOUT_SQL) - {"exploration_report"}))
def test_plan_returns_no_rows_for_empty_tables(spark, empty_tables, name):
    assert PLANS[name](spark, str(empty_tables)).collect() == []
