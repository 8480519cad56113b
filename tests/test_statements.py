"""Check each query that has a SQL equivalent against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelyard.plans.directory import get_all_queries, list_sql_queries
from tests.support.compare import assert_matches_sql, get_physical_plan

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# These queries return fixed categories or a grand total, which must appear even for empty input.
NON_EMPTY_STATEMENTS = (
    "flag_change_audit",
    "open_orders_by_flags",
    "revenue_and_vat_rollup",
    "stock_discrepancy_summary",
    "stock_valuation",
)


def check(spark, data_dir, name):
    result = get_all_queries()[name](spark, data_dir)
    assert_matches_sql(result, name, data_dir)
    assert not [
        operator for operator in SLOW_OPERATORS if operator in get_physical_plan(result)
    ]


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    """Run the selected checks concurrently, since one query on small data leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(check, spark, data_dir, name)
        for name in dict.fromkeys(query_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    "name", [*NON_EMPTY_STATEMENTS, "check_updates", "daily_backlog", "send_orders"]
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert_matches_sql(get_all_queries()[name](spark, empty_dir), name, empty_dir)
