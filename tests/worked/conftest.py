"""Fixtures for running queries against small test datasets."""

import pytest

from parcelyard.plans.directory import get_all_queries
from tests.support.compare import assert_same_rows


@pytest.fixture
def expect(make_shop, quick_plans):
    """Return a helper asserting that a query on the given tables returns exactly the expected rows."""

    def assert_query_result(query_name: str, tables: dict, *expected: tuple) -> None:
        shop = make_shop(**tables)
        assert_same_rows(get_all_queries()[query_name](shop.spark, shop), expected)

    return assert_query_result
