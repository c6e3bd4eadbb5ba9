"""Test that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from martwright.plans.analytics.outlets import QUANTILES
from martwright.plans.analytics.queries import (
    approx_active_customers,
    approx_check_quantiles,
)
from martwright.plans.quality.queries import approx_dimension_sizes
from martwright.plans.star.sql import BUILT_STAR_COUNTS
from martwright.schema import DIMENSIONS, RAW_TABLE
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_dimension_sizes(spark, data_dir):
    exact = dict(run_sql(data_dir, BUILT_STAR_COUNTS))
    tables = sorted(dimension.table for dimension in DIMENSIONS)
    expected = [
        (table, exact[RAW_TABLE], approx_estimate(exact[table])) for table in tables
    ]
    assert sorted(collect_rows(approx_dimension_sizes(spark, data_dir))) == expected


def test_active_customers(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT store_country, ['month', 'year', '', 'all'][grouping(year, month) + 1], year, month,
                  count(*), count(DISTINCT customer_key)
           FROM fact_sales JOIN dim_store USING (store_key) JOIN dim_date USING (date_key)
           GROUP BY store_country, ROLLUP (year, month)""",
    )
    estimates = collect_rows(approx_active_customers(spark, data_dir))
    assert len(estimates) == len(exact)
    assert {row[:-1]: row[-1] for row in estimates} == {
        row[:-1]: approx_estimate(row[-1]) for row in exact
    }


def test_check_quantiles(spark, data_dir):
    from_clause = "FROM fact_sales WHERE sale_total_price IS NOT NULL"
    prices = dict(
        run_sql(
            data_dir,
            f"SELECT store_key, list_sort(list(sale_total_price)) {from_clause} GROUP BY ALL",
        )
    )
    stores = approx_check_quantiles(spark, data_dir).collect()
    assert sorted(store.store_key for store in stores) == sorted(prices)
    for store in stores:
        store_prices = prices[store.store_key]
        assert (
            store.priced_sales == len(store_prices)
            and store.p50 <= store.p90 <= store.p99
        )
        for name, q in QUANTILES.items():
            min_rank = math.floor((q - 0.005) * len(store_prices))
            max_rank = math.ceil((q + 0.005) * len(store_prices))
            assert store[name] in store_prices[max(min_rank, 1) - 1 : max_rank]
