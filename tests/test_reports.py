"""Tests for report edge cases with hand-computed results, and for report query plans."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest

from martwright.errors import ReconciliationError
from martwright.functions.measures import average_sale_amount, sales_revenue
from martwright.operators.joins import BROADCAST_BYTES_SETTING
from martwright.plans.analytics.outlets import estimate_active_customers
from martwright.plans.analytics.queries import sales_cube, top_products_per_category
from martwright.plans.models.categories import forecast_revenue
from martwright.plans.models.recommendations import purchase_history
from martwright.plans.quality.reconciliation import reconcile
from martwright.plans.reports import queries
from martwright.plans.reports.mart import SalesTotals
from martwright.plans.reports.standard import STORE_SALES
from martwright.plans.star.stored import Star
from tests.comparing import (
    executed_plans,
    get_query_plan,
    collect_rows,
    shuffled_columns,
)
from tests.tables import make_df, make_star_tables, write_tables


def make_sale(price: str | None = "1", **overrides) -> dict:
    return {
        "sale_total_price": price and Decimal(price),
        "sale_quantity": 1,
        **overrides,
    }


def test_revenue_is_exact_beyond_64_bits_of_cents(spark):
    price_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN -10000.01 ELSE 9999999999.99 END AS sale_total_price"
    (revenue,) = (
        spark.range(10_000_002).selectExpr(price_expr).agg(sales_revenue()).first()
    )
    assert revenue == Decimal("9999999999.99") * 10**7 - Decimal("10000.01")


def test_averages_round_to_six_decimals_then_to_two(spark):
    expected = {
        ("2.51", 2): "1.26",
        ("-2.51", 2): "-1.26",
        ("49999.60", 10**7): "0.01",
        ("49994.00", 10**7): "0.00",
    }
    totals = [(Decimal(revenue), count) for revenue, count in expected] + [(None, 0)]
    actual_df = make_df(
        spark, totals, "revenue decimal(23, 2), priced_sales bigint"
    ).select(average_sale_amount())
    assert collect_rows(actual_df) == [
        *((Decimal(mean),) for mean in expected.values()),
        (None,),
    ]


def test_revenue_delta_uses_previous_month_with_sales(spark, tmp_path):
    sales = [
        make_sale("5", day=date(2023, 11, 1)),
        make_sale("7", day=date(2024, 3, 1)),
        make_sale(None, day=date(2024, 4, 1)),
    ]
    report = queries.time_sales_report(
        spark, write_tables(tmp_path, **make_star_tables(sales))
    )
    actual_df = report.select(
        "month", "monthly_revenue", "previous_month_revenue", "revenue_delta"
    )
    assert collect_rows(actual_df) == [
        (11, 5, None, None),
        (3, 7, 5, 2),
        (4, None, 7, None),
    ]


def test_country_counts_include_all_registered_customers_and_ties_share_rank(
    spark, tmp_path
):
    countries = {1: "", 2: None, 3: "Peru", 4: "Peru"}
    sales = [
        make_sale("9", customer_key=2),
        make_sale("9", customer_key=3),
        make_sale(None, customer_key=1),
    ]
    customers = [
        {"customer_key": key, "customer_country": country}
        for key, country in countries.items()
    ]
    report = queries.customer_sales_report(
        spark, write_tables(tmp_path, **make_star_tables(sales, dim_customer=customers))
    )
    actual_df = report.select("customer_key", "country_customer_count", "purchase_rank")
    assert collect_rows(actual_df) == [(2, None, 1), (3, 2, 1), (1, 1, 2)]


def test_constant_rating_has_null_correlation_and_unrated_products_rank_worst(
    spark, tmp_path
):
    ratings = {1: Decimal(4), 2: Decimal(4), 3: None}
    products = [
        {"product_key": key, "product_rating": rating, "product_reviews": 10}
        for key, rating in ratings.items()
    ]
    star_tables = make_star_tables(
        [make_sale(product_key=key) for key in (1, 2, 2, 3)], dim_product=products
    )
    actual_df = queries.product_quality_report(
        spark, write_tables(tmp_path, **star_tables)
    ).select(
        "product_key",
        "total_reviews",
        "rating_sales_quantity_correlation",
        "best_rating_rank",
        "worst_rating_rank",
    )
    assert collect_rows(actual_df) == [
        (2, 20, None, 1, 2),
        (1, 10, None, 2, 3),
        (3, 10, None, 3, 1),
    ]


def test_reconciliation_fails_when_report_omits_a_store(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **make_star_tables([make_sale("2", store_key=1), make_sale("3", store_key=2)]),
    )
    report = queries.store_sales_report(spark, data_dir).filter("store_key = 1")
    with pytest.raises(
        ReconciliationError,
        match="has 1 sales worth 2.00, but the mart has 2 worth 5.00",
    ):
        reconcile(Star.in_folder(spark, data_dir), {STORE_SALES: report})


def test_fact_is_not_shuffled_when_dimensions_exceed_broadcast_threshold(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    # Large enough to broadcast the key gaps, but not the keys of any dimension the fact table references.
    session.conf.set(BROADCAST_BYTES_SETTING, "1500")
    plan = get_query_plan(Star.in_folder(session, sample_dir).linked_sales())
    plan_above_fact_scan = plan[: plan.index("Scan parquet")]
    assert (
        "Exchange" not in plan_above_fact_scan
        and "SortMergeJoin" not in plan_above_fact_scan
    )
    assert "LessThanOrEqual(customer_key," in plan


@pytest.mark.parametrize(
    "job, per_sale",
    [
        (purchase_history, "sale_date"),
        (forecast_revenue, "sale_total_price"),
        (estimate_active_customers, "customer_key"),
    ],
)
def test_sales_are_aggregated_before_joining_large_dimension(
    spark, larger_dir, job, per_sale
):
    session = spark.newSession()
    # Only the date dimension fits within these broadcast thresholds.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "6000")
    session.conf.set(BROADCAST_BYTES_SETTING, "6000")
    with executed_plans(session) as plans:
        job(Star.in_folder(session, larger_dir)).collect()
    assert shuffled_columns(plans) and per_sale not in shuffled_columns(plans)


def test_mart_does_not_shuffle_broadcastable_attributes(spark, larger_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    shuffled = shuffled_columns(
        [get_query_plan(queries.sales_mart(session, larger_dir))]
    )
    assert {"customer_country", "product_name"} <= shuffled
    assert not shuffled & {"store_name", "supplier_name", "sale_date"}


def test_reconciliation_fails_when_sales_are_dropped_upstream_of_reports(
    spark, tmp_path, monkeypatch
):
    star = Star.in_folder(
        spark,
        write_tables(
            tmp_path,
            **make_star_tables(
                [make_sale("2", store_key=1), make_sale("3", store_key=2)]
            ),
        ),
    )
    monkeypatch.setattr(
        star, "linked_sales", lambda **_: star.fact.filter("store_key = 1")
    )
    with pytest.raises(ReconciliationError):
        reconcile(star, {STORE_SALES: STORE_SALES.build(SalesTotals(star))})


def test_top_n_query_prunes_columns_and_avoids_global_sort(spark, sample_dir):
    plan = get_query_plan(queries.top_stores(spark, sample_dir))
    string_columns = set(re.findall(r"(\w+):string", plan))
    assert string_columns == {"store_name", "store_city", "store_country"}
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_products_applies_window_group_limit_before_shuffle(
    spark_at_scale, sample_dir
):
    assert "row_number(), 10, Partial" in get_query_plan(
        top_products_per_category(spark_at_scale, sample_dir)
    )


def test_cube_does_not_shuffle_customers_per_grouping_set(spark, sample_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)", get_query_plan(sales_cube(spark, sample_dir))
    )
    assert shuffle_keys and not any(
        "level" in keys and "customer_key" in keys for keys in shuffle_keys
    )


def test_cube_partition_count_scales_with_sales_count(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("martwright.runtime._GROUPS_PER_TASK", 10_000)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(customer_key#\w+, (\d+)\)",
        get_query_plan(sales_cube(spark, sample_dir)),
    )
    assert (
        int(num_partitions) * 10_000
        >= 8 * Star.in_folder(spark, sample_dir).fact.count()
    )
