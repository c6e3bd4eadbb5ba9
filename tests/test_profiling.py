"""Tests for detecting duplicate sales and writing the deduplicated source data."""

from __future__ import annotations

from decimal import Decimal

from martwright.plans.quality.profiling import DISTINCT_SALES_TABLE, deduplicate_sales
from martwright.schema import RAW_SCHEMA
from martwright.sources.tables import TableFolder, read_raw_sales
from tests.comparing import assert_same_rows, rows_made, collect_rows
from tests.tables import write_tables


def test_only_candidate_duplicates_are_grouped_by_text_columns(spark, tmp_path):
    sales = [{"id": id_, "product_description": f"item {id_}"} for id_ in range(1000)]
    raw_df = read_raw_sales(spark, write_tables(tmp_path, raw_sales=sales + sales[:5]))
    target = TableFolder.scratch(spark)
    with rows_made(spark, r"HashAggregate\(keys=\[.*customer_email") as agg_row_counts:
        duplicates_df = deduplicate_sales(raw_df, target)
    assert max(agg_row_counts) == 5
    assert sorted(collect_rows(duplicates_df.select("id", "copies"))) == [
        (id_, 2) for id_ in range(5)
    ]
    assert sorted(
        sale.id for sale in target.read(DISTINCT_SALES_TABLE, RAW_SCHEMA).collect()
    ) == list(range(1000))


def test_deduplicates_on_all_trimmed_columns_with_null_safe_equality(
    either_spark, tmp_path
):
    similar_sales = [
        {"id": 1, "sale_total_price": Decimal(4), "store_name": name}
        for name in ("a", " a", "a ", "A", "", None)
    ]
    sales = [
        *similar_sales,
        {},
        {},
        {"store_name": "a"},
        {"id": 2, "store_name": " alone "},
    ]
    raw_df = read_raw_sales(
        either_spark, write_tables(tmp_path, raw_sales=sales)
    ).repartition(4)
    target = TableFolder.scratch(either_spark)
    duplicates_df = deduplicate_sales(raw_df, target).select(
        "id", "store_name", "copies", "excess_revenue"
    )
    assert_same_rows(
        collect_rows(duplicates_df), [(1, "a", 3, Decimal(8)), (None, None, 2, None)]
    )
    written_rows = collect_rows(
        target.read(DISTINCT_SALES_TABLE, RAW_SCHEMA).select("id", "store_name")
    )
    assert_same_rows(
        written_rows,
        [
            (1, "a"),
            (1, "A"),
            (1, ""),
            (1, None),
            (None, None),
            (None, "a"),
            (2, "alone"),
        ],
    )
