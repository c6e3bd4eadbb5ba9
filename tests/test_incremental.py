"""Tests that incremental jobs are idempotent, including when rerun after an interruption."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martwright.errors import MissingKeysError
from martwright.plans.incremental import changing, reports, sql
from martwright.plans.incremental.star import append_extract, merge_dimensions
from martwright.schema import (
    DATE,
    FACT_SCHEMA,
    FACT_TABLE,
    PRODUCT,
    REJECTED_TABLE,
    STAR_SCHEMAS,
    STORE,
    SUPPLIER,
)
from martwright.sources.tables import TableFolder, copy_tables, read_raw_sales
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    rows_made,
    collect_rows,
)
from tests.fakes import Stopped
from tests.tables import make_df, write_tables


def test_append_extract_is_idempotent(spark, odd_dir, warehouse, stop_before_commit):
    raw_df = read_raw_sales(spark, odd_dir)
    copy_tables(TableFolder(spark, odd_dir), warehouse, STAR_SCHEMAS)
    stop_before_commit(FACT_TABLE)
    with pytest.raises(Stopped):
        append_extract(raw_df, warehouse, "january")
    for _ in range(2):
        assert_matches_sql(
            append_extract(raw_df, warehouse, "january"), odd_dir, sql.APPENDED_FACT
        )

    assert_matches_sql(
        warehouse.read(FACT_TABLE),
        odd_dir,
        f"FROM fact_sales UNION ALL ({sql.APPENDED_FACT})",
    )
    assert_matches_sql(
        warehouse.read(REJECTED_TABLE),
        odd_dir,
        "FROM raw_sales WHERE sale_date IS NULL",
    )
    leap_day_df = warehouse.read(DATE.table).filter("sale_date = '2024-02-29'")
    assert collect_rows(leap_day_df) == [
        (102, date(2024, 2, 29), 2024, 2, 29, 1, "Thursday")
    ]


def test_append_avoids_fact_scan_and_computes_new_dimension_members_once(
    spark, warehouse, tmp_path
):
    warehouse.replace(
        FACT_TABLE,
        make_df(spark, [{"sales_key": key} for key in range(5000)], FACT_SCHEMA),
    )
    sales = [
        {"id": id_, "sale_date": date(2024, 1, 1), "store_name": str(id_)}
        for id_ in range(100)
    ]
    raw_df = read_raw_sales(spark, write_tables(tmp_path, raw_sales=sales))
    with rows_made(spark, "FileScan|BatchScan") as scan_row_counts, rows_made(
        spark, r"keys=\[store_name"
    ) as agg_row_counts:
        appended_df = append_extract(raw_df, warehouse, "january")
    assert sorted(collect_rows(appended_df.select("sales_key", "original_id"))) == [
        (5000 + id_, id_) for id_ in range(100)
    ]
    assert max(agg_row_counts) == len(sales)
    assert max(scan_row_counts) < 5000


@pytest.mark.parametrize(
    "loads", [[], [[]], [[None]], [[7, None], [None], [3]], [[-5], [], [-9]]]
)
def test_max_stored_key_ignores_nulls_and_empty_loads(spark, warehouse, loads):
    for keys in loads:
        warehouse.append(
            FACT_TABLE,
            make_df(spark, [{"sales_key": key} for key in keys], FACT_SCHEMA),
        )
    original_conf = spark.conf.getAll
    expected = max(
        (key for keys in loads for key in keys if key is not None), default=None
    )
    assert warehouse.greatest(FACT_TABLE, "sales_key") == expected
    assert spark.conf.getAll == original_conf


def test_append_inserts_null_and_duplicate_members_once_and_fails_on_missing_key(
    spark, warehouse
):
    stores = [
        {"store_key": None, "store_name": "keyless"},
        {"store_key": 4, "store_name": "known"},
    ]
    warehouse.replace(STORE.table, make_df(spark, stores * 2, STORE.schema))
    sales = [
        {"sale_date": date(2024, 1, 1), "store_name": name}
        for name in ("keyless", " known", "", None)
    ]
    with pytest.raises(MissingKeysError, match="2 of 8"):
        append_extract(make_df(spark, [*sales, *sales, {}]), warehouse, "january")
    merged_rows = collect_rows(
        warehouse.read(STORE.table).select("store_key", "store_name")
    )
    assert_same_rows(
        merged_rows, [(None, "keyless"), (4, "known")] * 2 + [(5, ""), (6, None)]
    )
    assert collect_rows(warehouse.read(DATE.table).select("date_key", "sale_date")) == [
        (1, date(2024, 1, 1))
    ]
    assert not warehouse.has(FACT_TABLE)


def test_surrogate_keys_are_sequential_and_stable_across_merges(spark, warehouse):
    for suppliers in (["m", None], ["z", " m ", "a"], ["z", " m ", "a"]):
        merge_dimensions(
            make_df(spark, [{"supplier_name": name} for name in suppliers]),
            warehouse,
            [SUPPLIER, PRODUCT],
        )
    suppliers_df = warehouse.read(SUPPLIER.table).select(
        "supplier_key", "supplier_name"
    )
    assert sorted(collect_rows(suppliers_df)) == [
        (1, "m"),
        (2, None),
        (3, "a"),
        (4, "z"),
    ]
    products_df = warehouse.read(PRODUCT.table).select("product_key", "supplier_key")
    assert sorted(collect_rows(products_df)) == [(key, key) for key in range(1, 5)]


def test_late_arriving_row_does_not_overwrite_newer_product(spark, warehouse):
    def upsert(*updates: tuple) -> list[tuple]:
        rows = [
            {
                "sale_product_id": id_,
                "sale_date": date(2024, 1, day),
                "product_quantity": quantity,
            }
            for id_, day, quantity in updates
        ]
        return sorted(
            collect_rows(
                changing.upsert_current_products(make_df(spark, rows), warehouse)
            )
        )

    assert upsert((1, 10, 5), (1, 10, None), (2, 10, 5)) == [
        (1, "inserted"),
        (2, "inserted"),
    ]
    for _ in range(2):
        assert upsert((1, 9, 99), (2, 10, None), (None, 20, 1)) == [
            (1, "kept"),
            (2, "updated"),
        ]
        current_df = changing.read_current_products(warehouse).select(
            "product_id", "product_quantity"
        )
        assert sorted(collect_rows(current_df)) == [(1, 5), (2, None)]


def test_reverting_to_previous_address_creates_new_version(spark, warehouse):
    days = [date(2024, 1, day) for day in (1, 2, 3, 4)]
    sales = [
        {"sale_customer_id": 1, "sale_date": day, "customer_country": country}
        for day, country in zip(days, "aaba")
    ]
    history_df = changing.write_customer_history(make_df(spark, sales), warehouse)
    versions = sorted(
        collect_rows(
            history_df.select(
                "version_no", "customer_country", "valid_from", "valid_to"
            )
        )
    )
    assert versions == [
        (1, "a", days[0], days[2]),
        (2, "b", days[2], days[3]),
        (3, "a", days[3], None),
    ]


def test_late_arriving_sales_update_same_and_next_month_idempotently(spark, warehouse):
    def merge_sales(load_id: str, *sales: tuple[int, int]) -> None:
        rows = [
            {"sale_date": date(2024, month, 1), "sale_total_price": Decimal(price)}
            for month, price in sales
        ]
        reports.merge_into_monthly_report(make_df(spark, rows), warehouse, load_id)

    merge_sales("first", (1, 10), (2, 30))
    merge_sales("late", (1, 5))
    merge_sales("late", (1, 5))
    report_df = reports.read_monthly_report(warehouse).select(
        "month", "avg_order_amount", "revenue_delta", "new_orders"
    )
    assert sorted(collect_rows(report_df)) == [
        (1, Decimal("7.50"), None, 1),
        (2, 30, 15, 0),
    ]


def test_upsert_writes_only_changed_rankings(spark, warehouse):
    old_rows = [(1, None, None, 2), (2, 5, Decimal(5), 1)]
    new_rows = [old_rows[0], (2, 6, Decimal(5), 1), (3, None, None, 2)]
    warehouse.replace(
        reports.RANKINGS_TABLE, make_df(spark, old_rows, reports.RANKINGS_SCHEMA)
    )
    for expected in ([(2, "update"), (3, "insert")], []):
        changes_df = reports.upsert_rankings(
            make_df(spark, new_rows, reports.RANKINGS_SCHEMA), warehouse
        )
        assert (
            sorted(collect_rows(changes_df.select("product_key", "change"))) == expected
        )
        assert sorted(collect_rows(reports.read_rankings(warehouse))) == new_rows
