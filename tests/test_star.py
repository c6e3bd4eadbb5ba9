"""Tests for building and validating the star schema."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from martwright.errors import MissingKeysError, UnfinishedWriteError
from martwright.functions.text import (
    FINGERPRINT_BYTES,
    fingerprint,
    trim_strings,
    tuple_hash,
)
from martwright.plans.quality.keys import audit_keys
from martwright.plans.star import sql
from martwright.plans.star.build import build_star
from martwright.plans.star.dimensions import build_dimension, conform
from martwright.plans.star.lookup import KeyIndex, look_up_keys
from martwright.plans.star.stored import Star
from martwright.schema import (
    CUSTOMER,
    DATE,
    FACT_TABLE,
    PRODUCT,
    REJECTED_TABLE,
    STAR_SCHEMAS,
    STORE,
)
from martwright.sources.tables import TableFolder, copy_tables, read_raw_sales
from tests.comparing import assert_matches_sql, max_partition_fraction, collect_rows
from tests.fakes import Stopped
from tests.tables import EDGE_CASE_TEXTS, make_df, write_tables


def build_dimension_rows(
    spark, dimension, sales: list[dict], *columns: str
) -> list[tuple]:
    dimension_df = build_dimension(conform(make_df(spark, sales)), dimension).rows
    return sorted(collect_rows(dimension_df.select(dimension.key, *columns)))


def test_trims_only_leading_and_trailing_spaces(spark):
    cases = {
        "  a b ": "a b",
        "\t a": "\t a",
        "a\N{NO-BREAK SPACE} ": "a\N{NO-BREAK SPACE}",
        "  ": "",
        None: None,
    }
    trimmed_df = trim_strings(
        make_df(spark, [(text, 1) for text in cases], "`odd.name` string, number int")
    )
    assert collect_rows(trimmed_df) == [(text, 1) for text in cases.values()]


def test_distinct_tuples_have_distinct_fingerprints(spark):
    tuples = list(product([*EDGE_CASE_TEXTS, "null", '","', "aa"], repeat=2))
    hashes = collect_rows(
        make_df(spark, tuples, "a string, b string").select(
            fingerprint(["a", "b"]), tuple_hash(["a", "b"])
        )
    )
    assert (
        len({bytes(digest) for digest, _ in hashes})
        == len({hash_value for _, hash_value in hashes})
        == len(tuples)
    )
    assert {len(digest) for digest, _ in hashes} == {FINGERPRINT_BYTES}


def test_surrogate_keys_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{FISH}", None]
    sales = [{"store_name": name} for name in [" a ", *reversed(names)]]
    assert build_dimension_rows(spark, STORE, sales, "store_name") == list(
        enumerate(names, start=1)
    )


def test_same_id_with_different_attributes_creates_separate_dimension_rows(spark):
    sales = [{"sale_customer_id": 7, "customer_age": age} for age in (31, 30, 31)]
    assert build_dimension_rows(
        spark, CUSTOMER, sales, "customer_id", "customer_age"
    ) == [(1, 7, 30), (2, 7, 31)]


def test_product_natural_key_includes_supplier(spark):
    sales = [
        {"sale_product_id": 7, "supplier_name": name} for name in (None, "b", "a", "b")
    ]
    assert build_dimension_rows(
        spark, PRODUCT, sales, "product_id", "supplier_key"
    ) == [(1, 7, 1), (2, 7, 2), (3, 7, 3)]


def test_date_dimension_contains_only_dates_with_sales(spark):
    sales = [
        {"sale_date": day} for day in (date(2024, 12, 29), None, date(2024, 2, 29))
    ]
    date_rows = build_dimension_rows(
        spark, DATE, sales, "year", "month", "day", "quarter", "day_of_week"
    )
    assert date_rows == [
        (1, 2024, 2, 29, 1, "Thursday"),
        (2, 2024, 12, 29, 4, "Sunday"),
    ]


@pytest.mark.parametrize("is_stored", [False, True], ids=["just built", "stored"])
def test_key_lookup_spreads_skewed_customer_across_partitions(
    spark_at_scale, tmp_path, is_stored
):
    raw_rows = [
        {"id": i, "sale_customer_id": i % 2000 if i % 3 else -1} for i in range(30_000)
    ]
    sales = conform(
        read_raw_sales(spark_at_scale, write_tables(tmp_path, raw_sales=raw_rows))
    )
    customers = build_dimension(sales, CUSTOMER)
    index = (
        KeyIndex.of_stored(CUSTOMER, customers.rows) if is_stored else customers.index
    )
    keyed_df = look_up_keys(sales, [index], keep=["original_id"])
    assert keyed_df.filter("customer_key = 1").count() == 10_000
    assert max_partition_fraction(keyed_df) < 0.2


def test_failed_strict_build_writes_no_fact_and_rebuild_overwrites_its_output(
    spark, odd_dir, tmp_path
):
    target = TableFolder(spark, str(tmp_path))
    with pytest.raises(MissingKeysError, match=r"2 of 3 sales lack a key \(date 2\)"):
        build_star(
            make_df(
                spark,
                [{"sale_date": date(2024, 1, 1), "store_name": "earlier"}, {}, {}],
            ),
            target,
            True,
        )
    assert not (tmp_path / "fact_sales.parquet").exists()

    build_star(
        read_raw_sales(spark, odd_dir)
        .repartition(5)
        .sortWithinPartitions(F.desc("id")),
        target,
    )
    for dimension, expected_sql in sql.REBUILT_DIMENSIONS.items():
        assert_matches_sql(target.read(dimension.table), odd_dir, expected_sql)
    assert_matches_sql(target.read(FACT_TABLE), odd_dir, sql.FACT_SALES)
    assert_matches_sql(
        target.read(REJECTED_TABLE), odd_dir, "FROM raw_sales WHERE sale_date IS NULL"
    )


def test_failed_strict_rebuild_leaves_star_tables_unchanged(spark, tmp_path):
    target = TableFolder(spark, str(tmp_path))
    valid_sale = {"sale_date": date(2024, 1, 1), "store_name": "North"}
    build_star(make_df(spark, [valid_sale]), target)
    before = {name: collect_rows(target.read(name)) for name in STAR_SCHEMAS}
    with pytest.raises(MissingKeysError):
        build_star(
            make_df(spark, [valid_sale, {"store_name": "Aaa"}]), target, strict=True
        )
    assert {
        name: collect_rows(Star(target).table(name)) for name in STAR_SCHEMAS
    } == before


def test_partially_written_star_is_rejected_until_rebuilt(
    spark, warehouse, stop_before_commit
):
    raw_df = make_df(spark, [{"sale_date": date(2024, 1, 1), "store_name": "North"}])
    stop_before_commit(FACT_TABLE)
    with pytest.raises(Stopped):
        build_star(raw_df, warehouse)
    for reader in (
        Star,
        lambda source: copy_tables(source, TableFolder.scratch(spark), [FACT_TABLE]),
    ):
        with pytest.raises(UnfinishedWriteError, match=FACT_TABLE):
            reader(warehouse)
    build_star(raw_df, warehouse)
    assert Star(warehouse).fact.count() == 1


def test_key_audit_warns_on_invalid_surrogate_key(spark, tmp_path, caplog):
    stores = [{"store_key": key} for key in (1, 1, 2, None)]
    customers = [{"customer_key": key, "customer_id": 5} for key in (1, 2)]
    audit_df = audit_keys(
        Star.in_folder(
            spark, write_tables(tmp_path, dim_store=stores, dim_customer=customers)
        )
    )
    assert sorted(collect_rows(audit_df.filter("NOT is_key"))) == [
        ("dim_customer", "customer_id", 2, 0, 1, 1, False),
        ("dim_store", "store_key", 4, 1, 2, 1, False),
    ]
    assert caplog.messages == [
        "dim_store.store_key is not a key: 1 null rows, 1 repeated values"
    ]
