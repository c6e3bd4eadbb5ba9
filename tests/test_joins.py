"""Tests that lookup joins match plain joins, broadcast only small tables, and salt hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import (
    BROADCAST_BYTES_SETTING,
    Lookup,
    find_hot_keys,
    join_lookup,
    with_group_totals,
)
from martwright.operators.key_sets import measure_keys
from tests.comparing import (
    assert_same_rows,
    max_partition_fraction,
    get_query_plan,
    collect_rows,
)
from tests.tables import make_df


def make_skewed_df(
    spark: SparkSession, num_rows: int, num_partitions: int = 8
) -> DataFrame:
    """Build a DataFrame where about a third of the rows have key 5 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 7 != 0 THEN id % 1000 END AS key"
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(key_expr, "id")


def names(spark: SparkSession) -> DataFrame:
    return spark.range(900).selectExpr("id AS key", "repeat(string(id), 5) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    df = make_skewed_df(either_spark, 3000)
    lookup_df = names(either_spark)
    joined_df = join_lookup(df, Lookup.measured(lookup_df), ["key"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize(
    "columns, partitions",
    [(["key", "id"], 1), (["key"], 64)],
    ids=["one file", "equal rows"],
)
def test_hot_key_is_salted_across_partitions(spark_at_scale, columns, partitions):
    df = make_skewed_df(spark_at_scale, 60_000, partitions).select(*columns)
    assert max_partition_fraction(df.join(names(spark_at_scale), "key", "left")) > 0.33
    assert (
        max_partition_fraction(
            join_lookup(df, Lookup.measured(names(spark_at_scale)), ["key"], "left")
        )
        < 0.2
    )


def test_hot_values_are_detected_independently_per_join_key(spark, monkeypatch):
    monkeypatch.setattr(
        "martwright.operators.joins.shuffle_partitions", lambda _: 20_000
    )
    sales_df = spark.range(6_000_000).selectExpr(
        "id % 1064 AS day", "if(id % 100 = 0, id % 2000, id) AS product"
    )
    salts = find_hot_keys(sales_df, {"day": ["day"], "product": ["product"]})
    assert (len(salts["day"]), len(salts["product"])) == (1064, 20)


def test_long_strings_count_toward_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "100000")
    short_names_df = names(session)
    long_names_df = short_names_df.withColumn("name", F.array(F.repeat("name", 100)))
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(
            make_skewed_df(session, 10), Lookup.measured(short_names_df), ["key"]
        )
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        join_lookup(
            make_skewed_df(session, 10), Lookup.measured(long_names_df), ["key"]
        )
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [5],
        list(range(3, 40)),
        [key for key in range(40) if key % 9],
        [-(1 << 63), 5, 77, (1 << 63) - 1],
    ],
    ids=["none", "one", "range", "gaps", "sparse"],
)
def test_key_set_filter_matches_semi_join(either_spark, keys):
    df = make_skewed_df(either_spark, 300)
    keys_df = make_df(either_spark, [(key,) for key in keys], "key bigint")
    (key_set,) = measure_keys([keys_df])
    expected = [row for row in collect_rows(df) if row[0] in keys]
    assert_same_rows(collect_rows(key_set.keep(df)), expected)
    key_subset = key_set.subset(keys_df.filter("key != 5"))
    assert_same_rows(
        collect_rows(key_subset.keep(df)), [row for row in expected if row[0] != 5]
    )


def test_contiguous_keys_filter_without_join_or_shuffle(spark_at_scale):
    (key_set,) = measure_keys([names(spark_at_scale).select("key")])
    plan = get_query_plan(key_set.keep(make_skewed_df(spark_at_scale, 10)))
    assert "Join" not in plan and "Exchange" not in plan


def test_group_total_is_null_for_null_group_key(either_spark):
    df = make_df(
        either_spark,
        [("a", 1), ("a", 2), ("", 4), (None, 8)],
        "country string, amount int",
    )
    totals_df = with_group_totals(df, ["country"], whole=F.sum("amount"))
    assert_same_rows(
        collect_rows(totals_df), [("a", 1, 3), ("a", 2, 3), ("", 4, 4), (None, 8, None)]
    )
