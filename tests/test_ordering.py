"""Tests that distributed ordering operators match a global window without collapsing to one partition."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.ordering import (
    number_rows,
    rank_rows,
    running_total,
    top_ranked,
    with_previous,
)
from martwright.runtime import materialize, stage
from tests.comparing import (
    assert_same_rows,
    executed_plans,
    max_partition_fraction,
    collect_rows,
)
from tests.fakes import fail_first_attempt

SORT_ORDER = {"score": F.desc, "grade": F.asc}


def make_scored_df(spark: SparkSession, num_rows: int = 900) -> DataFrame:
    """Build rows with unique IDs, where half tie on score and grade and some have nulls in either column."""
    return spark.range(0, num_rows, 1, 6).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 11 != 0 THEN pmod(hash(id), 40) END AS score",
        "CASE WHEN id % 2 = 0 THEN 'b' WHEN id % 7 != 0 THEN chr(97 + id % 3) END AS grade",
        "CAST(hash(id) AS decimal(23, 2)) * 1000000 + 0.01 AS amount",
    )


@pytest.mark.parametrize("keep", [materialize, stage])
def test_row_numbers_follow_sort_order_from_offset(either_spark, keep):
    df = make_scored_df(either_spark)
    sort_cols = [F.asc_nulls_last("score"), "id"]
    numbered_df, row_count = number_rows(
        df, sort_cols, "number", after=1 << 40, keep=keep
    )
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.orderBy(*sort_cols)) + (1 << 40)
    )
    assert row_count == 900
    assert_same_rows(collect_rows(numbered_df), collect_rows(expected_df))


def test_identical_rows_are_numbered_across_partitions(spark_at_scale):
    numbered_df, _ = number_rows(
        spark_at_scale.range(0, 800, 1, 8).selectExpr("id div 1000 AS same"),
        ["same"],
        "number",
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 801))
    assert max_partition_fraction(numbered_df) <= 0.25


def test_row_numbers_and_count_are_correct_after_task_retries(spark_at_scale):
    numbered_df, row_count = number_rows(
        fail_first_attempt(spark_at_scale.range(0, 300, 1, 3)), [F.desc("id")], "number"
    )
    assert row_count == 300
    assert sorted(collect_rows(numbered_df)) == [
        (value, 300 - value) for value in range(300)
    ]


def test_dense_ranks_are_continuous_and_sorted_across_partitions(either_spark):
    df = make_scored_df(either_spark)
    sort_cols = [F.desc("score"), F.asc("grade")]
    expected_df = df.withColumns(
        {
            "rank": F.dense_rank().over(Window.orderBy(*sort_cols)),
            "position": F.row_number().over(Window.orderBy(*sort_cols, "id")),
        }
    ).orderBy("position")
    assert collect_rows(rank_rows(df, SORT_ORDER, "id", "rank")) == collect_rows(
        expected_df
    )
    assert (
        collect_rows(top_ranked(df, SORT_ORDER, "id", "rank", 25))
        == collect_rows(expected_df.drop("position"))[:25]
    )


def test_rank_running_total_and_lag_shuffle_once_with_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for operator in (
        lambda df: rank_rows(df, SORT_ORDER, "id", "rank"),
        lambda df: running_total(df, ["id"], "amount", "so_far"),
        lambda df: with_previous(df, ["id"], {"score": "before", "id": "id_before"}),
    ):
        with executed_plans(session) as plans:
            actual_df = operator(make_scored_df(session))
        assert "".join(plans).count(") Exchange") == 1
        assert_same_rows(
            collect_rows(actual_df), collect_rows(operator(make_scored_df(spark)))
        )


def test_large_tie_group_is_split_across_partitions(spark_at_scale):
    assert (
        max_partition_fraction(
            rank_rows(make_scored_df(spark_at_scale), SORT_ORDER, "id", "rank")
        )
        < 0.2
    )


def test_running_total_is_exact(spark_at_scale):
    df = make_scored_df(spark_at_scale)
    window = Window.orderBy("score", "id")
    expected_df = df.withColumns(
        {
            "so_far": F.sum("amount").over(window),
            "position": F.row_number().over(window),
        }
    )
    assert_same_rows(
        collect_rows(running_total(df, ["score", "id"], "amount", "so_far")),
        collect_rows(expected_df),
    )


def test_lag_crosses_partition_boundaries(spark_at_scale):
    df = make_scored_df(spark_at_scale)
    expected_df = df.withColumn(
        "before", F.lag("score").over(Window.orderBy("score", "id"))
    )
    assert_same_rows(
        collect_rows(with_previous(df, ["score", "id"], {"score": "before"})),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_ranking_handles_fewer_rows_than_partitions(spark_at_scale, size):
    ranked_df = rank_rows(
        make_scored_df(spark_at_scale, size), SORT_ORDER, "id", "rank"
    )
    assert [row.position for row in ranked_df.collect()] == list(range(1, size + 1))
