"""Test that the shuffle is an invertible permutation and produces balanced shards."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright.llm.queries import SHARDS, shuffled_shards
from martwright.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.comparing import assert_same_rows, max_partition_fraction, collect_rows
from tests.fakes import fail_first_attempt
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    read_parquet_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_invertible_at_any_size(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert (np.sort(positions) == indices).all() and (
        permutation.backward(positions) == indices
    ).all()
    with pytest.raises(ValueError):
        permutation.forward(np.array([size]))


def test_positions_are_uncorrelated_across_neighbours_and_seeds():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(10**15, seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(np.corrcoef([first, second, indices, np.roll(first, 1)])[0, 1:]).max()
        < 0.03
    )


def test_shard_and_slot_map_back_to_document(spark, sample_dir):
    docs = sorted(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))
    expected = []
    for position, doc_index in enumerate(
        FeistelPermutation(len(docs)).backward(np.arange(len(docs)))
    ):
        doc_id = docs[doc_index][0]
        encoded = docs[doc_index][1].encode()
        expected.append(
            (
                doc_id,
                len(encoded) + 16,
                zlib.crc32(encoded),
                "rows",
                position % SHARDS,
                position // SHARDS,
            )
        )
    assert_same_rows(
        collect_rows(shuffled_shards(spark, sample_dir).drop("grown_shard")), expected
    )


def test_assignment_is_independent_of_partitioning_and_task_retries(
    spark, spark_at_scale
):
    inputs = spark.range(300), fail_first_attempt(spark_at_scale.range(299, -1, -1, 5))
    assert_same_rows(
        *(collect_rows(assign_shards(df, 7, ["id"], seed=5)) for df in inputs)
    )


def test_edge_case_rows_keep_columns_and_get_unique_positions(spark):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(docs_df, 5)
    assert sorted(row.slot * 5 + row.shard for row in sharded_df.collect()) == list(
        range(len(EDGE_CASE_ROWS))
    )
    assert_same_rows(
        *(collect_rows(df.drop("shard", "slot")) for df in (sharded_df, docs_df))
    )
    assert collect_rows(assign_shards(docs_df.limit(0), 5)) == []


def test_duplicate_rows_do_not_skew_partitions(spark_at_scale):
    df = spark_at_scale.range(0, 800, 1, 8).selectExpr("id div 1000 AS doc_id")
    assert max_partition_fraction(assign_shards(df, 3)) <= 0.25


def test_shard_files_are_ordered_by_slot(spark_at_scale, tmp_path):
    write_shards(
        assign_shards(spark_at_scale.range(200), 2, ["id"]), str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/shard=1/part-*"))
    assert len(files) > 1
    assert [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(100))
