"""Deterministic shuffling into equal-sized shards, with a computable position for every row.

Rows are numbered in key order, a Feistel network permutes the row numbers, and the results are assigned to shards
round-robin. This needs no random number generator or stored permutation, so a retried task produces the same
positions, and a trainer can identify a row from its shard and slot alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import mix64
from martwright.operators.ordering import number_rows
from martwright.runtime import stage

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of `range(size)` determined by `seed` (Black and Rogaway, 2002).

    The network permutes a domain with an even bit width and at most four times `size` values. Out-of-range results
    are permuted again until they are in range (cycle walking), which keeps the mapping bijective.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64)
        return mix64(mix64(seeds) + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"the permutation covers the numbers from 0 to {self.size - 1}"
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns. Slots are contiguous per shard, and shard sizes differ by at most one.

    The row at position `slot * num_shards + shard` has index `FeistelPermutation(row count, seed).backward(...)` in
    ascending `order`, nulls first. Tied rows, including duplicates, get distinct positions in an unspecified order, so
    `order` should distinguish non-identical rows. Content is ignored, so null, empty and long texts each count as one
    row. Empty input gives empty output, and existing `shard` or `slot` columns are overwritten.

    Requires one shuffle. The result is not yet partitioned by shard; `write_shards` does that.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(F.struct(*order).alias("key"), F.struct("*").alias("row"))
    numbered = number_rows(keyed, ["key"], "number", after=-1, keep=stage)
    position = _permutation_udf(FeistelPermutation(numbered.size, seed))("number")
    passthrough_columns = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered.rows.withColumn("position", position).select(
        *passthrough_columns,
        F.expr(f"int(position % {num_shards}) AS shard"),
        F.expr(f"position div {num_shards} AS slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to one new directory per shard, with file names sorting in slot order.

    Slot ranges are written in parallel, so a shard can be much larger than a single task could handle.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _permutation_udf(permutation: FeistelPermutation) -> Callable[[str], Column]:
    def permute(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(indices.to_numpy()))

    return F.arrow_udf(permute, "bigint")
