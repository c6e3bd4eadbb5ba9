"""Many-to-many joins that handle join keys skewed on both sides."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import Lookup, join_lookup
from martwright.runtime import materialize, shuffle_partitions

TILE_ROWS = 256


def join_tiled(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on `key`, splitting each hot key's cross product into tiles of about `tile_rows` rows per side.

    Every pair belongs to exactly one tile. Both sides are read more than once, and must share no column except `key`.
    """
    sides = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    salt_counts = sides.groupBy(key).agg(
        F.expr(f"count_if(is_left) div {tile_rows} + 1 AS _left_parts"),
        F.expr(f"count_if(NOT is_left) div {tile_rows} + 1 AS _right_parts"),
    )
    hot_keys = Lookup.measured(
        salt_counts.filter("_left_parts > 1 OR _right_parts > 1")
    )
    join_keys = [key, "_left", "_right"] if hot_keys.size else [key]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        if hot_keys.size:
            df = join_lookup(df, hot_keys, [key], "left").select(
                *df.columns,
                F.pmod(
                    F.xxhash64(*df.columns), F.expr(f"ifnull({side}_parts, 1)")
                ).alias(side),
                F.expr(
                    f"explode(sequence(0L, ifnull({other_side}_parts, 1) - 1)) AS {other_side}"
                ),
            )
        # The join fans out, so fix the partition count to stop AQE from coalescing based on the small input.
        return df.repartition(shuffle_partitions(df.sparkSession), *join_keys)

    pairs = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left").hint("merge"), join_keys
    )
    return pairs.drop("_left", "_right")


def pair_rows_by_key(df: DataFrame, key: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Pair up distinct rows that share a non-null integer `key`, as structs `a` < `b` of the remaining columns.

    Each pair is returned at least once. Intended for rows that appear under many keys, most of them unique: the input
    is read and shuffled once, and keys that produce the same small group of rows are deduplicated. The pairs of a hot
    key are split into tiles.
    """
    row = F.struct(*df.drop(key).columns)
    sorted_df = (
        df.repartition(key).sortWithinPartitions(key).select(key, row.alias("row"))
    )
    schema = sorted_df.selectExpr(key, "0L AS part", "array(row) AS rows").schema
    chunks = sorted_df.mapInArrow(
        partial(_group_rows_into_tiles, tile_rows=tile_rows), schema.simpleString()
    )
    chunks = materialize(chunks.withColumn("rows", F.sort_array("rows")).distinct())

    chunk_pairs = chunks.join(
        chunks.toDF(key, "other_part", "others").hint("merge"), key
    ).filter("part != other_part")
    tiles = chunks.selectExpr("rows", "rows AS others").union(
        chunk_pairs.select("rows", "others")
    )
    tiles = tiles.repartition(shuffle_partitions(df.sparkSession), "rows", "others")
    return (
        tiles.selectExpr("explode(rows) AS a", "others")
        .selectExpr("a", "explode(others) AS b")
        .filter("a < b")
    )


def _group_rows_into_tiles(
    batches: Iterator[pa.RecordBatch], tile_rows: int
) -> Iterator[pa.RecordBatch]:
    """Group sorted rows by key into chunks of at most `tile_rows`, dropping rows whose key is known to be unique.

    A chunk keeps its key and gets its own `part` number only if other chunks may share the key; else both are null.
    """
    batch_offset = 0
    for batch in filter(len, batches):
        keys = batch[0].to_numpy()
        indices = np.arange(len(batch))
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        group_sizes = np.diff(group_starts, append=len(batch))
        is_single_chunk = group_sizes <= tile_rows
        is_single_chunk[[0, -1]] = False
        selected = np.flatnonzero(
            np.repeat(~is_single_chunk | (group_sizes > 1), group_sizes)
        )
        offsets = np.flatnonzero(
            (indices - np.repeat(group_starts, group_sizes))[selected] % tile_rows == 0
        )
        starts = selected[offsets]
        null_mask = np.repeat(is_single_chunk, group_sizes)[starts]
        chunks = pa.ListArray.from_arrays(
            np.append(offsets, len(selected)).astype(np.int32), batch[1].take(selected)
        )
        columns = [
            pa.array(keys[starts], mask=null_mask),
            pa.array(batch_offset + starts, mask=null_mask),
            chunks,
        ]
        yield pa.record_batch(columns, [batch.schema.names[0], "part", "rows"])
        batch_offset += len(batch)
