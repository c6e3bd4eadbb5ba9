"""Global row numbers, dense ranks, running totals and lags, without a single-partition window.

`Window.orderBy(...)` moves every row into one task. Instead, the table is range-partitioned into consecutive *slices*
of its sort order. Each slice is processed by its own task, and the offsets carried over from earlier slices are
computed from one summary row per slice. The slices are checkpointed to shared storage first, so the summary and the
result see the same partition boundaries even if executors are lost in between.

Every operator needs one shuffle. A window over each slice would add a second, because Spark does not know that the data
is already partitioned by slice. Values that depend on the previous row are therefore computed in an Arrow UDF, which
reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import MAX_PREC, Decimal, localcontext
from itertools import accumulate, chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType

from martwright.runtime import (
    PersistFn,
    SizedDataFrame,
    materialize,
    materialize_with_metrics,
)
from martwright.schema import BIGINT, columns

POSITION = "position"

Order = Sequence[Column | str]
Directions = Mapping[str, Callable[[str], Column]]
_ScanFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]

_SLICE = "_slice"
_LOCAL_POSITION = "_place"
_IS_LAST = "_is_last"
_ORIGIN = "_origin"
_PREVIOUS = "_before"
# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_LOCAL_POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order: Order,
    name: str,
    after: int = 0,
    keep: PersistFn = materialize,
) -> SizedDataFrame:
    """Add column `name` with consecutive row numbers in `order`, starting at `after` + 1. Needs one shuffle.

    Tied rows get consecutive numbers. A large group of ties is split by input partition ID, which, unlike a random
    salt, is deterministic across task retries.
    """
    partitioned = (
        df.withColumn(_ORIGIN, F.spark_partition_id())
        .repartitionByRange(*order, _ORIGIN)
        .drop(_ORIGIN)
    )
    indexed = _with_local_positions(partitioned, order)
    indexed, metrics = materialize_with_metrics(
        indexed, keep, size=F.count("*"), several=F.min(_SLICE) < F.max(_SLICE)
    )
    slice_sizes = (
        sorted(indexed.groupBy(_SLICE).count().collect()) if metrics["several"] else []
    )
    row_number = (
        F.col(_LOCAL_POSITION)
        + _sum_of_earlier_slices(slice_sizes, "count", BIGINT)
        + after
    )
    return SizedDataFrame(
        indexed.withColumn(name, row_number).drop(_SLICE, _LOCAL_POSITION),
        metrics["size"],
    )


def rank_rows(df: DataFrame, by: Directions, key: str, name: str) -> DataFrame:
    """Sort `df` and add `name`, the 1-based dense rank, and `position`, the row number with ties broken by `key`.

    `by` maps each ranking column to its sort direction, such as `F.desc`. Because `key` is part of the range
    partitioning, a group of ties of any size can be spread across several slices.
    """
    sort_cols = [direction(column) for column, direction in by.items()]
    slices = _ScannedSlices(
        _scan(df, [*sort_cols, key], list(by), _dense_ranks, name, BIGINT), name, *by
    )

    rank_offsets, last_rank, previous = {}, 0, None
    for first, last in zip(slices.firsts, slices.lasts):
        ties_with_previous = previous is not None and all(
            first[column] == previous[column] for column in by
        )
        rank_offsets[first[_SLICE]] = last_rank - ties_with_previous
        last_rank, previous = rank_offsets[first[_SLICE]] + last[name], last
    return slices.finish(
        {
            name: F.col(name) + _lookup_by_slice(rank_offsets, BIGINT, 0),
            POSITION: slices.position(),
        }
    )


def top_ranked(
    df: DataFrame, by: Directions, key: str, name: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of `rank_rows`, without `position`. Only those rows are sorted globally."""
    sort_cols = [direction(column) for column, direction in by.items()]
    top_rows = df.orderBy(*sort_cols, key).limit(limit)
    return top_rows.withColumn(
        name, F.dense_rank().over(Window.orderBy(*sort_cols)).cast(BIGINT)
    )


def running_total(df: DataFrame, order: Order, amount_col: str, name: str) -> DataFrame:
    """Sort `df` and add `position` and `name`, the cumulative sum of the non-null `amount_col`. Rows must not tie."""
    total_type = df.agg(F.sum(amount_col)).schema[0].dataType
    slices = _ScannedSlices(
        _scan(df, order, [amount_col], _running_sums, name, total_type), name
    )
    offset = _sum_of_earlier_slices(slices.lasts, name, total_type)
    return slices.finish({name: F.col(name) + offset, POSITION: slices.position()})


def with_previous(
    df: DataFrame, order: Order, lag_names: Mapping[str, str]
) -> DataFrame:
    """Sort `df` and add the previous row's values. `lag_names` maps each numeric column to its lag column's name."""
    row_type = columns(**{column: df.schema[column].dataType for column in lag_names})
    lagged = _scan(df, order, list(lag_names), _lag_batches, _PREVIOUS, row_type)
    lags = {
        lag_name: F.col(_PREVIOUS)[column] for column, lag_name in lag_names.items()
    }
    slices = _ScannedSlices(lagged.withColumns(lags).drop(_PREVIOUS), *lag_names)

    def lag_across_slices(column: str) -> Column:
        boundary_values = {
            current[_SLICE]: previous[column]
            for previous, current in pairwise(slices.lasts)
        }
        previous_slice_value = _lookup_by_slice(
            boundary_values, df.schema[column].dataType, None
        )
        return F.when(F.col(_LOCAL_POSITION) == 1, previous_slice_value).otherwise(
            F.col(lag_names[column])
        )

    return slices.finish(
        {lag_name: lag_across_slices(column) for column, lag_name in lag_names.items()}
    )


class _ScannedSlices:
    """A checkpointed `_scan`, with `summary_cols` of each slice's first and last row collected in the same pass."""

    def __init__(self, scanned: DataFrame, *summary_cols: str) -> None:
        summary = F.struct(_SLICE, _LOCAL_POSITION, *summary_cols)
        self._rows, metrics = materialize_with_metrics(
            scanned,
            firsts=F.collect_list(F.when(F.col(_LOCAL_POSITION) == 1, summary)),
            lasts=F.collect_list(F.when(F.col(_IS_LAST), summary)),
        )
        self.firsts: list[Row] = sorted(metrics["firsts"])
        self.lasts: list[Row] = sorted(metrics["lasts"])

    def position(self) -> Column:
        return F.col(_LOCAL_POSITION) + _sum_of_earlier_slices(
            self.lasts, _LOCAL_POSITION, BIGINT
        )

    def finish(self, output_cols: dict[str, Column]) -> DataFrame:
        return self._rows.withColumns(output_cols).drop(
            _SLICE, _LOCAL_POSITION, _IS_LAST
        )


def _with_local_positions(df: DataFrame, order: Order) -> DataFrame:
    position = F.monotonically_increasing_id().bitwiseAND(_LOCAL_POSITION_MASK) + 1
    return df.sortWithinPartitions(*order).withColumns(
        {_SLICE: F.spark_partition_id(), _LOCAL_POSITION: position}
    )


def _scan(
    df: DataFrame,
    order: Order,
    inputs: Sequence[str],
    func: _ScanFunction,
    name: str,
    dtype: DataType,
) -> DataFrame:
    """Range-partition `df` into sorted slices and add `name` by applying `func` to each slice's batches of `inputs`."""

    def scan_and_flag_last_row(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values, next_values in pairwise(chain(func(batches), [None])):
            is_last = np.arange(len(values)) == (
                len(values) - 1 if next_values is None else -1
            )
            yield pa.StructArray.from_arrays([values, is_last], ["value", _IS_LAST])

    scan_udf = F.arrow_udf(
        scan_and_flag_last_row, columns(value=dtype, **{_IS_LAST: BooleanType()})
    )
    scanned = _with_local_positions(df.repartitionByRange(*order), order).withColumn(
        name, scan_udf(F.struct(*inputs))
    )
    return scanned.withColumns(
        {_IS_LAST: F.col(name)[_IS_LAST], name: F.col(name)["value"]}
    )


def _lag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (lagged for _, lagged in _pair_with_previous_rows(batches))


def _dense_ranks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    last_rank = 0
    for batch, lagged in _pair_with_previous_rows(batches):
        is_tie = lagged.is_valid()
        for curr, prev in zip(batch.flatten(), lagged.flatten()):
            is_tie = pc.and_(
                is_tie,
                pc.coalesce(
                    pc.equal(curr, prev), pc.and_(curr.is_null(), prev.is_null())
                ),
            )
        ranks = last_rank + np.cumsum(~is_tie.to_numpy(zero_copy_only=False))
        last_rank = ranks[-1]
        yield pa.array(ranks)


def _running_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute cumulative sums in Python, because Arrow has no cumulative sum for decimals."""
    sums = [0]
    for batch in batches:
        with localcontext(prec=MAX_PREC):
            sums = list(accumulate(batch.field(0).to_pylist(), initial=sums[-1]))
        yield pa.array(sums[1:])


def _pair_with_previous_rows(
    batches: Iterator[pa.Array],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    last_row = None
    for batch in batches:
        yield batch, pa.concat_arrays(
            [pa.nulls(1, batch.type) if last_row is None else last_row, batch[:-1]]
        )
        last_row = batch[-1:]


def _sum_of_earlier_slices(
    summaries: Sequence[Row], measure: str, data_type: DataType
) -> Column:
    offsets: dict[int, int | Decimal] = {}
    total = 0
    with localcontext(prec=MAX_PREC):
        for summary in summaries:
            offsets[summary[_SLICE]] = total
            total += summary[measure]
    return _lookup_by_slice(offsets, data_type, 0)


def _lookup_by_slice(
    values: Mapping[int, Any], data_type: DataType, default: Any
) -> Column:
    """Look up the numeric value for each row's slice in a constant array, passed to Spark as one string literal."""
    if not values:
        return F.lit(default).cast(data_type)
    values_csv = ",".join(
        str(values.get(index, default)) for index in range(max(values) + 1)
    )
    return F.get(
        F.split(F.lit(values_csv), ",").try_cast(ArrayType(data_type)), F.col(_SLICE)
    )
