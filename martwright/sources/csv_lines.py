"""Assemble CSV lines into records, using the same rules regardless of file size.

Line 1 of a file is the header. Each later line is one record unless it ends inside a quoted field. A quote opens a
field only at the start of that field. The record then continues to the line where the field closes, with a quote
followed by a comma or the end of the line. If the field is malformed or unterminated, its first line becomes its own
record and parsing resumes on the next line. A malformed record never corrupts adjacent ones, and no text is dropped.

Lines are processed in *chunks* by the task that reads them. A chunk cannot know whether it starts inside a quoted
field, or whether a field left open at its end will close. All four cases are computed, and one summary row per chunk
then determines which applies. Only the lines of records that depend on the outcome are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import Lookup
from martwright.runtime import stage

_QUOTED_TEXT = r'(?:[^"]|"")*'
_ENDS_IN_QUOTES = rf'(?:(?:"{_QUOTED_TEXT}")?(?:[^",][^,]*)?,)*"{_QUOTED_TEXT}'
# Quote state transitions: the first for a line that starts a record, the others for one that starts inside quotes.
_OPENS_QUOTE = rf"\A{_ENDS_IN_QUOTES}\z"
_STAYS_IN_QUOTES = rf'\A{_QUOTED_TEXT}(?:",{_ENDS_IN_QUOTES})?\z'
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)'

_CHUNK_SUMMARY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "leaves": pa.list_(pa.int32()),
        "closes": pa.int32(),
    }
)
_FRAGMENT_SCHEMA = (
    "chunk bigint, place bigint, text binary, numbers array<int>, partial array<boolean>, "
    "summary struct<path: string, start: bigint, leaves: array<int>, closes: int>"
)


def assemble_records(
    lines_df: DataFrame, path_col: Column, files_df: DataFrame
) -> DataFrame:
    """Return the `file_name`, `record_no` and `record_text` of each data record in the text scan `lines_df`.

    `files_df` maps each `path` to its `file_name` and record number `offset`. `path_col` derives the `path` join key
    from the scan's `file_path`.
    """
    scanned_df = lines_df.select(
        F.monotonically_increasing_id().alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    fragments_df = stage(scanned_df.mapInArrow(_split_chunks, _FRAGMENT_SCHEMA))
    chunks = (
        _resolve_chunk_states(fragments_df)
        .withColumn("path", path_col)
        .join(files_df, "path")
    )
    chunks = Lookup.measured(
        chunks.select("chunk", "case", "before", "file_name", "offset")
    )

    numbered_df = fragments_df.join(chunks.side, "chunk").filter(
        "before + numbers[case] > 1"
    )
    numbered_df = numbered_df.withColumn(
        "record_no", F.expr("offset + before + numbers[case]")
    )
    numbered_df = numbered_df.withColumn("text", F.col("text").cast("string"))
    complete_df = numbered_df.filter("NOT partial[case]").select(
        "file_name", "record_no", F.col("text").alias("record_text")
    )
    merged_df = (
        numbered_df.filter("partial[case]")
        .groupBy("file_name", "record_no")
        .agg(concat_ordered_lines("text", "place"))
    )
    return complete_df.union(merged_df)


def concat_ordered_lines(text: str, order: str) -> Column:
    """Return an aggregate that concatenates a group's lines with newlines, sorted by the `order` column."""
    return F.array_join(F.sort_array(F.collect_list(F.struct(order, text)))[text], "\n")


def _resolve_chunk_states(fragments_df: DataFrame) -> DataFrame:
    """Determine each chunk's `case` and the number of records that start `before` it in the same file.

    A chunk either ends in a fixed quote state regardless of its initial state, or preserves or flips that state.
    """
    chunks_df = fragments_df.filter("summary IS NOT NULL").select(
        "chunk", "numbers", "summary.*"
    )
    file_window = Window.partitionBy("path").orderBy("start", "chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = file_window.orderBy(
        F.desc("start"), F.desc("chunk")
    ).rowsBetween(Window.unboundedPreceding, -1)
    last_fixed = F.last(
        F.expr("CASE WHEN leaves[0] = leaves[1] THEN leaves[0] + flips END"), True
    ).over(preceding_window)
    starts_open = (F.zeroifnull(last_fixed) + F.col("flips")) % 2
    return (
        chunks_df.withColumn(
            "flips", F.count_if(F.expr("leaves[0] > leaves[1]")).over(preceding_window)
        )
        .withColumn(
            "case",
            (
                2 * starts_open
                + F.zeroifnull(F.last("closes", True).over(following_window))
            ).cast("int"),
        )
        .withColumn(
            "before",
            F.zeroifnull(F.sum(F.expr("numbers[case]")).over(preceding_window)),
        )
        .withColumnRenamed("path", "file_path")
    )


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_split, line_offset = None, 0
    for batch in batches:
        line_ids, paths, block_starts, lines = batch.columns
        changes = pc.indices_nonzero(
            pc.or_(
                pc.not_equal(paths[1:], paths[:-1]),
                pc.not_equal(block_starts[1:], block_starts[:-1]),
            )
        )
        for start, end in pairwise(
            [0, *(change + 1 for change in changes.to_pylist()), len(batch)]
        ):
            if file_split != (
                file_split := (paths[start].as_py(), block_starts[start].as_py())
            ):
                line_offset = 0
            yield _split_chunk(
                lines[start:end], line_ids[start], *file_split, line_offset
            )
            line_offset += end - start


def _split_chunk(
    lines: pa.Array, chunk_id: pa.Scalar, path: str, block_start: int, line_offset: int
) -> pa.RecordBatch:
    """Return one row per run of lines that share a record in all four cases. The last row holds the chunk summary."""
    opens, stays_open, closes = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (_OPENS_QUOTE, _STAYS_IN_QUOTES, _CLOSES_QUOTE)
    )
    is_header = block_start + line_offset + np.arange(len(lines)) == 0
    opens = opens & ~is_header
    # An open field stays open until the next of these lines, which determines whether its record is well formed.
    terminators = np.flatnonzero(~stays_open)
    next_terminator = np.searchsorted(terminators, np.arange(len(lines) + 1))
    is_open = [
        _compute_quote_states(opens, stays_open | opens & ~closes, starts_open)
        for starts_open in (False, True)
    ]
    will_close = [
        np.append(closes[terminators], closes_later)[next_terminator]
        for closes_later in (False, True)
    ]
    is_continuation = np.column_stack(
        [
            open_mask & close_mask
            for open_mask, close_mask in product(is_open, will_close)
        ]
    )

    bounds = np.append(np.flatnonzero(~is_continuation[:-1].all(axis=1)), len(lines))
    starts = bounds[:-1]
    case_offsets = np.arange(len(bounds)) * 4
    end_states = [int(states[-1]) for states in is_open]
    summary = (
        path,
        block_start,
        end_states,
        int(closes[terminators[0]]) if len(terminators) else None,
    )
    return pa.record_batch(
        {
            "chunk": pa.repeat(chunk_id, len(starts)),
            "place": 2 * block_start + line_offset + starts,
            "text": pc.binary_join(
                pa.ListArray.from_arrays(bounds, lines), pa.scalar(b"\n", lines.type)
            ),
            "numbers": pa.ListArray.from_arrays(
                case_offsets,
                (~is_continuation[starts]).cumsum(axis=0, dtype=np.int32).ravel(),
            ),
            "partial": pa.ListArray.from_arrays(
                case_offsets,
                (is_continuation[starts] | is_continuation[bounds[1:]]).ravel(),
            ),
            "summary": pa.concat_arrays(
                [
                    pa.nulls(len(starts) - 1, _CHUNK_SUMMARY_TYPE),
                    pa.array([summary], _CHUNK_SUMMARY_TYPE),
                ]
            ),
        }
    )


def _compute_quote_states(
    next_if_closed: np.ndarray, next_if_open: np.ndarray, starts_open: bool
) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last, given per-line state transitions."""
    is_fixed = np.append(True, next_if_closed == next_if_open)
    flips = np.append(0, np.cumsum(next_if_closed & ~next_if_open))
    last_fixed = np.maximum.accumulate(np.where(is_fixed, np.arange(len(is_fixed)), 0))
    return (
        np.append(starts_open, next_if_closed)[last_fixed] + flips - flips[last_fixed]
    ) % 2 == 1
