"""Helpers for running vectorised text processing inside Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import get_binary_buffers

# Vectorised code uses tens of bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def as_text(column: Column | str) -> Column:
    """Coerce the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key(id_column: Column | str, text_column: Column | str) -> Column:
    """Build a 128-bit key for joining results back to their documents, even when ids are null or duplicated."""
    return F.struct(
        F.xxhash64(id_column).alias("id"), F.xxhash64(text_column).alias("text")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`, unless a limit is already configured.

    Spark's default batch of 10,000 documents would be held in memory several times across the JVM and Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of about `slice_bytes`. Texts are never split, so a long one enlarges its slice."""
    _, offsets = get_binary_buffers(texts)
    _, starts = np.unique(offsets[:-1] // slice_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies `func` slice by slice. It must return one value per string or binary input."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in text_slices(batch, slice_bytes):
                yield func(batch[row_slice])
        # Python workers are reused and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(spark)
    return F.arrow_udf(process_batches, result_type)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `df` using `mapInArrow`. The input must have a `text` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", as_text("text")).mapInArrow(process_batches, schema)


def broadcast_with_code(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code, using cloudpickle.

    Each Python worker deserialises it once, so anything the object caches is shared by all tasks on that worker.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: Any) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return cloudpickle.loads, (self._pickled,)
