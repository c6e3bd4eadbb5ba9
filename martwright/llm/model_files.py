"""Save and load the arrays of a bounded-size model on any file system that Spark can write to."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write a new Parquet table with each array's `name` and its `content`, serialized in NumPy's `.npy` format."""

    def serialize(array: ArrayLike) -> bytes:
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {"name": list(arrays), "content": list(map(serialize, arrays.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`, keyed by name. Pickle is disabled, so the files cannot execute code."""
    rows = spark.read.parquet(path).collect()
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }
