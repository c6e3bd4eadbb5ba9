"""Scratch storage helpers that limit a multi-pass job's disk usage to that of its largest pass."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from martwright.runtime import new_scratch_path
from martwright.sources.file_system import resolve_hadoop_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, path: str | None = None, *partition_by: str) -> DataFrame:
    """Write `rows` to a new Parquet table, clean up the upstream shuffle files and read the table back.

    `path` defaults to a new location in the shared scratch directory.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "staged")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` with `store` in a temporary directory that is deleted when the context exits."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    try:
        yield store(rows, path)
    finally:
        hadoop_path, file_system = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
