"""Corpus table readers and fold assignment for the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.file_system import get_size_bytes
from martwright.sources.tables import TableFolder

LABEL_FOLDS = 3

# Spark's minimum split size, and the on-disk text size that justifies a separate task.
_LEAST_SPLIT_BYTES, _TASK_BYTES = 4 << 20, 1 << 20


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text` and any metadata columns."""
    return _read(spark, corpus_dir, "documents")


def read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read `doc_id` and `text` for CPU-heavy work, repartitioning tables that are too small for Spark to split."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = get_size_bytes(spark, TableFolder(spark, corpus_dir).path("documents"))
    return (
        docs.repartition(min(size_bytes // _TASK_BYTES + 1, parallelism))
        if size_bytes < _LEAST_SPLIT_BYTES * parallelism
        else docs
    )


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding` from the embeddings table."""
    return _read(spark, corpus_dir, "embeddings").select("vec_id", "embedding")


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_column: str
) -> DataFrame:
    """Read `doc_id` and `label_column` (aliased to `label`) from the labels table, excluding the holdout fold."""
    return (
        _read(spark, corpus_dir, "labels")
        .filter(~is_held_out(LABEL_FOLDS))
        .select("doc_id", F.col(label_column).alias("label"))
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds` folds. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def _read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(TableFolder(spark, corpus_dir).path(table))
