"""Shared helpers for both vector searches: input filtering, matrix conversion and top-k ranking."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import Lookup, join_lookup
from martwright.runtime import materialize_with_metrics, stage

_BATCH_ROWS = 1024


class StagedVectors(NamedTuple):
    """A staged DataFrame of `id` and `vector`, with its row count and maximum vector length."""

    rows: DataFrame
    size: int
    dimensions: int

    @classmethod
    def staged(cls, df: DataFrame) -> StagedVectors:
        max_length = F.greatest(F.max(F.size("vector")), F.lit(1))
        df, metrics = materialize_with_metrics(
            df, stage, size=F.count("*"), dimensions=max_length
        )
        return cls(df, **metrics)

    def sample(
        self, size: int, salt: str | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and matrix of up to `size` rows, sampled and ordered by a row hash with an optional `salt`."""
        row_hash = F.shiftrightunsigned(
            F.xxhash64("id", "vector", *([F.lit(salt)] if salt else [])), 1
        )
        candidates_df = self.rows.filter(
            row_hash <= 2.0**63 * (2 * size + 100) / max(self.size, 1)
        )
        sampled = candidates_df.orderBy(row_hash).limit(size).toArrow()
        return sampled["id"].to_numpy(), vectors_to_matrix(
            sampled["vector"], self.dimensions
        )


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str, dtype: str = "double"
) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and only finite vector components."""
    vectors_df = df.select(
        F.col(id_column).cast("bigint"), F.col(vector_column).cast(f"array<{dtype}>")
    ).toDF("id", "vector")
    return vectors_df.filter(F.col("id").isNotNull() & is_finite("vector"))


def is_finite(vector_column: str) -> Column:
    """Return a predicate that is true only for non-null vectors with no null, NaN or infinite components."""
    return F.forall(
        vector_column, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def prune_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be in any query's top `k`, returning `df` itself if there are none to drop.

    Duplicates tie for every query, the smaller id wins ties, and a query excludes at most one id, so only the `k + 1`
    smallest ids matter. Pruning avoids comparing many duplicates with many queries. Shuffles only ids and 128-bit hashes.
    """
    hashed_df = df.withColumns(
        {"high": F.xxhash64("vector"), "low": F.xxhash64(F.lit(1), "vector")}
    )
    rank = F.dense_rank().over(Window.partitionBy("high", "low").orderBy("id"))
    ranked_df = hashed_df.select(
        "high", "low", F.col("id").alias("last_id"), rank.alias("place")
    )
    cutoffs = Lookup.measured(
        ranked_df.filter(F.col("place") == k + 1).drop("place").distinct()
    )
    if not cutoffs.size:
        return df
    return (
        join_lookup(hashed_df, cutoffs, ["high", "low"], "left")
        .filter("id <= ifnull(last_id, id)")
        .select(df.columns)
    )


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dimensions), components.dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = components
    return matrix


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of `vectors_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def distinct_rows(sample: np.ndarray, count: int) -> np.ndarray:
    """Return the first `count` distinct rows of `sample`, or a single zero vector if it is empty."""
    _, first_indices = np.unique(sample, axis=0, return_index=True)
    return (
        sample[np.sort(first_indices)[:count]]
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape `(len(left), len(right))`."""
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )


def nearest_centre_indices(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each vector."""
    batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
    return np.concatenate(
        [squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def top_k_per_query(candidates_df: DataFrame, k: int, order: Column) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the top `k` rows per query. Each task applies this limit too."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
