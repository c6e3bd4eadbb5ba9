"""Exact maximum inner product search with pivot-based pruning (Micó, Oncina and Vidal, 1994).

The pivot table stores each vector's distances to a small, shared set of pivots. By the triangle inequality, the
distance between two vectors is at least the difference between their distances to any pivot.
Since 2 <q, x> = |q|² + |x|² - |q - x|², the largest such difference gives an upper bound on their inner product.
Candidates are scored in descending order of that bound, stopping early once it falls below the k-th best score.

Rows with similar pivot distances form an *inverted list*, whose minimum and maximum distances give a bound for all its
rows. Each query first computes a score threshold (`floor`), the k-th best score around its nearest list. It then probes
only the lists whose bound meets that threshold, so pruned lists are neither probed nor scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martwright.llm.cells import CellLayout, probe_cells
from martwright.llm.tasks import broadcast_with_code
from martwright.llm.vectors import (
    StagedVectors,
    top_k_per_query,
    prune_duplicate_vectors,
    distinct_rows,
    filter_finite_vectors,
    vectors_to_matrix,
    nearest_centre_indices,
    matrix_to_vectors,
)
from martwright.runtime import stage

NUM_PIVOTS = 32
# Number of rows sampled for pivot selection. This also caps the number of inverted lists.
PIVOT_SAMPLE_SIZE = 4096
BLOCK_BYTES = 32 << 20

# Distances are stored as float32. Bounds are widened by a relative tolerance well above its rounding error, and by
# an absolute tolerance equal to the smallest normal float32.
_SLACK = 1e-6
_TINY = float(np.finfo(np.float32).tiny)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = NUM_PIVOTS,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all candidates if there are fewer than `k`.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. Candidates with the same id as the query
    are excluded, and ties are broken by ascending id. Integer vectors get exact integer scores. Pivots and lists are
    fitted on `PIVOT_SAMPLE_SIZE` rows and affect only performance. A task holds at most about `block_bytes` of
    candidates and a similar amount of queries.

    Rows with a null id or vector, or a null or non-finite component, are dropped, as are vectors whose squared norm
    would overflow the score type. Shorter vectors are zero-padded. Duplicate candidates are ranked once per row.
    Queries are deduplicated by id, keeping the lexicographically smallest vector. The result is empty if either input
    is empty. Other columns are ignored.
    """
    inputs = queries, candidates
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    score_type, max_sq_norm = ("bigint", 9e18) if is_integral else ("double", 1e300)
    in_range = (
        F.expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)") < max_sq_norm
    )
    query_vecs, candidate_vecs = (
        filter_finite_vectors(df, id_column, vector_column, score_type).filter(in_range)
        for df in inputs
    )
    query_vecs, candidate_vecs = StagedVectors.staged(
        query_vecs.groupBy("id").agg(F.min("vector").alias("vector"))
    ), StagedVectors.staged(candidate_vecs)

    spark = candidates.sparkSession
    dimensions = max(query_vecs.dimensions, candidate_vecs.dimensions)
    _, sample = candidate_vecs._replace(dimensions=dimensions).sample(PIVOT_SAMPLE_SIZE)
    quantiser = _PivotQuantiser.fit(
        sample.astype(float), pivots, math.isqrt(candidate_vecs.size) // 2 + 1
    )
    index_df = stage(quantiser.place(prune_duplicate_vectors(candidate_vecs.rows, k)))
    assigned_queries = quantiser.place(query_vecs.rows)
    list_bounds = ListBounds.of(index_df, len(quantiser.anchors), pivots)
    layout = CellLayout.of(
        spark, list_bounds.sizes, max(block_bytes // (8 * dimensions + 4 * pivots), 1)
    )

    def select_nearest_list(batch: pa.RecordBatch) -> np.ndarray:
        return batch["list"].to_numpy()[:, None] == np.arange(len(list_bounds.sizes))

    def select_candidate_lists(batch: pa.RecordBatch) -> np.ndarray:
        block = PivotTable.of(batch, dimensions, pivots)
        return list_bounds.upper_bounds(block) >= batch["floor"].to_numpy()[:, None]

    def search_cell(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        blocks = (
            PivotTable.of(rows, dimensions, pivots)
            for rows in (query_rows, candidate_rows)
        )
        return _search_block(*blocks, query_rows["floor"].to_numpy(), k)

    def find_top_k(
        queries_df: DataFrame, select_lists: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        schema = f"query_id bigint, vec_id bigint, score {score_type}"
        matches = probe_cells(
            layout,
            query_vecs._replace(rows=queries_df),
            index_df,
            select_lists,
            search_cell,
            schema,
        )
        return top_k_per_query(matches, k, F.desc("score"))

    no_threshold = F.lit(-math.inf)
    initial_matches = find_top_k(
        assigned_queries.withColumn("floor", no_threshold), select_nearest_list
    )
    thresholds = stage(
        initial_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "double(score) AS floor"
        )
    )
    return find_top_k(
        assigned_queries.join(thresholds, "id", "left").withColumn(
            "floor", F.coalesce("floor", no_threshold)
        ),
        select_candidate_lists,
    )


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = np.zeros((num_pivots, sample.shape[1]))
    min_distances = np.full(len(sample), np.inf)
    for i in range(1, num_pivots if len(sample) else 0):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[i - 1], axis=1)
        )
        pivots[i] = sample[min_distances.argmax()]
    return pivots


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the vector-by-pivot distance matrix. Clipping to the float32 maximum only loosens the bounds."""
    distances = np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )
    return distances.clip(max=np.finfo(np.float32).max).astype(np.float32)


@dataclass(frozen=True)
class _PivotQuantiser:
    """A coarse quantiser that stores the pivots and the pivot distances of each inverted list's centre."""

    pivots: np.ndarray
    anchors: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, pivots: int, num_lists: int) -> _PivotQuantiser:
        pivot_vectors = choose_pivots(sample, pivots)
        return cls(
            pivot_vectors,
            pivot_distances(distinct_rows(sample, num_lists), pivot_vectors).astype(
                float
            ),
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add each vector's pivot `distances`, squared norm (`square`) and assigned inverted `list`."""
        quantiser_bc = broadcast_with_code(df.sparkSession, self)

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pivots = quantiser_bc.value.pivots
            centres = quantiser_bc.value.anchors
            for batch in batches:
                vectors = vectors_to_matrix(batch["vector"], pivots.shape[1]).astype(
                    float
                )
                distances = pivot_distances(vectors, pivots)
                sq_norms = np.square(vectors).sum(axis=1)
                list_ids = nearest_centre_indices(distances.astype(float), centres)
                names = [*batch.schema.names, "distances", "square", "list"]
                yield pa.record_batch(
                    [*batch.columns, matrix_to_vectors(distances), sq_norms, list_ids],
                    names,
                )

        return df.mapInArrow(
            assign_lists,
            f"{df.schema.toDDL()}, distances array<float>, square double, list bigint",
        )


@dataclass(frozen=True)
class PivotTable:
    """A block of vectors with their ids, squared norms and pivot-by-vector distance matrix."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.Table | pa.RecordBatch, dimensions: int, pivots: int
    ) -> PivotTable:
        vectors = vectors_to_matrix(rows["vector"], dimensions)
        sq_norms = rows["square"].to_numpy()
        # For integer vectors this small, every partial sum of an inner product is exactly representable in float32.
        if vectors.dtype.kind == "i" and sq_norms.max(initial=0) < 2**24:
            vectors = vectors.astype(np.float32)
        return cls(
            rows["id"].to_numpy(),
            vectors,
            sq_norms,
            vectors_to_matrix(rows["distances"], pivots).T.copy(),
        )

    def upper_bounds(
        self, query_sq_norm: float, query_distances: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each row's inner product with a query, given its squared norm and distances."""
        lower_bounds, diffs = np.zeros((2, len(self.ids)), np.float32)
        for row_distances, query_distance in zip(self.distances, query_distances):
            np.maximum(
                lower_bounds,
                np.abs(
                    np.subtract(row_distances, query_distance, out=diffs), out=diffs
                ),
                out=lower_bounds,
            )
        return _inner_product_upper_bound(
            self.squares + query_sq_norm, lower_bounds, query_distances.max()
        )

    def best(
        self,
        query: np.ndarray,
        bounds: np.ndarray,
        query_id: int,
        k: int,
        threshold: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top `k` rows scoring at least `threshold`, and the number of rows scored."""
        order = np.flatnonzero((bounds >= threshold) & (self.ids != query_id))
        order = order[np.argsort(-bounds[order])]
        score_dtype = query.dtype if query.dtype == self.vectors.dtype else np.int64
        ids = self.ids[:0]
        scores = np.empty(0, score_dtype)
        num_scored = 0
        while len(rows := order[num_scored : 2 * num_scored + 4 * k]):
            min_score = scores[-1] if len(scores) == k else threshold
            rows = rows[bounds[rows] >= min_score]
            if not len(rows):
                break
            num_scored += len(rows)
            new_scores = np.einsum(
                "ij,j->i",
                self.vectors.take(rows, axis=0),
                query,
                dtype=score_dtype,
                casting="unsafe",
            )
            if len(qualifying := np.flatnonzero(new_scores >= min_score)):
                ids = np.append(ids, self.ids[rows[qualifying]])
                scores = np.append(scores, new_scores[qualifying])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
        return ids, scores, num_scored


@dataclass(frozen=True)
class ListBounds:
    """Per-list pruning statistics: row count, maximum squared norm, and minimum and maximum distance to each pivot."""

    sizes: np.ndarray
    squares: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, index_df: DataFrame, num_lists: int, pivots: int) -> ListBounds:
        agg_exprs = F.count("*"), F.max("square"), F.min("distance"), F.max("distance")
        exploded_df = index_df.select(
            "list", "square", F.posexplode("distances").alias("pivot", "distance")
        )
        pivot_ids, list_ids, *values = (
            column.to_numpy()
            for column in exploded_df.groupBy("pivot", "list").agg(*agg_exprs).toArrow()
        )
        stats = np.zeros((len(agg_exprs), pivots, num_lists))
        stats[:, pivot_ids, list_ids] = values
        return cls(
            stats[0, 0].astype(np.int64), stats[1, 0], *stats[2:].astype(np.float32)
        )

    def upper_bounds(self, queries: PivotTable) -> np.ndarray:
        """Return, for each query and list, an upper bound on the query's inner product with any row in the list."""
        lower_bounds = np.zeros((len(queries.ids), len(self.sizes)), np.float32)
        for min_dist, max_dist, query_dist in zip(
            self.least, self.greatest, queries.distances[:, :, None]
        ):
            np.maximum(
                lower_bounds,
                np.maximum(min_dist - query_dist, query_dist - max_dist),
                out=lower_bounds,
            )
        return _inner_product_upper_bound(
            queries.squares[:, None] + self.squares,
            lower_bounds,
            queries.distances.max(axis=0)[:, None],
        )


def _inner_product_upper_bound(
    sq_norm_sums: np.ndarray, lower_bounds: np.ndarray, max_pivot_dist: np.ndarray
) -> np.ndarray:
    """Bound the inner product of two vectors from their summed squared norms and a lower bound on their distance."""
    safe_lower_bounds = (
        lower_bounds.astype(float) * (1 - _SLACK) - _SLACK * max_pivot_dist - _TINY
    ).clip(0)
    return (sq_norm_sums * (1 + _SLACK) - safe_lower_bounds**2) / 2


def _search_block(
    queries: PivotTable, candidates: PivotTable, thresholds: np.ndarray, k: int
) -> pa.Table:
    score_dtype = np.float64 if queries.vectors.dtype == np.float64 else np.int64
    matches = [(queries.ids[:0], queries.ids[:0], np.empty(0, score_dtype))]
    for row, (query_id, threshold) in enumerate(zip(queries.ids, thresholds)):
        bounds = candidates.upper_bounds(
            queries.squares[row], queries.distances[:, row]
        )
        # Relax the threshold: the rows that set it are rescored, possibly on a CPU that rounds their sums differently.
        relaxed_threshold = threshold - _SLACK * (abs(threshold) + queries.squares[row])
        ids, scores, _ = candidates.best(
            queries.vectors[row], bounds, query_id, k, relaxed_threshold
        )
        matches.append((np.full(len(ids), query_id), ids, scores.astype(score_dtype)))
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )
