"""Approximate nearest neighbour search over inverted lists (IVF), scanned one block of dimensions at a time.

After a shared random rotation, the first d of D dimensions account for about d / D of any squared distance. Each list
is scanned in column blocks (Kuffo, Krippner and Boncz, 2025). After each block, a hypothesis test prunes candidates
whose partial distance is too large to beat the k-th best (Gao and Long, 2023). Exact distances are computed from the
original vectors for the few candidates that pass every test.

Each query probes its nearest list first, then uses the resulting radius to prune its other lists. `cells` bounds the
work per task even if one list holds a third of the rows and receives a third of the queries. Only the original vectors
are stored and shuffled, in their input precision; each task rotates its cell once for all its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from martwright.llm.cells import CellLayout, probe_cells
from martwright.llm.model_files import load_arrays, save_arrays
from martwright.llm.tasks import broadcast_with_code
from martwright.llm.vectors import (
    StagedVectors,
    top_k_per_query,
    prune_duplicate_vectors,
    distinct_rows,
    filter_finite_vectors,
    vectors_to_matrix,
    nearest_centre_indices,
    squared_distances,
)
from martwright.runtime import stage

# The quantiser is fitted on a sample of this many bytes, which also bounds the number of lists.
SAMPLE_BYTES = 16 << 20
CELL_BYTES = 8 << 20
TUNING_QUERIES = 256
TARGET_RECALL = 0.98

_SAMPLE_ROWS_PER_LIST = 8
_LLOYD_STEPS = 10
# Measured as queries * rows * dimensions.
_SCAN_CHUNK_SIZE = 4 << 20
# Tolerance relative to the squared norm, so rounding error from the rotation does not cause exact ties to be pruned.
_TOLERANCE = 1e-12
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Quantiser:
    """Coarse quantiser holding the centroid of each inverted list and the rotation matrix."""

    centroids: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> Quantiser:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).standard_normal((sample.shape[1],) * 2)
        )
        centroids = distinct_rows(sample, num_lists)
        for _ in range(_LLOYD_STEPS):
            labels = nearest_centre_indices(sample, centroids)
            sizes = np.bincount(labels, minlength=len(centroids))[:, None]
            sums = np.zeros_like(centroids)
            np.add.at(sums, labels, sample)
            centroids = np.where(sizes > 0, sums / sizes.clip(1), centroids)
        return cls(centroids, rotation)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, sorted by ascending centroid distance."""
        return squared_distances(vectors, self.centroids).argsort(axis=1, kind="stable")


@dataclass(frozen=True)
class DimensionScan:
    """Scans `block` dimensions at a time. The probability of wrongly pruning a pair decays as exp(-c * caution^2)."""

    block: int = 16
    caution: float = 2.1

    def survivors(
        self, queries: np.ndarray, radii: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs not pruned by the query's radius. Queries and rows must be rotated."""
        dimensions = rows.shape[1]
        offsets = [*range(0, dimensions, self.block), dimensions]
        blocks = [
            (queries[:, start:end].copy(), rows[:, start:end].copy(), end)
            for start, end in pairwise(offsets)
        ]
        limits = radii**2 * (1 + _TOLERANCE) + _TOLERANCE * np.square(queries).sum(
            axis=1
        )

        def get_thresholds(dims_scanned: int) -> np.ndarray:
            return limits * min(
                dims_scanned
                / dimensions
                * (1 + self.caution / math.sqrt(dims_scanned)) ** 2,
                1.0,
            )

        query_block, row_block, dims_scanned = blocks[0]
        partial_sq_dists = squared_distances(query_block, row_block)
        query_idx, row_idx = np.nonzero(
            partial_sq_dists <= get_thresholds(dims_scanned)[:, None]
        )
        partial_sq_dists = partial_sq_dists[query_idx, row_idx]
        for query_block, row_block, dims_scanned in blocks[1:]:
            diffs = query_block.take(query_idx, axis=0) - row_block.take(
                row_idx, axis=0
            )
            partial_sq_dists += np.einsum("ij,ij->i", diffs, diffs)
            in_range = partial_sq_dists <= get_thresholds(dims_scanned)[query_idx]
            query_idx = query_idx[in_range]
            row_idx = row_idx[in_range]
            partial_sq_dists = partial_sq_dists[in_range]
        return query_idx, row_idx


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index holding every valid row with its assigned `list`."""

    rows: DataFrame
    quantiser: Quantiser
    layout: CellLayout

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        sample_bytes: int = SAMPLE_BYTES,
        cell_bytes: int = CELL_BYTES,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> NeighbourIndex:
        """Index all n rows into about sqrt(n) inverted lists, fitting the quantiser on a sample of `sample_bytes`.

        Rows are skipped if the id is null, or the vector is null, all zeros, or has a null or non-finite component.
        Shorter vectors are zero-padded. Duplicate rows are all indexed. Other columns are ignored.
        """
        staged = StagedVectors.staged(_filter_valid_vectors(rows, id_column, vector))
        dimensions = staged.dimensions
        _, sample = staged.sample(max(sample_bytes // (8 * dimensions), 1))
        sample = sample.astype(float)
        quantiser = Quantiser.fit(
            sample,
            min(math.isqrt(staged.size), len(sample) // _SAMPLE_ROWS_PER_LIST + 1),
        )
        centroids = broadcast_with_code(rows.sparkSession, quantiser.centroids)

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                list_ids = nearest_centre_indices(
                    _to_float64_matrix(batch, dimensions), centroids.value
                )
                yield batch.append_column("list", pa.array(list_ids))

        assigned = stage(
            staged.rows.mapInArrow(
                assign_lists, f"{staged.rows.schema.toDDL()}, list bigint"
            )
        )
        layout = _build_cell_layout(
            assigned, quantiser, max(cell_bytes // (16 * dimensions), 1)
        )
        return cls(assigned, quantiser, layout)

    def save(self, path: str) -> None:
        """Write the index to a new directory so other applications can load and search it."""
        self.rows.write.parquet(f"{path}/rows")
        save_arrays(
            self.rows.sparkSession,
            f"{path}/lists",
            **vars(self.quantiser),
            **self.layout._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        """Load an index written by `save`."""
        rows = spark.read.parquet(f"{path}/rows")
        arrays = load_arrays(spark, f"{path}/lists")
        quantiser = Quantiser(arrays["centroids"], arrays["rotation"])
        layout = CellLayout(
            arrays["bounds"], int(arrays["cell_rows"]), int(arrays["task_visitors"])
        )
        return cls(rows, quantiser, layout)

    def probes_for(
        self, recall: float, k: int, queries: StagedVectors | None = None
    ) -> int:
        """Estimate how many lists to probe to reach `recall` at `k` for `queries` (by default, the indexed rows).

        One full scan finds the exact neighbours of up to `TUNING_QUERIES` queries. These are sampled independently of
        the quantiser's sample, whose first rows seed the centroids and so need far fewer probes than other rows.
        """
        dimensions = len(self.quantiser.rotation)
        queries = queries or StagedVectors(
            self.rows, int(self.layout.list_sizes.sum()), dimensions
        )
        padded = queries._replace(dimensions=max(dimensions, queries.dimensions))
        tuning_ids, sample = padded.sample(TUNING_QUERIES, salt="tuning")
        tuning_vectors = sample[:, :dimensions].astype(float)
        tuning_broadcast = broadcast_with_code(
            self.rows.sparkSession, (tuning_ids, tuning_vectors)
        )

        def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors = tuning_broadcast.value
            for batch in batches:
                sq_dists = squared_distances(
                    vectors, _to_float64_matrix(batch, vectors.shape[1])
                )
                sq_dists[ids[:, None] == batch["id"].to_numpy()] = np.inf
                top_k_idx = sq_dists.argpartition(min(k, len(batch)) - 1, axis=1)[:, :k]
                query_idx = np.repeat(np.arange(len(ids)), top_k_idx.shape[1])
                row_idx = top_k_idx.ravel()
                yield _build_match_batch(
                    query_idx, batch["list"].take(row_idx), sq_dists[query_idx, row_idx]
                )

        ground_truth = top_k_per_query(
            self.rows.mapInArrow(find_nearest, _MATCHES_SCHEMA), k, F.asc("score")
        ).toArrow()
        list_ranks = self.quantiser.ranking(tuning_vectors).argsort(axis=1)
        required_probes = (
            list_ranks[
                ground_truth["query_id"].to_numpy(), ground_truth["vec_id"].to_numpy()
            ]
            + 1
        )
        return (
            int(np.quantile(required_probes, recall, method="higher"))
            if len(required_probes)
            else 1
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        scan: DimensionScan = DimensionScan(),
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query.

        Returns `query_id`, a 1-based `rank`, `vec_id` and the exact Euclidean distance as `score`.

        Scans `probes` lists: by default enough to reach `TARGET_RECALL`, and always enough to contain `k` rows. Rows
        with the query's own id are excluded, and ties are broken by the smaller id. Queries are filtered and padded as
        in `build`, then deduplicated by id, keeping the minimum vector. Empty input produces no rows.
        """
        index = self._of_contenders(k)
        dimensions = len(self.quantiser.rotation)
        sizes = index.layout.list_sizes
        min_probes = int(np.searchsorted(np.sort(sizes).cumsum(), k + 1)) + 1
        staged_queries = StagedVectors.staged(
            _filter_valid_vectors(queries, id_column, vector)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        probes = max(
            probes or index.probes_for(TARGET_RECALL, k, staged_queries), min_probes
        )
        padded_dims = max(dimensions, staged_queries.dimensions)
        quantiser = broadcast_with_code(queries.sparkSession, self.quantiser)

        def search_cell(cell_queries: pa.Table, rows: pa.Table) -> pa.Table:
            return _search_cell(
                cell_queries, rows, quantiser.value.rotation, k, scan, padded_dims
            )

        def probe_lists(query_df: DataFrame, probe_range: slice) -> DataFrame:
            def get_probe_mask(batch: pa.RecordBatch) -> np.ndarray:
                ranking = quantiser.value.ranking(
                    _to_float64_matrix(batch, padded_dims)[:, :dimensions]
                )
                is_probed = np.zeros(ranking.shape, bool)
                np.put_along_axis(is_probed, ranking[:, probe_range], True, axis=1)
                return is_probed

            return probe_cells(
                index.layout,
                staged_queries._replace(rows=query_df),
                index.rows,
                get_probe_mask,
                search_cell,
                _MATCHES_SCHEMA,
            )

        initial_matches = probe_lists(
            staged_queries.rows.withColumn("radius", F.lit(math.inf)), slice(0, 1)
        )
        initial_matches = stage(top_k_per_query(initial_matches, k, F.asc("score")))
        radii = initial_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS radius"
        )
        with_radius = staged_queries.rows.join(radii, "id", "left").withColumn(
            "radius", F.coalesce("radius", F.lit(math.inf))
        )
        return top_k_per_query(
            initial_matches.drop("rank").unionByName(
                probe_lists(with_radius, slice(1, probes))
            ),
            k,
            F.asc("score"),
        )

    def _of_contenders(self, k: int) -> NeighbourIndex:
        rows = prune_duplicate_vectors(self.rows, k)
        if rows is self.rows:
            return self
        return replace(
            self,
            rows=rows,
            layout=_build_cell_layout(rows, self.quantiser, self.layout.task_visitors),
        )


def _build_cell_layout(
    rows: DataFrame, quantiser: Quantiser, rows_per_task: int
) -> CellLayout:
    counts_by_list = dict(rows.groupBy("list").count().collect())
    sizes = np.array(
        [counts_by_list.get(list_id, 0) for list_id in range(len(quantiser.centroids))]
    )
    return CellLayout.of(rows.sparkSession, sizes, rows_per_task)


def _search_cell(
    cell_queries: pa.Table,
    rows: pa.Table,
    rotation: np.ndarray,
    k: int,
    scan: DimensionScan,
    padded_dims: int,
) -> pa.Table:
    query_ids = cell_queries["id"].to_numpy()
    queries = _to_float64_matrix(cell_queries, padded_dims)
    rotated_queries = queries[:, : len(rotation)] @ rotation
    radii = cell_queries["radius"].to_numpy().copy()
    probe_list_ids, probe_query_idx = (
        func(cell_queries["lists"]).to_numpy()
        for func in (pc.list_flatten, pc.list_parent_indices)
    )
    ids = rows["id"].to_numpy()
    list_ids = rows["list"].to_numpy()
    vectors = _to_float64_matrix(rows, padded_dims)
    rotated_vectors = vectors[:, : len(rotation)] @ rotation

    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), np.nan)
    for list_id in np.unique(list_ids):
        list_rows, list_queries = (
            np.flatnonzero(list_ids == list_id),
            probe_query_idx[probe_list_ids == list_id],
        )
        # Pruning requires a finite radius, so scan the first few rows separately to establish one.
        splits = [
            offset
            for offset in (4 * k, 32 * k)
            if offset < len(list_rows) and np.isinf(radii[list_queries]).any()
        ]
        query_chunks = np.array_split(
            list_queries,
            len(list_queries) * len(list_rows) * padded_dims // _SCAN_CHUNK_SIZE + 1,
        )
        for query_chunk, row_chunk in product(
            query_chunks, np.split(list_rows, splits)
        ):
            query_idx, row_idx = scan.survivors(
                rotated_queries[query_chunk],
                radii[query_chunk],
                rotated_vectors[row_chunk],
            )
            not_self = query_ids[query_chunk[query_idx]] != ids[row_chunk[row_idx]]
            query_idx = query_chunk[query_idx[not_self]]
            row_idx = row_chunk[row_idx[not_self]]
            scores = np.linalg.norm(queries[query_idx] - vectors[row_idx], axis=1)
            _merge_top_k(best_ids, best_scores, query_idx, ids[row_idx], scores)
            radii[query_chunk] = np.fmin(
                radii[query_chunk], best_scores[query_chunk, -1]
            )
    query_idx, ranks = np.nonzero(~np.isnan(best_scores))
    return pa.table(
        _build_match_batch(
            query_ids[query_idx],
            best_ids[query_idx, ranks],
            best_scores[query_idx, ranks],
        )
    )


def _build_match_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"query_id": query_ids, "vec_id": ids, "score": scores})


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge scored pairs into each query's running top k, in place. A NaN score marks an empty slot."""
    updated_idx = np.unique(query_idx)
    k = best_ids.shape[1]
    query_idx = np.append(np.repeat(updated_idx, k), query_idx)
    ids = np.append(best_ids[updated_idx], ids)
    scores = np.append(best_scores[updated_idx], scores)
    order = np.lexsort((ids, scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
    ]
    best_ids[updated_idx], best_scores[updated_idx] = ids[top_k_idx], scores[top_k_idx]


def _to_float64_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return vectors_to_matrix(rows["vector"], dimensions).astype(float, copy=False)


def _filter_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    precision = (
        "float"
        if isinstance(rows.schema[vector].dataType.elementType, FloatType)
        else "double"
    )
    return filter_finite_vectors(rows, id_column, vector, precision).filter(
        F.exists("vector", lambda x: x != 0)
    )
