"""Test exact and approximate vector search against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.cells import CellLayout, probe_cells
from martwright.llm.neighbours import DimensionScan, NeighbourIndex
from martwright.llm.pivot_search import (
    PivotTable,
    choose_pivots,
    pivot_distances,
    top_inner_products,
)
from martwright.llm.queries import best_inner_products, nearest_neighbours
from martwright.llm.vectors import StagedVectors, prune_duplicate_vectors
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpora import (
    make_embeddings,
    read_parquet_rows,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]
VALID_VECTORS = [
    (1, [1.0, 2.0]),
    (2, [1.0, 2.0]),
    (3, [3.0]),
    (3, [3.0]),
    (-4, [-1.0, 0.5]),
]


def brute_force_knn(
    queries: list[tuple], rows: list[tuple], k: int, distance: bool = False
) -> list[tuple]:
    dim = max(len(vector) for _, vector in rows)
    ids = [key for key, _ in rows]
    matrix = np.array([[*vector, *[0] * (dim - len(vector))] for _, vector in rows])
    results = []
    for query_id, query in dict(queries).items():
        query = np.array([*query, *[0] * (dim - len(query))])
        scores = np.linalg.norm(matrix - query, axis=1) if distance else matrix @ query
        top_k = [
            row
            for row in np.lexsort((ids, scores if distance else -scores))
            if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[row], scores[row].item())
            for rank, row in enumerate(top_k, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    "session, spread",
    [("spark", 3), ("spark_at_scale", 10**9)],
    ids=["ties", "wide integers"],
)
def test_inner_products_are_exact_over_many_blocks(request, session, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (600, 4))
    vectors[::3] = vectors[0]
    vectors[1::50] //= spread
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings(request.getfixturevalue(session), rows, "bigint")
    result_df = top_inner_products(
        df.filter("vec_id % 7 = 1"), df, 9, pivots=5, block_bytes=4000
    )
    assert_same_rows(collect_rows(result_df), brute_force_knn(rows[1::7], rows, 9))
    assert "Cartesian" not in get_query_plan(
        result_df
    ) and "NestedLoop" not in get_query_plan(result_df)


def test_upper_bounds_hold_and_prune_most_candidates_on_low_rank_data():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 3)) @ rng.normal(size=(3, 32))
    distances = pivot_distances(vectors, choose_pivots(vectors, 16))
    table = PivotTable(
        np.arange(5000), vectors, np.square(vectors).sum(axis=1), distances.T
    )
    for query_id in range(20):
        bounds, scores = (
            table.upper_bounds(table.squares[query_id], distances[query_id]),
            vectors @ vectors[query_id],
        )
        ids, _, num_scored = table.best(vectors[query_id], bounds, query_id, 5)
        assert (bounds >= scores).all() and num_scored < 1000
        assert (
            ids.tolist() == [row for row in np.argsort(-scores) if row != query_id][:5]
        )


def test_queries_are_routed_to_few_cells_on_clustered_data(spark_at_scale, monkeypatch):
    rng = np.random.default_rng(4)
    routed_fractions = []
    route = CellLayout.route
    vectors = rng.normal(size=(30, 24))[
        rng.integers(30, size=4000)
    ] + 0.05 * rng.normal(size=(4000, 24))
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )

    def spy_route(layout: CellLayout, queries, select_lists):
        routed_fractions.append(
            route(layout, queries, select_lists).count()
            / queries.count()
            / layout.number
        )
        return route(layout, queries, select_lists)

    monkeypatch.setattr(CellLayout, "route", spy_route)
    df = make_embeddings(spark_at_scale, rows)
    result_df = top_inner_products(
        df.filter("vec_id % 40 = 0"), df, 5, block_bytes=32_000
    )
    assert_same_rows(collect_rows(result_df), brute_force_knn(rows[::40], rows, 5))
    assert sum(routed_fractions) < 0.25


@pytest.mark.parametrize("scale", [1e-44, 1e39])
def test_inner_products_are_exact_outside_float32_range(spark, scale):
    rows = list(
        enumerate((np.random.default_rng(5).normal(size=(300, 2)) * scale).tolist())
    )
    df = make_embeddings(spark, rows)
    actual = collect_rows(top_inner_products(df, df, 3))
    assert sorted(row[:3] for row in actual) == [
        row[:3] for row in brute_force_knn(rows, rows, 3)
    ]


def test_hot_list_is_probed_once_per_query_with_bounded_task_size(either_spark):
    df = either_spark.range(600).selectExpr("id", "bigint(id >= 400) AS list")
    layout = CellLayout.of(either_spark, np.array([400, 200]), task_rows=100)

    def measure_probe(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        probed = (candidates["list"].to_numpy() == 0).sum()
        task_size = max(len(query_batch), len(candidates))
        return pa.table(
            [query_batch["id"], *np.full((len(query_batch), 2), [probed, task_size]).T],
            ["id", "met", "held"],
        )

    def select_first_list(batch: pa.RecordBatch) -> np.ndarray:
        return np.tile([True, False], (len(batch), 1))

    queries = StagedVectors(either_spark.range(1000), 1000, 1)
    probes_df = probe_cells(
        layout,
        queries,
        df,
        select_first_list,
        measure_probe,
        "id bigint, met bigint, held bigint",
    )
    assert_same_rows(
        collect_rows(probes_df.groupBy("id").sum("met")),
        [(query, 400) for query in range(1000)],
    )
    assert probes_df.filter("held > 140").isEmpty()


def test_inner_products_are_exact_on_sample_data(spark, sample_dir):
    embeddings = read_parquet_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [(key, [math.floor(64 * x) for x in vector]) for key, vector in embeddings]
    queries = [row for row in rows if row[0] % 20 == 0]
    assert_same_rows(
        collect_rows(best_inner_products(spark, sample_dir)),
        brute_force_knn(queries, rows, 20),
    )


def test_exact_search_handles_edge_case_vectors(spark):
    valid_rows = [*VALID_VECTORS, (5, [0.0, 0.0]), (6, [])]
    df = with_conflicting_columns(make_embeddings(spark, valid_rows + INVALID_VECTORS))
    assert_same_rows(
        collect_rows(top_inner_products(df, df, 20)),
        brute_force_knn(valid_rows, valid_rows, 20),
    )
    assert collect_rows(top_inner_products(df, df.limit(0), 3)) == []
    assert collect_rows(top_inner_products(df.limit(0), df, 3)) == []


def test_index_handles_edge_case_vectors(spark):
    df = with_conflicting_columns(
        make_embeddings(
            spark, [*VALID_VECTORS, *INVALID_VECTORS, (5, [0.0, 0.0]), (6, [])]
        )
    )
    index = NeighbourIndex.build(df)
    assert_same_rows(
        collect_rows(index.search(df, 10)),
        brute_force_knn(VALID_VECTORS, VALID_VECTORS, 10, distance=True),
    )
    assert collect_rows(index.search(df.limit(0), 3)) == []
    assert collect_rows(NeighbourIndex.build(df.limit(0)).search(df, 3)) == []


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    df = make_embeddings(
        spark, enumerate(np.random.default_rng(6).normal(size=(300, 8)).tolist())
    )
    index = NeighbourIndex.build(df)
    index.save(str(tmp_path / "index"))
    loaded = NeighbourIndex.load(spark, str(tmp_path / "index"))
    assert_same_rows(
        collect_rows(loaded.search(df, 3)), collect_rows(index.search(df, 3))
    )


def test_search_has_high_recall_and_exact_distances_on_sample_data(spark, larger_dir):
    rows = read_parquet_rows(larger_dir, "embeddings", "vec_id", "embedding")
    actual = collect_rows(nearest_neighbours(spark, larger_dir))
    vectors = dict(rows)
    expected = brute_force_knn(
        [row for row in rows if row[0] % 100 == 0], rows, 10, distance=True
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-14)
        for a, _, b, score in actual
    )


@pytest.mark.parametrize(
    "own_rows", [True, False], ids=["rows of the table", "queries from elsewhere"]
)
def test_recall_holds_when_table_is_much_larger_than_training_sample(spark, own_rows):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1000, 32))[
        rng.integers(1000, size=40_000)
    ] + 0.6 * rng.normal(size=(40_000, 32))
    rows = list(enumerate(vectors.tolist()))
    queries = (
        rows[::100]
        if own_rows
        else list(enumerate(rng.normal(size=(400, 32)).tolist(), len(rows)))
    )
    index = NeighbourIndex.build(
        make_embeddings(spark, rows), sample_bytes=vectors.nbytes // 25
    )
    actual = collect_rows(index.search(make_embeddings(spark, queries), 10))
    assert recall(actual, brute_force_knn(queries, rows, 10, distance=True)) >= 0.96


def test_clustered_data_needs_few_probes_and_skewed_list_is_split_into_cells(
    spark_at_scale,
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] + 0.2 * rng.normal(
        size=(3000, 40)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings(spark_at_scale, rows)
    index = NeighbourIndex.build(df, cell_bytes=200 * 16 * 40)
    assert index.probes_for(0.98, 10) < len(index.quantiser.centroids) / 5
    assignments = index.rows.select("list", "id").toArrow()
    assert (
        np.bincount(
            index.layout.cell_of(*(column.to_numpy() for column in assignments))
        ).max()
        < 260
    )

    actual = sorted(collect_rows(index.search(df.filter("vec_id % 50 = 0"), 10)))
    expected = brute_force_knn(rows[::50], rows, 10, distance=True)
    assert recall(actual, expected) >= 0.95 and actual[:10] == expected[:10]


def test_duplicate_vectors_are_pruned_without_changing_results(either_spark):
    distinct_rows = list(
        enumerate(np.random.default_rng(7).normal(size=(40, 3)).tolist(), 1000)
    )
    rows = [
        *[(0, [5.0, 5.0, 5.0])] * 5,
        *((vec_id, [5.0, 5.0, 5.0]) for vec_id in range(1, 500)),
        *distinct_rows,
    ]
    df = make_embeddings(either_spark, rows)
    pruned_df = prune_duplicate_vectors(df.toDF("id", "vector"), 3)
    assert_same_rows(
        collect_rows(pruned_df.select("id")),
        [(key,) for key, _ in rows if not 3 < key < 1000],
    )
    assert_same_rows(
        collect_rows(top_inner_products(df, df, 3)), brute_force_knn(rows, rows, 3)
    )
    result_df = NeighbourIndex.build(df).search(df, 3, probes=100)
    assert_same_rows(
        collect_rows(result_df), brute_force_knn(rows, rows, 3, distance=True)
    )


def test_first_probed_list_is_scanned_with_finite_radius(spark):
    class RadiusCheckingScan(DimensionScan):
        def survivors(self, queries, radii, rows):
            if len(rows) > 20 and np.isinf(radii).any():
                raise ValueError(f"{len(rows)} rows were scanned without a radius")
            return super().survivors(queries, radii, rows)

    rows = list(enumerate(np.random.default_rng(8).normal(size=(400, 8)).tolist()))
    df = make_embeddings(spark, rows)
    result_df = NeighbourIndex.build(df, sample_bytes=64).search(
        df, 5, scan=RadiusCheckingScan()
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_knn(rows, rows, 5, distance=True)
    )


def test_scan_prunes_by_partial_distance_and_keeps_near_vectors():
    rng = np.random.default_rng(3)
    query = np.zeros((1, 64))
    near = rng.normal(size=(2000, 64))
    near *= 0.99 / np.linalg.norm(near, axis=1, keepdims=True)
    # The last row is within the radius but is pruned: unlike a rotated vector, all its distance is in the first block.
    _, candidates = DimensionScan().survivors(
        query, np.ones(1), np.vstack([near, 1.1 * near, 0.9 * np.eye(1, 64)])
    )
    assert candidates.max() < 2000 and len(candidates) > 1990
