"""Test frequent pairs, connected components and PageRank against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from martwright.operators.baskets import find_frequent_pairs
from martwright.operators.components import connected_components, assign_linked_groups
from martwright.operators.pagerank import page_rank
from martwright.plans.analytics.queries import product_centrality
from tests.comparing import assert_same_rows, rows_made, collect_rows, run_sql
from tests.tables import make_df


def brute_force_pairs(baskets: list[set[int]], min_baskets: int) -> list[tuple]:
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [
        (
            a,
            b,
            support,
            item_counts[a],
            item_counts[b],
            support * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), support in pair_counts.items()
        if support >= min_baskets
    ]


def brute_force_groups(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    component_by_node: dict[int, frozenset[int]] = {}
    for a, b in edges:
        if a != b:
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def brute_force_rank(nodes: list[int], weights: Counter, steps: int) -> list[tuple]:
    transitions = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(steps):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transitions
    return list(zip(nodes, scores.tolist()))


@pytest.mark.parametrize(
    "session, min_baskets", [("spark", 1), ("spark", 3), ("spark_at_scale", 3)]
)
def test_frequent_pairs_with_mixed_basket_sizes(request, session, min_baskets):
    rng = random.Random(min_baskets)
    sizes = [110, 90, 15, 12, 9, 6, 6, 5, *(rng.randint(1, 4) for _ in range(150))]
    baskets = [set(rng.sample(range(-10, 110), size)) for size in sizes]
    rows = [
        (i % 7, i // 7, item) for i, basket in enumerate(baskets) for item in basket
    ]
    df = make_df(
        request.getfixturevalue(session),
        rows + rows[:50],
        "shop int, day int, product bigint",
    )
    result_df = find_frequent_pairs(
        df, ["shop", "day"], "product", min_baskets, tile_items=4
    )
    assert_same_rows(collect_rows(result_df), brute_force_pairs(baskets, min_baskets))


@pytest.mark.parametrize("tile_items", [4, 32])
def test_frequent_pairs_with_many_large_baskets_of_equal_size(spark, tile_items):
    rng = random.Random(4)
    baskets = [
        {*rng.sample(range(1500), 150), *rng.sample(range(-8, 0), 5)} for _ in range(40)
    ]
    baskets += [set(range(2000, 2040))] * 3 + [
        set(rng.sample(range(-8, 60), 3)) for _ in range(300)
    ]
    df = make_df(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "at int, item int",
    )
    assert_same_rows(
        collect_rows(find_frequent_pairs(df, ["at"], "item", 3, tile_items)),
        brute_force_pairs(baskets, 3),
    )


def test_many_large_baskets_do_not_cause_pair_explosion(spark):
    """150 baskets of 5,000 items hold nearly two billion pairs, but only items 2n and 2n + 1 share three baskets."""
    basket_ids = "array(id div 2 % 50, 50 + id div 100 % 50, 100 + id div 5000)"
    pairs = find_frequent_pairs(
        spark.range(250_000).selectExpr("id", f"explode({basket_ids}) AS basket"),
        ["basket"],
        "id",
        3,
    )
    assert collect_rows(
        pairs.groupBy(pairs.b - pairs.a, pairs.a % 2, "pair_baskets").count()
    ) == [(1, 0, 3, 125_000)]


def test_oversized_basket_does_not_cause_pair_explosion(spark):
    """One basket holds a third of all rows and five billion pairs, and all of its items are frequent."""
    df = spark.range(100_000).selectExpr(
        "id", "explode(array(-1, id div 2, 1000000 + id div 2)) AS basket"
    )
    pairs = find_frequent_pairs(df, ["basket"], "id", min_baskets=3)
    assert collect_rows(
        pairs.groupBy(pairs.b - pairs.a, pairs.a % 2, "pair_baskets").count()
    ) == [(1, 0, 3, 50_000)]


def test_small_baskets_are_shuffled_once_and_oversized_basket_is_not_fully_shuffled(
    spark,
):
    small_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id % 10000 AS basket", "id div 10000 AS item"
    )
    oversized_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "-1L AS basket", "id % 100 AS item"
    )
    with rows_made(spark, "^Exchange", "shuffle records written") as shuffle_counts:
        pairs = collect_rows(
            find_frequent_pairs(small_df.union(oversized_df), ["basket"], "item", 3)
        )
    assert pairs == [(0, 1, 10_001, 10_001, 10_001, 1.0)]
    assert 20_000 <= sum(shuffle_counts) < 22_000


def test_pairs_of_infrequent_items_are_not_shuffled(spark):
    df = spark.range(4000).selectExpr(
        "id div 40 AS basket", "if(id % 40 < 2, id % 40, id) AS item"
    )
    with rows_made(spark, "^Exchange", "shuffle records written") as shuffle_counts:
        pairs = collect_rows(find_frequent_pairs(df, ["basket"], "item", 3))
    assert pairs == [(0, 1, 100, 100, 100, 1.0)]
    assert max(shuffle_counts) == 4000


@pytest.mark.parametrize(
    "session, tile_items", [("spark", 64), ("spark", 3), ("spark_at_scale", 3)]
)
def test_basket_keys_are_null_safe_and_null_or_duplicate_items_add_no_pairs(
    request, session, tile_items
):
    baskets = {
        (None, None): [1, 2, 3, 4, 5, None],
        (None, 1): [1, 2, 4, 5],
        (1, None): [1, 2, None],
        (1, 1): [1, 1, 1, 1, 1, 5],
        (2, 1): [4, 5, 5],
        (3, 1): [None],
        (4, 1): [None] * 5,
    }
    rows = [(*key, item) for key, items in baskets.items() for item in items]
    df = make_df(
        request.getfixturevalue(session), rows, "shop int, day int, product bigint"
    )
    result_df = find_frequent_pairs(df, ["shop", "day"], "product", 2, tile_items)
    assert_same_rows(
        collect_rows(result_df),
        brute_force_pairs([set(items) - {None} for items in baskets.values()], 2),
    )


@pytest.mark.parametrize(
    "session, remainder_edges",
    [("spark", 0), ("spark", 10_000), ("spark_at_scale", 100)],
)
def test_connected_components_with_chain_hub_and_random_edges(
    request, session, remainder_edges
):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(1000, 2000), 300)))
    hub_edges = [(-1, spoke) for spoke in range(3000, 3200)]
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    edges = [
        *chain_edges,
        *hub_edges,
        *random_edges,
        *random_edges[:5],
        (9000, 9000),
        (-(1 << 63), (1 << 63) - 1),
    ]
    labels = connected_components(
        make_df(request.getfixturevalue(session), edges, "a bigint, b bigint"),
        remainder_edges,
    )
    components: dict[int, list[int]] = {}
    for node, label in labels.rows.collect():
        components.setdefault(label, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, brute_force_groups(edges))
    )


def test_linked_groups_with_skewed_link_value(spark):
    members = spark.range(90_000)
    links = members.selectExpr(
        "id", "CASE id % 3 WHEN 1 THEN 'shared' WHEN 2 THEN string(id) END AS contact"
    )
    groups = assign_linked_groups(members, links, "id")
    assert collect_rows(
        groups.filter("group_size > 1").groupBy("group_key", "group_size").count()
    ) == [(1, 30_000, 30_000)]
    assert groups.filter("group_size = 1 AND group_key = id").count() == 60_000


def test_page_rank_with_hub_dangling_and_isolated_nodes(spark_at_scale, monkeypatch):
    monkeypatch.setattr("martwright.operators.pagerank._MIN_LINKS_PER_PARTITION", 1)
    nodes = list(range(-5, 60))
    weights = Counter({(0, target): 1 + target % 3 for target in range(1, 55)})
    weights.update(
        [(source, 0) for source in range(1, 20)] + list(pairwise(range(-5, 1)))
    )
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    scores = page_rank(
        make_df(spark_at_scale, [(node,) for node in nodes], "node bigint"),
        make_df(spark_at_scale, edges, "source bigint, target bigint, weight bigint"),
        steps=7,
    )
    assert_same_rows(collect_rows(scores), brute_force_rank(nodes, weights, 7))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_product_centrality_matches_page_rank_of_purchase_sequences(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    purchases = run_sql(
        data_dir,
        """SELECT customer_key, product_key FROM fact_sales JOIN dim_date USING (date_key)
           WHERE sale_quantity > 0 ORDER BY customer_key, sale_date, sales_key""",
    )
    weights = Counter(
        (a, b)
        for (buyer, a), (next_buyer, b) in pairwise(purchases)
        if buyer == next_buyer and a != b
    )
    nodes = sorted({product for _, product in purchases})
    assert_same_rows(
        collect_rows(product_centrality(spark, data_dir)),
        brute_force_rank(nodes, weights, 20),
    )


def test_product_centrality_is_empty_without_purchases(spark, empty_dir):
    assert collect_rows(product_centrality(spark, empty_dir)) == []
