"""Connected components, for grouping rows that are transitively linked by shared values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import Lookup, join_lookup, with_group_totals
from martwright.runtime import SizedDataFrame, materialize_with_count

# At or below this many edges, union-find in a single task is faster than further contraction passes.
MAX_LOCAL_EDGES = 200_000


def assign_linked_groups(members: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Add `group_key`, the minimum key in each member's connected component, and `group_size`, its member count.

    Two members are linked if `links` has a row for each of them with all other columns equal and not null. Members that
    share a value are each connected to their minimum key, so a value shared by n members yields n edges, not n squared.
    `links` is read more than once.
    """
    links, match_cols = links.dropna(), [name for name in links.columns if name != key]
    key_bounds = links.groupBy(*match_cols).agg(
        F.min(key).alias("least"), F.max(key).alias("greatest")
    )
    shared_values = Lookup.measured(
        key_bounds.filter("least < greatest").drop("greatest")
    )
    labels = connected_components(
        join_lookup(links, shared_values, match_cols).select(key, "least")
    )

    groups = with_group_totals(
        labels.rows, ["label"], group_key=F.min("node"), group_size=F.count("*")
    )
    groups = Lookup(
        groups.select(F.col("node").alias(key), "group_key", "group_size"), labels.size
    )
    return members.join(groups.side, key, "left").withColumns(
        {
            "group_key": F.coalesce("group_key", key),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> Lookup:
    """Return the component `label` of every `node` that has an edge to another node.

    `edges` has two bigint columns. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each pass merges
    every node into the neighbour with the lowest hash, which shrinks a graph of any shape by a constant factor,
    so a chain of n nodes takes about log n passes. Map-side aggregation handles skew from high-degree nodes.
    """
    remaining = materialize_with_count(edges.toDF("a", "b").filter("a != b"))
    mappings: list[Lookup] = []
    while not mappings or remaining.size > max_local_edges:
        mappings.append(_choose_representatives(remaining.rows, seed=len(mappings)))
        remaining = _contract_edges(remaining.rows, mappings[-1])
    if remaining.size:
        local_labels = remaining.rows.coalesce(1).mapInArrow(
            _label_with_union_find, "node bigint, label bigint"
        )
        mappings.append(Lookup(local_labels, 2 * remaining.size))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping.rows, labels.renamed("label", "later"), ["label"], "left"
        )
        labels = Lookup.measured(
            joined.select("node", F.coalesce("later", "label").alias("label"))
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> Lookup:
    min_hash_node = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS offer"
    )
    return Lookup.measured(
        candidates.groupBy("node").agg(
            F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS label")
        )
    )


def _contract_edges(edges: DataFrame, representatives: Lookup) -> SizedDataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, representatives.renamed(endpoint, f"new_{endpoint}"), [endpoint]
        )
    contracted = edges.filter("new_a != new_b").selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return materialize_with_count(contracted.distinct())


def _label_with_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find: link each edge's larger root to the smaller one, compress paths, and repeat."""
    edges = pa.Table.from_batches(batches)
    nodes, indices = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})
