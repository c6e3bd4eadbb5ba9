"""Weighted PageRank, implemented with iterative joins."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import union_all
from martwright.operators.joins import Lookup, join_lookup
from martwright.runtime import materialize, materialize_with_metrics, shuffle_partitions

_MIN_LINKS_PER_PARTITION = 50_000
_SHARDS_PER_PARTITION = 4
# Iterations between checkpoints are only cached, and are recomputed from the last checkpoint if an executor is lost.
_STEPS_PER_CHECKPOINT = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its PageRank `score` after exactly `steps` iterations, starting from uniform scores.

    `nodes` has a unique bigint `node` column. `edges` has one `weight` per `source` and `target` among those nodes, and
    is read more than once. Dangling nodes, which have no outgoing edges, distribute their score evenly over all nodes.

    The edges are partitioned once, and only scores move after that. If the scores can be broadcast, the edges are
    partitioned by target and an iteration needs no shuffle. Otherwise they are partitioned by source, and the edges of
    a high-degree node are split into shards that each get a copy of its score.
    """
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"), F.count("*").alias("degree")
    )
    is_dangling = F.isnull("degree")
    nodes, graph_stats = materialize_with_metrics(
        nodes.join(outgoing, "node", "left"),
        size=F.count("*"),
        dead_ends=F.count_if(is_dangling),
        edges=F.zeroifnull(F.sum("degree")),
    )
    node_count = graph_stats["size"]
    link_count = graph_stats["size"] + graph_stats["edges"]
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    partition_count = min(
        shuffle_partitions(nodes.sparkSession),
        math.ceil(link_count / _MIN_LINKS_PER_PARTITION),
    )
    extra_shards = _SHARDS_PER_PARTITION * partition_count
    shard_count = F.ceil(
        F.coalesce("degree", F.lit(1)) / math.ceil(link_count / extra_shards)
    )
    msg_cols = [
        F.col("node").alias("source"),
        F.explode(F.sequence(F.lit(0), shard_count - 1)).alias("shard"),
        "score",
    ]
    scores = nodes.withColumn("score", F.lit(1 / node_count))
    dangling_mass = graph_stats["dead_ends"] / node_count
    messages = Lookup(scores.select(*msg_cols), node_count + extra_shards)

    partition_cols = ["node"] if messages.fits_broadcast else ["source", "shard"]
    links = materialize(
        _build_transition_edges(Lookup(nodes, node_count), edges, shard_count)
    )
    links = (
        links.repartition(partition_count, *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .persist()
    )
    node_aggregates = [
        F.expr("sum(share * score) AS received"),
        F.max("degree").alias("degree"),
    ]
    dangling_inflow = F.zeroifnull(F.sum(F.when(is_dangling, F.col("received"))))
    cached = [links]
    try:
        for steps_left in reversed(range(steps)):
            contributions = links.join(
                replace(messages, rows=scores.select(*msg_cols)).side,
                ["source", "shard"],
            )
            inflows = contributions.groupBy("node").agg(*node_aggregates)
            if steps_left % _STEPS_PER_CHECKPOINT:
                cached.append(inflows.persist())
                metrics = inflows.agg(dangling_inflow.alias("by_dead_ends")).first()
            else:
                inflows, metrics = materialize_with_metrics(
                    inflows, by_dead_ends=dangling_inflow
                )
                while len(cached) > 1:
                    cached.pop().unpersist()
            base_score = (1 - damping + damping * dangling_mass) / node_count
            scores = inflows.withColumn(
                "score", base_score + damping * F.col("received")
            )
            dangling_mass = (
                graph_stats["dead_ends"] * base_score
                + damping * metrics["by_dead_ends"]
            )
    finally:
        while cached:
            cached.pop().unpersist()
    return scores.select("node", "score")


def _build_transition_edges(
    nodes: Lookup, edges: DataFrame, shard_count: Column
) -> DataFrame:
    """Return the transition probability, `share`, from each `source` to each target `node`.

    Every node also gets a zero-weight self-loop, which keeps it in the result and carries its `degree`.
    """
    transitions = join_lookup(
        edges, nodes.renamed("source", "out_weight", "degree"), ["source"]
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), shard_count).alias("shard"),
        F.col("target").alias("node"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    self_loops = nodes.rows.selectExpr(
        "node AS source", "0L AS shard", "node", "0D AS share", "degree"
    )
    return union_all([transitions, self_loops])
