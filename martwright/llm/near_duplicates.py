"""Group near-duplicate documents using LSH over SetSketch bands, without enumerating all pairs in a bucket.

1. Sketch each document without a shuffle. A map-side aggregation collapses identical shingle sets into one *node*.
2. Assign nodes that match on a band of registers to the same *bucket*. Only these candidates' texts are read again.
3. Compare each bucket's members with its most central node. This takes linear work and links most near duplicates.
4. Resolve the *unmatched* nodes (the `stray` column), which are outside their bucket's main group. Most have so many
   unique shingles that they provably cannot match any node. The rest are compared with all members of their buckets.

Comparisons run in bounded-size tiles that emit only spanning edges, so a third of the corpus can be duplicates of one
document. Bucket sizes are not capped: every candidate pair is verified, pruned, or connected transitively.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import build_binary_array
from martwright.llm.scratch import store
from martwright.llm.set_sketch import REGISTER_DTYPE, NUM_REGISTERS, sketch_sets
from martwright.llm.shingles import SimilarityConfig, Tile
from martwright.llm.tasks import map_texts, row_key
from martwright.operators.components import connected_components
from martwright.operators.frames import union_labelled
from martwright.operators.joins import Lookup, join_lookup, with_group_totals
from martwright.operators.ordering import running_total
from martwright.runtime import materialize, shuffle_partitions

TILE_SHINGLES = 1 << 19

# Fixed weight added to each document's shingle count, so the number of very short documents per tile is also bounded.
_TEXT_OVERHEAD = 256
_SKETCH_SCHEMA = "doc_id bigint, key struct<id: bigint, text: bigint>, size bigint, digest binary, sketch binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (minimum id in its connected component) and `kept` flag.

    Null, empty or blank texts have no shingles and never match. Long texts are not truncated. Duplicate rows get the
    same result, and different texts that share an id are grouped independently. A row with a null id is kept only if
    all ids in its group are null. Empty input produces no rows, and other columns are ignored.
    """
    return _assign_duplicate_groups(
        docs, similarity, tile_shingles, id_column, text
    ).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all columns, deduplicated by id and text."""
    key_counts = (
        _assign_duplicate_groups(docs, similarity, tile_shingles, id_column, text)
        .groupBy("key", "kept")
        .count()
    )
    duplicate_keys = Lookup.measured(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    keyed = docs.select(
        row_key(id_column, text).alias("key"), F.struct("*").alias("row")
    )
    retained = join_lookup(keyed, duplicate_keys, ["key"], "anti")
    if not (repeated_keys := duplicate_keys.rows.filter("kept")).isEmpty():
        deduplicated = join_lookup(
            keyed, Lookup.measured(repeated_keys), ["key"], "semi"
        ).dropDuplicates(["key"])
        retained = retained.unionByName(deduplicated)
    return retained.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    id_column: str,
    text: str,
) -> DataFrame:
    texts = docs.select(
        F.col(id_column).cast("bigint"), row_key(id_column, text), text
    ).toDF("doc_id", "key", "text")
    sketches = store(
        map_texts(
            texts, lambda batch: _sketch_documents(batch, similarity), _SKETCH_SCHEMA
        )
    )
    first_doc = F.min(
        F.struct(
            F.isnull("doc_id").alias("nameless"), "doc_id", "key", "size", "sketch"
        )
    )
    nodes = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(first_doc.alias("first"), F.count("*").alias("copies"))
    )
    nodes = store(
        nodes.select(
            F.monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        )
    )

    components = _label_linked_nodes(nodes, texts, similarity, tile_shingles)
    linked_nodes = materialize(
        nodes.select("node", "digest", "doc_id").join(components.side, "node")
    )
    near_matches = with_group_totals(
        linked_nodes, ["label"], least=F.min("doc_id")
    ).select("digest", "least")
    exact_matches = nodes.filter("copies > 1").select("digest", "doc_id")
    min_ids = Lookup.measured(
        near_matches.union(exact_matches)
        .groupBy("digest")
        .agg(F.min("least").alias("least"))
    )
    component_id = F.coalesce("least", "doc_id")
    return join_lookup(sketches.drop("sketch"), min_ids, ["digest"], "left").select(
        "key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _sketch_documents(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    shingles, offsets = similarity.shingle_sets(docs["text"])
    digests = [
        xxhash.xxh3_128_digest(doc_shingles)
        for doc_shingles in np.split(shingles, offsets[1:-1])
    ]
    sketches = build_binary_array(
        sketch_sets(shingles, offsets), np.arange(len(offsets)) * NUM_REGISTERS
    )
    columns = [
        docs["doc_id"],
        docs["key"],
        np.diff(offsets),
        pa.array(digests),
        sketches,
    ]
    return pa.record_batch(columns, ["doc_id", "key", "size", "digest", "sketch"])


def _label_linked_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> Lookup:
    """Return the connected component `label` of each `node` that has at least one edge."""
    members = _bucket_members(nodes, similarity)
    candidates = store(
        nodes.select("node", "key", "size", "sketch").join(
            _distinct_nodes(members).side, "node"
        )
    )
    candidate_texts = join_lookup(
        texts.drop("doc_id"), Lookup.measured(candidates.select("key", "node")), ["key"]
    )
    pool = store(
        candidate_texts.drop("key")
        .dropDuplicates(["node"])
        .join(candidates.drop("key"), "node")
    )
    verifier = _CandidateVerifier(pool, similarity, tile_shingles)

    singletons = members.withColumn("group", F.col("node"))
    edges = verifier.links(
        singletons.filter("node = leader"), singletons.filter("node != leader")
    )
    components = connected_components(edges)

    grouped = (
        members.join(components.side, "node", "left")
        .withColumn("group", F.coalesce("label", "node"))
        .drop("label")
    )
    unresolved = _filter_unresolved_buckets(
        verifier.within_reach(_filter_unresolved_buckets(store(grouped)))
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        edges.union(verifier.links(unresolved.filter("stray"), unresolved))
    )


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `node` of each multi-node `bucket`, with the bucket's `leader`: its node with the most collisions."""
    band_bytes = similarity.band * REGISTER_DTYPE.itemsize
    band_hashes = [
        f"xxhash64({pos}, substring(sketch, {pos}, {band_bytes}))"
        for pos in range(1, NUM_REGISTERS * REGISTER_DTYPE.itemsize, band_bytes)
    ]
    banded = nodes.selectExpr(
        "node", f"posexplode(array({', '.join(band_hashes)})) AS (band, bucket)"
    )
    shared_buckets = Lookup.measured(
        store(banded.groupBy("bucket").count().filter("count > 1"))
    )
    collisions = F.sum("count").over(Window.partitionBy("node"))
    members = store(
        join_lookup(banded, shared_buckets, ["bucket"]).select(
            "bucket", "band", "node", collisions.alias("mates")
        )
    )
    leader = F.max_by("node", F.struct("mates", "node"))
    return store(with_group_totals(members, ["bucket"], leader=leader))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the non-leader members of buckets that still have unresolved pairs.

    `stray` flags members outside the group of the bucket's most central non-leader node.
    """
    non_leaders = members.filter("node != leader").select(
        "bucket", "band", "node", "mates", "leader", "group"
    )
    buckets = non_leaders.groupBy("bucket").agg(
        F.max_by("group", F.struct("mates", "node")).alias("main"),
        (F.min("group") < F.max("group")).alias("mixed"),
    )
    unresolved = join_lookup(
        non_leaders, Lookup.measured(buckets.filter("mixed").drop("mixed")), ["bucket"]
    )
    return store(unresolved.withColumn("stray", F.expr("group != main")).drop("main"))


def _distinct_nodes(members: DataFrame) -> Lookup:
    return Lookup.measured(members.select("node").distinct())


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs against their full shingle sets.

    `pool` holds the `node`, `size`, `sketch` and `text` of every node that shares a bucket.
    """

    pool: DataFrame
    similarity: SimilarityConfig
    tile_shingles: int

    def within_reach(self, members: DataFrame) -> DataFrame:
        """Keep members that share enough shingles with others to reach the similarity threshold in their bucket."""
        similarity = self.similarity

        def count_shingles(docs: pa.RecordBatch) -> pa.RecordBatch:
            shingles, offsets = similarity.shingle_sets(docs["text"])
            distinct, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            nodes = np.repeat(docs["node"].to_numpy(), np.diff(offsets))[first_indices]
            return pa.record_batch(
                {"shingle": distinct.view(np.int64), "node": nodes, "holders": counts}
            )

        texts = self.pool.join(_distinct_nodes(members).side, "node")
        doc_freqs = map_texts(
            texts.select("node", "text"),
            count_shingles,
            "shingle bigint, node bigint, holders bigint",
        )
        doc_freqs = doc_freqs.groupBy("shingle").agg(
            F.min("node").alias("node"), F.sum("holders").alias("holders")
        )
        unique_counts = doc_freqs.filter("holders = 1").groupBy("node").count()
        sizes = texts.join(unique_counts, "node", "left").selectExpr(
            "node", "size", "size - ifnull(count, 0) AS common"
        )

        # A match needs an intersection of at least percent / (100 + percent) of the two set sizes combined, and the
        # other set is at least as large as the intersection.
        sizes = Lookup.measured(
            store(sizes.filter(f"100 * common >= {similarity.percent} * size"))
        )
        candidates = with_group_totals(
            store(members.join(sizes.side, "node")), ["bucket"], smallest=F.min("size")
        )
        return store(
            candidates.filter(
                f"{100 + similarity.percent} * common >= {similarity.percent} * (size + smallest)"
            )
        )

    def links(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return spanning edges between groups, covering all matches of a query node with candidates in its buckets.

        Query nodes are sorted by leader and split into blocks. A candidate is sent once to each block it shares a
        bucket with, however many buckets they share. A block with too many candidates is replicated across hash
        partitions of those candidates.
        """
        weights = self.pool.select(
            "node", (F.col("size") + _TEXT_OVERHEAD).alias("weight")
        )
        bands = F.collect_set("band").alias("bands")
        query_nodes = queries.groupBy("node", "group").agg(
            F.min("leader").alias("leader"), bands
        )
        blocks = running_total(
            materialize(query_nodes.join(weights, "node")),
            ["leader", "node"],
            "weight",
            "reached",
        )
        blocks = blocks.selectExpr(
            "node",
            "group",
            "bands",
            f"(reached - weight) div {self.tile_shingles} AS block",
        )

        bucket_blocks = (
            queries.select("bucket", "node").join(blocks, "node").groupBy("bucket")
        )
        bucket_blocks = Lookup.measured(
            bucket_blocks.agg(F.collect_set("block").alias("blocks"))
        )
        assignments = join_lookup(
            candidates.select("bucket", "node", "group"), bucket_blocks, ["bucket"]
        )
        assignments = (
            assignments.select("node", "group", F.explode("blocks").alias("block"))
            .distinct()
            .join(weights, "node")
        )
        assignments = materialize(assignments)
        part_counts = F.expr(f"sum(weight) div {self.tile_shingles} + 1 AS parts")
        part_counts = Lookup.measured(assignments.groupBy("block").agg(part_counts))

        left = blocks.join(part_counts.side, "block").withColumn(
            "part", F.expr("explode(sequence(0L, parts - 1))")
        )
        right = join_lookup(assignments, part_counts, ["block"]).withColumn(
            "part", F.expr("pmod(xxhash64(node), parts)")
        )
        tiles = union_labelled("side", {"seeker": left, "other": right})
        similarity = self.similarity

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            is_query = tile["side"].to_numpy() == "seeker"
            return Tile(
                tile.filter(is_query), tile.filter(~is_query), similarity
            ).spanning_links()

        # Near duplicates compress so well that size-based partition coalescing would put all tiles in one task.
        tile_rows = tiles.join(self.pool, "node").repartition(
            shuffle_partitions(tiles.sparkSession), "block", "part"
        )
        return store(
            tile_rows.groupBy("block", "part").applyInArrow(
                find_tile_edges, "a bigint, b bigint"
            )
        )
