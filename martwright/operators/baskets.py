"""Exact co-occurrence counts for frequent item pairs, for baskets of any size.

A small basket is shuffled once and collected into one row, from which its pairs are generated. A large basket is never
collected, and its infrequent items are pruned first. Each pair is counted by one of its two items. That item may *skip*
large baskets: instead of scanning them, it only probes them for candidate partners found elsewhere.

- An item in few large baskets skips them all. A frequent partner that shares no small basket with it must share
  `min_baskets` large ones, so items are joined on each combination of that many baskets, and every match is frequent.
- An item in many large baskets scans them tile by tile. It still skips up to `min_baskets` - 1 of the largest, because
  every frequent partner must also occur in another of its baskets (DivideSkip; Li, Lu and Lu, 2008).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.frames import union_all
from martwright.operators.joins import HotKeys, Lookup, hot_keys_by_count, join_lookup
from martwright.runtime import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    shuffle_partitions,
)

TILE_ITEMS = 64
# Probing a basket for one partner costs about as much as scanning this many of its items.
_PROBE_COST = 4
# Maximum number of large baskets collected into one row per item, for skipping and for generating combinations.
_SMALL_BASKET_COUNT = 16
# Semi-joining on both items of each pair only pays off if infrequent items make up at least this fraction of the rows.
_INFREQUENT_ROW_FRACTION = 0.05


def find_frequent_pairs(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return the item pairs `a` < `b` that occur together in at least `min_baskets` baskets.

    Each pair has `pair_baskets`, `baskets_a`, `baskets_b` and `lift`. `basket_cols` identify a basket, with null-safe
    equality. Items are deduplicated within a basket, and null items are never paired. If there are large baskets, `df`
    is read again for their items, so it should be a table or a checkpoint.
    """
    basket_items = df.select(*basket_cols, F.col(item_col).alias("item"))
    baskets, metrics = materialize_with_metrics(
        _collect_baskets(basket_items, basket_cols, tile_items),
        baskets=F.count("*"),
        large=F.count("large"),
    )
    small_baskets = baskets.filter(F.isnull("large")).select("items")
    if metrics["large"]:
        large_items = _get_large_basket_items(basket_items, baskets, basket_cols)
    else:
        large_items = basket_items.selectExpr("0L AS basket", "item").limit(0)

    items = small_baskets.select(F.explode("items").alias("item")).union(
        large_items.select("item")
    )
    sizes, (frequent, infrequent_fraction) = run_concurrently(
        df.sparkSession,
        lambda: Lookup.measured(
            large_items.groupBy("basket").agg(F.count("*").alias("size"))
        ),
        lambda: _frequent_items(items, min_baskets),
    )

    small_pairs = _generate_small_basket_pairs(small_baskets)
    if infrequent_fraction >= _INFREQUENT_ROW_FRACTION and frequent.fits_broadcast:
        for side in ("a", "b"):
            small_pairs = join_lookup(
                small_pairs, frequent.renamed(side, "baskets"), [side], "left_semi"
            )
    if sizes.size:
        large_items = join_lookup(
            join_lookup(large_items, frequent, ["item"], "left_semi"), sizes, ["basket"]
        )
        hot_keys = cache(partial(hot_keys_by_count, frequent.rows, ["item"], "baskets"))
        counts = _count_with_large_baskets(
            small_pairs, large_items, hot_keys, min_baskets, tile_items
        )
    else:
        counts = _count_pairs(small_pairs)

    pairs = materialize(counts.filter(F.col("pair_baskets") >= min_baskets))
    for side in ("a", "b"):
        pairs = join_lookup(pairs, frequent.renamed(side, f"baskets_{side}"), [side])
    lift = (
        F.col("pair_baskets")
        * float(metrics["baskets"])
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.select(
        "a", "b", "pair_baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _collect_baskets(
    basket_items: DataFrame, basket_cols: Sequence[str], tile_items: int
) -> DataFrame:
    """Return one row per basket: its distinct `items` if it has at most `tile_items` rows, else its key as `large`.

    `tile_items` + 1 rows are enough to detect a large basket, so Spark drops the rest in each task before the shuffle.
    The items are collected with a window, because an aggregation would buffer all rows in a second sort.
    """
    basket_window = Window.partitionBy(*basket_cols)
    numbered = basket_items.withColumn(
        "_place", F.row_number().over(basket_window.orderBy("item"))
    )
    collected = numbered.filter(F.col("_place") <= tile_items + 1).withColumns(
        {
            "_items": F.collect_set("item").over(basket_window),
            "_rows": F.count("*").over(basket_window),
        }
    )
    is_large = F.col("_rows") > tile_items
    return collected.filter("_place = 1").select(
        F.when(~is_large, F.col("_items")).alias("items"),
        F.when(is_large, F.struct(*basket_cols)).alias("large"),
    )


def _get_large_basket_items(
    basket_items: DataFrame, baskets: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct `item` of the large baskets in `baskets`, with a generated `basket` ID."""
    basket_ids = baskets.filter(F.isnotnull("large")).select(
        "large", F.monotonically_increasing_id().alias("basket")
    )
    keyed = basket_items.select(F.struct(*basket_cols).alias("large"), "item")
    return materialize(
        join_lookup(keyed, Lookup.measured(basket_ids), ["large"])
        .select("basket", "item")
        .distinct()
    )


def _frequent_items(items: DataFrame, min_baskets: int) -> tuple[Lookup, float]:
    """Return each frequent `item` with its support in `baskets`, and the fraction of rows with infrequent items."""
    support = items.groupBy("item").agg(F.count("*").alias("baskets"))
    is_frequent = F.col("baskets") >= min_baskets
    infrequent_fraction = F.zeroifnull(
        F.sum(F.when(~is_frequent, F.col("baskets"))) / F.sum("baskets")
    )
    support, metrics = materialize_with_metrics(support, rare_share=infrequent_fraction)
    return Lookup.measured(support.filter(is_frequent)), metrics["rare_share"]


def _generate_small_basket_pairs(small_baskets: DataFrame) -> DataFrame:
    """Generate all pairs `a` < `b` from the `items` of each small basket."""
    exploded = small_baskets.filter("size(items) > 1").selectExpr(
        "explode(items) AS a", "items"
    )
    return exploded.selectExpr("a", "explode(items) AS b").filter("a < b")


def _join_basket_tiles(
    left: DataFrame, items: DataFrame, key_cols: Sequence[str], tile_items: int
) -> DataFrame:
    """Join each `item` of `left` to the tiles of its basket's `items`, from its own tile onward, as `partners`.

    Tiles are ordered by the item rank, `turn`. Scanning items rank below 1; all higher ranks share a second tile set.
    """
    tile_count = F.ceil(F.col("size") / tile_items)
    join_keys = [*key_cols, "tile"]
    tile_id = F.floor(F.expr("if(turn < 1, turn, 1 + turn % 1)") * tile_count)
    partners = F.collect_list(F.struct("turn", "item", "skips")).alias("partners")
    tiles = items.withColumn("tile", tile_id).groupBy(*join_keys).agg(partners)
    exploded = left.select(
        *key_cols,
        "turn",
        "item",
        "skips",
        F.explode(F.sequence(tile_id, 2 * tile_count - 1)),
    )
    # The join fans out, so fix the partition count to stop AQE from coalescing based on the small input.
    exploded = exploded.withColumnRenamed("col", "tile").repartition(
        shuffle_partitions(items.sparkSession), *join_keys
    )
    return exploded.join(tiles.hint("merge"), join_keys).drop(*join_keys)


def _explode_ordered_pairs(joined_tiles: DataFrame) -> DataFrame:
    """Pair each item `a` with every partner `b` ranked after it. `skips` is the number of baskets that `a` skips."""
    pairs = joined_tiles.selectExpr("*", "explode(partners) AS other")
    ordered_pairs = pairs.filter(
        "turn < other.turn OR turn = other.turn AND item < other.item"
    )
    return ordered_pairs.selectExpr("item AS a", "other.item AS b", "skips")


def _orient_pairs_by_rank(
    pairs: DataFrame, ranks: Lookup, hot_keys: HotKeys
) -> DataFrame:
    """Orient pairs `a` < `b` to match `_explode_ordered_pairs`. Unranked items default to rank 1 and no skips."""
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            ranks.renamed(side, f"turn_{side}", f"skips_{side}"),
            [side],
            "left",
            hot_keys,
        )
    pairs = pairs.withColumn("stays", F.expr("ifnull(turn_a, 1) <= ifnull(turn_b, 1)"))
    return pairs.selectExpr(
        "if(stays, a, b) AS a",
        "if(stays, b, a) AS b",
        "zeroifnull(if(stays, skips_a, skips_b)) AS skips",
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("pair_baskets"))


def _count_with_large_baskets(
    small_pairs: DataFrame,
    large_items: DataFrame,
    hot_keys: HotKeys,
    min_baskets: int,
    tile_items: int,
) -> DataFrame:
    """Count `pair_baskets` for a superset of the frequent pairs, from small-basket pairs and large-basket items."""
    basket_cols = ["basket"]
    large_items, metrics = materialize_with_metrics(large_items, size=F.count("*"))
    plans = Lookup.measured(_plan_skips(large_items, basket_cols, min_baskets))
    skip_count = F.array_size("skipped").alias("skips")
    planned_items = join_lookup(large_items, plans, ["item"]).select("*", skip_count)
    scanning_items = planned_items.filter(
        ~F.array_contains("skipped", F.struct(*basket_cols))
    )
    pair_dfs = [
        _orient_pairs_by_rank(
            small_pairs,
            Lookup.measured(plans.rows.select("item", "turn", skip_count)),
            hot_keys,
        ),
        _explode_ordered_pairs(
            _join_basket_tiles(scanning_items, planned_items, basket_cols, tile_items)
        ),
    ]
    scanned = _count_pairs(union_all(pair_dfs)).filter(
        F.expr("pair_baskets + skips") >= min_baskets
    )
    skipped = _count_pairs(
        _explode_ordered_pairs(
            _pair_fully_skipped_items(plans.rows, min_baskets, tile_items)
        )
    )
    total = F.sum("pair_baskets").alias("pair_baskets")
    pairs = materialize(
        union_all([scanned, skipped.withColumn("pair_baskets", F.lit(0))])
        .groupBy("a", "b")
        .agg(total)
    )

    probes = join_lookup(pairs, plans.renamed("a", "skipped", "turn"), ["a"]).select(
        "a", "b", F.inline("skipped")
    )
    memberships = Lookup(
        large_items.select(*basket_cols, F.col("item").alias("b")), metrics["size"]
    )
    hits = join_lookup(probes, memberships, [*basket_cols, "b"], "left_semi")
    counts = union_all([pairs, hits.select("a", "b", F.lit(1).alias("pair_baskets"))])
    return counts.groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).agg(total)


def _plan_skips(
    large_items: DataFrame, basket_cols: Sequence[str], min_baskets: int
) -> DataFrame:
    """Return each item's `skipped` baskets and its rank, `turn`. A pair is counted by the item that ranks first.

    Items that scan tiles have ranks below 1. The others follow, in ascending order of the number of baskets to probe.
    """
    row_num = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), *basket_cols)
    )
    largest = large_items.withColumn("place", row_num).filter(
        F.col("place") <= max(_SMALL_BASKET_COUNT + 1, min_baskets)
    )
    items = largest.groupBy("item").agg(
        F.collect_list(F.struct("size", F.struct(*basket_cols).alias("basket"))).alias(
            "held"
        ),
        F.zeroifnull(F.max(F.when(F.col("place") == min_baskets, F.col("size")))).alias(
            "unavoidable"
        ),
        F.zeroifnull(F.sum(F.when(F.col("place") >= min_baskets, F.col("size")))).alias(
            "tile_cost"
        ),
    )
    basket_count = F.size("held")
    combination_count = math.prod(
        (basket_count - i) / (i + 1) for i in range(min_baskets)
    )
    skips_all = (basket_count <= _SMALL_BASKET_COUNT) & (
        combination_count * _PROBE_COST <= F.col("tile_cost")
    )
    skipped = F.filter(
        "held",
        lambda basket: skips_all | (basket.size > _PROBE_COST * F.col("unavoidable")),
    )["basket"]
    rank = F.when(skips_all, 1 + basket_count).otherwise(0) + F.pmod(
        F.xxhash64("item"), F.lit(1 << 32)
    ) / (1 << 32)
    return items.select("item", skipped.alias("skipped"), rank.alias("turn"))


def _pair_fully_skipped_items(
    plans: DataFrame, min_baskets: int, tile_items: int
) -> DataFrame:
    """Match items that skip all their large baskets and share at least `min_baskets` of them."""
    combinations = plans.filter("turn >= 1").selectExpr(
        "item", "turn", "0L AS choice", "sort_array(skipped) AS rest"
    )
    for _ in range(min_baskets):
        combinations = combinations.select("*", F.posexplode("rest")).selectExpr(
            "item",
            "turn",
            "xxhash64(choice, col) AS choice",
            "slice(rest, pos + 2, size(rest)) AS rest",
        )
    shared = Lookup.measured(
        combinations.groupBy("choice")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        join_lookup(combinations.drop("rest"), shared, ["choice"]).withColumn(
            "skips", F.lit(0)
        )
    )
    # Override the rank so that every item scans from the first tile. The original rank is restored after the join.
    scanning_items = members.withColumns(
        {"item": F.struct("item", "turn"), "turn": F.lit(1.0)}
    )
    return _join_basket_tiles(scanning_items, members, ["choice"], tile_items).select(
        "item.*", "skips", "partners"
    )
