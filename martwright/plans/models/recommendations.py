"""Product recommendations based on customer affinity for product groups and on product popularity.

Products are grouped by one attribute. A customer's probability of buying from a group is the group's share of their
purchases, smoothed towards its global share (a Dirichlet prior). Within a group, choice follows global popularity.
Both the attribute and the prior's weight are estimated from how consistently customers buy from the same groups.

Under this model, a customer's top unpurchased products are among the most popular in their own groups or in the whole
catalogue. The top-N lists are therefore exact, even though the candidate set is only about twice the size of the
customer's history plus a small multiple of N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.frames import union_all
from martwright.operators.joins import Lookup, join_lookup
from martwright.operators.ordering import POSITION, number_rows
from martwright.plans.star.stored import Star
from martwright.runtime import (
    materialize_with_metrics,
    materialize_with_count,
    shuffle_partitions,
    repartition_for_aggregation,
)
from martwright.schema import CUSTOMER, PRODUCT

PREFERENCE_ATTRIBUTES = ("pet_category", "product_category", "product_brand")
# Clamp loyalty to these bounds so that both customer history and global popularity always contribute.
_MIN_LOYALTY, _MAX_LOYALTY = 0.001, 0.95
# Attribute groups have odd IDs (the `shelf` column), so they cannot collide with this one.
_ALL_PRODUCTS_GROUP = 0
# Maximum number of slots (ranking positions) that one task generates for one customer at a time.
_SLOT_BUCKET_SIZE = 1000


def purchase_history(star: Star, held_out_days: int = 0) -> DataFrame:
    """Return distinct customer-product pairs purchased at least `held_out_days` before the latest purchase overall."""
    purchases_df = star.stored(star.dated_sales().filter("sale_quantity > 0"), PRODUCT)
    pairs_df = purchases_df.groupBy(CUSTOMER.key, PRODUCT.key).agg(
        F.min(F.unix_date("sale_date")).alias("first_day"),
        F.max(F.unix_date("sale_date")).alias("last_day"),
    )
    pairs_df, metrics = materialize_with_metrics(
        pairs_df, last_day=F.zeroifnull(F.max("last_day"))
    )
    return pairs_df.filter(
        F.col("first_day") <= metrics["last_day"] - held_out_days
    ).select(CUSTOMER.key, PRODUCT.key)


def recommend(
    history_df: DataFrame,
    products_df: DataFrame,
    top_n: int = 10,
    attributes: Sequence[str] = PREFERENCE_ATTRIBUTES,
) -> DataFrame:
    """Return each customer's `top_n` products, with scores, among those purchased only by other customers.

    `history_df` must contain distinct customer-product pairs, and is read more than once.
    """
    group_id_cols = [
        F.xxhash64(attribute).bitwiseOR(1).alias(attribute) for attribute in attributes
    ]
    buyer_counts_df = history_df.groupBy(PRODUCT.key).agg(F.count("*").alias("buyers"))
    catalogue_df, metrics = materialize_with_metrics(
        buyer_counts_df.join(
            products_df.select(PRODUCT.key, *group_id_cols), PRODUCT.key
        ),
        size=F.count("*"),
        purchases=F.sum("buyers"),
    )
    purchases_df = join_lookup(
        history_df, Lookup(catalogue_df, metrics["size"]), [PRODUCT.key]
    )
    purchase_count = metrics["purchases"] or 0
    attribute, prior_weight = _fit_preference_model(
        purchases_df, purchase_count, catalogue_df, attributes
    )

    # Rank each product by descending popularity, both in its own group and in the all-products group.
    exploded_group_id = F.explode(F.array(attribute, F.lit(_ALL_PRODUCTS_GROUP))).alias(
        "shelf"
    )
    product_groups_df = catalogue_df.select(PRODUCT.key, "buyers", exploded_group_id)
    slot_lookup = Lookup(
        *number_rows(
            product_groups_df, ["shelf", F.desc("buyers"), PRODUCT.key], "slot"
        )
    )
    preferences_df = (
        purchases_df.select(CUSTOMER.key, exploded_group_id)
        .groupBy(CUSTOMER.key, "shelf")
        .agg(F.count("*").alias("own"))
    )
    preferences_df, preference_count = materialize_with_count(preferences_df)
    candidates_df = join_lookup(
        _select_candidate_slots(preferences_df, slot_lookup, top_n),
        slot_lookup,
        ["slot"],
    )
    score = F.col("buyers") * (F.col("liking") + prior_weight / (purchase_count or 1))
    scored_df = candidates_df.select(CUSTOMER.key, PRODUCT.key, score.alias("score"))

    # Each purchase contributes one history row, plus one candidate slot in each of its two groups.
    estimated_row_count = 3 * purchase_count + top_n * preference_count
    # History rows have a null score, which filters out products the customer has already purchased.
    unpurchased_df = (
        repartition_for_aggregation(
            union_all([scored_df, history_df]),
            estimated_row_count,
            CUSTOMER.key,
            PRODUCT.key,
        )
        .groupBy(CUSTOMER.key, PRODUCT.key)
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.isnotnull("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    position = F.row_number().over(
        Window.partitionBy(CUSTOMER.key).orderBy(F.desc("score"), PRODUCT.key)
    )
    return unpurchased_df.select(
        CUSTOMER.key, position.alias(POSITION), PRODUCT.key, "score"
    ).filter(F.col(POSITION) <= top_n)


def _select_candidate_slots(
    preferences_df: DataFrame, slot_lookup: Lookup, top_n: int
) -> DataFrame:
    """Return enough slots per customer and group to cover `top_n` unpurchased products, with the affinity (`liking`).

    Customers who bought much of the catalogue need many slots, so slot ranges are split into buckets and repartitioned
    across all tasks to avoid skew.
    """
    group_bounds_df = slot_lookup.rows.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    slot_ranges_df = join_lookup(
        preferences_df, Lookup.measured(group_bounds_df), ["shelf"]
    ).withColumn(
        "last_slot",
        F.least("last_slot", F.col("first_slot") + F.col("own") + top_n - 1),
    )
    buckets_df = slot_ranges_df.selectExpr(
        CUSTOMER.key,
        f"if(shelf = {_ALL_PRODUCTS_GROUP}, 0, own / shelf_buyers) AS liking",
        "last_slot",
        f"explode(sequence(first_slot, last_slot, {_SLOT_BUCKET_SIZE})) AS start",
    ).repartition(
        shuffle_partitions(preferences_df.sparkSession), CUSTOMER.key, "start"
    )
    return buckets_df.selectExpr(
        CUSTOMER.key,
        "liking",
        f"explode(sequence(start, least(last_slot, start + {_SLOT_BUCKET_SIZE - 1}))) AS slot",
    )


def _fit_preference_model(
    purchases_df: DataFrame,
    purchase_count: int,
    catalogue_df: DataFrame,
    attributes: Sequence[str],
) -> tuple[str, float]:
    """Return the attribute with the highest customer loyalty and the prior's weight as a purchase pseudo-count.

    Both are estimated by the method of moments. Loyalty measures how much more often than chance two purchases by the
    same customer fall into the same group.
    """
    purchase_groups_df = purchases_df.unpivot(
        CUSTOMER.key, list(attributes), "attribute", "shelf"
    )
    observed_agreement_df = (
        repartition_for_aggregation(
            purchase_groups_df,
            purchase_count * len(attributes),
            "attribute",
            CUSTOMER.key,
            "shelf",
        )
        .groupBy("attribute", CUSTOMER.key, "shelf")
        .agg(F.count("*").cast("double").alias("n"))
        .groupBy("attribute", CUSTOMER.key)
        .agg(F.expr("try_divide(sum(n * (n - 1)), sum(n) * (sum(n) - 1)) AS agreement"))
        .groupBy("attribute")
        .agg(F.avg("agreement").alias("agreement"))
    )
    chance_agreement_df = (
        catalogue_df.unpivot("buyers", list(attributes), "attribute", "shelf")
        .groupBy("attribute", "shelf")
        .agg(F.sum("buyers").cast("double").alias("n"))
        .groupBy("attribute")
        .agg(F.expr("sum(n * n) / (sum(n) * sum(n)) AS chance"))
    )
    loyalty_df = observed_agreement_df.join(
        chance_agreement_df, "attribute"
    ).selectExpr(
        "coalesce(round(try_divide(agreement - chance, 1 - chance), 6), 0)", "attribute"
    )
    loyalty, attribute = max(loyalty_df.collect(), default=(0, attributes[0]))
    return attribute, 1 / min(max(loyalty, _MIN_LOYALTY), _MAX_LOYALTY) - 1
