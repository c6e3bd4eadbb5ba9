"""Fast estimates that scan a raw extract without shuffling its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.statistics import SKETCH_BITS
from martwright.functions.text import tuple_hash
from martwright.operators.frames import strings_to_dataframe, union_all
from martwright.plans.star.dimensions import conform
from martwright.runtime import materialize_with_metrics
from martwright.schema import DATE, DIMENSIONS, Dimension

SOURCE_ID_COLUMNS = ("sale_customer_id", "sale_seller_id", "sale_product_id")


def estimate_dimension_sizes(raw_df: DataFrame) -> DataFrame:
    """Estimate the cardinality of each dimension in `raw_df`, using one HyperLogLog sketch per dimension."""

    def hash_member(dimension: Dimension) -> Column:
        return (
            F.unix_date("sale_date")
            if dimension is DATE
            else tuple_hash(dimension.source_columns)
        )

    hashes_df = conform(raw_df).select(
        *(hash_member(dimension).alias(dimension.table) for dimension in DIMENSIONS)
    )
    members_df = hashes_df.unpivot([], None, "table_name", "member").withColumn(
        "rows", F.lit(1)
    )
    # Add an uncounted placeholder row per dimension so that an empty extract still produces estimates.
    members_df = union_all(
        [
            members_df,
            strings_to_dataframe(raw_df.sparkSession, "table_name", hashes_df.columns),
        ]
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("member", SKETCH_BITS))
    return members_df.groupBy("table_name").agg(
        F.count("rows").alias("source_rows"), estimate.alias("estimated_members")
    )


def find_frequent_ids(
    raw_df: DataFrame,
    id_columns: tuple[str, ...] = SOURCE_ID_COLUMNS,
    inverse_support: int = 200,
) -> DataFrame:
    """Return the ids that appear in at least 1 / `inverse_support` of their column's rows, with exact row counts.

    A frequent-items sketch yields at most 2 * `inverse_support` candidates per column, with no false negatives. A
    second scan counts only those candidates and groups all other ids into a single bucket.
    """
    candidate_ids = raw_df.stat.freqItems(
        list(id_columns), support=1 / (2 * inverse_support)
    ).first()
    candidates_df = raw_df.selectExpr(
        *(
            f"CASE WHEN {name} IN ({', '.join(['NULL', *(str(id_) for id_ in ids if id_ is not None)])}) "
            f"THEN {name} END AS {name}"
            for name, ids in zip(id_columns, candidate_ids)
        )
    )
    counts_df = (
        candidates_df.unpivot([], None, "column_name", "id_value")
        .groupBy("column_name", "id_value")
        .agg(F.count("*").alias("estimated_rows"))
    )
    counts_df, metrics = materialize_with_metrics(
        counts_df, cells=F.sum("estimated_rows")
    )
    counts_df = counts_df.withColumn(
        "total_rows", F.lit((metrics["cells"] or 0) // len(id_columns)).cast("bigint")
    )
    return counts_df.filter(
        F.col("id_value").isNotNull()
        & (F.col("estimated_rows") * inverse_support >= F.col("total_rows"))
    )
