"""Audits of the primary and foreign key constraints that file-based tables cannot enforce."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import rollup_aggregates
from martwright.operators.frames import strings_to_dataframe, union_all, union_labelled
from martwright.plans.reports.mart import aggregate_by_dimensions
from martwright.plans.star.stored import Star
from martwright.runtime import materialize
from martwright.schema import (
    CUSTOMER,
    DATE,
    DAY,
    FACT_DIMENSIONS,
    FACT_TABLE,
    PRODUCT,
    SELLER,
    STAR_SCHEMAS,
    SUPPLIER,
)

log = logging.getLogger(__name__)

SURROGATE_KEYS = {table: (schema.names[0],) for table, schema in STAR_SCHEMAS.items()}
SOURCE_IDS = {
    CUSTOMER.table: ("customer_id",),
    SELLER.table: ("seller_id",),
    PRODUCT.table: ("product_id",),
    DATE.table: ("sale_date",),
    FACT_TABLE: ("original_id",),
}
KEYS_AND_SOURCE_IDS = {
    table: (*keys, *SOURCE_IDS.get(table, ())) for table, keys in SURROGATE_KEYS.items()
}


def audit_keys(
    star: Star, candidate_keys: Mapping[str, Sequence[str]] = KEYS_AND_SOURCE_IDS
) -> DataFrame:
    """Count nulls and duplicates per integer or date column in `candidate_keys`, setting `is_key` if it has neither.

    Logs a warning, without raising, for each surrogate key that has nulls or duplicates.
    """
    qualified_names = [
        f"{table}.{column}"
        for table, columns in candidate_keys.items()
        for column in columns
    ]
    values_df = union_all(
        _unpivot_key_columns(star, table, columns, qualified_names)
        for table, columns in candidate_keys.items()
    )
    counts_df = values_df.groupBy("candidate", "value").agg(F.count("*").alias("rows"))
    counts_df = counts_df.withColumn(
        "candidate", F.get(F.lit(qualified_names), F.col("candidate"))
    )
    # Add a zero-count placeholder row per candidate so that empty tables still appear in the result.
    counts_df = union_all(
        [
            counts_df,
            strings_to_dataframe(star.spark, "candidate", qualified_names).withColumn(
                "rows", F.lit(0)
            ),
        ]
    )

    is_null = F.isnull("value")
    audit_df = counts_df.groupBy(
        F.substring_index("candidate", ".", 1).alias("table_name"),
        F.substring_index("candidate", ".", -1).alias("column_name"),
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_null, F.col("rows"))).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.count_if(~is_null & (F.col("rows") > 1)).alias("repeated_values"),
    )
    audit_df = materialize(
        audit_df.withColumn("is_key", F.expr("null_rows = 0 AND repeated_values = 0"))
    )

    for violation in audit_df.filter("NOT is_key").collect():
        if violation.column_name in SURROGATE_KEYS[violation.table_name]:
            log.warning(
                "%s.%s is not a key: %d null rows, %d repeated values",
                violation.table_name,
                violation.column_name,
                violation.null_rows,
                violation.repeated_values,
            )
    return audit_df


def audit_orphans(star: Star) -> DataFrame:
    """Return foreign keys with no matching dimension row, with the sales and revenue they exclude from reports."""
    totals_by_dimension = aggregate_by_dimensions(star.fact, FACT_DIMENSIONS)
    products_df = star.dimension(PRODUCT, SUPPLIER.key).join(
        totals_by_dimension[PRODUCT], PRODUCT.key, "left"
    )
    totals_by_dimension[SUPPLIER] = products_df.groupBy(SUPPLIER.key).agg(
        *rollup_aggregates()
    )
    orphans_by_dimension = {
        dimension.name: totals_df.join(
            star.dimension(dimension), dimension.key, "left_anti"
        ).selectExpr(
            f"{dimension.key} AS missing_key",
            "coalesce(sales, 0) AS sales_count",
            "revenue",
        )
        for dimension, totals_df in totals_by_dimension.items()
    }
    return union_labelled("link", orphans_by_dimension)


def _unpivot_key_columns(
    star: Star, table: str, columns: Sequence[str], qualified_names: list[str]
) -> DataFrame:
    """Unpivot `columns` into rows holding the column's index in `qualified_names` and its value as a bigint."""
    structs = []
    for column in columns:
        value = (
            F.unix_date(column)
            if STAR_SCHEMAS[table][column].dataType == DAY
            else F.col(column)
        )
        candidate_index = F.lit(qualified_names.index(f"{table}.{column}"))
        structs.append(
            F.struct(
                candidate_index.alias("candidate"), value.cast("bigint").alias("value")
            )
        )
    return star.table(table).select(F.inline(F.array(*structs)))
