"""Build fact rows from sales, failing the load if any dimension key is missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.errors import MissingKeysError
from martwright.operators.frames import union_all
from martwright.operators.ordering import number_rows
from martwright.plans.star.lookup import NATURAL_KEY_COLUMN, KeyIndex, look_up_keys
from martwright.runtime import materialize_with_metrics, stage
from martwright.schema import (
    DIMENSIONS,
    FACT_DIMENSIONS,
    FACT_KEY,
    FACT_SCHEMA,
    Dimension,
)

_PASSTHROUGH_COLUMNS = ("original_id", "sale_quantity", "sale_total_price")
_KEY_SORT_COLUMNS = (
    "original_id",
    *(dimension.key for dimension in FACT_DIMENSIONS),
    "sale_quantity",
    "sale_total_price",
)


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a non-null `sale_date`, which are eligible for the fact table."""
    return sales.filter(F.col("sale_date").isNotNull())


def filter_undated_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a null `sale_date`, which are rejected because they cannot join to the date dimension."""
    return sales.filter(F.col("sale_date").isNull())


def build_fact_rows(
    sales: DataFrame, indexes: Sequence[KeyIndex], after: int = 0
) -> DataFrame:
    """Build one fact row per conformed sale, with surrogate keys starting at `after + 1`.

    Raises `MissingKeysError` before any output is written if a sale is missing a dimension key. Undated sales have no
    date key, so callers that tolerate them should pass `filter_dated_sales(sales)`. Suppliers need no separate lookup
    because a product's natural key includes its supplier.
    """
    keyed_df = look_up_keys(
        sales,
        [index for index in indexes if index.dimension in FACT_DIMENSIONS],
        keep=_PASSTHROUGH_COLUMNS,
    )
    missing_conditions = {
        dimension.name: F.isnull(dimension.key) for dimension in FACT_DIMENSIONS
    }
    keyed_df, counts = materialize_with_metrics(
        keyed_df,
        stage,
        total=F.count("*"),
        missing=F.count_if(F.greatest(*missing_conditions.values())),
        **{
            name: F.count_if(is_missing)
            for name, is_missing in missing_conditions.items()
        },
    )
    if counts["missing"]:
        raise MissingKeysError(
            counts["missing"],
            counts["total"],
            {name: counts[name] for name in missing_conditions},
        )
    sort_order = [F.asc_nulls_last(name) for name in _KEY_SORT_COLUMNS]
    return number_rows(keyed_df, sort_order, FACT_KEY, after, stage).rows.select(
        *FACT_SCHEMA.names
    )


def count_missing_keys(
    sales: DataFrame, index_sets: Mapping[str, Sequence[KeyIndex]]
) -> DataFrame:
    """Report missing-key counts per dimension and a `passed` flag for each named set of dimension indexes.

    The conformed sales are read and joined once, regardless of how many sets are validated.
    """
    joined_df = look_up_keys(
        sales,
        [_holders(dimension, list(index_sets.values())) for dimension in DIMENSIONS],
        keep=(),
    )
    result_structs = []
    for bit_position, name in enumerate(index_sets):
        missing_conditions = {
            f"missing_{dimension.name}": F.getbit(
                F.zeroifnull(dimension.key), F.lit(bit_position)
            )
            == 0
            for dimension in DIMENSIONS
        }
        missing_conditions["missing_any"] = F.greatest(*missing_conditions.values())
        count_exprs = [
            F.count_if(is_missing).alias(column)
            for column, is_missing in missing_conditions.items()
        ]
        result_structs.append(
            F.struct(
                F.lit(name).alias("dimensions"),
                F.count("*").alias("total_rows"),
                *count_exprs,
            )
        )
    report_df = joined_df.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return report_df.withColumn("passed", F.col("missing_any") == 0)


def _holders(
    dimension: Dimension, index_sets: Sequence[Sequence[KeyIndex]]
) -> KeyIndex:
    """Merge versions of a dimension index, replacing each key with a bitmask of the versions containing the member."""
    versions = [
        index
        for indexes in index_sets
        for index in indexes
        if index.dimension is dimension
    ]
    flagged_dfs = [
        index.entries.select(NATURAL_KEY_COLUMN, F.lit(1 << bit_position).alias("bit"))
        for bit_position, index in enumerate(versions)
    ]
    bitmask_df = (
        union_all(flagged_dfs)
        .groupBy(NATURAL_KEY_COLUMN)
        .agg(F.bit_or("bit").alias(dimension.key))
    )
    return KeyIndex(dimension, bitmask_df, sum(index.size for index in versions))
