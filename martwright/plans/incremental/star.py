"""Incremental loading of a new extract into an existing star schema. Existing rows and keys are never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.plans.star.dimensions import (
    conform,
    index_dimensions,
    assign_surrogate_keys,
)
from martwright.plans.star.facts import (
    filter_dated_sales,
    build_fact_rows,
    filter_undated_sales,
)
from martwright.plans.star.lookup import KeyIndex
from martwright.runtime import run_concurrently
from martwright.schema import (
    DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    REJECTED_TABLE,
    STAR_SCHEMAS,
    Dimension,
)
from martwright.sources.warehouse import Warehouse


def merge_dimensions(
    raw_df: DataFrame,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> list[KeyIndex]:
    """Insert new dimension members from `raw_df`, parent dimensions first, and return the updated key indexes.

    New surrogate keys continue from the maximum existing key. Merging the same extract again inserts nothing.
    """
    warehouse.require_whole(STAR_SCHEMAS)
    sales_df = conform(raw_df)

    def merge_dimension(
        dimension: Dimension, parent_index: KeyIndex | None
    ) -> KeyIndex:
        existing_index = KeyIndex.of_stored(
            dimension, warehouse.read(dimension.table), parent_index
        )
        new_members = assign_surrogate_keys(
            sales_df, dimension, parent_index, existing_index
        )
        if new_members.size:
            warehouse.append(dimension.table, new_members.rows)
        return new_members.index

    return index_dimensions(warehouse.spark, merge_dimension, dimensions)


def append_extract(
    raw_df: DataFrame, warehouse: Warehouse, extract_id: str
) -> DataFrame:
    """Merge all dimensions, append the extract's dated sales to the fact table, and return the extract's fact rows.

    Undated sales go to `rejected_sales`. The load is idempotent: the fact table is written last, under `extract_id`,
    so rerunning an extract after a complete or partial run creates no duplicates.
    """
    if not warehouse.has_load(FACT_TABLE, extract_id):
        indexes, max_fact_key, _ = run_concurrently(
            warehouse.spark,
            lambda: merge_dimensions(raw_df, warehouse),
            lambda: warehouse.greatest(FACT_TABLE, FACT_KEY) or 0,
            lambda: warehouse.append(
                REJECTED_TABLE, filter_undated_sales(raw_df), extract_id
            ),
        )
        warehouse.append(
            FACT_TABLE,
            build_fact_rows(
                conform(filter_dated_sales(raw_df)), indexes, after=max_fact_key
            ),
            extract_id,
        )
    return warehouse.read_load(FACT_TABLE, extract_id)
