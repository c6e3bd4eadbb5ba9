"""Full-refresh job that builds the star schema from the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.operators.frames import row_counts
from martwright.plans.quality.keys import SURROGATE_KEYS, audit_keys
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
from martwright.plans.star.stored import Star
from martwright.schema import (
    FACT_TABLE,
    RAW_TABLE,
    REJECTED_TABLE,
    STAR_SCHEMAS,
    Dimension,
)
from martwright.sources.tables import TableStore


def build_star(
    raw_df: DataFrame, target: TableStore, strict: bool = False
) -> DataFrame:
    """Rebuild the star schema in `target` from `raw_df` and return the row counts of the raw and written tables.

    Surrogate keys depend only on the contents of `raw_df`, so reruns after an interruption are idempotent. Undated
    sales populate the dimensions and go to `rejected_sales`; with `strict` they fail the job like any other missing
    key. Nothing is written until key validation passes, and a partially written star schema cannot be opened.
    """
    dimensions, indexes = build_dimensions(raw_df)
    target.replace_together(dimensions | build_fact_tables(raw_df, indexes, strict))
    audit_keys(Star(target), SURROGATE_KEYS)
    written_tables = {
        name: target.read(name) for name in (*STAR_SCHEMAS, REJECTED_TABLE)
    }
    return row_counts("table_name", {RAW_TABLE: raw_df, **written_tables})


def build_dimensions(raw_df: DataFrame) -> tuple[dict[str, DataFrame], list[KeyIndex]]:
    """Build all six dimensions from `raw_df`, returning their DataFrames by table name and their key indexes."""
    sales, tables = conform(raw_df), {}

    def build_and_index(
        dimension: Dimension, parent_index: KeyIndex | None
    ) -> KeyIndex:
        tables[dimension.table], _, index = assign_surrogate_keys(
            sales, dimension, parent_index
        )
        return index

    return tables, index_dimensions(raw_df.sparkSession, build_and_index)


def build_fact_tables(
    raw_df: DataFrame, indexes: list[KeyIndex], strict: bool = False
) -> dict[str, DataFrame]:
    """Return the fact rows and rejected sales by table name. Raises `MissingKeysError` if a key lookup fails."""
    return {
        FACT_TABLE: build_fact_rows(
            conform(raw_df if strict else filter_dated_sales(raw_df)), indexes
        ),
        REJECTED_TABLE: filter_undated_sales(raw_df),
    }
