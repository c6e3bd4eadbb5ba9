"""Star schema jobs that read a directory of Parquet tables. Jobs that write use a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.text import trim_strings
from martwright.operators.frames import row_counts
from martwright.plans.star.build import build_dimensions, build_star, build_fact_tables
from martwright.plans.star.dimensions import build_dimension, conform
from martwright.plans.star.facts import count_missing_keys
from martwright.plans.star.stored import Star
from martwright.runtime import run_concurrently
from martwright.schema import (
    CUSTOMER,
    DATE,
    FACT_TABLE,
    PRODUCT,
    RAW_TABLE,
    SELLER,
    STAR_SCHEMAS,
    STORE,
    SUPPLIER,
)
from martwright.sources.tables import TableFolder, read_raw_sales


def clean_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with leading and trailing spaces trimmed from every string column."""
    return trim_strings(read_raw_sales(spark, data_dir))


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customer attributes from the raw table and assign surrogate keys."""
    return build_dimension(conform(read_raw_sales(spark, data_dir)), CUSTOMER).rows


def build_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate seller attributes from the raw table and assign surrogate keys."""
    return build_dimension(conform(read_raw_sales(spark, data_dir)), SELLER).rows


def build_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate store attributes from the raw table and assign surrogate keys."""
    return build_dimension(conform(read_raw_sales(spark, data_dir)), STORE).rows


def build_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate supplier attributes from the raw table and assign surrogate keys."""
    return build_dimension(conform(read_raw_sales(spark, data_dir)), SUPPLIER).rows


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products by attributes and supplier, and add surrogate keys and the supplier foreign key."""
    return build_dimension(conform(read_raw_sales(spark, data_dir)), PRODUCT).rows


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row and surrogate key per distinct sale date."""
    return build_dimension(conform(read_raw_sales(spark, data_dir)), DATE).rows


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the fact table: every sale with a date, with attributes replaced by dimension keys."""
    raw_df = read_raw_sales(spark, data_dir)
    target = TableFolder.scratch(spark)
    _, indexes = build_dimensions(raw_df)
    target.replace_together(build_fact_tables(raw_df, indexes))
    return target.read(FACT_TABLE)


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the full star schema from the raw table, and return each table's row count."""
    return build_star(read_raw_sales(spark, data_dir), TableFolder.scratch(spark))


def missing_keys_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales that fail each key lookup, against both the rebuilt and the stored dimensions."""
    raw_df = read_raw_sales(spark, data_dir)
    star = Star.in_folder(spark, data_dir)
    (_, rebuilt_indexes), stored_indexes = run_concurrently(
        spark, lambda: build_dimensions(raw_df), star.key_indexes
    )
    return count_missing_keys(
        conform(raw_df), {"rebuilt": rebuilt_indexes, "stored": stored_indexes}
    )


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the raw table and each stored star schema table."""
    tables = TableFolder(spark, data_dir)
    return row_counts(
        "table_name",
        {name: tables.read(name) for name in sorted((RAW_TABLE, *STAR_SCHEMAS))},
    )
