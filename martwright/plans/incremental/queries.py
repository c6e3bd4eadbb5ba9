"""Entry points for the incremental jobs, run on a folder of Parquet tables.

The folder's raw table is treated as a new extract for its stored star schema. The folder is never modified: each job
works on a copy of the data it needs in a new scratch warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import rollup_aggregates, sales_aggregates
from martwright.plans.incremental import changing, reports
from martwright.plans.incremental.star import append_extract, merge_dimensions
from martwright.plans.reports.mart import SalesTotals
from martwright.plans.star.stored import Star
from martwright.runtime import materialize_with_metrics, run_concurrently
from martwright.schema import CUSTOMER, DATE, PRODUCT, STAR_SCHEMAS, SUPPLIER, Dimension
from martwright.sources.tables import TableFolder, copy_tables, read_raw_sales
from martwright.sources.warehouse import Warehouse

_EXTRACT_ID = "extract"


def merge_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract's customers into the customer dimension and return it, with existing keys unchanged."""
    return _merge_and_read_dimension(spark, data_dir, CUSTOMER)


def merge_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract's suppliers, then its products, and return the product dimension."""
    return _merge_and_read_dimension(spark, data_dir, SUPPLIER, PRODUCT)


def append_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into every dimension, append its sales and return the new fact rows."""
    return append_extract(
        read_raw_sales(spark, data_dir),
        _copy_to_scratch_warehouse(spark, data_dir, STAR_SCHEMAS),
        _EXTRACT_ID,
    )


def upsert_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract and return each product id's current price, stock, rating, reviews and upsert action."""
    warehouse = Warehouse.scratch(spark)
    changing.write_current_products(Star.in_folder(spark, data_dir), warehouse)
    actions = changing.upsert_current_products(
        read_raw_sales(spark, data_dir), warehouse
    )
    return (
        changing.read_current_products(warehouse)
        .join(actions, "product_id", "left")
        .fillna({"action": "kept"})
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer id's email and address from the raw table."""
    return changing.write_customer_history(
        read_raw_sales(spark, data_dir), TableFolder.scratch(spark)
    )


def refresh_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored star schema's monthly report after merging in the extract, including late-arriving sales."""
    warehouse = Warehouse.scratch(spark)
    reports.write_monthly_report(
        SalesTotals(Star.in_folder(spark, data_dir)), warehouse
    )
    reports.merge_into_monthly_report(
        read_raw_sales(spark, data_dir), warehouse, _EXTRACT_ID
    )
    return reports.read_monthly_report(warehouse).drop("period", "priced_sales")


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product rankings excluding the latest month, then upsert and return the changes that month causes."""
    star = Star.in_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    sales = star.describe_sales(
        star.linked_sales(checked_later=[DATE]), DATE, "year", "month"
    )
    by_month = sales.groupBy(
        PRODUCT.key, F.expr("year * 100L + month AS month_no")
    ).agg(*sales_aggregates())
    monthly, metrics = materialize_with_metrics(by_month, latest=F.max("month_no"))

    def rank_products(monthly_totals: DataFrame) -> DataFrame:
        return reports.compute_product_rankings(
            monthly_totals.groupBy(PRODUCT.key).agg(*rollup_aggregates())
        )

    prior_months = monthly.filter(F.col("month_no") != metrics["latest"])
    _, current_rankings = run_concurrently(
        spark,
        lambda: warehouse.replace(reports.RANKINGS_TABLE, rank_products(prior_months)),
        lambda: rank_products(monthly),
    )
    return reports.upsert_rankings(current_rankings, warehouse)


def _copy_to_scratch_warehouse(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    copy_tables(TableFolder(spark, data_dir), warehouse, names)
    return warehouse


def _merge_and_read_dimension(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    """Merge the extract into `dimensions` and return the last one, with inserted rows flagged by `is_new`."""
    warehouse = _copy_to_scratch_warehouse(
        spark, data_dir, [dimension.table for dimension in dimensions]
    )
    table = dimensions[-1].table
    key = dimensions[-1].key
    max_existing_key = warehouse.read(table).agg(F.zeroifnull(F.max(key))).scalar()
    merge_dimensions(read_raw_sales(spark, data_dir), warehouse, dimensions)
    return warehouse.read(table).withColumn("is_new", F.col(key) > max_existing_key)
