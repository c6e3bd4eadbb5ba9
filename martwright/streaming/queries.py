"""Entry points that run the streaming jobs on a table in a directory of Parquet tables.

Each job runs in fresh scratch directories until it has processed the whole table, then returns its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.incremental.reports import read_monthly_report
from martwright.plans.quality.profiling import DISTINCT_SALES_TABLE
from martwright.plans.reports.standard import TIME_SALES
from martwright.plans.star.stored import Star
from martwright.runtime import new_scratch_path
from martwright.schema import CSV_RECORDS_TABLE, FACT_TABLE, RAW_SCHEMA, RAW_TABLE
from martwright.sinks.files import FileStore
from martwright.sinks.store import KEY_VALUE_LAYOUT
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import Warehouse
from martwright.streaming import dimensions, ingest, reports
from martwright.streaming.feed import Feed


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV records, quarantine invalid ones, and return per-file statistics."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_csv_records(
        _build_stream_source(spark, data_dir, CSV_RECORDS_TABLE), warehouse
    ).awaitTermination()
    return ingest.read_file_stats(warehouse)


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the sales stream and return the distinct sales."""
    warehouse = Warehouse.scratch(spark)
    ingest.deduplicate_sales(
        _build_stream_source(spark, data_dir, RAW_TABLE), warehouse
    ).awaitTermination()
    return warehouse.read(DISTINCT_SALES_TABLE, RAW_SCHEMA)


def stream_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up incoming sales in the stored dimensions and return every sale with the keys that resolved."""
    warehouse = Warehouse.scratch(spark)
    star = Star.in_folder(spark, data_dir)
    dimensions.resolve_sales_keys(
        _build_stream_source(spark, data_dir, RAW_TABLE), star, warehouse
    ).awaitTermination()
    return dimensions.read_keyed_sales(warehouse)


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer dimension from the sales stream and return it with sales counts and first/last sale dates."""
    warehouse = Warehouse.scratch(spark)
    dimensions.maintain_customer_dimension(
        _build_stream_source(spark, data_dir, RAW_TABLE), warehouse
    ).awaitTermination()
    return dimensions.read_live_customers(warehouse)


def stream_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly report from the raw sales stream and return the report."""
    warehouse = Warehouse.scratch(spark)
    reports.maintain_monthly_report(
        _build_stream_source(spark, data_dir, RAW_TABLE), warehouse
    ).awaitTermination()
    return read_monthly_report(warehouse).select(*TIME_SALES.schema.names)


def stream_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-store totals from the fact stream to a key-value sink and return its entries."""
    sink = FileStore.scratch(spark, KEY_VALUE_LAYOUT)
    star = Star.in_folder(spark, data_dir)
    reports.serve_store_totals(
        _build_stream_source(spark, data_dir, FACT_TABLE), star, sink
    ).awaitTermination()
    return reports.read_store_totals(sink)


def _build_stream_source(spark: SparkSession, data_dir: str, table: str) -> Feed:
    return Feed.of_table(
        TableFolder(spark, data_dir), table, new_scratch_path(spark, "stream")
    )
