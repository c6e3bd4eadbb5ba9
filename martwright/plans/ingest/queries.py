"""Ingest jobs that read a directory of Parquet tables and write to new scratch directories."""

from __future__ import annotations

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.ingest import deliveries
from martwright.runtime import materialize, new_scratch_path
from martwright.schema import CSV_RECORDS_TABLE, RAW_TABLE, STAR_SCHEMAS
from martwright.sources.csv_files import write_csv_files
from martwright.sources.jdbc import JdbcDatabase, embedded_database
from martwright.sources.tables import TableFolder, copy_tables
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `csv_records` to CSV files, load them all-or-nothing per file, and return the resulting raw table."""
    csv_dir = new_scratch_path(spark, "delivery")
    warehouse = Warehouse.scratch(spark)
    write_csv_files(TableFolder(spark, data_dir).read(CSV_RECORDS_TABLE), csv_dir)
    deliveries.load_files(csv_dir, warehouse)
    return warehouse.read(RAW_TABLE, deliveries.LOADED_SCHEMA)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records in `csv_records` and return the quarantined records with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    deliveries.load_records(
        TableFolder(spark, data_dir).read(CSV_RECORDS_TABLE), warehouse, "delivery"
    )
    return warehouse.read(deliveries.QUARANTINE_TABLE, deliveries.QUARANTINE_SCHEMA)
