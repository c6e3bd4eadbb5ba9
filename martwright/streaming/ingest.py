"""Streaming ingestion: load CSV records into the raw table and deduplicate raw sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from martwright.functions.measures import total
from martwright.functions.text import FINGERPRINT_BYTES, fingerprint, trim_strings
from martwright.operators.frames import union_all
from martwright.operators.joins import Lookup
from martwright.plans.ingest.deliveries import load_records
from martwright.plans.quality.profiling import DISTINCT_SALES_TABLE
from martwright.runtime import materialize_with_count, stage
from martwright.schema import BIGINT, DAY, RAW_SCHEMA, TEXT, TOTAL, columns
from martwright.sources.warehouse import Warehouse
from martwright.streaming.feed import Feed

FILE_STATS_TABLE = "file_tallies"
FILE_STATS_SCHEMA = columns(
    file_name=TEXT,
    good_records=BIGINT,
    bad_records=BIGINT,
    revenue=TOTAL,
    last_sale_date=DAY,
)

_FINGERPRINT = "_fingerprint"


def ingest_csv_records(records: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Append valid records to the raw table, quarantine invalid ones, and record per-file statistics."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        record_stats_df = load_records(batch_df, warehouse, load_id).selectExpr(
            "file_name",
            "int(is_good) AS good_records",
            "int(NOT is_good) AS bad_records",
            "if(is_good, sale_total_price, NULL) AS revenue",
            "if(is_good, sale_date, NULL) AS last_sale_date",
        )
        headers_df = batch_df.filter("record_no = 1").selectExpr(
            "file_name", "0 AS good_records", "0 AS bad_records"
        )
        warehouse.append(
            FILE_STATS_TABLE,
            _aggregate_file_stats(union_all([record_stats_df, headers_df])),
            load_id,
        )

    return records.start(records.rows, write_batch)


def read_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return per-file loaded and quarantined record counts, with the revenue and last sale date of loaded records."""
    return _aggregate_file_stats(warehouse.read(FILE_STATS_TABLE, FILE_STATS_SCHEMA))


def deduplicate_sales(sales: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Append each distinct trimmed sale to `distinct_sales` once, no matter how late its duplicates arrive.

    This requires persistent state for every sale, stored as a 16-byte fingerprint column in the table itself. Each
    micro-batch is deduplicated by an aggregation, whose map-side phase handles skew from a heavily duplicated sale, and
    then anti-joined against the stored fingerprints.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        fingerprinted_df = batch_df.distinct().withColumn(
            _FINGERPRINT, fingerprint(RAW_SCHEMA.names)
        )
        distinct_df, row_count = materialize_with_count(fingerprinted_df, stage)
        batch_fingerprints = Lookup(
            distinct_df.select(_FINGERPRINT), row_count, row_count * FINGERPRINT_BYTES
        )
        stored_df = warehouse.read(
            DISTINCT_SALES_TABLE, columns(**{_FINGERPRINT: BinaryType()})
        )
        duplicates = Lookup.measured(
            stored_df.join(batch_fingerprints.side, _FINGERPRINT, "left_semi")
        )
        warehouse.append(
            DISTINCT_SALES_TABLE,
            distinct_df.join(duplicates.side, _FINGERPRINT, "left_anti"),
            load_id,
        )

    return sales.start(trim_strings(sales.rows), write_batch)


def _aggregate_file_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy("file_name").agg(
        F.sum("good_records").alias("good_records"),
        F.sum("bad_records").alias("bad_records"),
        total("revenue").alias("revenue"),
        F.max("last_sale_date").alias("last_sale_date"),
    )
