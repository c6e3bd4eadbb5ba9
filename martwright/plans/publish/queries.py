"""Publishing jobs that run on a star schema stored as a directory of Parquet tables.

Each store is simulated by files in a new scratch directory, and all results are read back from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import rollup_aggregates, sales_aggregates
from martwright.operators.frames import union_labelled
from martwright.plans.publish.job import publish_and_verify, publish_reports
from martwright.plans.publish.records import with_key_and_revenue
from martwright.plans.publish.targets import (
    GraphTarget,
    KeyValueTarget,
    TableTarget,
    WideRowTarget,
)
from martwright.plans.reports.mart import SalesTotals
from martwright.plans.reports.standard import CUSTOMER_SALES, REPORTS
from martwright.plans.star.stored import Star
from martwright.runtime import materialize_with_metrics, run_concurrently
from martwright.schema import CUSTOMER, DATE
from martwright.sinks.files import FileStore
from martwright.sinks.store import KEY_VALUE_LAYOUT, NODE_LAYOUT, WIDE_ROW_LAYOUT
from martwright.sources.tables import TableFolder


def publish_column_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports as typed columnar tables and return each published row's key, name, revenue and rank."""
    target = TableTarget(TableFolder.scratch(spark))
    publish_reports(Star.in_folder(spark, data_dir), target)
    tables = {
        report.name: target.read(report).selectExpr(
            f"{report.entity_key} AS entity_key",
            f"{report.entity_name} AS entity_name",
            f"{report.revenue} AS revenue",
            f"bigint({report.rank or 'NULL'}) AS report_rank",
        )
        for report in REPORTS
    }
    return union_labelled("report", tables)


def publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports as JSON document collections and return each document with its key and revenue."""
    folder = TableFolder.scratch(spark, "json")
    publish_reports(Star.in_folder(spark, data_dir), TableTarget(folder))
    collections = {
        report.name: spark.read.text(folder.path(report.name)).toDF("document")
        for report in REPORTS
    }
    documents_df = with_key_and_revenue(
        union_labelled("collection", collections), "collection", "document"
    )
    return documents_df.select("collection", "entity_key", "revenue", "document")


def publish_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports as tables of ID and JSON payload, and return each record with its key and revenue."""
    target = WideRowTarget(FileStore.scratch(spark, WIDE_ROW_LAYOUT))
    publish_reports(Star.in_folder(spark, data_dir), target)
    return with_key_and_revenue(target.read(), "report", "payload")


def publish_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports as labelled nodes and return each node with its key and revenue."""
    return with_key_and_revenue(
        _publish_to_graph(spark, data_dir).read(), "report", "payload"
    )


def node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports as labelled nodes and return the node count per report."""
    nodes_df = _publish_to_graph(spark, data_dir).inventory()
    return (
        nodes_df.groupBy("report")
        .agg(F.count("*").alias("row_count"))
        .orderBy("report")
    )


def publish_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports as key-value entries and return each with its key and revenue, or its stored row count."""
    entries_df = with_key_and_revenue(
        _publish_to_key_value_store(spark, data_dir).read(), "report", "value"
    )
    return entries_df.select("key", "value", "entity_key", "revenue", "row_count")


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish key-value entries, then look up each report's first row, its row count and a nonexistent key."""
    keys = [
        f"report:{report.name}:{suffix}"
        for report in REPORTS
        for suffix in ("1", "count", "0")
    ]
    results_df = with_key_and_revenue(
        _publish_to_key_value_store(spark, data_dir).look_up(keys), "report", "value"
    )
    return results_df.select("key", "found", "entity_key", "revenue", "row_count")


def published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports to all five target types and return their row counts. Fails on any count mismatch."""
    targets = {
        "column": TableTarget(TableFolder.scratch(spark)),
        "document": TableTarget(TableFolder.scratch(spark, "json")),
        "wide_row": WideRowTarget(FileStore.scratch(spark, WIDE_ROW_LAYOUT)),
        "graph": GraphTarget(FileStore.scratch(spark, NODE_LAYOUT)),
        "key_value": KeyValueTarget(FileStore.scratch(spark, KEY_VALUE_LAYOUT)),
    }
    return publish_and_verify(Star.in_folder(spark, data_dir), targets)


def republish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer report for all years, overwrite it with the latest year's, and return the target's rows."""
    star = Star.in_folder(spark, data_dir)
    sales_df = star.describe_sales(
        star.linked_sales(checked_later=[DATE]), DATE, "year"
    )
    yearly_df, metrics = materialize_with_metrics(
        sales_df.groupBy(CUSTOMER.key, "year").agg(*sales_aggregates()),
        last=F.max("year"),
    )
    all_years_df = yearly_df.groupBy(CUSTOMER.key).agg(*rollup_aggregates())
    latest_year_df = yearly_df.filter(F.col("year") == metrics["last"]).drop("year")
    report_versions = run_concurrently(
        spark,
        lambda: CUSTOMER_SALES.numbered(SalesTotals(star, {CUSTOMER: all_years_df})),
        lambda: CUSTOMER_SALES.numbered(SalesTotals(star, {CUSTOMER: latest_year_df})),
    )
    target = WideRowTarget(FileStore.scratch(spark, WIDE_ROW_LAYOUT))
    for version in report_versions:
        target.publish({CUSTOMER_SALES: version})
    records_df = target.read([CUSTOMER_SALES]).withColumn(
        "row", F.from_json("payload", CUSTOMER_SALES.schema)
    )
    return records_df.select(
        "id", "row.customer_key", "row.total_purchase_amount", "row.orders_count"
    )


def _publish_to_graph(spark: SparkSession, data_dir: str) -> GraphTarget:
    target = GraphTarget(FileStore.scratch(spark, NODE_LAYOUT))
    publish_reports(Star.in_folder(spark, data_dir), target)
    return target


def _publish_to_key_value_store(spark: SparkSession, data_dir: str) -> KeyValueTarget:
    target = KeyValueTarget(FileStore.scratch(spark, KEY_VALUE_LAYOUT))
    publish_reports(Star.in_folder(spark, data_dir), target)
    return target
