"""Run the end-to-end workflow on the CSV records in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import union_labelled
from martwright.plans.publish.targets import TableTarget
from martwright.plans.reports.standard import REPORTS
from martwright.plans.workflow.stages import Workflow
from martwright.runtime import new_scratch_path
from martwright.schema import CSV_RECORDS_TABLE
from martwright.sources.csv_files import write_csv_files
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import Warehouse


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `csv_records` to files, run all stages, and return each published row's position, key and revenue."""
    delivery_dir = new_scratch_path(spark, "delivery")
    write_csv_files(TableFolder(spark, data_dir).read(CSV_RECORDS_TABLE), delivery_dir)
    target = TableTarget(TableFolder.scratch(spark), position_column="record_no")
    Workflow(
        delivery_dir, Warehouse.scratch(spark), TableFolder.scratch(spark), target
    ).run()
    report_dfs = {
        report.name: target.read(report).selectExpr(
            "record_no",
            f"{report.entity_key} AS entity_key",
            f"{report.revenue} AS revenue",
        )
        for report in REPORTS
    }
    return union_labelled("report", report_dfs)
