"""Reconcile the reports against the mart to verify that they account for every sale."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.errors import ReconciliationError
from martwright.functions.measures import total
from martwright.operators.frames import union_labelled
from martwright.plans.reports.mart import build_flat_mart
from martwright.plans.reports.standard import Report
from martwright.plans.star.stored import Star
from martwright.runtime import materialize
from martwright.schema import BIGINT, DIFFERENCE, FACT_TABLE

MART = "sales_mart"


def reconcile(star: Star, reports: Mapping[Report, DataFrame]) -> DataFrame:
    """Return row, sales and revenue totals for the fact table, mart and reports, plus each revenue gap to the fact.

    Raises `ReconciliationError` if a report does not match the mart. A gap to the fact table is not an error: it is the
    revenue of sales with orphaned keys. The reports may be freshly built or read back from a target.
    """
    source_dfs = {
        FACT_TABLE: _compute_control_totals(
            star.fact, F.count("*"), "sale_total_price"
        ),
        MART: _compute_control_totals(
            build_flat_mart(star), F.count("*"), "sale_total_price"
        ),
    }
    for report, report_df in reports.items():
        sales_count = (
            F.zeroifnull(F.sum(report.sales_count))
            if report.sales_count
            else F.lit(None).cast(BIGINT)
        )
        source_dfs[report.name] = _compute_control_totals(
            report_df, sales_count, report.revenue
        )
    totals_df = materialize(union_labelled("source", source_dfs))

    totals_by_source = {row.source: row for row in totals_df.collect()}
    mart_totals = totals_by_source[MART]
    for report in reports:
        report_totals = totals_by_source[report.name]
        if (
            report_totals.revenue != mart_totals.revenue
            or report_totals.sales_count not in (None, mart_totals.sales_count)
        ):
            raise ReconciliationError(
                f"{report.name} has {report_totals.sales_count} sales worth {report_totals.revenue}, "
                f"but the mart has {mart_totals.sales_count} worth {mart_totals.revenue}"
            )
    return totals_df.withColumn(
        "revenue_gap",
        (F.lit(totals_by_source[FACT_TABLE].revenue) - F.col("revenue")).cast(
            DIFFERENCE
        ),
    )


def _compute_control_totals(
    df: DataFrame, sales_count: Column, revenue_column: str
) -> DataFrame:
    return df.agg(
        F.count("*").alias("row_count"),
        sales_count.alias("sales_count"),
        F.zeroifnull(total(revenue_column)).alias("revenue"),
    )
