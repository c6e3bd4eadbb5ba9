"""Serialisation of report rows for publishing, and parsing of published records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.ordering import POSITION
from martwright.plans.reports.standard import REPORTS, Report
from martwright.schema import columns


def fill_nulls(df: DataFrame) -> DataFrame:
    """Replace null numbers with 0 and null strings with '', since published rows must not contain nulls."""
    return df.fillna(0).fillna("")


def payload(column_names: Sequence[str]) -> Column:
    """Serialise the columns as a JSON object with sorted keys, exact decimals and unescaped non-ASCII text."""
    return F.to_json(F.struct(*sorted(column_names)), {"ignoreNullFields": "false"})


def to_payload_records(report: Report, report_df: DataFrame) -> DataFrame:
    """Return the `id` and `payload` for each row of a numbered report. The ID is the row's position as a string."""
    position = F.col(POSITION).cast("string")
    return fill_nulls(report_df).select(
        position.alias("id"), payload(report.schema.names).alias("payload")
    )


def with_key_and_revenue(
    records_df: DataFrame, report_col: str, json_col: str
) -> DataFrame:
    """Add `entity_key` and `revenue` from each record's JSON. Both are null for records that are not report rows."""
    json_schema = columns(
        **{
            name: report.schema[name].dataType
            for report in REPORTS
            for name in (*report.grain, report.revenue)
        }
    )
    parsed_df = records_df.withColumn(
        "_row", F.from_json(json_col, json_schema)
    ).select("*", "_row.*")

    def build_case_sql(attribute: str) -> str:
        when_clauses = " ".join(
            f"WHEN '{report.name}' THEN {getattr(report, attribute)}"
            for report in REPORTS
        )
        return f"CASE {report_col} {when_clauses} END AS {attribute}"

    return parsed_df.selectExpr(
        *records_df.columns, build_case_sql("entity_key"), build_case_sql("revenue")
    )
