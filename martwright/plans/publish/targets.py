"""Targets that reports can be published to.

Publishing overwrites all previously published data for the same reports. Record ids are positions in a total order, so
rerunning an interrupted publish is idempotent: every record ends up stored exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martwright.operators.frames import (
    strings_to_dataframe,
    literal_map,
    union_all,
    union_labelled,
)
from martwright.operators.ordering import POSITION
from martwright.plans.publish.records import fill_nulls, payload, to_payload_records
from martwright.plans.reports.standard import REPORTS, Report
from martwright.runtime import map_concurrently
from martwright.schema import BIGINT, columns, get_column_types
from martwright.sinks.store import RecordStore
from martwright.sources.tables import Options, TableStore

# The label shared by all report nodes, and the name of the key-value store's only container.
NODE_LABEL = "ReportRecord"
KEY_SPACE = "entries"


class Target(ABC):
    """Base class for report publishing targets."""

    # Whether the target stores each report's row count alongside its rows.
    declares_counts = False

    @abstractmethod
    def publish(self, reports: Mapping[Report, DataFrame]) -> dict[str, int]:
        """Overwrite the published data with these row-numbered reports and return the row count written per report."""

    @abstractmethod
    def inventory(self, reports: Sequence[Report] = REPORTS) -> DataFrame:
        """Return one row per stored record with its `report`. Rows with a `declared_count` are metadata, not records."""

    @abstractmethod
    def records(self, report: Report, addresses: Sequence[int] = ()) -> DataFrame:
        """Return the `address` and JSON `record` of the published rows at `addresses`, or of one sample row if empty.

        Tables and documents are addressed by the report's entity key, all other targets by 1-based position.
        """


@dataclass(frozen=True)
class TableTarget(Target):
    """Publishes each report as a typed table or a collection of typed documents.

    `options` are passed to the writer. If `position_column` is set, it stores each row's position in the report.
    """

    tables: TableStore
    options: Options | None = None
    position_column: str | None = None

    def publish(self, reports: Mapping[Report, DataFrame]) -> dict[str, int]:
        def write_report(report: Report) -> int:
            position_cols = (
                [F.col(POSITION).alias(self.position_column)]
                if self.position_column
                else []
            )
            report_df = reports[report].select(*report.schema.names, *position_cols)
            return self.tables.replace(report.name, fill_nulls(report_df), self.options)

        return {
            report.name: row_count
            for report, row_count in map_concurrently(
                self.tables.spark, write_report, reports
            ).items()
        }

    def read(self, report: Report) -> DataFrame:
        """Read the report's published table."""
        position_field = {self.position_column: BIGINT} if self.position_column else {}
        return self.tables.read(
            report.name, columns(**get_column_types(report.schema), **position_field)
        )

    def inventory(self, reports: Sequence[Report] = REPORTS) -> DataFrame:
        return union_labelled(
            "report", {report.name: self.read(report).select() for report in reports}
        )

    def records(self, report: Report, addresses: Sequence[int] = ()) -> DataFrame:
        address = F.expr(report.entity_key)
        report_df = self.read(report)
        selected_df = (
            report_df.filter(address.isin(list(addresses)))
            if addresses
            else report_df.limit(1)
        )
        return selected_df.select(
            address.alias("address"), payload(report.schema.names).alias("record")
        )


@dataclass(frozen=True)
class _PerReportContainerTarget(Target):
    """Publishes each report to its own record store container. Other containers are never truncated."""

    store: RecordStore

    @abstractmethod
    def container(self, report: Report) -> str:
        """Return the name of the report's container."""

    @abstractmethod
    def read(self, reports: Sequence[Report] = REPORTS) -> DataFrame:
        """Read the records of the given reports, with the report name in a `report` column."""

    @abstractmethod
    def _shaped(self, report: Report, df: DataFrame) -> DataFrame: ...

    def publish(self, reports: Mapping[Report, DataFrame]) -> dict[str, int]:
        def write_report(report: Report) -> int:
            return self.store.write(
                self.container(report), self._shaped(report, reports[report])
            )

        for report in reports:
            self.store.reset(self.container(report))
        return {
            report.name: row_count
            for report, row_count in map_concurrently(
                self.store.spark, write_report, reports
            ).items()
        }

    def fetch(self, report: Report, positions: Sequence[int]) -> DataFrame:
        """Fetch the report's records at the given 1-based positions."""
        return self.store.fetch(
            self.container(report), [str(position) for position in positions]
        )

    def records(self, report: Report, addresses: Sequence[int] = ()) -> DataFrame:
        records_df = self.fetch(report, addresses or [1])
        return records_df.selectExpr(
            f"bigint({self.store.layout.key}) AS address", "payload AS record"
        )


class WideRowTarget(_PerReportContainerTarget):
    """Publishes each report as a table with a string `id` and a JSON `payload`."""

    def container(self, report: Report) -> str:
        return report.name

    def read(self, reports: Sequence[Report] = REPORTS) -> DataFrame:
        return union_labelled(
            "report", {report.name: self.store.read(report.name) for report in reports}
        )

    def inventory(self, reports: Sequence[Report] = REPORTS) -> DataFrame:
        return union_labelled(
            "report",
            {
                report.name: self.store.outline(report.name).select()
                for report in reports
            },
        )

    def _shaped(self, report: Report, df: DataFrame) -> DataFrame:
        return to_payload_records(report, df)


class GraphTarget(_PerReportContainerTarget):
    """Publishes each report row as a node labelled with the report name in PascalCase. No edges are created."""

    def container(self, report: Report) -> str:
        return report.name.title().replace("_", "")

    def read(self, reports: Sequence[Report] = REPORTS) -> DataFrame:
        return union_all(self.store.read(self.container(report)) for report in reports)

    def inventory(self, reports: Sequence[Report] = REPORTS) -> DataFrame:
        return union_all(
            self.store.outline(self.container(report)).select("report")
            for report in reports
        )

    def _shaped(self, report: Report, df: DataFrame) -> DataFrame:
        nodes_df = to_payload_records(report, df).withColumnRenamed("id", "record_id")
        return nodes_df.withColumns(
            {
                "labels": F.lit([NODE_LABEL, self.container(report)]),
                "report": F.lit(report.name),
            }
        )


@dataclass(frozen=True)
class KeyValueTarget(Target):
    """Writes a `report:NAME:N` entry per row and `report:NAME:count` per report. Publishing clears the whole store.

    Count entries are written last, so readers can treat them as completion markers.
    """

    store: RecordStore
    declares_counts = True

    def publish(self, reports: Mapping[Report, DataFrame]) -> dict[str, int]:
        records_by_report = {
            report.name: to_payload_records(report, df)
            for report, df in reports.items()
        }
        observation = Observation()
        count_exprs = [
            F.count_if(F.col("report") == name).alias(name)
            for name in records_by_report
        ]
        self.store.reset(KEY_SPACE)
        self._write(
            union_labelled("report", records_by_report).observe(
                observation, *count_exprs
            )
        )

        row_count = literal_map(observation.get)[F.col("report")]
        counts_df = strings_to_dataframe(
            self.store.spark, "report", list(records_by_report)
        )
        self._write(
            counts_df.withColumns(
                {"id": F.lit("count"), "payload": row_count.cast("string")}
            )
        )
        return observation.get

    def read(self) -> DataFrame:
        """Read all entries with their `report` name and, for count entries, their `row_count`."""
        return self._described(self.store.read(KEY_SPACE))

    def look_up(self, keys: Sequence[str]) -> DataFrame:
        """Return one row per requested key, with the same columns as `read` plus a `found` flag."""
        entries_df = self._described(self.store.fetch(KEY_SPACE, keys))
        results_df = strings_to_dataframe(self.store.spark, "key", keys).join(
            entries_df, "key", "left"
        )
        return results_df.withColumn("found", F.isnotnull("value"))

    def inventory(self, reports: Sequence[Report] = REPORTS) -> DataFrame:
        report_names = [report.name for report in reports]
        records_df = self.store.outline(KEY_SPACE).filter(
            ~F.col("key").endswith(":count")
        )
        counts_df = self.store.fetch(
            KEY_SPACE, [f"report:{name}:count" for name in report_names]
        )
        entries_df = self._described(union_all([records_df, counts_df])).filter(
            F.col("report").isin(report_names)
        )
        return entries_df.select("report", F.col("row_count").alias("declared_count"))

    def records(self, report: Report, addresses: Sequence[int] = ()) -> DataFrame:
        records_df = self.store.fetch(
            KEY_SPACE,
            [f"report:{report.name}:{position}" for position in addresses or [1]],
        )
        return records_df.selectExpr(
            "bigint(substring_index(key, ':', -1)) AS address", "value AS record"
        )

    def _write(self, records_df: DataFrame) -> None:
        key = F.concat_ws(":", F.lit("report"), "report", "id")
        self.store.write(
            KEY_SPACE,
            records_df.select(key.alias("key"), F.col("payload").alias("value")),
        )

    @staticmethod
    def _described(entries_df: DataFrame) -> DataFrame:
        row_count = F.when(
            F.col("key").endswith(":count"), F.col("value").try_cast("bigint")
        )
        report_name = F.regexp_extract("key", "^report:([^:]+):", 1)
        return entries_df.select(
            "key", "value", report_name.alias("report"), row_count.alias("row_count")
        )
