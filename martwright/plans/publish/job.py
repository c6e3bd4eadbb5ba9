"""The report job: build the six reports once, publish them, and verify the published row counts."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.errors import CountMismatchError
from martwright.operators.frames import (
    strings_to_dataframe,
    literal_map,
    union_all,
    union_labelled,
)
from martwright.plans.publish.targets import Target
from martwright.plans.reports.mart import build_flat_mart
from martwright.plans.reports.standard import REPORTS, Report, build_reports
from martwright.plans.star.stored import Star
from martwright.runtime import map_concurrently, materialize, run_concurrently

log = logging.getLogger(__name__)


def publish_reports(star: Star, target: Target) -> dict[str, int]:
    """Publish the star schema's six reports to one target and return the number of rows written per report."""
    written_counts = target.publish(build_reports(star))
    log.info("published to %s: %s", type(target).__name__, written_counts)
    return written_counts


def publish_and_verify(star: Star, targets: Mapping[str, Target]) -> DataFrame:
    """Publish the same six reports to all targets concurrently, then run `verify_counts` against the mart."""
    reports, expected_counts = run_concurrently(
        star.spark, lambda: build_reports(star), lambda: compute_expected_counts(star)
    )
    written_counts = map_concurrently(
        star.spark, lambda name: targets[name].publish(reports), targets
    )
    log.info("published: %s", written_counts)
    return verify_counts(expected_counts, targets)


def compute_expected_counts(star: Star) -> dict[Report, int]:
    """Compute each report's expected row count from the flat mart, an independent source that no report uses."""
    keys_df = build_flat_mart(star).selectExpr(
        *(f"{report.entity_key} AS {report.name}" for report in REPORTS)
    )
    counts_by_name = dict(
        keys_df.unpivot([], None, "report", "key")
        .distinct()
        .groupBy("report")
        .count()
        .collect()
    )
    return {report: counts_by_name.get(report.name, 0) for report in REPORTS}


def verify_counts(
    expected_counts: Mapping[Report, int], targets: Mapping[str, Target]
) -> DataFrame:
    """Return the actual, expected and target-declared (if any) row counts for each target and report.

    Raises `CountMismatchError` if the counts differ.
    """
    actual_df = union_labelled(
        "target",
        {
            name: target.inventory(list(expected_counts))
            for name, target in targets.items()
        },
    )
    counts_by_name = {report.name: count for report, count in expected_counts.items()}
    expected_df = strings_to_dataframe(
        actual_df.sparkSession, "target", list(targets)
    ).select(
        "target",
        F.explode(literal_map(counts_by_name)).alias("report", "expected_count"),
        F.lit(None).cast("bigint").alias("declared_count"),
    )
    counts_df = materialize(
        union_all([expected_df, actual_df])
        .groupBy("target", "report")
        .agg(
            F.count_if(F.isnull("expected_count") & F.isnull("declared_count")).alias(
                "row_count"
            ),
            F.max("expected_count").alias("expected_count"),
            F.max("declared_count").alias("declared_count"),
        )
    )
    for row in counts_df.collect():
        declared_count = (
            row.declared_count if targets[row.target].declares_counts else row.row_count
        )
        if not row.row_count == declared_count == row.expected_count:
            raise CountMismatchError(f"counts differ: {row.asDict()}")
    return counts_df
