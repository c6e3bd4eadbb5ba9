"""Entry points that run the data quality checks on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.quality import profiling
from martwright.plans.quality.estimates import (
    estimate_dimension_sizes,
    find_frequent_ids,
)
from martwright.plans.quality.keys import audit_keys, audit_orphans
from martwright.plans.quality.reconciliation import reconcile
from martwright.plans.reports.standard import build_reports
from martwright.plans.star.stored import Star
from martwright.sources.tables import TableFolder, read_raw_sales


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each surrogate key is unique and non-null, and show why the source ids cannot serve as keys."""
    return audit_keys(Star.in_folder(spark, data_dir))


def star_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys with no matching dimension row, with the sales and revenue they exclude from reports."""
    return audit_orphans(Star.in_folder(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales and revenue across the fact table, mart and six reports; raise if a report and the mart differ."""
    star = Star.in_folder(spark, data_dir)
    return reconcile(star, build_reports(star))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, padding, lengths and ranges of every raw column."""
    return profiling.profile_columns(read_raw_sales(spark, data_dir))


def id_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source ids with conflicting attribute values, which split one entity across several surrogate keys."""
    return profiling.count_id_attribute_conflicts(read_raw_sales(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country, city and category spelling variants that remain after trimming and would split report groups."""
    return profiling.find_spelling_variants(read_raw_sales(spark, data_dir))


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate sales and write the deduplicated source to a scratch directory."""
    return profiling.deduplicate_sales(
        read_raw_sales(spark, data_dir), TableFolder.scratch(spark)
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality before building the star schema."""
    return estimate_dimension_sizes(read_raw_sales(spark, data_dir))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, seller and product ids that appear in at least 0.5% of raw rows."""
    return find_frequent_ids(read_raw_sales(spark, data_dir))
