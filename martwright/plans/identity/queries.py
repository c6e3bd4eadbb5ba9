"""Entry points for the identity resolution jobs, run on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.identity.contacts import (
    resolve_customer_identities,
    compute_firm_revenue,
)
from martwright.plans.reports.mart import SalesTotals
from martwright.plans.star.stored import Star
from martwright.schema import CUSTOMER, LISTINGS_TABLE, RAW_TABLE
from martwright.sources.tables import TableFolder


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer keys that are transitively linked by shared ids or emails."""
    return resolve_customer_identities(
        Star.in_folder(spark, data_dir).dimension(CUSTOMER)
    )


def supplier_identity_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank supplier firms by revenue, after grouping the keys that share an email or phone number."""
    return compute_firm_revenue(SalesTotals(Star.in_folder(spark, data_dir)))
