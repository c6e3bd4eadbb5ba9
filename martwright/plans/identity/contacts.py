"""Identity resolution by shared ids, emails and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import total
from martwright.functions.text import normalise_email, normalise_phone
from martwright.operators.components import assign_linked_groups
from martwright.operators.ordering import POSITION, rank_rows
from martwright.plans.reports.figures import BY_REVENUE
from martwright.plans.reports.mart import SalesTotals
from martwright.runtime import materialize, run_concurrently
from martwright.schema import CUSTOMER, SUPPLIER


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Group customer keys that are transitively linked by shared ids or emails."""
    source_id = F.col("customer_id").cast("string")
    email = normalise_email("customer_email")
    return _groups(customers, CUSTOMER.key, id=source_id, email=email)


def resolve_supplier_firms(suppliers: DataFrame) -> DataFrame:
    """Group supplier keys into firms, linking them transitively by shared emails or phone numbers."""
    email = normalise_email("supplier_email")
    phone = normalise_phone("supplier_phone")
    return _groups(suppliers, SUPPLIER.key, email=email, phone=phone)


def compute_firm_revenue(totals: SalesTotals) -> DataFrame:
    """Compute the order count, revenue and rank of every supplier firm, including firms with no sales."""
    firms, supplier_totals = run_concurrently(
        totals.star.spark,
        lambda: resolve_supplier_firms(totals.star.dimension(SUPPLIER)),
        lambda: materialize(totals.by(SUPPLIER)),
    )
    firm_totals = (
        firms.join(supplier_totals, SUPPLIER.key, "left")
        .groupBy("group_key", "group_size")
        .agg(
            F.zeroifnull(F.sum("sales")).alias("orders_count"),
            total("revenue").alias("total_revenue"),
        )
    )
    return rank_rows(firm_totals, BY_REVENUE, "group_key", "revenue_rank").drop(
        POSITION
    )


def _groups(members: DataFrame, key: str, **match_exprs: Column) -> DataFrame:
    identifiers = members.select(
        key, *(expr.alias(kind) for kind, expr in match_exprs.items())
    )
    return assign_linked_groups(
        members.select(key), identifiers.unpivot(key, None, "kind", "contact"), key
    )
