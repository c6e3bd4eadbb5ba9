"""Identity resolution in DuckDB SQL, computed as a transitive closure over shared contact details."""

from __future__ import annotations

from martwright.plans.quality.sql import ascii_lower
from martwright.plans.reports.sql import SALES_MART, dense_rank, total


def _normalize_email_sql(column: str) -> str:
    return f"""nullif({ascii_lower(f"trim({column}, ' ')")}, '')"""


def _groups(table: str, key: str, first_expr: str, second_expr: str) -> str:
    return f"""
        WITH RECURSIVE members AS (SELECT {key} AS member, {first_expr} AS one, {second_expr} AS other FROM {table}),
        links AS (
            SELECT a.member, b.member AS partner FROM members a JOIN members b USING (one)
            UNION SELECT a.member, b.member FROM members a JOIN members b USING (other)),
        reach(origin, member) AS (
            SELECT member, member FROM members UNION SELECT origin, partner FROM reach JOIN links USING (member))
        SELECT origin AS {key}, min(member) AS group_key, count(*) AS group_size FROM reach GROUP BY origin"""


CUSTOMER_IDENTITY_GROUPS = _groups(
    "dim_customer",
    "customer_key",
    "customer_id",
    _normalize_email_sql("customer_email"),
)

_FIRMS = _groups(
    "dim_supplier",
    "supplier_key",
    _normalize_email_sql("supplier_email"),
    "nullif(regexp_replace(supplier_phone, '[^0-9]', '', 'g'), '')",
)
SUPPLIER_IDENTITY_REVENUE = f"""
    SELECT *, {dense_rank("total_revenue", "orders_count")} AS revenue_rank
    FROM (
        SELECT group_key, group_size, count(sales_key) AS orders_count, {total("sale_total_price")} AS total_revenue
        FROM ({_FIRMS}) LEFT JOIN ({SALES_MART}) USING (supplier_key) GROUP BY ALL)"""
