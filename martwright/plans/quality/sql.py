"""DuckDB SQL equivalents of the data quality checks."""

from __future__ import annotations

from martwright.plans.quality.estimates import SOURCE_ID_COLUMNS
from martwright.plans.quality.keys import KEYS_AND_SOURCE_IDS
from martwright.plans.quality.profiling import GROUPING_COLUMNS
from martwright.plans.reports.sql import SALES_MART, STANDARD_REPORTS, total
from martwright.plans.reports.standard import REPORTS
from martwright.plans.star.sql import CLEAN_SOURCE, CONFORMED_SALES
from martwright.schema import (
    CUSTOMER,
    DAY,
    FACT_DIMENSIONS,
    PRODUCT,
    RAW_SCHEMA,
    SELLER,
    TEXT,
)


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _profile_column_sql(name: str) -> str:
    data_type = RAW_SCHEMA[name].dataType
    whitespace_counts_sql = f"count(*) FILTER (trim({name}, ' ') = ''), count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ')"
    min_max_sql = f"min({name}), max({name})"
    return f"""
        SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}),
               {f"{whitespace_counts_sql}, max(length({name}))" if data_type == TEXT else "NULL, NULL, NULL"},
               {"NULL, NULL" if data_type in (TEXT, DAY) else min_max_sql}, {min_max_sql if data_type == DAY else "NULL, NULL"}
        FROM raw_sales"""


def _compute_control_totals_sql(
    source: str, query: str, sales_count_expr: str, revenue_column: str
) -> str:
    return f"""
        SELECT '{source}' AS source, count(*) AS row_count, ({sales_count_expr})::BIGINT AS sales_count,
               coalesce({total(revenue_column)}, 0) AS revenue
        FROM ({query})"""


KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
           count(DISTINCT {name}) FILTER (copies > 1) AS repeated_values, distinct_values = row_count AS is_key
    FROM (SELECT {name}, count(*) OVER (PARTITION BY {name}) AS copies FROM {table})"""
    for table, columns in KEYS_AND_SOURCE_IDS.items()
    for name in columns
)

_FACT_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{dim.name}' AS link, {dim.key} AS missing_key, count(*) AS sales_count, {total("sale_total_price")} AS revenue
    FROM fact_sales ANTI JOIN {dim.table} USING ({dim.key}) GROUP BY {dim.key}"""
    for dim in FACT_DIMENSIONS
)
ORPHAN_KEYS = f"""
    {_FACT_ORPHANS}
    UNION ALL
    SELECT 'supplier', supplier_key, count(sales_key), {total("sale_total_price")}
    FROM dim_product ANTI JOIN dim_supplier USING (supplier_key) LEFT JOIN fact_sales USING (product_key)
    GROUP BY supplier_key"""

_REPORT_CONTROL_TOTALS = " UNION ALL ".join(
    _compute_control_totals_sql(
        report.name,
        STANDARD_REPORTS[report.name],
        f"coalesce(sum({report.sales_count}), 0)" if report.sales_count else "NULL",
        report.revenue,
    )
    for report in REPORTS
)
REVENUE_RECONCILIATION = f"""
    SELECT *, ((SELECT coalesce(sum(sale_total_price), 0) FROM fact_sales) - revenue)::DECIMAL(25, 2) AS revenue_gap
    FROM (
        {_compute_control_totals_sql("fact_sales", "FROM fact_sales", "count(*)", "sale_total_price")}
        UNION ALL {_compute_control_totals_sql("sales_mart", SALES_MART, "count(*)", "sale_total_price")}
        UNION ALL {_REPORT_CONTROL_TOTALS})"""

COLUMN_PROFILE = f"""
    SELECT * REPLACE (max_length::INT AS max_length, min_number::DECIMAL(21, 2) AS min_number,
                      max_number::DECIMAL(21, 2) AS max_number)
    FROM ({" UNION ALL ".join(map(_profile_column_sql, RAW_SCHEMA.names))})
        AS profile(column_name, row_count, null_count, distinct_count, blank_count, padded_count, max_length,
                   min_number, max_number, min_date, max_date)"""

ID_ATTRIBUTE_CONFLICTS = f"WITH sales AS ({CONFORMED_SALES})" + " UNION ALL ".join(
    f"""
    SELECT '{entity.name}' AS entity, '{attribute}' AS attribute, count(*) AS id_count,
           count(*) FILTER (seen > 1) AS conflicting_ids, coalesce(max(seen), 0) AS max_values
    FROM (
        SELECT count(*) AS seen
        FROM (SELECT DISTINCT {entity.name}_id, {attribute} FROM sales WHERE {entity.name}_id IS NOT NULL)
        GROUP BY {entity.name}_id)"""
    for entity in (CUSTOMER, SELLER, PRODUCT)
    for attribute in entity.attributes[1:]
)

_SPELLINGS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, trim({name}, ' ') AS spelling FROM raw_sales"
    for name in GROUPING_COLUMNS
)
_NORMALIZED_SPELLING_EXPR = ascii_lower(
    r"regexp_replace(spelling, '[ \t\r\n\x{a0}]', '', 'g')"
)
SPELLING_VARIANTS = f"""
    SELECT *, first(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling)
              AS usual_spelling
    FROM (SELECT *, {_NORMALIZED_SPELLING_EXPR} AS folded, count(*) AS row_count FROM ({_SPELLINGS}) GROUP BY ALL)
    WHERE folded <> ''
    QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1"""

DUPLICATE_SALES = f"""
    SELECT id, sale_date, sale_customer_id, sale_product_id, store_name, sale_total_price, copies,
           (sale_total_price * (copies - 1))::DECIMAL(23, 2) AS excess_revenue
    FROM (SELECT *, count(*) AS copies FROM ({CLEAN_SOURCE}) GROUP BY ALL)
    WHERE copies > 1"""

FREQUENT_IDS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS id_value, count(*) AS estimated_rows,
           (SELECT count(*) FROM raw_sales) AS total_rows
    FROM raw_sales WHERE {name} IS NOT NULL
    GROUP BY {name} HAVING 200 * count(*) >= (SELECT count(*) FROM raw_sales)"""
    for name in SOURCE_ID_COLUMNS
)
