"""DuckDB SQL equivalents of the incremental jobs, each computed in a single query over the full dataset."""

from __future__ import annotations

from martwright.plans.reports.sql import (
    SALES_MART,
    dense_rank,
    build_monthly_report_sql,
    total,
)
from martwright.plans.star.sql import (
    CONFORMED_SALES,
    join_dimension_keys_sql,
    order_nulls_last_sql,
    build_fact_sql,
)
from martwright.schema import (
    CUSTOMER,
    DATE,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Dimension,
)


def _merge_dimension_sql(dimension: Dimension, sales_sql: str = CONFORMED_SALES) -> str:
    natural_key = ", ".join(dimension.identity)
    key = dimension.key
    table = dimension.table
    return f"""
        SELECT {key}, {natural_key}, false AS is_new FROM {table}
        UNION ALL
        SELECT (SELECT coalesce(max({key}), 0) FROM {table})
               + row_number() OVER (ORDER BY {order_nulls_last_sql(dimension.identity)}), {natural_key}, true
        FROM (SELECT {natural_key} FROM ({sales_sql}) EXCEPT SELECT {natural_key} FROM {table})"""


def _rank_products_sql(sales_sql: str) -> str:
    return f"""
        SELECT *, {dense_rank("quantity", "revenue")} AS rank
        FROM (
            SELECT product_key, sum(sale_quantity)::BIGINT AS quantity, {total("sale_total_price")} AS revenue
            FROM ({sales_sql}) GROUP BY product_key)"""


MERGED_CUSTOMERS = _merge_dimension_sql(CUSTOMER)
MERGED_PRODUCTS = _merge_dimension_sql(
    PRODUCT, join_dimension_keys_sql({SUPPLIER: _merge_dimension_sql(SUPPLIER)})
)

APPENDED_FACT = build_fact_sql(
    {
        **{
            dimension: _merge_dimension_sql(dimension)
            for dimension in (CUSTOMER, SELLER, STORE, SUPPLIER)
        },
        PRODUCT: MERGED_PRODUCTS,
        DATE: _merge_dimension_sql(DATE, "FROM raw_sales WHERE sale_date IS NOT NULL"),
    },
    after="(SELECT coalesce(max(sales_key), 0) FROM fact_sales)",
)

CURRENT_PRODUCTS = """
    SELECT * EXCLUDE (incoming),
           CASE WHEN bool_and(incoming) OVER (PARTITION BY product_id) THEN 'inserted'
                WHEN incoming THEN 'updated' ELSE 'kept' END AS action
    FROM (
        SELECT product_id, product_price, product_quantity, product_rating, product_reviews, sale_date AS as_of,
               false AS incoming
        FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_date USING (date_key)
        UNION ALL
        SELECT sale_product_id, product_price, product_quantity, product_rating, product_reviews, sale_date, true
        FROM raw_sales)
    WHERE product_id IS NOT NULL AND as_of IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY as_of DESC, incoming DESC, product_price DESC NULLS LAST, product_quantity DESC NULLS LAST,
                 product_rating DESC NULLS LAST, product_reviews DESC NULLS LAST)"""

CUSTOMER_HISTORY = f"""
    WITH days AS (
        SELECT customer_id, sale_date, customer_email, customer_country, customer_postal_code
        FROM ({CONFORMED_SALES}) WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, sale_date
            ORDER BY customer_email DESC NULLS LAST, customer_country DESC NULLS LAST,
                     customer_postal_code DESC NULLS LAST)),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date)
                - row_number() OVER (PARTITION BY customer_id, customer_email, customer_country, customer_postal_code
                                     ORDER BY sale_date) AS island
        FROM days)
    SELECT customer_id, (row_number() OVER versions)::INT AS version_no, customer_email, customer_country,
           customer_postal_code, min(sale_date) AS valid_from, lead(min(sale_date)) OVER versions AS valid_to
    FROM islands GROUP BY customer_id, customer_email, customer_country, customer_postal_code, island
    WINDOW versions AS (PARTITION BY customer_id ORDER BY min(sale_date))"""

RAW_SALES_BY_MONTH = """
    SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, sale_quantity, sale_total_price
    FROM raw_sales WHERE sale_date IS NOT NULL"""

REFRESHED_TIME_REPORT = build_monthly_report_sql(
    f"""SELECT *, true AS is_new FROM ({RAW_SALES_BY_MONTH})
        UNION ALL SELECT year, month, sale_quantity, sale_total_price, false FROM ({SALES_MART})""",
    extra="count(*) FILTER (is_new) AS new_orders",
)

_SALES_BEFORE_LATEST_MONTH = f"FROM ({SALES_MART}) QUALIFY dense_rank() OVER (ORDER BY year DESC, month DESC) > 1"
REPORT_CHANGES = f"""
    SELECT product_key, if(o.rank IS NULL, 'insert', 'update') AS change,
           o.quantity AS old_quantity, n.quantity AS new_quantity, o.revenue AS old_revenue, n.revenue AS new_revenue,
           o.rank AS old_rank, n.rank AS new_rank
    FROM ({_rank_products_sql(SALES_MART)}) n LEFT JOIN ({_rank_products_sql(_SALES_BEFORE_LATEST_MONTH)}) o USING (product_key)
    WHERE o.quantity IS DISTINCT FROM n.quantity OR o.revenue IS DISTINCT FROM n.revenue
       OR o.rank IS DISTINCT FROM n.rank"""
