"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from __future__ import annotations

from martwright.plans.incremental.sql import RAW_SALES_BY_MONTH
from martwright.plans.ingest.sql import VALIDATED_RECORDS
from martwright.plans.reports.sql import mean, build_monthly_report_sql, total
from martwright.plans.star.sql import (
    CLEAN_SOURCE,
    CONFORMED_SALES,
    STORED_DIMENSIONS,
    join_dimension_keys_sql,
)
from martwright.schema import CUSTOMER

FILE_STATS = f"""
    SELECT file_name, count(record_no) - count(reason) AS good_records, count(reason) AS bad_records,
           {total("sale_total_price", "FILTER (reason IS NULL)")} AS revenue,
           max(sale_date) FILTER (reason IS NULL) AS last_sale_date
    FROM (SELECT DISTINCT file_name FROM csv_records) LEFT JOIN ({VALIDATED_RECORDS}) USING (file_name)
    GROUP BY file_name"""

DISTINCT_SALES = f"SELECT DISTINCT * FROM ({CLEAN_SOURCE})"

KEYED_SALES = f"""
    SELECT original_id, sale_date, customer_key, seller_key, store_key, supplier_key, product_key, sale_quantity,
           sale_total_price,
           list_count([customer_key, seller_key, store_key, supplier_key, product_key]) = 5 AS complete
    FROM ({join_dimension_keys_sql(STORED_DIMENSIONS)})"""

# Omits the surrogate key, because key assignment depends on arrival order.
CUSTOMER_ACTIVITY = f"""
    SELECT {", ".join(CUSTOMER.attributes)}, count(*) AS sales_count, min(sale_date) AS first_sale_date,
           max(sale_date) AS last_sale_date
    FROM ({CONFORMED_SALES}) GROUP BY ALL"""

RAW_TIME_REPORT = build_monthly_report_sql(RAW_SALES_BY_MONTH)

STORE_TOTALS = f"""
    SELECT 'store:' || store_key AS key, store_key, coalesce(store_name, '') AS store_name,
           coalesce({total("sale_total_price")}, 0) AS total_revenue,
           coalesce(sum(sale_quantity), 0)::BIGINT AS total_quantity_sold, count(*) AS orders_count,
           coalesce({mean("sale_total_price")}, 0) AS avg_check
    FROM fact_sales JOIN dim_store USING (store_key) GROUP BY ALL"""
