"""DuckDB SQL equivalents of the analytics reports."""

from __future__ import annotations

from martwright.plans.reports.sql import SALES_MART, dense_rank, mean, total

_REVENUE_EXPR = total("sale_total_price")

SELLER_SALES_REPORT = f"""
    SELECT *, {dense_rank("total_revenue", "orders_count")} AS seller_revenue_rank
    FROM (
        SELECT seller_key, seller_id, seller_first_name, seller_last_name, seller_country, {_REVENUE_EXPR} AS total_revenue,
               count(*) AS orders_count, {mean("sale_total_price")} AS avg_check,
               count(DISTINCT customer_key) AS customer_count, count(DISTINCT store_key) AS store_count
        FROM ({SALES_MART}) JOIN dim_seller USING (seller_key) GROUP BY ALL)"""

SALES_CUBE = f"""
    SELECT grouping(year, product_category, store_country)::INT AS level, year, product_category, store_country,
           {_REVENUE_EXPR} AS revenue, count(*) AS sales_count, count(DISTINCT customer_key) AS customer_count
    FROM ({SALES_MART}) GROUP BY CUBE (year, product_category, store_country) HAVING count(*) > 0"""

STORE_MONTHLY_TREND = f"""
    SELECT *,
           (revenue - lag(revenue) OVER (PARTITION BY store_key ORDER BY year, month))::DECIMAL(25, 2) AS revenue_delta,
           {total("revenue", "OVER (PARTITION BY store_key, year ORDER BY month)")} AS year_to_date_revenue,
           {dense_rank("revenue", "orders_count", "PARTITION BY year, month")} AS month_rank
    FROM (
        SELECT store_key, year, month, {_REVENUE_EXPR} AS revenue, count(*) AS orders_count
        FROM ({SALES_MART}) GROUP BY ALL)"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT *, (row_number() OVER (
               PARTITION BY year, product_category
               ORDER BY total_quantity_sold DESC NULLS LAST, total_revenue DESC NULLS LAST, product_key))::INT
           AS position
    FROM (
        SELECT year, product_category, product_key, product_name, sum(sale_quantity)::BIGINT AS total_quantity_sold,
               {_REVENUE_EXPR} AS total_revenue
        FROM ({SALES_MART}) GROUP BY ALL)
    QUALIFY position <= 10"""

SEASONALITY_PROFILE = f"""
    WITH slots AS (
        SELECT date_key, 'month' AS cycle, month::VARCHAR AS slot FROM dim_date
        UNION ALL SELECT date_key, 'weekday', day_of_week FROM dim_date)
    SELECT *, (revenue::DOUBLE / day_count)
              / (nullif(sum(revenue) OVER (PARTITION BY product_category, cycle), 0)::DOUBLE
                 / (SELECT count(*) FROM dim_date)) AS seasonal_index
    FROM (
        SELECT product_category, cycle, slot, {_REVENUE_EXPR} AS revenue
        FROM fact_sales JOIN dim_product USING (product_key) JOIN slots USING (date_key) GROUP BY ALL)
    JOIN (SELECT cycle, slot, count(*) AS day_count FROM slots GROUP BY ALL) USING (cycle, slot)"""

PRODUCT_MOVING_DEMAND = """
    SELECT *, (sum(units) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS units_7d,
           (sum(units) OVER (days RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS units_28d
    FROM (
        SELECT product_key, sale_date, sum(coalesce(sale_quantity, 0))::BIGINT AS units
        FROM fact_sales JOIN dim_date USING (date_key) GROUP BY ALL)
    WINDOW days AS (PARTITION BY product_key ORDER BY sale_date)"""

PRODUCT_ABC_CLASSES = f"""
    SELECT *, row_number() OVER ahead AS position, {total("total_revenue", "OVER ahead")} AS cumulative_revenue,
           CASE WHEN sum(total_revenue) OVER ahead - total_revenue < 0.80 * sum(total_revenue) OVER () THEN 'A'
                WHEN sum(total_revenue) OVER ahead - total_revenue < 0.95 * sum(total_revenue) OVER () THEN 'B'
                ELSE 'C' END AS abc_class
    FROM (SELECT product_key, {_REVENUE_EXPR} AS total_revenue FROM ({SALES_MART}) GROUP BY ALL)
    WHERE total_revenue > 0
    WINDOW ahead AS (ORDER BY total_revenue DESC, product_key)"""

PRODUCTS_BOUGHT_TOGETHER = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets
        FROM (
            SELECT DISTINCT dense_rank() OVER (ORDER BY customer_key, store_key, date_key) AS basket, product_key
            FROM fact_sales WHERE sale_quantity > 0))
    SELECT *, pair_baskets::DOUBLE * (SELECT max(basket) FROM items) / baskets_a / baskets_b AS lift
    FROM (
        SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_baskets,
               a.baskets AS baskets_a, b.baskets AS baskets_b
        FROM items a JOIN items b ON a.basket = b.basket AND a.product_key < b.product_key GROUP BY ALL)
    WHERE pair_baskets >= 3"""

CUSTOMER_RFM_SCORES = f"""
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM (
        SELECT customer_key, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
               count(DISTINCT sale_date) AS frequency, coalesce({_REVENUE_EXPR}, 0) AS monetary
        FROM fact_sales JOIN dim_date USING (date_key) GROUP BY customer_key)"""

COHORT_RETENTION = f"""
    WITH sales AS (
        SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
        FROM fact_sales JOIN dim_date USING (date_key))
    SELECT *, active_customers / cohort_size AS retention
    FROM (
        SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
               count(DISTINCT customer_key) AS active_customers, {_REVENUE_EXPR} AS revenue
        FROM sales GROUP BY ALL)
    JOIN (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM sales GROUP BY ALL)
    USING (cohort_month)"""
