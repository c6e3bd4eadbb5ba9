"""DuckDB SQL for the denormalized sales mart and the standard reports and ad hoc queries computed from it."""

from __future__ import annotations


def total(column: str, over_clause: str = "") -> str:
    return f"(sum({column}) {over_clause})::DECIMAL(23, 2)"


def mean(column: str, precision: int = 13) -> str:
    """Build SQL for an average using integer arithmetic, rounded half away from zero to 6 decimals and then to 2."""
    sum_cents = f"sum(({column} * 100)::HUGEINT)"
    count = f"nullif(count({column}), 0)"
    abs_avg_micros = f"(abs({sum_cents}) * 20000 + {count}) // (2 * {count})"
    return f"((sign({sum_cents}) * (({abs_avg_micros} + 5000) // 10000))::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def dense_rank(order_by: str, tiebreaker: str, partition_clause: str = "") -> str:
    return f"dense_rank() OVER ({partition_clause} ORDER BY {order_by} DESC NULLS LAST, {tiebreaker} DESC NULLS LAST)"


def build_monthly_report_sql(sales_sql: str, extra: str = "'month' AS period") -> str:
    return f"""
        SELECT year, month, {total("sale_total_price")} AS monthly_revenue,
               sum(sale_quantity)::BIGINT AS monthly_quantity_sold, count(*) AS orders_count,
               {mean("sale_total_price")} AS avg_order_amount,
               lag({total("sale_total_price")}) OVER (ORDER BY year, month) AS previous_month_revenue,
               (monthly_revenue - previous_month_revenue)::DECIMAL(25, 2) AS revenue_delta, {extra}
        FROM ({sales_sql}) GROUP BY year, month ORDER BY year, month"""


def _select_top_n_sql(n: int, report_sql: str, select_list: str) -> str:
    key, *_, rank = select_list.split(", ")
    return f"SELECT {select_list} FROM ({report_sql}) ORDER BY {rank}, {key} LIMIT {n}"


SALES_MART = """
    SELECT sales_key, sale_quantity, sale_total_price,
           customer_key, customer_id, customer_first_name, customer_last_name, customer_country,
           seller_key, store_key, store_name, store_city, store_country,
           product_key, product_id, product_name, product_category, product_price, product_rating, product_reviews,
           supplier_key, supplier_name, supplier_city, supplier_country, date_key, sale_date, year, month, quarter
    FROM fact_sales
    JOIN dim_customer USING (customer_key) JOIN dim_seller USING (seller_key) JOIN dim_store USING (store_key)
    JOIN dim_product USING (product_key) JOIN dim_supplier USING (supplier_key) JOIN dim_date USING (date_key)"""

_SALES_METRIC_EXPRS = f"""
    {total("sale_total_price")} AS total_revenue, sum(sale_quantity)::BIGINT AS total_quantity_sold,
    count(*) AS orders_count, {mean("sale_total_price")} AS avg_check"""

PRODUCT_SALES_REPORT = f"""
    SELECT *, {dense_rank("total_quantity_sold", "total_revenue")} AS sales_rank
    FROM (
        SELECT product_key, product_id, product_name, product_category,
               sum(sale_quantity)::BIGINT AS total_quantity_sold, {total("sale_total_price")} AS total_revenue,
               count(*) AS sales_count, {mean("product_rating", 4)} AS avg_rating,
               sum(product_reviews)::BIGINT AS total_reviews
        FROM ({SALES_MART}) GROUP BY ALL)
    ORDER BY sales_rank, product_key"""

CUSTOMERS_BY_COUNTRY = """
    SELECT customer_country, count(DISTINCT customer_key) AS country_customer_count FROM dim_customer GROUP BY ALL"""

CUSTOMER_SALES_REPORT = f"""
    SELECT *, {dense_rank("total_purchase_amount", "orders_count")} AS purchase_rank
    FROM (
        SELECT customer_country, customer_key, customer_id, customer_first_name, customer_last_name,
               {total("sale_total_price")} AS total_purchase_amount, count(*) AS orders_count,
               {mean("sale_total_price")} AS avg_check
        FROM ({SALES_MART}) GROUP BY ALL)
    LEFT JOIN ({CUSTOMERS_BY_COUNTRY}) USING (customer_country)
    ORDER BY purchase_rank, customer_key"""

TIME_SALES_REPORT = build_monthly_report_sql(SALES_MART)

SALES_BY_CITY = f"""
    SELECT store_city, store_country, count(*) AS city_country_sales_count,
           {total("sale_total_price")} AS city_country_revenue
    FROM ({SALES_MART}) GROUP BY ALL"""

STORE_SALES_REPORT = f"""
    SELECT *, {dense_rank("total_revenue", "orders_count")} AS store_revenue_rank
    FROM (SELECT store_city, store_country, store_key, store_name, {_SALES_METRIC_EXPRS} FROM ({SALES_MART}) GROUP BY ALL)
    LEFT JOIN ({SALES_BY_CITY}) USING (store_city, store_country)
    ORDER BY store_revenue_rank, store_key"""

SALES_BY_SUPPLIER_COUNTRY = f"""
    SELECT supplier_country, count(*) AS supplier_country_sales_count,
           {total("sale_total_price")} AS supplier_country_revenue
    FROM ({SALES_MART}) GROUP BY ALL"""

SUPPLIER_SALES_REPORT = f"""
    SELECT *, {dense_rank("total_revenue", "orders_count")} AS supplier_revenue_rank
    FROM (
        SELECT supplier_country, supplier_key, supplier_name, supplier_city, {_SALES_METRIC_EXPRS},
               {mean("product_price", 11)} AS avg_product_price
        FROM ({SALES_MART}) GROUP BY ALL)
    LEFT JOIN ({SALES_BY_SUPPLIER_COUNTRY}) USING (supplier_country)
    ORDER BY supplier_revenue_rank, supplier_key"""

_HAS_RATING_AND_QUANTITY = "avg_rating IS NOT NULL AND total_quantity_sold IS NOT NULL"
_CORRELATION_EXPR = f"""
    CASE WHEN count(DISTINCT avg_rating) FILTER ({_HAS_RATING_AND_QUANTITY}) > 1
          AND count(DISTINCT total_quantity_sold) FILTER ({_HAS_RATING_AND_QUANTITY}) > 1
         THEN corr(avg_rating::DOUBLE, total_quantity_sold::DOUBLE) END AS rating_sales_quantity_correlation"""

PRODUCT_QUALITY_REPORT = f"""
    WITH products AS ({PRODUCT_SALES_REPORT})
    SELECT product_key, product_id, product_name, product_category, avg_rating, total_reviews, total_quantity_sold,
           total_revenue, (SELECT {_CORRELATION_EXPR} FROM products) AS rating_sales_quantity_correlation,
           {dense_rank("avg_rating", "total_reviews")} AS best_rating_rank,
           dense_rank() OVER (ORDER BY avg_rating NULLS FIRST, total_reviews DESC NULLS LAST) AS worst_rating_rank,
           {dense_rank("total_reviews", "total_quantity_sold")} AS reviews_rank
    FROM products ORDER BY best_rating_rank, product_key"""

STANDARD_REPORTS = {
    "product_sales_report": PRODUCT_SALES_REPORT,
    "customer_sales_report": CUSTOMER_SALES_REPORT,
    "time_sales_report": TIME_SALES_REPORT,
    "store_sales_report": STORE_SALES_REPORT,
    "supplier_sales_report": SUPPLIER_SALES_REPORT,
    "product_quality_report": PRODUCT_QUALITY_REPORT,
}

REPORT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in STANDARD_REPORTS.items()
)

TOP_PRODUCTS = _select_top_n_sql(
    10,
    PRODUCT_SALES_REPORT,
    "product_key, product_name, total_quantity_sold, total_revenue, sales_rank",
)
TOP_CUSTOMERS = _select_top_n_sql(
    10,
    CUSTOMER_SALES_REPORT,
    "customer_key, customer_id, customer_first_name, customer_last_name, total_purchase_amount, orders_count, "
    "purchase_rank",
)
TOP_STORES = _select_top_n_sql(
    5,
    STORE_SALES_REPORT,
    "store_key, store_name, store_city, store_country, total_revenue, orders_count, store_revenue_rank",
)
TOP_SUPPLIERS = _select_top_n_sql(
    5,
    SUPPLIER_SALES_REPORT,
    "supplier_key, supplier_name, supplier_city, supplier_country, total_revenue, orders_count, supplier_revenue_rank",
)
BEST_RATED = _select_top_n_sql(
    10,
    PRODUCT_QUALITY_REPORT,
    "product_key, product_name, avg_rating, total_reviews, best_rating_rank",
)
WORST_RATED = _select_top_n_sql(
    10,
    PRODUCT_QUALITY_REPORT,
    "product_key, product_name, avg_rating, total_reviews, worst_rating_rank",
)
MOST_REVIEWED = _select_top_n_sql(
    10,
    PRODUCT_QUALITY_REPORT,
    "product_key, product_name, total_reviews, total_quantity_sold, reviews_rank",
)

PRODUCT_RATINGS = f"SELECT product_key, product_name, avg_rating, total_reviews FROM ({PRODUCT_SALES_REPORT})"
CUSTOMER_AVG_CHECK = f"""
    SELECT customer_key, customer_id, customer_first_name, customer_last_name, orders_count, avg_check
    FROM ({CUSTOMER_SALES_REPORT})"""
STORE_AVG_CHECK = (
    f"SELECT store_key, store_name, orders_count, avg_check FROM ({STORE_SALES_REPORT})"
)
SUPPLIER_AVG_PRICE = f"""
    SELECT supplier_key, supplier_name, orders_count, avg_product_price FROM ({SUPPLIER_SALES_REPORT})"""
AVG_ORDER_BY_MONTH = (
    f"SELECT year, month, orders_count, avg_order_amount FROM ({TIME_SALES_REPORT})"
)

REVENUE_BY_CATEGORY = f"""
    SELECT product_category, {total("sale_total_price")} AS total_revenue,
           sum(sale_quantity)::BIGINT AS total_quantity_sold, count(*) AS sales_count
    FROM ({SALES_MART}) GROUP BY ALL"""

YEARLY_TREND = f"""
    SELECT year, {total("sale_total_price")} AS yearly_revenue, sum(sale_quantity)::BIGINT AS yearly_quantity_sold,
           count(*) AS orders_count, {mean("sale_total_price")} AS avg_order_amount,
           lag({total("sale_total_price")}) OVER (ORDER BY year) AS previous_year_revenue,
           (yearly_revenue - previous_year_revenue)::DECIMAL(25, 2) AS revenue_delta
    FROM ({SALES_MART}) GROUP BY year ORDER BY year"""

PERIOD_COMPARISON = f"""
    WITH mart AS ({SALES_MART}),
    periods AS (
        SELECT 'month' AS period, year, month AS period_no, {total("sale_total_price")} AS revenue
        FROM mart GROUP BY year, month
        UNION ALL
        SELECT 'quarter', year, quarter, {total("sale_total_price")} FROM mart GROUP BY year, quarter)
    SELECT p.*, lag(p.revenue) OVER (PARTITION BY p.period ORDER BY p.year, p.period_no) AS previous_revenue,
           (p.revenue - previous_revenue)::DECIMAL(25, 2) AS revenue_delta,
           ago.revenue AS year_ago_revenue, (p.revenue - ago.revenue)::DECIMAL(25, 2) AS year_ago_delta
    FROM periods p
    LEFT JOIN periods ago ON ago.period = p.period AND ago.period_no = p.period_no AND ago.year = p.year - 1"""

RATING_SALES_CORRELATION = f"""
    WITH products AS ({PRODUCT_SALES_REPORT})
    SELECT 'category' AS scope, product_category, count(*) FILTER ({_HAS_RATING_AND_QUANTITY}) AS product_count, {_CORRELATION_EXPR}
    FROM products GROUP BY product_category
    UNION ALL
    SELECT 'all', NULL, count(*) FILTER ({_HAS_RATING_AND_QUANTITY}), {_CORRELATION_EXPR} FROM products"""
