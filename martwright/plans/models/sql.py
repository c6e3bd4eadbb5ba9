"""DuckDB SQL for the expected revenue forecast. The other models are tested with property checks and against NumPy."""

CATEGORY_REVENUE_FORECAST = """
    WITH sold AS (
        SELECT product_category, date_trunc('month', sale_date)::DATE AS first_day, sum(sale_total_price) AS revenue
        FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_date USING (date_key) GROUP BY ALL),
    series AS (
        SELECT product_category, month(first_day) AS season, 12 * year(first_day) + month(first_day) AS t,
               coalesce(sum(revenue), 0)::DOUBLE AS value
        FROM (
            FROM sold
            UNION ALL
            SELECT product_category, unnest((SELECT list(DISTINCT first_day) FROM sold)), NULL
            FROM (SELECT DISTINCT product_category FROM sold))
        GROUP BY ALL),
    centred AS (
        SELECT *, avg(t) OVER same_season AS mean_t, avg(value) OVER same_season AS mean_value
        FROM series WINDOW same_season AS (PARTITION BY product_category, season)),
    ahead AS (
        SELECT product_category,
               coalesce(sum((t - mean_t) * (value - mean_value)) / nullif(sum((t - mean_t) ^ 2), 0), 0)
                   AS monthly_trend,
               ((SELECT max(first_day) FROM sold) + to_months(unnest(range(1, 13))::INT))::DATE AS forecast_month
        FROM centred GROUP BY product_category)
    SELECT a.*, mean_value + monthly_trend * (12 * year(forecast_month) + month(forecast_month) - mean_t)
               AS forecast_revenue
    FROM ahead a
    LEFT JOIN (SELECT DISTINCT ON (product_category, season) * FROM centred) s
        ON s.product_category IS NOT DISTINCT FROM a.product_category AND s.season = month(a.forecast_month)"""
