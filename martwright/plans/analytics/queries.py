"""Entry points for the analytics reports, run on a star schema stored as a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.analytics import customers, outlets, products
from martwright.plans.reports.mart import SalesTotals
from martwright.plans.star.stored import Star


def seller_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average order value and rank by seller, the only dimension that no standard report covers."""
    return outlets.build_seller_report(Star.in_folder(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sales count and distinct customers by year, category and store country, with all subtotals."""
    return outlets.build_sales_cube(Star.in_folder(spark, data_dir))


def store_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly revenue, revenue delta, year-to-date total and rank within the month."""
    return outlets.compute_store_monthly_trend(Star.in_folder(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active customers in each store country per month, per year and overall."""
    return outlets.estimate_active_customers(Star.in_folder(spark, data_dir))


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's median and upper order value quantiles, which are robust to bulk-order outliers."""
    return outlets.estimate_order_value_quantiles(Star.in_folder(spark, data_dir).fact)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each year and category."""
    return products.get_top_products_per_category(Star.in_folder(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's average daily revenue by calendar month and weekday, relative to its overall average."""
    return products.compute_seasonality_profile(Star.in_folder(spark, data_dir))


def product_moving_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units sold per day and over the trailing 7 and 28 days."""
    return products.compute_rolling_demand(Star.in_folder(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share to identify the top contributors."""
    return products.assign_abc_classes(SalesTotals(Star.in_folder(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with their lift."""
    return products.find_copurchased_pairs(Star.in_folder(spark, data_dir).fact)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product popularity, measured as PageRank over customers' purchase sequences."""
    return products.compute_product_pagerank(Star.in_folder(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return customers.compute_rfm_scores(Star.in_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new customers that buys again in later months."""
    return customers.compute_cohort_retention(Star.in_folder(spark, data_dir))
