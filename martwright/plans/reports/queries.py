"""Query entry points for the sales mart, standard reports and ad hoc analytics over a Parquet star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import row_counts
from martwright.plans.reports import figures, questions, standard
from martwright.plans.reports.mart import SalesTotals, build_flat_mart
from martwright.plans.star.stored import Star
from martwright.schema import CUSTOMER


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to all six dimensions to produce the denormalized 29-column mart."""
    return build_flat_mart(Star.in_folder(spark, data_dir))


def product_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue, rating, review count and sales rank per product."""
    return standard.PRODUCT_SALES.build(_load_sales_totals(spark, data_dir))


def customer_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, average order value and rank per customer, with their country's customer count."""
    return standard.CUSTOMER_SALES.build(_load_sales_totals(spark, data_dir))


def time_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, units sold and average order value, with the month-over-month revenue change."""
    return standard.TIME_SALES.build(_load_sales_totals(spark, data_dir))


def store_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average order value and rank per store, with city-level totals."""
    return standard.STORE_SALES.build(_load_sales_totals(spark, data_dir))


def supplier_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average list price and rank per supplier, with country-level totals."""
    return standard.SUPPLIER_SALES.build(_load_sales_totals(spark, data_dir))


def product_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products ranked by rating and by review count, with the correlation between rating and units sold."""
    return standard.PRODUCT_QUALITY.build(_load_sales_totals(spark, data_dir))


def report_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of all six reports, built from a single scan of the fact table."""
    reports = standard.build_reports(Star.in_folder(spark, data_dir))
    return row_counts("report", {report.name: df for report, df in reports.items()})


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return questions.get_top_products(_load_sales_totals(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by total spend."""
    return questions.get_top_customers(_load_sales_totals(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 stores by revenue."""
    return questions.top_stores(_load_sales_totals(spark, data_dir))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 suppliers by revenue."""
    return questions.get_top_suppliers(_load_sales_totals(spark, data_dir))


def best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated products."""
    return questions.get_top_products(
        _load_sales_totals(spark, data_dir), ranking=figures.BEST_RATING_RANK
    )


def worst_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest-rated products, with unrated products first."""
    return questions.get_top_products(
        _load_sales_totals(spark, data_dir), ranking=figures.WORST_RATING_RANK
    )


def most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by review count."""
    return questions.get_top_products(
        _load_sales_totals(spark, data_dir), ranking=figures.REVIEWS_RANK
    )


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating and review count for each product with sales."""
    return questions.get_product_ratings(_load_sales_totals(spark, data_dir))


def customer_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer."""
    return questions.compute_customer_avg_order_value(
        _load_sales_totals(spark, data_dir)
    )


def store_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per store."""
    return questions.compute_store_avg_order_value(_load_sales_totals(spark, data_dir))


def supplier_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average list price across each supplier's sales."""
    return questions.compute_supplier_avg_price(_load_sales_totals(spark, data_dir))


def avg_order_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per month."""
    return questions.compute_monthly_avg_order_value(
        _load_sales_totals(spark, data_dir)
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and sales count per product category."""
    return questions.compute_revenue_by_category(_load_sales_totals(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count per country."""
    return questions.count_customers_by_country(
        Star.in_folder(spark, data_dir).dimension(CUSTOMER)
    )


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue by store city and country."""
    return questions.compute_sales_by_city(_load_sales_totals(spark, data_dir))


def sales_by_supplier_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue by supplier country."""
    return questions.compute_sales_by_supplier_country(
        _load_sales_totals(spark, data_dir)
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue, units sold and average order value, with the year-over-year revenue change."""
    return questions.compute_yearly_trend(_load_sales_totals(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and quarterly revenue with period-over-period and year-over-year changes."""
    return questions.compare_periods(_load_sales_totals(spark, data_dir))


def rating_sales_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between rating and units sold, overall and per category."""
    return questions.compute_rating_sales_correlation(
        _load_sales_totals(spark, data_dir)
    )


def _load_sales_totals(spark: SparkSession, data_dir: str) -> SalesTotals:
    return SalesTotals(Star.in_folder(spark, data_dir))
