"""Model jobs that train on a star schema stored as a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.models.categories import fit_rating_demand, forecast_revenue
from martwright.plans.models.customers import (
    predict_repeat_purchases,
    segment_customers,
)
from martwright.plans.models.recommendations import purchase_history, recommend
from martwright.plans.star.stored import Star
from martwright.schema import PRODUCT


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's revenue for the next twelve months from its trend and seasonality."""
    return forecast_revenue(Star.in_folder(spark, data_dir))


def rating_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the association between rating and units sold per category, controlling for price and review count."""
    return fit_rating_demand(Star.in_folder(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, purchase count and spend."""
    return segment_customers(Star.in_folder(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of a repeat purchase within 180 days, with the actual outcome."""
    return predict_repeat_purchases(Star.in_folder(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last 90 days for evaluation."""
    star = Star.in_folder(spark, data_dir)
    return recommend(purchase_history(star, held_out_days=90), star.dimension(PRODUCT))
