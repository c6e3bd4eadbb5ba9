"""Ad hoc analytical queries, computed directly from the sales aggregates without ranking a full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import subtract_totals, average_sale_amount, total
from martwright.operators.frames import union_labelled
from martwright.operators.joins import Lookup
from martwright.plans.reports.figures import (
    PURCHASE_RANK,
    SALES_RANK,
    STORE_RANK,
    SUPPLIER_RANK,
    Ranking,
    compute_customer_metrics,
    compute_product_metrics,
    rating_correlation,
    compute_supplier_metrics,
    compute_sales_metrics,
)
from martwright.plans.reports.mart import MART_ATTRIBUTES, SalesTotals
from martwright.runtime import materialize
from martwright.schema import CUSTOMER, DATE, PRODUCT, STORE, SUPPLIER

_CUSTOMER_LABEL_COLUMNS = ("customer_id", "customer_first_name", "customer_last_name")


def get_top_products(
    totals: SalesTotals, n: int = 10, ranking: Ranking = SALES_RANK
) -> DataFrame:
    """Return the top `n` products by `ranking`: units sold, highest or lowest rating, or review count."""
    return _get_top_n(
        totals, ranking, compute_product_metrics(totals), n, ("product_name",)
    )


def get_top_customers(totals: SalesTotals, n: int = 10) -> DataFrame:
    """Return the top `n` customers by total spend."""
    return _get_top_n(
        totals,
        PURCHASE_RANK,
        compute_customer_metrics(totals),
        n,
        _CUSTOMER_LABEL_COLUMNS,
    )


def top_stores(totals: SalesTotals, n: int = 5) -> DataFrame:
    """Return the top `n` stores by revenue."""
    return _get_top_n(
        totals,
        STORE_RANK,
        compute_sales_metrics(totals.by(STORE)),
        n,
        MART_ATTRIBUTES[STORE],
    )


def get_top_suppliers(totals: SalesTotals, n: int = 5) -> DataFrame:
    """Return the top `n` suppliers by revenue."""
    suppliers = compute_sales_metrics(totals.by(SUPPLIER))
    return _get_top_n(totals, SUPPLIER_RANK, suppliers, n, MART_ATTRIBUTES[SUPPLIER])


def get_product_ratings(totals: SalesTotals) -> DataFrame:
    """Return the rating and review count for each product with sales."""
    return compute_product_metrics(totals).select(
        PRODUCT.key, "product_name", "avg_rating", "total_reviews"
    )


def compute_customer_avg_order_value(totals: SalesTotals) -> DataFrame:
    """Compute the average order value for each customer with sales."""
    customers = compute_sales_metrics(totals.by(CUSTOMER, *_CUSTOMER_LABEL_COLUMNS))
    return customers.select(
        CUSTOMER.key, *_CUSTOMER_LABEL_COLUMNS, "orders_count", "avg_check"
    )


def compute_store_avg_order_value(totals: SalesTotals) -> DataFrame:
    """Compute the average order value for each store with sales."""
    stores = compute_sales_metrics(totals.by(STORE, "store_name"))
    return stores.select(STORE.key, "store_name", "orders_count", "avg_check")


def compute_supplier_avg_price(totals: SalesTotals) -> DataFrame:
    """Compute the average list price across each supplier's sales."""
    suppliers = totals.star.describe(
        compute_supplier_metrics(totals), SUPPLIER, "supplier_name"
    )
    return suppliers.select(
        SUPPLIER.key, "supplier_name", "orders_count", "avg_product_price"
    )


def compute_monthly_avg_order_value(totals: SalesTotals) -> DataFrame:
    """Compute the average order value for each month with sales."""
    monthly_df = totals.rolled_up(DATE, "year", "month")
    return monthly_df.select(
        "year",
        "month",
        F.col("sales").alias("orders_count"),
        average_sale_amount().alias("avg_order_amount"),
    )


def compute_revenue_by_category(totals: SalesTotals) -> DataFrame:
    """Compute revenue, units sold and sales count per product category."""
    return totals.rolled_up(PRODUCT, "product_category").selectExpr(
        "product_category",
        "revenue AS total_revenue",
        "quantity AS total_quantity_sold",
        "sales AS sales_count",
    )


def count_customers_by_country(customers: DataFrame) -> DataFrame:
    """Count customers per country, with or without sales. Keys are unique, so no distinct count is needed."""
    return customers.groupBy("customer_country").agg(
        F.count("*").alias("country_customer_count")
    )


def compute_sales_by_city(totals: SalesTotals) -> DataFrame:
    """Compute sales count and revenue by store city and country."""
    return totals.rolled_up(STORE, "store_city", "store_country").selectExpr(
        "store_city",
        "store_country",
        "sales AS city_country_sales_count",
        "revenue AS city_country_revenue",
    )


def compute_sales_by_supplier_country(totals: SalesTotals) -> DataFrame:
    """Compute sales count and revenue by supplier country."""
    return totals.rolled_up(SUPPLIER, "supplier_country").selectExpr(
        "supplier_country",
        "sales AS supplier_country_sales_count",
        "revenue AS supplier_country_revenue",
    )


def compute_yearly_trend(totals: SalesTotals) -> DataFrame:
    """Compute yearly sales metrics and the revenue change from the most recent prior year with sales."""
    yearly_df = totals.rolled_up(DATE, "year").select(
        "year",
        F.col("revenue").alias("yearly_revenue"),
        F.col("quantity").alias("yearly_quantity_sold"),
        F.col("sales").alias("orders_count"),
        average_sale_amount().alias("avg_order_amount"),
        F.lag("revenue").over(Window.orderBy("year")).alias("previous_year_revenue"),
    )
    return yearly_df.withColumn(
        "revenue_delta", subtract_totals("yearly_revenue", "previous_year_revenue")
    ).orderBy("year")


def compare_periods(totals: SalesTotals) -> DataFrame:
    """Compare monthly and quarterly revenue to the previous period with sales and the same period a year earlier."""
    periods = (
        totals.by(DATE, "year", "month", "quarter")
        .unpivot(["year", "revenue"], ["month", "quarter"], "period", "period_no")
        .groupBy("period", "year", "period_no")
        .agg(total("revenue").alias("revenue"))
    )
    period_window = Window.partitionBy("period").orderBy("year", "period_no")
    prior_year_window = (
        Window.partitionBy("period", "period_no").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        periods.withColumn("previous_revenue", F.lag("revenue").over(period_window))
        .withColumn("revenue_delta", subtract_totals("revenue", "previous_revenue"))
        .withColumn("year_ago_revenue", F.max("revenue").over(prior_year_window))
        .withColumn("year_ago_delta", subtract_totals("revenue", "year_ago_revenue"))
    )


def compute_rating_sales_correlation(totals: SalesTotals) -> DataFrame:
    """Compute the correlation between product rating and units sold, overall and per category."""
    products = materialize(
        compute_product_metrics(totals).select(
            "product_category", "avg_rating", "total_quantity_sold"
        )
    )
    has_rating_and_quantity = (
        F.col("avg_rating").isNotNull() & F.col("total_quantity_sold").isNotNull()
    )
    agg_exprs = [
        F.count_if(has_rating_and_quantity).alias("product_count"),
        rating_correlation(),
    ]
    dfs_by_scope = {
        "category": products.groupBy("product_category").agg(*agg_exprs),
        "all": products.agg(*agg_exprs),
    }
    return union_labelled("scope", dfs_by_scope)


def _get_top_n(
    totals: SalesTotals,
    ranking: Ranking,
    metrics_df: DataFrame,
    n: int,
    attributes: tuple[str, ...],
) -> DataFrame:
    """Return the top `n` rows by rank, then key. Join attributes after filtering to avoid shuffling the dimension."""
    key = ranking.dimension.key
    top_n_lookup = Lookup(ranking.top(metrics_df.select(key, *ranking.by), n), n)
    enriched_df = totals.star.dimension(ranking.dimension, *attributes).join(
        top_n_lookup.side, key
    )
    return enriched_df.orderBy(ranking.name, key).limit(n)
