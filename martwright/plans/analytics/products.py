"""Product analytics: top products, seasonality, rolling demand, ABC classes, market basket analysis and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import sales_revenue, total
from martwright.operators.baskets import find_frequent_pairs
from martwright.operators.ordering import POSITION, running_total, with_previous
from martwright.operators.pagerank import page_rank
from martwright.plans.reports.mart import SalesTotals
from martwright.plans.star.stored import Star
from martwright.runtime import materialize
from martwright.schema import CUSTOMER, DATE, FACT_KEY, PRODUCT, STORE, TOTAL

# A product gets the first class whose threshold exceeds the cumulative revenue share of the products ranked above it.
ABC_THRESHOLDS_PCT = {"A": 80, "B": 95}


def get_top_products_per_category(star: Star, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by units sold, then revenue, for each year and category.

    Spark applies the limit in each task before the shuffle, so a large category is never sent in full to one task.
    """
    sales = star.describe_sales(
        star.linked_sales(checked_later=[PRODUCT, DATE]), DATE, "year"
    )
    yearly = sales.groupBy("year", PRODUCT.key).agg(
        F.sum("sale_quantity").alias("total_quantity_sold"),
        sales_revenue().alias("total_revenue"),
    )
    products = star.linked_members(PRODUCT, "product_category", "product_name")
    category_window = Window.partitionBy("year", "product_category").orderBy(
        F.desc("total_quantity_sold"), F.desc("total_revenue"), PRODUCT.key
    )
    ranked = yearly.join(products, PRODUCT.key).withColumn(
        POSITION, F.row_number().over(category_window)
    )
    return ranked.filter(F.col(POSITION) <= top_n).select(
        "year",
        "product_category",
        POSITION,
        PRODUCT.key,
        "product_name",
        "total_quantity_sold",
        "total_revenue",
    )


def compute_seasonality_profile(star: Star) -> DataFrame:
    """Compute each category's average daily revenue by calendar month and weekday, relative to its overall average."""
    periods = star.dimension(DATE).selectExpr(
        DATE.key, "string(month) AS month", "day_of_week AS weekday"
    )
    periods = periods.unpivot(DATE.key, None, "cycle", "slot").withColumns(
        {
            "day_count": F.count("*").over(Window.partitionBy("cycle", "slot")),
            "all_days": F.count("*").over(Window.partitionBy("cycle")),
        }
    )
    sales = star.describe_sales(star.fact, PRODUCT, "product_category")
    daily = sales.groupBy("product_category", DATE.key).agg(
        sales_revenue().alias("revenue")
    )
    profile = (
        daily.join(periods, DATE.key)
        .groupBy("product_category", "cycle", "slot", "day_count", "all_days")
        .agg(total("revenue").alias("revenue"))
    )
    baseline = F.sum("revenue").over(
        Window.partitionBy("product_category", "cycle")
    ).cast("double") / F.col("all_days")
    index = F.try_divide(F.col("revenue").cast("double") / F.col("day_count"), baseline)
    return profile.select(
        "product_category",
        "cycle",
        "slot",
        "revenue",
        "day_count",
        index.alias("seasonal_index"),
    )


def compute_rolling_demand(
    star: Star, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute units sold per product and sale date, with rolling sums over the trailing `window_days` calendar days."""
    sales = star.dated_sales()
    daily = sales.groupBy(PRODUCT.key, "sale_date").agg(
        F.zeroifnull(F.sum("sale_quantity")).alias("units")
    )
    window = Window.partitionBy(PRODUCT.key).orderBy("day")
    rolling_sums = {
        f"units_{days}d": F.sum("units").over(window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    return (
        daily.withColumn("day", F.unix_date("sale_date"))
        .withColumns(rolling_sums)
        .drop("day")
    )


def assign_abc_classes(totals: SalesTotals) -> DataFrame:
    """Rank products with positive revenue, highest first, and assign class A, B or C by cumulative revenue share."""
    products = (
        totals.by(PRODUCT)
        .filter("revenue > 0")
        .selectExpr(PRODUCT.key, "revenue AS total_revenue")
    )
    cumulative = running_total(
        products,
        [F.desc("total_revenue"), PRODUCT.key],
        "total_revenue",
        "cumulative_revenue",
    )
    cumulative = cumulative.withColumns(
        {
            "cumulative_revenue": F.col("cumulative_revenue").cast(TOTAL),
            "whole": cumulative.agg(total("total_revenue")).scalar(),
        }
    )
    when_clauses = " ".join(
        f"WHEN (cumulative_revenue - total_revenue) * 100 < whole * {percentage} THEN '{name}'"
        for name, percentage in ABC_THRESHOLDS_PCT.items()
    )
    return cumulative.selectExpr(
        PRODUCT.key,
        "total_revenue",
        POSITION,
        "cumulative_revenue",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
    )


def find_copurchased_pairs(fact: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find pairs of products bought in the same basket (same customer, store and date), with their lift."""
    basket_keys = [CUSTOMER.key, STORE.key, DATE.key]
    pairs = find_frequent_pairs(
        fact.filter("sale_quantity > 0"), basket_keys, PRODUCT.key, min_baskets
    )
    return pairs.withColumnsRenamed({"a": "product_a", "b": "product_b"})


def compute_product_pagerank(star: Star, num_iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank in the graph of transitions between a customer's consecutive purchases.

    Purchases are sorted globally rather than per customer, so high-volume accounts do not cause partition skew.
    """
    sort_cols = [CUSTOMER.key, "sale_date", FACT_KEY]
    purchases = (
        star.dated_sales().filter("sale_quantity > 0").select(*sort_cols, PRODUCT.key)
    )
    lagged = with_previous(
        purchases, sort_cols, {CUSTOMER.key: "earlier_customer", PRODUCT.key: "source"}
    )
    transitions = lagged.filter(
        "earlier_customer = customer_key AND source != product_key"
    )
    edges = transitions.groupBy("source", F.col(PRODUCT.key).alias("target")).agg(
        F.count("*").alias("weight")
    )
    nodes = purchases.select(F.col(PRODUCT.key).alias("node")).distinct()
    return page_rank(nodes, materialize(edges), num_iterations).withColumnRenamed(
        "node", PRODUCT.key
    )
