"""Report metrics per dimension member and per month, and the ranking definitions that reports use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.functions.measures import (
    rollup_aggregates,
    subtract_totals,
    mean,
    average_sale_amount,
)
from martwright.functions.statistics import exact_correlation
from martwright.operators.ordering import POSITION, Directions, rank_rows, top_ranked
from martwright.plans.reports.mart import MART_ATTRIBUTES, SalesTotals
from martwright.schema import CUSTOMER, PRODUCT, STORE, SUPPLIER, Dimension

AVG_RATING_TYPE = DecimalType(4, 2)
AVG_PRICE_TYPE = DecimalType(11, 2)


@dataclass(frozen=True, eq=False)
class Ranking:
    """A dense ranking of a dimension's members. Nulls sort last when descending and first when ascending."""

    name: str
    dimension: Dimension
    by: Directions

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the rank and `position` columns and sort by rank and key."""
        return rank_rows(df, self.by, self.dimension.key, self.name)

    def top(self, df: DataFrame, n: int) -> DataFrame:
        """Return the top `n` rows by rank and key, with the rank column added."""
        return top_ranked(df, self.by, self.dimension.key, self.name, n)


BY_REVENUE = {"total_revenue": F.desc, "orders_count": F.desc}

SALES_RANK = Ranking(
    "sales_rank", PRODUCT, {"total_quantity_sold": F.desc, "total_revenue": F.desc}
)
PURCHASE_RANK = Ranking(
    "purchase_rank", CUSTOMER, {"total_purchase_amount": F.desc, "orders_count": F.desc}
)
STORE_RANK = Ranking("store_revenue_rank", STORE, BY_REVENUE)
SUPPLIER_RANK = Ranking("supplier_revenue_rank", SUPPLIER, BY_REVENUE)
BEST_RATING_RANK = Ranking(
    "best_rating_rank", PRODUCT, {"avg_rating": F.desc, "total_reviews": F.desc}
)
WORST_RATING_RANK = Ranking(
    "worst_rating_rank", PRODUCT, {"avg_rating": F.asc, "total_reviews": F.desc}
)
REVIEWS_RANK = Ranking(
    "reviews_rank", PRODUCT, {"total_reviews": F.desc, "total_quantity_sold": F.desc}
)


def compute_sales_metrics(totals_df: DataFrame) -> DataFrame:
    """Add the average sale amount as `avg_check` and rename the measures to their report column names."""
    return totals_df.withColumn("avg_check", average_sale_amount()).withColumnsRenamed(
        {
            "revenue": "total_revenue",
            "quantity": "total_quantity_sold",
            "sales": "orders_count",
        }
    )


def compute_product_metrics(totals: SalesTotals) -> DataFrame:
    """Compute sales metrics per product.

    Ratings and reviews are aggregated over sales, so `avg_rating` equals the product's own rating and `total_reviews`
    is its review count multiplied by its sales count.
    """
    products_df = compute_sales_metrics(totals.by(PRODUCT, *MART_ATTRIBUTES[PRODUCT]))
    return products_df.withColumnRenamed("orders_count", "sales_count").withColumns(
        {
            "avg_rating": F.col("product_rating").cast(AVG_RATING_TYPE),
            "total_reviews": F.col("product_reviews") * F.col("sales_count"),
        }
    )


def compute_customer_metrics(totals: SalesTotals) -> DataFrame:
    """Compute purchase metrics per customer key."""
    return compute_sales_metrics(totals.by(CUSTOMER)).withColumnRenamed(
        "total_revenue", "total_purchase_amount"
    )


def compute_supplier_metrics(totals: SalesTotals) -> DataFrame:
    """Compute sales metrics per supplier key, with the average list price weighted by each product's sales count."""
    price = F.col("product_price")
    sales_count = F.col("sales")
    suppliers_df = (
        totals.by(PRODUCT, SUPPLIER.key, "product_price")
        .groupBy(SUPPLIER.key)
        .agg(
            *rollup_aggregates(),
            F.sum(price * sales_count).alias("list_value"),
            F.sum(F.when(price.isNotNull(), sales_count)).alias("listed_sales"),
        )
    )
    return compute_sales_metrics(suppliers_df).withColumn(
        "avg_product_price", mean("list_value", "listed_sales", AVG_PRICE_TYPE)
    )


def compute_monthly_metrics(monthly_df: DataFrame) -> DataFrame:
    """Compute monthly metrics, including the revenue change from the previous available month.

    The unpartitioned window is safe because its size is bounded by the number of calendar months.
    """
    month_window = Window.orderBy("year", "month")
    return monthly_df.select(
        "year",
        "month",
        F.col("revenue").alias("monthly_revenue"),
        F.col("quantity").alias("monthly_quantity_sold"),
        F.col("sales").alias("orders_count"),
        average_sale_amount().alias("avg_order_amount"),
        F.lag("revenue").over(month_window).alias("previous_month_revenue"),
        F.lit("month").alias("period"),
        F.row_number().over(month_window).alias(POSITION),
        *(
            name
            for name in monthly_df.columns
            if name not in ("year", "month", "revenue", "quantity", "sales")
        ),
    ).withColumn(
        "revenue_delta", subtract_totals("monthly_revenue", "previous_month_revenue")
    )


def rating_correlation() -> Column:
    """Return an aggregate expression correlating rating with units sold over the `compute_product_metrics` output."""
    correlation = exact_correlation(
        F.col("avg_rating") * 100, F.col("total_quantity_sold")
    )
    return correlation.alias("rating_sales_quantity_correlation")
