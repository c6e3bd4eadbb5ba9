"""The six standard reports. Each is returned in its own sort order, with the row number in `position`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from martwright.operators.frames import cast_to, literal_map
from martwright.operators.joins import with_group_totals
from martwright.operators.ordering import POSITION
from martwright.plans.reports.figures import (
    BEST_RATING_RANK,
    AVG_PRICE_TYPE,
    AVG_RATING_TYPE,
    PURCHASE_RANK,
    REVIEWS_RANK,
    SALES_RANK,
    STORE_RANK,
    SUPPLIER_RANK,
    WORST_RATING_RANK,
    compute_customer_metrics,
    compute_monthly_metrics,
    compute_product_metrics,
    rating_correlation,
    compute_supplier_metrics,
    compute_sales_metrics,
)
from martwright.plans.reports.mart import MART_ATTRIBUTES, SalesTotals
from martwright.plans.star.stored import Star
from martwright.runtime import map_concurrently, materialize
from martwright.schema import (
    BIGINT,
    CUSTOMER,
    DATE,
    DIFFERENCE,
    INT,
    MEAN_AMOUNT,
    PRODUCT,
    STORE,
    SUPPLIER,
    TEXT,
    TOTAL,
    columns,
    get_column_types,
)


def _build_product_sales_report(totals: SalesTotals) -> DataFrame:
    return SALES_RANK.apply(
        compute_product_metrics(totals).drop("avg_check", "product_price")
    )


def _build_customer_sales_report(totals: SalesTotals) -> DataFrame:
    """Rank customers by spend. Per-country counts include all registered customers, with or without sales."""
    customers = totals.star.dimension(CUSTOMER, *MART_ATTRIBUTES[CUSTOMER])
    customers = with_group_totals(
        customers, ["customer_country"], country_customer_count=F.count("*")
    )
    return PURCHASE_RANK.apply(
        compute_customer_metrics(totals)
        .drop("total_quantity_sold")
        .join(customers, CUSTOMER.key)
    )


def _build_time_sales_report(totals: SalesTotals) -> DataFrame:
    return compute_monthly_metrics(totals.rolled_up(DATE, "year", "month")).orderBy(
        "year", "month"
    )


def _build_store_sales_report(totals: SalesTotals) -> DataFrame:
    stores = with_group_totals(
        materialize(compute_sales_metrics(totals.by(STORE, *MART_ATTRIBUTES[STORE]))),
        by=["store_city", "store_country"],
        city_country_sales_count=F.sum("orders_count"),
        city_country_revenue=F.sum("total_revenue"),
    )
    return STORE_RANK.apply(stores)


def _build_supplier_sales_report(totals: SalesTotals) -> DataFrame:
    suppliers = with_group_totals(
        materialize(
            totals.star.describe(
                compute_supplier_metrics(totals), SUPPLIER, *MART_ATTRIBUTES[SUPPLIER]
            )
        ),
        by=["supplier_country"],
        supplier_country_sales_count=F.sum("orders_count"),
        supplier_country_revenue=F.sum("total_revenue"),
    )
    return SUPPLIER_RANK.apply(suppliers)


def _build_product_quality_report(totals: SalesTotals) -> DataFrame:
    """Build the quality report, deriving the worst-rating rank from the best-rating rank to avoid a third sort.

    The two rankings sort ratings in opposite directions but use the same tiebreaker, so each rating's rank range
    shifts by a constant offset to start after the lower ratings. The rating's data type limits the number of ranges
    collected to the driver to 2,000.
    """
    shared_columns = [
        name
        for name in PRODUCT_QUALITY.schema.names
        if name in PRODUCT_SALES.schema.names
    ]
    ranked_df = BEST_RATING_RANK.apply(
        REVIEWS_RANK.apply(compute_product_metrics(totals).select(*shared_columns))
    )
    ranked_df = ranked_df.withColumn(
        "rating", F.coalesce(F.col("avg_rating").cast("string"), F.lit("unrated"))
    )

    best_rank = F.col(BEST_RATING_RANK.name)
    summary_rows = (
        ranked_df.rollup("rating")
        .agg(F.min(best_rank), F.max(best_rank), rating_correlation())
        .collect()
    )
    stats_by_rating = {rating: stats for rating, *stats in summary_rows}
    _, max_rank, correlation = stats_by_rating.pop(None, (0, 0, None))
    rank_offsets = {
        rating: max_rank - end - (start - 1)
        for rating, (start, end, _) in stats_by_rating.items()
    }
    return ranked_df.withColumns(
        {
            WORST_RATING_RANK.name: best_rank
            + literal_map(rank_offsets)[F.col("rating")],
            "rating_sales_quantity_correlation": F.lit(correlation),
        }
    )


@dataclass(frozen=True, eq=False)
class Report:
    """Definition of a report: its name, schema, compute function, and grain, label, measure and rank columns."""

    name: str
    schema: StructType
    compute: Callable[[SalesTotals], DataFrame]
    grain: tuple[str, ...]
    entity_name: str
    revenue: str
    sales_count: str | None
    rank: str | None

    @property
    def entity_key(self) -> str:
        """SQL expression for a numeric row identifier: the dimension's surrogate key, or year * 100 + month."""
        return " * 100 + ".join(f"CAST({name} AS BIGINT)" for name in self.grain)

    def numbered(self, totals: SalesTotals) -> DataFrame:
        """Build the report with the `position` row number column."""
        return cast_to(
            self.compute(totals),
            columns(**get_column_types(self.schema), **{POSITION: BIGINT}),
        )

    def build(self, totals: SalesTotals) -> DataFrame:
        """Build the report with only the columns in its schema."""
        return cast_to(self.compute(totals), self.schema)


PRODUCT_SALES = Report(
    "product_sales_report",
    columns(
        product_key=BIGINT,
        product_id=BIGINT,
        product_name=TEXT,
        product_category=TEXT,
        total_quantity_sold=BIGINT,
        total_revenue=TOTAL,
        sales_count=BIGINT,
        avg_rating=AVG_RATING_TYPE,
        total_reviews=BIGINT,
        sales_rank=BIGINT,
    ),
    _build_product_sales_report,
    grain=(PRODUCT.key,),
    entity_name="product_name",
    revenue="total_revenue",
    sales_count="sales_count",
    rank=SALES_RANK.name,
)
CUSTOMER_SALES = Report(
    "customer_sales_report",
    columns(
        customer_country=TEXT,
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_first_name=TEXT,
        customer_last_name=TEXT,
        total_purchase_amount=TOTAL,
        orders_count=BIGINT,
        avg_check=MEAN_AMOUNT,
        country_customer_count=BIGINT,
        purchase_rank=BIGINT,
    ),
    _build_customer_sales_report,
    grain=(CUSTOMER.key,),
    entity_name="customer_last_name",
    revenue="total_purchase_amount",
    sales_count="orders_count",
    rank=PURCHASE_RANK.name,
)
TIME_SALES = Report(
    "time_sales_report",
    columns(
        year=INT,
        month=INT,
        monthly_revenue=TOTAL,
        monthly_quantity_sold=BIGINT,
        orders_count=BIGINT,
        avg_order_amount=MEAN_AMOUNT,
        previous_month_revenue=TOTAL,
        revenue_delta=DIFFERENCE,
        period=TEXT,
    ),
    _build_time_sales_report,
    grain=("year", "month"),
    entity_name="period",
    revenue="monthly_revenue",
    sales_count="orders_count",
    rank=None,
)
STORE_SALES = Report(
    "store_sales_report",
    columns(
        store_city=TEXT,
        store_country=TEXT,
        store_key=BIGINT,
        store_name=TEXT,
        total_revenue=TOTAL,
        total_quantity_sold=BIGINT,
        orders_count=BIGINT,
        avg_check=MEAN_AMOUNT,
        city_country_sales_count=BIGINT,
        city_country_revenue=TOTAL,
        store_revenue_rank=BIGINT,
    ),
    _build_store_sales_report,
    grain=(STORE.key,),
    entity_name="store_name",
    revenue="total_revenue",
    sales_count="orders_count",
    rank=STORE_RANK.name,
)
SUPPLIER_SALES = Report(
    "supplier_sales_report",
    columns(
        supplier_country=TEXT,
        supplier_key=BIGINT,
        supplier_name=TEXT,
        supplier_city=TEXT,
        total_revenue=TOTAL,
        total_quantity_sold=BIGINT,
        orders_count=BIGINT,
        avg_check=MEAN_AMOUNT,
        avg_product_price=AVG_PRICE_TYPE,
        supplier_country_sales_count=BIGINT,
        supplier_country_revenue=TOTAL,
        supplier_revenue_rank=BIGINT,
    ),
    _build_supplier_sales_report,
    grain=(SUPPLIER.key,),
    entity_name="supplier_name",
    revenue="total_revenue",
    sales_count="orders_count",
    rank=SUPPLIER_RANK.name,
)
PRODUCT_QUALITY = Report(
    "product_quality_report",
    columns(
        product_key=BIGINT,
        product_id=BIGINT,
        product_name=TEXT,
        product_category=TEXT,
        avg_rating=AVG_RATING_TYPE,
        total_reviews=BIGINT,
        total_quantity_sold=BIGINT,
        total_revenue=TOTAL,
        rating_sales_quantity_correlation=DoubleType(),
        best_rating_rank=BIGINT,
        worst_rating_rank=BIGINT,
        reviews_rank=BIGINT,
    ),
    _build_product_quality_report,
    grain=(PRODUCT.key,),
    entity_name="product_name",
    revenue="total_revenue",
    sales_count=None,
    rank=BEST_RATING_RANK.name,
)

REPORTS = (
    PRODUCT_SALES,
    CUSTOMER_SALES,
    TIME_SALES,
    STORE_SALES,
    SUPPLIER_SALES,
    PRODUCT_QUALITY,
)


def build_reports(star: Star) -> dict[Report, DataFrame]:
    """Build all six reports with row numbers, scanning the fact table once and ranking the reports concurrently."""
    totals = SalesTotals.in_one_pass(star)
    return map_concurrently(star.spark, lambda report: report.numbered(totals), REPORTS)
