"""Sales performance by seller, store and store country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import (
    rollup_aggregates,
    subtract_totals,
    sales_aggregates,
    sales_revenue,
    total,
)
from martwright.functions.statistics import SKETCH_BITS
from martwright.operators.joins import spark_would_broadcast, with_group_totals
from martwright.operators.ordering import rank_rows
from martwright.plans.reports.figures import BY_REVENUE, Ranking, compute_sales_metrics
from martwright.plans.star.stored import Star
from martwright.runtime import repartition_for_aggregation
from martwright.schema import CUSTOMER, DATE, PRODUCT, SELLER, STORE, TOTAL

SELLER_RANK = Ranking("seller_revenue_rank", SELLER, BY_REVENUE)

# Maps each cube dimension to the bit set in `level` when that dimension is rolled up.
CUBE_GROUPING_BITS = {"year": 4, "product_category": 2, "store_country": 1}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_seller_report(star: Star) -> DataFrame:
    """Return the revenue, average order value, customer and store counts, and rank of every seller with sales."""
    attributes = (
        "seller_id",
        "seller_first_name",
        "seller_last_name",
        "seller_country",
    )
    sales = star.linked_sales(checked_later=[SELLER])
    # Pre-aggregate so the two distinct counts expand one row per seller, customer and store instead of one per sale.
    preaggregated = sales.groupBy(SELLER.key, CUSTOMER.key, STORE.key).agg(
        *sales_aggregates()
    )
    sellers = preaggregated.groupBy(SELLER.key).agg(
        *rollup_aggregates(),
        F.count_distinct(CUSTOMER.key).alias("customer_count"),
        F.count_distinct(STORE.key).alias("store_count"),
    )
    metrics = (
        "total_revenue",
        "orders_count",
        "avg_check",
        "customer_count",
        "store_count",
    )
    report = star.describe(compute_sales_metrics(sellers), SELLER, *attributes).select(
        SELLER.key, *attributes, *metrics
    )
    return SELLER_RANK.apply(report).select(*report.columns, SELLER_RANK.name)


def build_sales_cube(star: Star) -> DataFrame:
    """Build a cube of revenue, sales count and exact distinct customers over year, category and store country.

    `level` distinguishes subtotals from actual nulls. Spark's built-in `cube` would shuffle each customer's cells eight
    times to count distinct customers. Instead, the cells are repartitioned by customer once, then aggregated within
    each partition to one row per customer and subtotal. Skew is bounded: no customer has more cells than the result
    has rows.
    """
    sales = star.linked_sales(checked_later=[PRODUCT, STORE, DATE])
    sales = star.join_members(
        sales, PRODUCT, star.linked_members(PRODUCT, "product_category")
    )
    sales = star.describe_sales(
        star.describe_sales(sales, DATE, "year"), STORE, "store_country"
    )
    cells = sales.groupBy(*CUBE_GROUPING_BITS, CUSTOMER.key).agg(*sales_aggregates())
    num_grouping_sets = 2 ** len(CUBE_GROUPING_BITS)
    cells = repartition_for_aggregation(
        cells, star.fact.count() * num_grouping_sets, CUSTOMER.key
    )

    exploded = cells.withColumn(
        "level", F.explode(F.lit(list(range(num_grouping_sets))))
    )
    group_cols = [
        F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name)).alias(name)
        for name, bit in CUBE_GROUPING_BITS.items()
    ]
    customers = exploded.groupBy("level", *group_cols, CUSTOMER.key).agg(
        *rollup_aggregates()
    )
    return customers.groupBy("level", *CUBE_GROUPING_BITS).agg(
        total("revenue").alias("revenue"),
        F.sum("sales").alias("sales_count"),
        F.count("*").alias("customer_count"),
    )


def compute_store_monthly_trend(star: Star) -> DataFrame:
    """Compute each store's monthly revenue, revenue delta, year-to-date total and rank within the month."""
    sales = star.describe_sales(
        star.linked_sales(checked_later=[DATE]), DATE, "year", "month"
    )
    monthly = sales.groupBy(STORE.key, "year", "month").agg(
        sales_revenue().alias("revenue"), F.count("*").alias("orders_count")
    )
    # Each month contains every store, too many rows for one window partition. Rank globally, ordered by month first,
    # then offset each month's ranks to start at 1.
    sort_order = {
        "year": F.asc,
        "month": F.asc,
        "revenue": F.desc,
        "orders_count": F.desc,
    }
    ranked = rank_rows(monthly, sort_order, STORE.key, "overall_rank")
    ranked = with_group_totals(
        ranked, ["year", "month"], first_rank=F.min("overall_rank")
    )

    store_window = Window.partitionBy(STORE.key).orderBy("year", "month")
    ytd_window = Window.partitionBy(STORE.key, "year").orderBy("month")
    return ranked.withColumn(
        "earlier_revenue", F.lag("revenue").over(store_window)
    ).select(
        *monthly.columns,
        subtract_totals("revenue", "earlier_revenue").alias("revenue_delta"),
        F.sum("revenue").over(ytd_window).cast(TOTAL).alias("year_to_date_revenue"),
        (F.col("overall_rank") - F.col("first_rank") + 1).alias("month_rank"),
    )


def estimate_active_customers(star: Star) -> DataFrame:
    """Estimate the distinct active customers in each store country per month, per year and overall.

    HyperLogLog sketches are built once, by month, and merged for longer periods, so a customer counts once per period.
    If the store dimension is too large to broadcast, the sketches are built per store before joining the country.
    """
    sales = star.describe_sales(star.fact, DATE, "year", "month")
    countries = star.dimension(STORE, "store_country")
    aggregates = [
        F.count("*").alias("sales"),
        F.hll_sketch_agg(CUSTOMER.key, SKETCH_BITS).alias("customers"),
    ]
    if spark_would_broadcast(countries):
        monthly = (
            sales.join(countries, STORE.key)
            .groupBy("store_country", "year", "month")
            .agg(*aggregates)
        )
    else:
        monthly = (
            sales.groupBy(STORE.key, "year", "month")
            .agg(*aggregates)
            .join(countries, STORE.key)
        )
    grouping_sets = [
        ["store_country", "year", "month"],
        ["store_country", "year"],
        ["store_country"],
    ]
    periods = monthly.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS period"
        ),
        F.sum("sales").alias("sales_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
            "estimated_customers"
        ),
    )
    return periods.select(
        "store_country", "period", "year", "month", "sales_count", "estimated_customers"
    )


def estimate_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate each store's median and upper order value quantiles from mergeable sketches built before the shuffle."""
    priced_sales = fact.filter(F.col("sale_total_price").isNotNull())
    quantiles = F.percentile_approx(
        "sale_total_price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    stores = priced_sales.groupBy(STORE.key).agg(
        F.count("*").alias("priced_sales"), quantiles.alias("quantiles")
    )
    return stores.select(
        STORE.key,
        "priced_sales",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )
