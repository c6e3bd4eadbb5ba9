"""Incremental report updates that avoid either rescanning all sales or rewriting all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import rollup_aggregates, sales_aggregates
from martwright.operators.frames import cast_to, union_all
from martwright.plans.reports.figures import (
    SALES_RANK,
    compute_monthly_metrics,
    compute_sales_metrics,
)
from martwright.plans.reports.mart import SalesTotals
from martwright.plans.reports.standard import TIME_SALES
from martwright.plans.star.facts import filter_dated_sales
from martwright.runtime import materialize
from martwright.schema import BIGINT, DATE, PRODUCT, TOTAL, columns, get_column_types
from martwright.sources.warehouse import Warehouse

# The report columns, plus `priced_sales` to update averages incrementally and `new_orders` added by the latest load.
MONTHLY_SCHEMA = columns(
    **get_column_types(TIME_SALES.schema), priced_sales=BIGINT, new_orders=BIGINT
)

RANKINGS_TABLE = "product_standings"
RANKINGS_SCHEMA = columns(
    product_key=BIGINT, quantity=BIGINT, revenue=TOTAL, rank=BIGINT
)


def write_monthly_report(totals: SalesTotals, warehouse: Warehouse) -> None:
    """Overwrite the stored monthly report with a full refresh from the star schema."""
    monthly = totals.rolled_up(DATE, "year", "month").withColumn("new_orders", F.lit(0))
    warehouse.replace(
        TIME_SALES.name, cast_to(compute_monthly_metrics(monthly), MONTHLY_SCHEMA)
    )


def merge_into_monthly_report(
    raw: DataFrame, warehouse: Warehouse, load_id: str
) -> None:
    """Merge dated raw sales, including late-arriving ones, into the monthly report at most once per `load_id`."""
    stored = read_monthly_report(warehouse).selectExpr(
        "year",
        "month",
        "monthly_revenue AS revenue",
        "monthly_quantity_sold AS quantity",
        "orders_count AS sales",
        "priced_sales",
    )
    by_month = filter_dated_sales(raw).groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    )
    incoming = by_month.agg(*sales_aggregates(), F.count("*").alias("new_orders"))
    new_orders = F.zeroifnull(F.sum("new_orders")).alias("new_orders")
    monthly = (
        union_all([stored, incoming])
        .groupBy("year", "month")
        .agg(*rollup_aggregates(), new_orders)
    )
    warehouse.replace(
        TIME_SALES.name,
        cast_to(compute_monthly_metrics(monthly), MONTHLY_SCHEMA),
        load_id=load_id,
    )


def read_monthly_report(warehouse: Warehouse) -> DataFrame:
    """Read the stored monthly report, or return an empty DataFrame if none has been written."""
    return warehouse.read(TIME_SALES.name, MONTHLY_SCHEMA)


def compute_product_rankings(product_totals: DataFrame) -> DataFrame:
    """Compute each product's quantity, revenue and sales rank from its aggregated measures."""
    ranked = SALES_RANK.apply(
        compute_sales_metrics(product_totals).select(PRODUCT.key, *SALES_RANK.by)
    )
    return ranked.select(PRODUCT.key, *SALES_RANK.by, SALES_RANK.name).toDF(
        *RANKINGS_SCHEMA.names
    )


def upsert_rankings(rankings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert only new or changed rankings, and return each `change` with its old and new values."""
    metric_cols = RANKINGS_SCHEMA.names[1:]
    new = rankings.select(PRODUCT.key, F.struct(*metric_cols).alias("new"))
    old = read_rankings(warehouse).select(
        PRODUCT.key, F.struct(*metric_cols).alias("old")
    )
    changed = materialize(new.join(old, PRODUCT.key, "left").filter("NOT new <=> old"))
    warehouse.upsert(
        RANKINGS_TABLE, changed.select(PRODUCT.key, "new.*"), [PRODUCT.key]
    )
    return changed.selectExpr(
        PRODUCT.key,
        "if(old IS NULL, 'insert', 'update') AS change",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in metric_cols
            for side in ("old", "new")
        ),
    )


def read_rankings(warehouse: Warehouse) -> DataFrame:
    """Read the stored product rankings with all upserts applied."""
    return warehouse.read_latest(RANKINGS_TABLE, RANKINGS_SCHEMA, [PRODUCT.key])
