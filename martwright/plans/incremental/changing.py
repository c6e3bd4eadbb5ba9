"""Slowly changing dimensions keyed by source id: current product values (Type 1) and customer history (Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.plans.star.dimensions import conform
from martwright.plans.star.stored import Star
from martwright.runtime import materialize
from martwright.schema import BIGINT, DAY, INT, PRODUCT, RAW_SCHEMA, TEXT, columns
from martwright.sources.tables import TableStore
from martwright.sources.warehouse import Warehouse

_PRODUCT_VALUE_COLUMNS = (
    "product_price",
    "product_quantity",
    "product_rating",
    "product_reviews",
)
_CUSTOMER_TRACKED_COLUMNS = (
    "customer_email",
    "customer_country",
    "customer_postal_code",
)

CURRENT_PRODUCTS_TABLE = "current_products"
CURRENT_PRODUCTS_SCHEMA = columns(
    product_id=BIGINT,
    **{name: RAW_SCHEMA[name].dataType for name in _PRODUCT_VALUE_COLUMNS},
    as_of=DAY,
)

HISTORY_TABLE = "customer_history"
HISTORY_SCHEMA = columns(
    customer_id=BIGINT,
    version_no=INT,
    **dict.fromkeys(_CUSTOMER_TRACKED_COLUMNS, TEXT),
    valid_from=DAY,
    valid_to=DAY,
)


def write_current_products(star: Star, warehouse: Warehouse) -> None:
    """Overwrite the current products table with each product id's values as of its latest sale in the star schema."""
    sales = star.dated_sales()
    last_sale_dates = sales.groupBy(PRODUCT.key).agg(
        F.max("sale_date").alias("sale_date")
    )
    latest = _get_latest_product_values(
        star.describe(last_sale_dates, PRODUCT, "product_id", *_PRODUCT_VALUE_COLUMNS)
    )
    warehouse.replace(CURRENT_PRODUCTS_TABLE, _flatten_latest_values(latest))


def upsert_current_products(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert an extract and return the `action` for each of its product ids: 'inserted', 'updated' or 'kept'.

    Incoming values take precedence unless the stored ones have a later date, so late-arriving rows never overwrite
    newer data. Only changed rows are written, and the upsert is idempotent.
    """
    stored = read_current_products(warehouse).select(
        "product_id", F.struct("as_of", *_PRODUCT_VALUE_COLUMNS).alias("stored")
    )
    action = F.expr(
        "CASE WHEN stored IS NULL THEN 'inserted' WHEN latest.as_of >= stored.as_of THEN 'updated' ELSE 'kept' END"
    )
    joined = _get_latest_product_values(conform(raw)).join(stored, "product_id", "left")
    actions = materialize(joined.withColumn("action", action))
    changed = actions.filter("action != 'kept' AND NOT latest <=> stored")
    warehouse.upsert(
        CURRENT_PRODUCTS_TABLE, _flatten_latest_values(changed), ["product_id"]
    )
    return actions.select("product_id", "action")


def read_current_products(warehouse: Warehouse) -> DataFrame:
    """Read one row per product id with its current price, stock, rating, reviews and `as_of` date."""
    return warehouse.read_latest(
        CURRENT_PRODUCTS_TABLE, CURRENT_PRODUCTS_SCHEMA, ["product_id"]
    )


def write_customer_history(raw: DataFrame, target: TableStore) -> DataFrame:
    """Overwrite the SCD Type 2 history of each customer id's email and address, and return the written table.

    `valid_from` is inclusive; `valid_to` is exclusive, and null for the current version. Sales are first deduplicated
    to the maximum state per customer and day, so the date range bounds each window partition even for a hot key.
    """
    sales = conform(raw).dropna(subset=["customer_id", "sale_date"])
    daily = sales.groupBy("customer_id", "sale_date").agg(
        F.max(F.struct(*_CUSTOMER_TRACKED_COLUMNS)).alias("state")
    )
    window = Window.partitionBy("customer_id").orderBy("sale_date")
    changes = daily.withColumn("before", F.lag("state").over(window)).filter(
        "NOT before <=> state"
    )
    versions = changes.select(
        "customer_id",
        F.row_number().over(window).alias("version_no"),
        "state.*",
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(window).alias("valid_to"),
    )
    target.replace(HISTORY_TABLE, versions)
    return target.read(HISTORY_TABLE, HISTORY_SCHEMA)


def _get_latest_product_values(sales: DataFrame) -> DataFrame:
    """Return the `latest` date and values per product id, breaking ties by the greatest values (nulls sort lowest)."""
    snapshot = F.struct(F.col("sale_date").alias("as_of"), *_PRODUCT_VALUE_COLUMNS)
    valid_sales = sales.dropna(subset=["product_id", "sale_date"])
    return valid_sales.groupBy("product_id").agg(F.max(snapshot).alias("latest"))


def _flatten_latest_values(latest_values: DataFrame) -> DataFrame:
    return latest_values.select("product_id", "latest.*").select(
        *CURRENT_PRODUCTS_SCHEMA.names
    )
