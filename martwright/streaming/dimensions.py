"""Streaming dimension key resolution: look up keys in a stored star schema, or assign surrogate keys to new members."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from martwright.functions.text import FINGERPRINT_BYTES
from martwright.operators.frames import union_all
from martwright.operators.joins import Lookup
from martwright.operators.ordering import number_rows
from martwright.plans.star.dimensions import conform
from martwright.plans.star.lookup import (
    NATURAL_KEY_COLUMN,
    KeyIndex,
    look_up_keys,
    build_natural_key,
)
from martwright.plans.star.stored import Star
from martwright.runtime import (
    map_concurrently,
    materialize_with_metrics,
    materialize_with_count,
    run_concurrently,
    stage,
)
from martwright.schema import (
    AMOUNT,
    BIGINT,
    CONFORMED_SCHEMA,
    CUSTOMER,
    DAY,
    INT,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    columns,
    get_column_types,
)
from martwright.sources.warehouse import Warehouse
from martwright.streaming.feed import Feed

_LOOKUP_DIMENSIONS = (CUSTOMER, SELLER, STORE, SUPPLIER, PRODUCT)
_KEY_TYPES = {dimension.key: BIGINT for dimension in _LOOKUP_DIMENSIONS}
_ROW = "_row"

KEYED_TABLE = "keyed_sales"
KEYED_SCHEMA = columns(
    original_id=BIGINT,
    sale_date=DAY,
    **_KEY_TYPES,
    sale_quantity=INT,
    sale_total_price=AMOUNT,
)
PENDING_TABLE = "pending_sales"
PENDING_SCHEMA = columns(**get_column_types(CONFORMED_SCHEMA), **_KEY_TYPES)

LIVE_CUSTOMERS_TABLE = "live_customers"
LIVE_CUSTOMERS_SCHEMA = columns(
    **get_column_types(CUSTOMER.schema),
    sales_count=BIGINT,
    first_sale_date=DAY,
    last_sale_date=DAY,
)
# The table also stores each member's fingerprint, so a micro-batch scans only these two columns to resolve its keys.
_ASSIGNED_KEYS_SCHEMA = columns(
    **{NATURAL_KEY_COLUMN: BinaryType(), CUSTOMER.key: BIGINT}
)


def resolve_sales_keys(sales: Feed, star: Star, warehouse: Warehouse) -> StreamingQuery:
    """Append sales whose dimension keys all resolve to `keyed_sales`, and route the rest to `pending_sales`.

    The dimensions are indexed once at job start, so later changes to them are not picked up.
    """
    indexes = star.key_indexes(_LOOKUP_DIMENSIONS)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        tables = split_keyed_and_pending(batch_df, indexes)
        map_concurrently(
            warehouse.spark,
            lambda name: warehouse.append(name, tables[name], load_id),
            tables,
        )

    return sales.start(conform(sales.rows), write_batch)


def split_keyed_and_pending(
    batch_df: DataFrame, indexes: Sequence[KeyIndex]
) -> dict[str, DataFrame]:
    """Split a micro-batch of conformed sales into rows for the keyed and pending tables.

    Indexes too large to broadcast are first filtered to the batch's members, at the cost of one batch scan each. If
    all of them can then be broadcast, no sales are shuffled. A lookup that still needs a shuffle moves only row IDs and
    fingerprints, and the attributes are shuffled once, without a sort, to join with the keys of the pending sales.
    """
    has_all_keys = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in _KEY_TYPES))
    indexes = run_concurrently(
        batch_df.sparkSession, *(partial(index.narrowed, batch_df) for index in indexes)
    )
    if all(index.lookup.fits_broadcast for index in indexes):
        keyed_df = stage(look_up_keys(batch_df, indexes, keep=["*"]))
        pending_df = keyed_df.filter(~has_all_keys)
    else:
        batch_df = stage(batch_df.withColumn(_ROW, F.monotonically_increasing_id()))
        passthrough_columns = [
            name for name in KEYED_SCHEMA.names if name not in _KEY_TYPES
        ]
        keyed_df = stage(
            look_up_keys(batch_df, indexes, keep=[_ROW, *passthrough_columns])
        )
        pending_keys = Lookup.measured(
            keyed_df.filter(~has_all_keys).select(_ROW, *_KEY_TYPES)
        )
        # Row IDs are unique and the batch size is bounded, so each partition of the keys fits in a hash table.
        pending_df = batch_df.join(
            (
                pending_keys.side
                if pending_keys.fits_broadcast
                else pending_keys.rows.hint("shuffle_hash")
            ),
            _ROW,
        )
    return {
        KEYED_TABLE: keyed_df.filter(has_all_keys).select(*KEYED_SCHEMA.names),
        PENDING_TABLE: pending_df.selectExpr(*PENDING_SCHEMA.names),
    }


def read_keyed_sales(warehouse: Warehouse) -> DataFrame:
    """Return all processed sales with their dimension keys and a `complete` flag that is true if every key resolved."""
    keyed_df = warehouse.read(KEYED_TABLE, KEYED_SCHEMA)
    pending_df = warehouse.read(PENDING_TABLE, PENDING_SCHEMA).select(
        *KEYED_SCHEMA.names
    )
    return union_all(
        [
            keyed_df.withColumn("complete", F.lit(True)),
            pending_df.withColumn("complete", F.lit(False)),
        ]
    )


def maintain_customer_dimension(sales: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Maintain one row per distinct customer tuple with a stable surrogate key, sales count and first/last sale date.

    Running aggregates live in Spark's state store, and each micro-batch upserts only the members it updated. Keys are
    read from the target table, so they survive restarts.
    """
    customers_df = (
        conform(sales.rows)
        .groupBy(*CUSTOMER.attributes)
        .agg(
            F.count("*").alias("sales_count"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )

    def write_batch(updates_df: DataFrame, load_id: str) -> None:
        keyed_df = _assign_stable_keys(
            updates_df, warehouse.read(LIVE_CUSTOMERS_TABLE, _ASSIGNED_KEYS_SCHEMA)
        )
        warehouse.upsert(LIVE_CUSTOMERS_TABLE, keyed_df, [CUSTOMER.key], load_id)

    return sales.start(customers_df, write_batch, "update")


def read_live_customers(warehouse: Warehouse) -> DataFrame:
    """Return each customer with its surrogate key and latest aggregates."""
    return warehouse.read_latest(
        LIVE_CUSTOMERS_TABLE, LIVE_CUSTOMERS_SCHEMA, [CUSTOMER.key]
    )


def _assign_stable_keys(
    members_df: DataFrame, assigned_keys_df: DataFrame
) -> DataFrame:
    """Add a fingerprint and surrogate key to distinct members, reusing existing keys or assigning the next unused."""
    members_df, row_count = materialize_with_count(
        members_df.withColumn(NATURAL_KEY_COLUMN, build_natural_key(CUSTOMER))
    )
    batch_keys = Lookup(
        members_df.select(NATURAL_KEY_COLUMN, F.lit(True).alias("wanted")),
        row_count,
        row_count * FINGERPRINT_BYTES,
    )
    # Members outside the batch collapse into a single null group, so the same scan also finds the maximum key.
    matched_df = assigned_keys_df.join(
        batch_keys.side, NATURAL_KEY_COLUMN, "left"
    ).groupBy(
        F.when(F.col("wanted"), F.col(NATURAL_KEY_COLUMN)).alias(NATURAL_KEY_COLUMN)
    )
    matched_df = matched_df.agg(F.max(CUSTOMER.key).alias(CUSTOMER.key))
    matched_df, metrics = materialize_with_metrics(
        matched_df, last_key=F.zeroifnull(F.max(CUSTOMER.key))
    )
    existing_keys = replace(batch_keys, rows=matched_df)
    new_members = number_rows(
        members_df.join(existing_keys.side, NATURAL_KEY_COLUMN, "left_anti"),
        [NATURAL_KEY_COLUMN],
        CUSTOMER.key,
        after=metrics["last_key"],
    )
    return union_all(
        [members_df.join(existing_keys.side, NATURAL_KEY_COLUMN), new_members.rows]
    )
