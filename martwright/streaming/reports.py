"""Reports updated incrementally from streaming sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.measures import sales_aggregates
from martwright.plans.incremental.reports import merge_into_monthly_report
from martwright.plans.publish.records import fill_nulls, payload
from martwright.plans.publish.targets import KEY_SPACE
from martwright.plans.reports.figures import compute_sales_metrics
from martwright.plans.star.facts import filter_undated_sales
from martwright.plans.star.stored import Star
from martwright.runtime import materialize, run_concurrently
from martwright.schema import (
    BIGINT,
    MEAN_AMOUNT,
    REJECTED_TABLE,
    STORE,
    TEXT,
    TOTAL,
    columns,
)
from martwright.sinks.store import RecordStore
from martwright.sources.warehouse import Warehouse
from martwright.streaming.feed import Feed

STORE_PREFIX = "store:"
STORE_TOTALS_SCHEMA = columns(
    store_key=BIGINT,
    store_name=TEXT,
    total_revenue=TOTAL,
    total_quantity_sold=BIGINT,
    orders_count=BIGINT,
    avg_check=MEAN_AMOUNT,
)


def maintain_monthly_report(sales: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Merge each micro-batch of raw sales into the stored monthly report, and route undated sales to `rejected_sales`.

    The report is the only state, so the job can also update a report originally built from a star schema.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: merge_into_monthly_report(batch_df, warehouse, load_id),
            lambda: warehouse.append(
                REJECTED_TABLE, filter_undated_sales(batch_df), load_id
            ),
        )

    return sales.start(sales.rows, write_batch)


def serve_store_totals(facts: Feed, star: Star, sink: RecordStore) -> StreamingQuery:
    """Maintain a `store:KEY` entry in a key-value sink with the running totals of each known store.

    Each micro-batch upserts the full totals of the stores it updated, so replaying a batch is idempotent.
    """

    def write_batch(updates_df: DataFrame, _load_id: str) -> None:
        enriched_df = star.describe(
            compute_sales_metrics(materialize(updates_df)), STORE, "store_name"
        )
        entries_df = fill_nulls(enriched_df).select(
            F.concat(F.lit(STORE_PREFIX), STORE.key).alias("key"),
            payload(STORE_TOTALS_SCHEMA.names).alias("value"),
        )
        sink.write(KEY_SPACE, entries_df)

    return facts.start(
        facts.rows.groupBy(STORE.key).agg(*sales_aggregates()), write_batch, "update"
    )


def read_store_totals(sink: RecordStore) -> DataFrame:
    """Read the per-store entries from a key-value sink and parse their JSON values into columns."""
    entries_df = sink.read(KEY_SPACE).filter(F.col("key").startswith(STORE_PREFIX))
    return entries_df.select(
        "key", F.from_json("value", STORE_TOTALS_SCHEMA).alias("totals")
    ).select("key", "totals.*")
