"""Tests that streaming results are independent of micro-batch boundaries, restarts and mid-batch failures."""

from __future__ import annotations

import os
import re
import time
from collections.abc import Callable
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.joins import BROADCAST_BYTES_SETTING
from martwright.plans.incremental.reports import read_monthly_report
from martwright.plans.ingest.deliveries import QUARANTINE_SCHEMA, QUARANTINE_TABLE
from martwright.plans.ingest.sql import QUARANTINED_RECORDS
from martwright.plans.publish.targets import KEY_SPACE
from martwright.plans.quality.profiling import DISTINCT_SALES_TABLE
from martwright.plans.reports.standard import TIME_SALES
from martwright.plans.star.dimensions import conform
from martwright.plans.star.stored import Star
from martwright.schema import (
    CSV_RECORDS_TABLE,
    CUSTOMER,
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    RAW_SCHEMA,
    RAW_TABLE,
    REJECTED_TABLE,
)
from martwright.sinks.files import FileStore
from martwright.sinks.store import KEY_VALUE_LAYOUT
from martwright.sources.tables import TableFolder, read_raw_sales
from martwright.streaming import dimensions, ingest, queries, reports, sql
from martwright.streaming.feed import Feed
from tests.comparing import (
    assert_matches_sql,
    executed_plans,
    get_query_plan,
    collect_rows,
    shuffled_columns,
)
from tests.tables import add_file, make_edge_case_tables


@pytest.fixture
def run_in_fits(spark, tmp_path, stop_before_commit):
    """Return a runner that streams an edge-case table in three files, failing once while writing the second to `output`.

    Each file's mtime is a year earlier than the previous file's, as can happen when copies preserve timestamps.
    """

    def run(
        table: str,
        job: Callable[[Feed], StreamingQuery],
        output: str,
        take_snapshot: Callable = lambda: None,
    ) -> list:
        def run_stream() -> None:
            job(
                Feed.of_table(
                    TableFolder(spark, str(tmp_path)), table, str(tmp_path / "progress")
                )
            ).awaitTermination()

        rows = make_edge_case_tables()[table]
        snapshots = []
        for file_index in range(3):
            mtime = time.time() - file_index * timedelta(days=365).total_seconds()
            os.utime(add_file(tmp_path, table, rows[file_index::3]), (mtime, mtime))
            if file_index == 1:
                stop_before_commit(output)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    run_stream()
            else:
                run_stream()
                snapshots.append(take_snapshot())
        return snapshots

    return run


def test_csv_ingest(run_in_fits, warehouse, odd_dir):
    run_in_fits(
        CSV_RECORDS_TABLE,
        lambda source: ingest.ingest_csv_records(source, warehouse),
        ingest.FILE_STATS_TABLE,
    )
    file_stats = ingest.read_file_stats(warehouse)
    assert_matches_sql(file_stats, odd_dir, sql.FILE_STATS)
    assert_matches_sql(
        warehouse.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA),
        odd_dir,
        QUARANTINED_RECORDS,
    )
    assert warehouse.read(RAW_TABLE).count() == sum(
        row.good_records for row in file_stats.collect()
    )


def test_deduplication(run_in_fits, warehouse, odd_dir):
    run_in_fits(
        RAW_TABLE,
        lambda source: ingest.deduplicate_sales(source, warehouse),
        DISTINCT_SALES_TABLE,
    )
    assert_matches_sql(
        warehouse.read(DISTINCT_SALES_TABLE, RAW_SCHEMA), odd_dir, sql.DISTINCT_SALES
    )


def test_deduplication_state_survives_missing_checkpoint_commit(
    spark, warehouse, tmp_path
):
    def ingest_ids(*ids: int) -> None:
        add_file(tmp_path, RAW_TABLE, [{"id": id_} for id_ in ids])
        source = Feed.of_table(
            TableFolder(spark, str(tmp_path)), RAW_TABLE, str(tmp_path / "progress")
        )
        ingest.deduplicate_sales(source, warehouse).awaitTermination()

    ingest_ids(1, 2)
    for commit_file in (tmp_path / "progress" / "commits").iterdir():
        commit_file.unlink()
    ingest_ids(2, 3)
    assert sorted(
        sale.id for sale in warehouse.read(DISTINCT_SALES_TABLE, RAW_SCHEMA).collect()
    ) == [1, 2, 3]


def test_restart_with_fresh_checkpoint_is_not_treated_as_replay(
    spark, warehouse, tmp_path
):
    for name in ("old", "new"):
        add_file(tmp_path / name, RAW_TABLE, [{"store_name": name}])
        source = Feed.of_table(
            TableFolder(spark, str(tmp_path / name)),
            RAW_TABLE,
            str(tmp_path / "progress"),
        )
        reports.maintain_monthly_report(source, warehouse).awaitTermination()
        (tmp_path / "progress").rename(tmp_path / f"{name} progress")
    assert sorted(
        sale.store_name for sale in warehouse.read(REJECTED_TABLE).collect()
    ) == ["new", "old"]


def test_key_lookup(run_in_fits, spark, warehouse, odd_dir):
    star = Star.in_folder(spark, odd_dir)
    run_in_fits(
        RAW_TABLE,
        lambda source: dimensions.resolve_sales_keys(source, star, warehouse),
        dimensions.KEYED_TABLE,
    )
    assert_matches_sql(dimensions.read_keyed_sales(warehouse), odd_dir, sql.KEYED_SALES)


def test_deduplication_uses_no_python_udfs(spark, warehouse, odd_dir, tmp_path):
    with executed_plans(spark) as plans:
        source = Feed.of_table(TableFolder(spark, odd_dir), RAW_TABLE, str(tmp_path))
        ingest.deduplicate_sales(source, warehouse).awaitTermination()
    assert plans and not re.search("Arrow|Python|Pandas", "".join(plans))


def test_batch_key_lookup_does_not_shuffle_string_columns(spark_at_scale, odd_dir):
    indexes = Star.in_folder(spark_at_scale, odd_dir).key_indexes(
        [dim for dim in DIMENSIONS if dim is not DATE]
    )
    with executed_plans(spark_at_scale) as plans:
        dimensions.split_keyed_and_pending(
            conform(read_raw_sales(spark_at_scale, odd_dir)), indexes
        )
    shuffled = shuffled_columns(plans)
    assert "customer_key" in shuffled and not shuffled & {
        "product_description",
        "customer_email",
        "store_name",
    }


def test_batch_avoids_self_join_when_its_dimension_members_can_be_broadcast(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "2000")
    indexes = Star.in_folder(session, sample_dir).key_indexes(
        [dim for dim in DIMENSIONS if dim is not DATE]
    )
    batch_df = (
        conform(read_raw_sales(session, sample_dir))
        .where("original_id = 1")
        .limit(20)
        .localCheckpoint()
    )
    output_dfs = dimensions.split_keyed_and_pending(batch_df, indexes).values()
    assert not all(index.lookup.fits_broadcast for index in indexes)
    assert not any(re.search("Join|Exchange", get_query_plan(df)) for df in output_dfs)
    assert sum(df.count() for df in output_dfs) == batch_df.count() > 0


def test_pending_sales_key_join_avoids_sort(spark_at_scale, odd_dir):
    indexes = Star.in_folder(spark_at_scale, odd_dir).key_indexes(
        [dim for dim in DIMENSIONS if dim is not DATE]
    )
    output_dfs = dimensions.split_keyed_and_pending(
        conform(read_raw_sales(spark_at_scale, odd_dir)), indexes
    )
    assert "Sort" not in get_query_plan(output_dfs[dimensions.PENDING_TABLE])


def test_customer_keys_are_stable_across_restarts(run_in_fits, warehouse, odd_dir):
    initial_rows, final_rows = run_in_fits(
        RAW_TABLE,
        lambda source: dimensions.maintain_customer_dimension(source, warehouse),
        dimensions.LIVE_CUSTOMERS_TABLE,
        lambda: collect_rows(
            dimensions.read_live_customers(warehouse).select(*CUSTOMER.schema.names)
        ),
    )
    assert set(initial_rows) < set(final_rows)
    assert sorted(key for key, *_ in final_rows) == list(range(1, len(final_rows) + 1))
    assert_matches_sql(
        dimensions.read_live_customers(warehouse).drop(CUSTOMER.key),
        odd_dir,
        sql.CUSTOMER_ACTIVITY,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_customer_dimension_from_full_table(request, spark_at_scale, folder):
    data_dir = request.getfixturevalue(folder)
    customers = queries.stream_dim_customer(spark_at_scale, data_dir)
    assert_matches_sql(customers.drop(CUSTOMER.key), data_dir, sql.CUSTOMER_ACTIVITY)


def test_monthly_report(run_in_fits, warehouse, odd_dir):
    run_in_fits(
        RAW_TABLE,
        lambda source: reports.maintain_monthly_report(source, warehouse),
        REJECTED_TABLE,
    )
    assert_matches_sql(
        read_monthly_report(warehouse).select(*TIME_SALES.schema.names),
        odd_dir,
        sql.RAW_TIME_REPORT,
    )
    assert_matches_sql(
        warehouse.read(REJECTED_TABLE),
        odd_dir,
        "FROM raw_sales WHERE sale_date IS NULL",
    )


def test_store_totals(run_in_fits, spark, odd_dir):
    star = Star.in_folder(spark, odd_dir)
    target = FileStore.scratch(spark, KEY_VALUE_LAYOUT)
    run_in_fits(
        FACT_TABLE,
        lambda source: reports.serve_store_totals(source, star, target),
        KEY_SPACE,
    )
    assert_matches_sql(reports.read_store_totals(target), odd_dir, sql.STORE_TOTALS)
