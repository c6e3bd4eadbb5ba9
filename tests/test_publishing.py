"""Tests for publishing to each target type: record contents, batching and overwrite behavior."""

from __future__ import annotations

import json
from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from martwright.errors import CountMismatchError
from martwright.locations import open_target
from martwright.plans.publish import queries, sql
from martwright.plans.publish.job import publish_and_verify, verify_counts
from martwright.plans.publish.targets import (
    KEY_SPACE,
    GraphTarget,
    KeyValueTarget,
    TableTarget,
    WideRowTarget,
)
from martwright.plans.reports.standard import (
    PRODUCT_QUALITY,
    REPORTS,
    STORE_SALES,
    build_reports,
)
from martwright.plans.star.stored import Star
from martwright.runtime import materialize
from martwright.schema import TEXT
from martwright.sinks.dialects import Cassandra, Neo4j, Valkey
from martwright.sinks.files import FileStore
from martwright.sinks.servers import ServerStore
from martwright.sinks.store import KEY_VALUE_LAYOUT, NODE_LAYOUT, WIDE_ROW_LAYOUT
from martwright.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, collect_rows
from tests.fakes import FakeValkey, RecordingSession, Stopped
from tests.tables import make_df


@pytest.fixture(scope="module")
def reports(spark, odd_dir):
    return {
        report: materialize(df)
        for report, df in build_reports(Star.in_folder(spark, odd_dir)).items()
    }


@pytest.fixture
def stores(reports):
    """Return a factory that selects only the store sales report, limited to its first N rows."""
    return lambda num_rows: {
        STORE_SALES: reports[STORE_SALES].filter(f"position <= {num_rows}")
    }


def make_report_row(report, row) -> dict:
    defaults = {
        field.name: "" if field.dataType == TEXT else 0 for field in report.schema
    }
    values = {
        name: default if row[name] is None else row[name]
        for name, default in defaults.items()
    }
    return {
        name: Decimal(repr(value)) if isinstance(value, float) else value
        for name, value in values.items()
    }


def parsed(text: str) -> dict:
    return json.loads(text, parse_float=Decimal)


def make_numbered_records(spark, num_rows: int):
    """Build a single-partition DataFrame of records compatible with every store layout."""
    string_exprs = [
        f"string(id) AS {name}"
        for name in ("id", "record_id", "key", "value", "report")
    ]
    return spark.range(0, num_rows, 1, 1).selectExpr(
        *string_exprs, "'it\\'s' AS payload", "array('Any', 'Own') AS labels"
    )


def test_payload_contains_full_row_with_nulls_filled(spark, reports):
    target = WideRowTarget(FileStore.scratch(spark, WIDE_ROW_LAYOUT))
    rows_by_report = {report: df.collect() for report, df in reports.items()}
    assert target.publish(reports) == {
        report.name: len(rows_by_report[report]) for report in REPORTS
    }

    records = target.read().collect()
    expected = {
        (report.name, str(row.position)): make_report_row(report, row)
        for report in REPORTS
        for row in rows_by_report[report]
    }
    assert {(name, id_): parsed(payload) for name, id_, payload in records} == expected
    assert all(
        list(parsed(record.payload)) == sorted(parsed(record.payload))
        for record in records
    )
    text = "".join(record.payload for record in records)
    assert "\N{FISH}" in text and "\\u" not in text


def test_json_documents_preserve_types(spark, reports, tmp_path):
    open_target(spark, f"json:{tmp_path}").publish(
        {PRODUCT_QUALITY: reports[PRODUCT_QUALITY]}
    )
    lines = [
        line
        for path in sorted(tmp_path.glob("*/part-*"))
        for line in path.read_bytes().splitlines()
    ]
    assert list(map(parsed, lines)) == [
        make_report_row(PRODUCT_QUALITY, row)
        for row in reports[PRODUCT_QUALITY].collect()
    ]


def test_table_options_are_passed_to_writer(spark, stores, tmp_path):
    open_target(spark, str(tmp_path), {"compression": "gzip"}).publish(stores(3))
    assert list(tmp_path.glob("store_sales_report.parquet/*.gz.parquet"))


@pytest.mark.parametrize(
    "query, open_columns, expected",
    [
        (
            queries.publish_documents,
            ["document"],
            "SELECT report AS collection, entity_key, revenue FROM ({})",
        ),
        (
            queries.publish_wide_rows,
            ["payload"],
            "SELECT report, record_no::TEXT AS id, entity_key, revenue FROM ({})",
        ),
        (
            queries.publish_graph_nodes,
            ["payload", "labels"],
            "SELECT report, record_no::TEXT AS record_id, entity_key, revenue FROM ({})",
        ),
        (queries.publish_key_values, ["value"], sql.KEY_VALUE_ENTRIES),
    ],
    ids=["documents", "wide rows", "nodes", "entries"],
)
def test_published_records_match_reports(spark, odd_dir, query, open_columns, expected):
    assert_matches_sql(
        query(spark, odd_dir).drop(*open_columns),
        odd_dir,
        expected.replace("{}", sql.NUMBERED_ROWS),
    )


@pytest.mark.parametrize("scheme", ["", "json:", "wide-rows:", "graph:", "key-values:"])
def test_republishing_smaller_report_removes_stale_records(
    spark, stores, tmp_path, scheme
):
    target = open_target(spark, f"{scheme}{tmp_path}")
    target.publish(stores(10))
    assert target.publish(stores(5)) == {STORE_SALES.name: 5}
    assert verify_counts({STORE_SALES: 5}, {"any": target}).first().row_count == 5
    with pytest.raises(CountMismatchError):
        verify_counts({STORE_SALES: 6}, {"any": target})


@pytest.mark.parametrize("scheme", ["", "json:", "wide-rows:", "graph:", "key-values:"])
def test_every_target_type_supports_point_lookups(spark, stores, tmp_path, scheme):
    target = open_target(spark, f"{scheme}{tmp_path}")
    target.publish(stores(3))
    last_row = stores(3)[STORE_SALES].collect()[-1]
    lookup_key = (
        last_row.store_key if isinstance(target, TableTarget) else last_row.position
    )
    records = target.records(STORE_SALES, [lookup_key, -77]).collect()
    assert [(row.address, parsed(row.record)) for row in records] == [
        (lookup_key, make_report_row(STORE_SALES, last_row))
    ]
    assert target.records(STORE_SALES).count() == 1


def test_row_dropped_before_publish_fails_count_verification(
    spark, reports, odd_dir, tmp_path, monkeypatch
):
    incomplete_reports = {
        **reports,
        STORE_SALES: reports[STORE_SALES].filter("position > 1"),
    }
    monkeypatch.setattr(
        "martwright.plans.publish.job.build_reports", lambda _: incomplete_reports
    )
    with pytest.raises(CountMismatchError, match=STORE_SALES.name):
        publish_and_verify(
            Star.in_folder(spark, odd_dir), {"any": open_target(spark, str(tmp_path))}
        )


def test_valkey_scan_returns_each_key_once_without_fetching_values(spark):
    session = Mock(**{"scan_iter.return_value": ["a", "b"]})
    records = [
        record
        for shard in range(Valkey.shards)
        for record in Valkey().scan(session, KEY_SPACE, shard)
    ]
    assert records == [{"key": "a"}, {"key": "b"}] and not session.mget.called


def test_interrupted_publish_completes_on_rerun(
    spark, stores, stop_before_commit, monkeypatch
):
    target = WideRowTarget(FileStore.scratch(spark, WIDE_ROW_LAYOUT))
    with monkeypatch.context() as first_run, pytest.raises(Stopped):
        first_run.setattr(
            Warehouse, "clear", lambda _, table: stop_before_commit(table)
        )
        target.publish(stores(3))
    target.publish(stores(3))
    assert sorted(record.id for record in target.read([STORE_SALES]).collect()) == [
        "1",
        "2",
        "3",
    ]


def test_publish_preserves_nodes_with_other_labels(spark, stores):
    target = GraphTarget(FileStore.scratch(spark, NODE_LAYOUT))
    target.store.write("Own", make_numbered_records(spark, 2))
    target.publish(stores(3))
    assert target.store.read("Own").count() == 2
    nodes_df = target.fetch(STORE_SALES, [0, 2]).drop("payload")
    assert collect_rows(nodes_df) == [
        (["ReportRecord", "StoreSalesReport"], "store_sales_report", "2")
    ]


@pytest.mark.parametrize(
    "layout, batches",
    [(WIDE_ROW_LAYOUT, [50] * 20 + [10]), (NODE_LAYOUT, [1000, 10])],
    ids=["rows", "nodes"],
)
def test_files_are_written_in_batches(spark, tmp_path, layout, batches):
    FileStore(Warehouse(spark, str(tmp_path)), layout).write(
        "Own", make_numbered_records(spark, 1010)
    )
    (metadata,) = map(pq.read_metadata, tmp_path.glob("Own/*/part-*"))
    assert [
        metadata.row_group(index).num_rows for index in range(metadata.num_row_groups)
    ] == batches


@pytest.mark.parametrize("on_server", [False, True], ids=["files", "server"])
def test_key_value_store_supports_overwrite_upsert_and_lookup(
    spark, stores, tmp_path, on_server
):
    server = FakeValkey(tmp_path / "db")
    store = (
        ServerStore(spark, Valkey(), server)
        if on_server
        else FileStore.scratch(spark, KEY_VALUE_LAYOUT)
    )
    target = KeyValueTarget(store)
    prefix = "report:store_sales_report:"
    store.write(KEY_SPACE, make_df(spark, [("stale", "x")], KEY_VALUE_LAYOUT.schema))
    target.publish(stores(11))
    store.write(
        KEY_SPACE, make_df(spark, [(f"{prefix}1", "again")], KEY_VALUE_LAYOUT.schema)
    )

    keys = sorted(entry.key for entry in target.read().collect())
    assert keys == sorted(f"{prefix}{suffix}" for suffix in [*range(1, 12), "count"])
    results_df = target.look_up([f"{prefix}1", f"{prefix}count", "stale"]).select(
        "key", "found", "value"
    )
    assert sorted(collect_rows(results_df)) == [
        (f"{prefix}1", True, "again"),
        (f"{prefix}count", True, "11"),
        ("stale", False, None),
    ]


def test_task_retry_after_partial_write_is_idempotent(spark, tmp_path):
    server = FakeValkey(tmp_path / "db", flaky=True)
    assert (
        ServerStore(spark, Valkey(), server).write(
            KEY_SPACE, make_numbered_records(spark, 2500)
        )
        == 2500
    )
    assert len(list(server.scan_iter("*", 1))) == 2500


def test_rejected_batch_fails_job(spark, stores, tmp_path):
    target = KeyValueTarget(
        ServerStore(spark, Valkey(), FakeValkey(tmp_path / "db", refusing=True))
    )
    with pytest.raises(PythonException, match="the server refused the write"):
        target.publish(stores(3))


def test_cassandra_writes_parameterized_batches_of_50(spark, tmp_path):
    session = RecordingSession(tmp_path)
    store = ServerStore(spark, Cassandra("reports"), session)
    store.reset("sales")
    store.write("sales", make_numbered_records(spark, 120))
    assert session.sent("CREATE TABLE IF NOT EXISTS reports.sales") and session.sent(
        "TRUNCATE reports.sales"
    )
    batches = session.sent("BEGIN UNLOGGED BATCH")
    assert sorted(statement.count("UPDATE") for statement, _ in batches) == [20, 50, 50]
    assert all(
        statement.count("%s") == len(values) and values[0] == "it's"
        for statement, values in batches
    )


def test_cassandra_shards_cover_token_range_without_overlap():
    session = Mock(**{"execute.return_value": [("1",)]})
    dialect = Cassandra("reports", shards=7)
    assert [list(dialect.scan(session, "sales", shard)) for shard in range(7)] == [
        [{"id": "1"}]
    ] * 7
    lower_bounds, upper_bounds = zip(
        *(call.args[1] for call in session.execute.call_args_list)
    )
    assert [*lower_bounds, 1 << 63] == [
        -(1 << 63),
        *(upper + 1 for upper in upper_bounds),
    ]


def test_neo4j_resets_only_target_label_and_writes_batches_of_1000(spark, tmp_path):
    session = RecordingSession(tmp_path)
    store = ServerStore(spark, Neo4j(), session)
    store.reset("Own")
    store.write("Own", make_numbered_records(spark, 1001))
    assert len(session.sent("MATCH")) == len(session.sent("MATCH (n:Own)")) == 1
    assert sorted(
        len(nodes) for _, nodes in session.sent("UNWIND $nodes AS node MERGE (n:Own ")
    ) == [1, 1000]


@pytest.mark.parametrize(
    "dialect", [Cassandra("reports"), Neo4j()], ids=["cassandra", "neo4j"]
)
def test_rejects_query_injection_in_container_name(dialect, tmp_path):
    # The malicious identifier is synthetic test input.
    with pytest.raises(ValueError, match="identifier"):
        dialect.reset(RecordingSession(tmp_path), "sales; DROP TABLE others")
