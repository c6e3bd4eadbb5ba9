"""Tests for folder, warehouse and database reads and writes, and for shared storage of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from martwright.errors import CountMismatchError
from martwright.locations import open_tables
from martwright.runtime import (
    write_and_count,
    materialize_with_count,
    new_scratch_path,
    get_shared_dir,
    stage,
)
from martwright.schema import BIGINT, RAW_TABLE, TEXT, columns
from martwright.sources.file_system import list_markers
from martwright.sources.jdbc import JdbcDatabase, embedded_database
from martwright.sources.tables import (
    ConnectorTables,
    TableFolder,
    copy_tables,
    read_raw_sales,
)
from martwright.sources.warehouse import PAGE_MARKERS, Warehouse
from tests.comparing import assert_same_rows, max_partition_fraction, collect_rows
from tests.fakes import Stopped, fail_first_attempt
from tests.tables import make_df

ID_NAME_SCHEMA = columns(id=BIGINT, name=TEXT)
ID_SCHEMA = columns(id=BIGINT)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture(params=["parquet", "orc", "json", "warehouse", "database"])
def tables(request, spark):
    if request.param in ("warehouse", "database"):
        return request.getfixturevalue(request.param)
    return TableFolder.scratch(spark, request.param)


def test_replace_overwrites_table_and_round_trips_edge_case_values(
    spark, odd_dir, tables
):
    raw_df = read_raw_sales(spark, odd_dir)
    tables.replace(RAW_TABLE, make_df(spark, [{"store_name": "earlier"}]))
    assert tables.replace(RAW_TABLE, raw_df) == raw_df.count()
    assert tables.read(RAW_TABLE).dtypes == raw_df.dtypes
    assert_same_rows(collect_rows(tables.read(RAW_TABLE)), collect_rows(raw_df))


def test_copy_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="onto itself"):
        copy_tables(
            TableFolder(spark, str(tmp_path)),
            TableFolder(spark, str(tmp_path)),
            [RAW_TABLE],
        )


def test_connector_receives_table_name_via_configured_option(spark, tmp_path):
    tables = ConnectorTables(spark, "json", "path", {"compression": "gzip"})
    name = str(tmp_path / "ids")
    tables.replace(name, spark.range(9))
    assert tables.replace(name, spark.range(2)) == 2
    assert sorted(collect_rows(tables.read(name, ID_SCHEMA))) == [(0,), (1,)]
    assert list(tmp_path.glob("ids/*.json.gz"))


def test_append_is_atomic_and_idempotent(spark, warehouse, stop_before_commit):
    stop_before_commit("ids")
    with pytest.raises(Stopped):
        warehouse.append("ids", spark.range(3), "monday-1")
    assert warehouse.read("ids", ID_SCHEMA).isEmpty() and not warehouse.has_load(
        "ids", "monday-1"
    )
    assert [
        warehouse.append("ids", spark.range(3), load_id)
        for load_id in ("monday-1", "monday-1", "tuesday")
    ] == [3, 0, 3]
    assert (
        warehouse.read("ids", ID_SCHEMA).count(),
        warehouse.read_load("ids", "tuesday", ID_SCHEMA).count(),
    ) == (6, 3)


def test_append_rejects_path_traversal_in_load_id(spark, warehouse):
    with pytest.raises(ValueError, match="load id"):
        warehouse.append("ids", spark.range(1), "../elsewhere")


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("martwright.sources.warehouse.MAX_UPSERT_LOADS", 3)
    expected: dict[int, str | None] = {}
    for i, changes in enumerate(
        [{1: "a", 2: "b", 3: "c"}, {2: "z", 4: "d"}, {2: None, 1: "y"}, {}, {3: "x"}]
    ):
        warehouse.upsert(
            "pairs", make_df(spark, changes.items(), ID_NAME_SCHEMA), ["id"], f"load{i}"
        )
        expected.update(changes)
        assert sorted(
            collect_rows(warehouse.read_latest("pairs", ID_NAME_SCHEMA, ["id"]))
        ) == sorted(expected.items())
    assert len(warehouse.superseded_folders("pairs")) == 4 and warehouse.has_load(
        "pairs", "load0"
    )


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("martwright.sources.warehouse.MAX_UPSERT_LOADS", 3)
    monkeypatch.setattr("martwright.sources.warehouse.PAGE_MARKERS", 2)
    warehouse.upsert(
        "pairs",
        spark.range(5000).selectExpr("id", "md5(string(id)) AS name"),
        ["id"],
        "large",
    )
    for i in range(7):
        warehouse.upsert(
            "pairs",
            make_df(spark, [(i % 3, str(i))], ID_NAME_SCHEMA),
            ["id"],
            f"load{i}",
        )
    latest_df = warehouse.read_latest("pairs", ID_NAME_SCHEMA, ["id"])
    assert latest_df.count() == 5000 and sorted(
        collect_rows(latest_df.filter("id < 3"))
    ) == [(0, "6"), (1, "4"), (2, "5")]
    assert list(warehouse.load_ids("pairs").values()) == ["large", ""]
    assert warehouse.upsert("pairs", latest_df, ["id"], "load3") == 0


def test_commit_marker_listing_stays_bounded_after_thousands_of_loads(
    spark, tmp_path, monkeypatch
):
    for i in range(2000):
        page_dir = tmp_path / "ids" / f"_loads{i // PAGE_MARKERS or ''}"
        page_dir.mkdir(parents=True, exist_ok=True)
        (page_dir / f"{i + 1:010d}-part-0-").touch()
    listings = []

    def list_markers_spy(*args) -> list[str]:
        listings.append(list_markers(*args))
        return listings[-1]

    monkeypatch.setattr("martwright.sources.warehouse.list_markers", list_markers_spy)
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.append("ids", spark.range(3), "late") == 3
    assert sum(map(len, listings)) <= 3 * PAGE_MARKERS
    assert warehouse.append("ids", spark.range(3), "late") == 0
    assert list(warehouse.load_ids("ids")) == list(range(1, 2002))


def test_clearing_table_does_not_delete_data_files(spark, warehouse):
    warehouse.append("ids", spark.range(3))
    snapshot_df = warehouse.read("ids", ID_SCHEMA)
    warehouse.clear("ids")
    assert (warehouse.read("ids", ID_SCHEMA).count(), snapshot_df.count()) == (0, 3)


def test_large_jdbc_read_is_range_partitioned(spark, database, monkeypatch):
    monkeypatch.setattr("martwright.sources.jdbc._ROWS_PER_CONNECTION", 100)
    source_df = spark.range(400).selectExpr("nullif(id, 7) AS id")
    database.replace("ids", source_df)
    assert max_partition_fraction(database.read("ids", ID_SCHEMA)) < 0.3
    assert_same_rows(
        collect_rows(database.read("ids", ID_SCHEMA)), collect_rows(source_df)
    )


@pytest.mark.parametrize(
    "id_",
    ["if(id = 0, 1L << 62, id)", "if(id % 2 = 0, NULL, id)", "if(id % 2 = 0, 7, id)"],
)
def test_jdbc_partitions_stay_balanced_with_outliers_nulls_and_skewed_ids(
    spark, database, monkeypatch, id_
):
    monkeypatch.setattr("martwright.sources.jdbc._ROWS_PER_CONNECTION", 100)
    source_df = spark.range(400).selectExpr(f"{id_} AS id", "id % 50 AS other")
    database.replace("ids", source_df)
    actual_df = database.read("ids", columns(id=BIGINT, other=BIGINT))
    assert max_partition_fraction(actual_df) < 0.3
    assert_same_rows(collect_rows(actual_df), collect_rows(source_df))


def test_jdbc_partitioning_supports_full_bigint_range(spark, database, monkeypatch):
    monkeypatch.setattr("martwright.sources.jdbc._ROWS_PER_CONNECTION", 1)
    ids = [(-(1 << 63),), (0,), ((1 << 63) - 1,), (None,)]
    database.replace("ids", make_df(spark, ids, ID_SCHEMA))
    assert_same_rows(collect_rows(database.read("ids", ID_SCHEMA)), ids)


@pytest.mark.parametrize("mishaps", [1, 99])
def test_jdbc_write_detects_duplicates_from_task_retries(
    spark, database, monkeypatch, mishaps
):
    original_count = JdbcDatabase.count
    remaining_faults = [None] * mishaps

    def insert_duplicates_and_count(self: JdbcDatabase, name: str) -> int:
        if remaining_faults:
            remaining_faults.pop()
            spark.range(2).write.jdbc(self.url, name, "append")
        return original_count(self, name)

    monkeypatch.setattr(JdbcDatabase, "count", insert_duplicates_and_count)
    if mishaps == 1:
        assert (
            database.replace("ids", spark.range(5))
            == database.read("ids", ID_SCHEMA).count()
            == 5
        )
    else:
        with pytest.raises(CountMismatchError):
            database.replace("ids", spark.range(5))


def test_create_table_options_are_passed_to_database(spark, database):
    with pytest.raises((Py4JJavaError, PySparkException), match="ENGINE"):
        database.replace(
            "ids", spark.range(1), {"createTableOptions": "ENGINE = Unknown"}
        )


def test_jdbc_settings_load_from_session_conf_and_repr_hides_password(spark):
    session = spark.newSession()
    assert JdbcDatabase.from_settings(session) is None
    # The URL and password are dummy test values.
    for name, value in {
        "url": "jdbc:example://host/shop",
        "password": "made-up",
        "numPartitions": "3",
    }.items():
        session.conf.set(f"spark.martwright.jdbc.{name}", value)
    database = JdbcDatabase.from_settings(session)
    assert database == JdbcDatabase(
        session, "jdbc:example://host/shop", {"password": "made-up"}, 3
    )
    assert "made-up" not in repr(database)


def test_credentials_are_scoped_to_their_database(spark):
    session = spark.newSession()
    # The URLs and passwords are dummy test values.
    settings = {
        "url": "jdbc:a",
        "password": "one",
        "marts.url": "jdbc:b",
        "marts.password": "two",
        "marts.x.y": "z",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.martwright.jdbc.{name}", value)
    connection_options = [
        open_tables(session, uri).connection
        for uri in ("jdbc:a", "jdbc:b", "database:marts", "jdbc:c")
    ]
    assert connection_options == [
        {"password": "one"},
        *[{"password": "two", "x.y": "z"}] * 2,
        {},
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in new_scratch_path(spark, "anything")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized = materialize_with_count(spark.range(3))
    assert (
        materialized.size == 3
        and set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    )


def test_cluster_does_not_fall_back_to_local_dir():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_task_retry_does_not_double_count_rows(spark, tmp_path):
    flaky_df = fail_first_attempt(spark.range(0, 100, 1, 2))
    assert materialize_with_count(flaky_df).size == 100
    assert (
        write_and_count(flaky_df, lambda df: df.write.parquet(str(tmp_path / "ids")))
        == 100
    )
