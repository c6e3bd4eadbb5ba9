"""Tests for the staged workflow and the CLI."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martwright.catalog import QUERIES
from martwright.cli import main
from martwright.locations import open_tables, open_target
from martwright.plans.ingest.deliveries import QUARANTINE_TABLE
from martwright.plans.publish.targets import (
    GraphTarget,
    KeyValueTarget,
    TableTarget,
    WideRowTarget,
)
from martwright.plans.reports.standard import REPORTS
from martwright.plans.workflow import stages
from martwright.schema import FACT_TABLE, RAW_TABLE
from martwright.sources.file_system import set_marker
from martwright.sources.jdbc import JdbcDatabase, embedded_database
from martwright.sources.tables import ConnectorTables, TableFolder
from martwright.sources.warehouse import Warehouse
from tests.comparing import collect_rows
from tests.fakes import Stopped
from tests.tables import HEADER, as_csv, make_star_tables, write_tables

SALES = [
    {
        "sale_date": date(2024, 5, 1),
        "store_name": " North ",
        "sale_total_price": Decimal("2.50"),
    },
    {
        "sale_date": date(2024, 6, 1),
        "store_name": "North",
        "sale_total_price": Decimal("4.00"),
    },
    {"store_name": "South"},
]


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command, checks its exit status and returns its stdout."""

    def run(*args: object, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run


def test_workflow_resumes_at_first_unfinished_stage(spark, warehouse, monkeypatch):
    def fail_stage(*_) -> None:
        raise Stopped

    for step in ("load_files", "build_star", "publish_reports"):
        monkeypatch.setattr(stages, step, lambda *_: None)
    workflow = stages.Workflow(
        "delivery", warehouse, warehouse, open_target(spark, "reports")
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(stages, "build_star", fail_stage)
        workflow.run()
    with pytest.raises(RuntimeError, match="cannot run before 'star'"):
        workflow.run("reports")
    assert workflow.run() == ["star", "reports"]
    assert workflow.run("load") == ["load"]
    assert workflow.run() == ["star", "reports"]
    assert workflow.run() == ["load", "star", "reports"]


def test_workflow_interrupted_after_each_stage_produces_same_reports(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_on_completion_marker(spark, path: str) -> None:
        if path.endswith(f"{stage}-finished"):
            raise Stopped
        set_marker(spark, path)

    def collect_reports(workflow: stages.Workflow) -> dict:
        return {
            report.name: collect_rows(workflow.target.read(report))
            for report in REPORTS
        }

    (tmp_path / "may.csv").write_text("\n".join([HEADER, *map(as_csv, SALES)]))
    baseline, interrupted = (
        stages.Workflow(
            str(tmp_path),
            landing,
            TableFolder.scratch(spark),
            TableTarget(TableFolder.scratch(spark)),
        )
        for landing in (warehouse, Warehouse.scratch(spark))
    )
    baseline.run()
    for stage in stages.STAGES:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(stages, "set_marker", fail_on_completion_marker)
            interrupted.run()
    assert interrupted.run() == ["reports"]
    assert collect_reports(interrupted) == collect_reports(baseline) and all(
        collect_reports(baseline).values()
    )


def test_publish_between_databases_uses_separate_credentials(spark, command, tmp_path):
    source = write_tables(
        tmp_path, **make_star_tables([{"sale_total_price": Decimal("2.50")}])
    )
    with embedded_database(spark) as shop_db, embedded_database(spark) as marts_db:
        # Derby gives each user its own schema, so a query run as the other dummy user would not find the tables.
        settings = {
            "shop.url": shop_db.url,
            "shop.user": "reader",
            "marts.url": marts_db.url,
            "marts.user": "writer",
        }
        for name, value in settings.items():
            spark.conf.set(f"spark.martwright.jdbc.{name}", value)
        try:
            command("copy", source, "database:shop")
            command("publish", "database:shop", marts_db.url)
            assert '"total_revenue":2.50' in command(
                "lookup", "database:marts", "--report", "store_sales_report"
            )
        finally:
            for name in settings:
                spark.conf.unset(f"spark.martwright.jdbc.{name}")
        assert (
            shop_db.count("reader.fact_sales"),
            marts_db.count("writer.store_sales_report"),
        ) == (1, 1)


def test_end_to_end_from_csv_through_database_to_lookup(spark, command, tmp_path):
    input_dir = tmp_path / "delivery"
    target = f"key-values:{tmp_path}/reports"
    input_dir.mkdir()
    (input_dir / "may.csv").write_text("\n".join([HEADER, *map(as_csv, SALES)]))
    with embedded_database(spark) as database:
        locations = (input_dir, tmp_path / "landing", database.url, target)
        command("run", *locations, "--stage", "load")
        command("run", *locations)
        assert database.count(FACT_TABLE) == 2
    stdout = command("lookup", target, "report:store_sales_report:1")
    assert '"store_name":"North"' in stdout and '"total_revenue":6.50' in stdout


def test_salvage_reprocesses_only_rejected_files(
    command, warehouse, tmp_path, stop_before_commit
):
    (tmp_path / "april.csv").write_text("\n".join([HEADER, *map(as_csv, SALES)]))
    # The truncated record is synthetic test data.
    (tmp_path / "may.csv").write_text("\n".join([HEADER, *map(as_csv, SALES), "7,Ann"]))
    assert "may.csv" in command("load", tmp_path, warehouse.root)
    stop_before_commit(QUARANTINE_TABLE)
    with pytest.raises(Stopped):
        command("salvage", tmp_path, warehouse.root, "may")
    assert "|field_count|NULL|1|" in command(
        "salvage", tmp_path, warehouse.root, "may"
    ).replace(" ", "")
    assert warehouse.read(RAW_TABLE).count() == 2 * len(SALES)


def test_missing_source_fails_before_writing_target(command, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table raw_sales"):
        command("star", f"warehouse:{tmp_path}/mistyped", tmp_path / "star")
    assert not (tmp_path / "star").exists()


def test_failed_check_returns_nonzero_exit_status(command, tmp_path, caplog):
    command(
        "star",
        write_tables(tmp_path / "raw", raw_sales=SALES),
        tmp_path / "star",
        "--strict",
        status=1,
    )
    assert "1 of 3 sales lack a key (date 1)" in caplog.messages


def test_copy_append_check_and_publish_star_schema(command, tmp_path):
    source = write_tables(
        tmp_path / "source", raw_sales=SALES, **make_star_tables([{}])
    )
    star_uri = f"warehouse:{tmp_path}/star"
    command("copy", source, star_uri)
    command("append", source, star_uri, "june")
    assert "|sales_mart|3|3|6.50|0.00|" in command("check", star_uri).replace(" ", "")
    stdout = command(
        "publish", star_uri, f"orc:{tmp_path}/tables", f"graph:{tmp_path}/nodes"
    )
    assert "|2:GraphTarget|time_sales_report|3|3|" in stdout.replace(" ", "")


def test_stream_command_writes_totals_to_key_value_store(command, tmp_path):
    data_dir = write_tables(tmp_path / "tables", **make_star_tables([{}, {}]))
    target = f"key-values:{tmp_path}/live"
    command("stream", "store-totals", data_dir, target, tmp_path / "progress")
    assert '"orders_count":2' in command("lookup", target, "store:1")


def test_named_queries_are_listed_and_run(spark, command, sample_dir, tmp_path):
    assert [line.split()[0] for line in command("queries").splitlines()] == list(
        QUERIES
    )
    command("query", "top_stores", sample_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


def test_uri_scheme_selects_storage_backend(spark):
    assert open_tables(spark, "s3a://bucket/star") == TableFolder(
        spark, "s3a://bucket/star"
    )
    assert open_tables(spark, "json") == TableFolder(spark, "json")
    assert open_tables(spark, "jdbc:postgresql://host/shop") == JdbcDatabase(
        spark, "jdbc:postgresql://host/shop"
    )
    options = {"connection.uri": "mongodb://host/shop", "database": "shop"}
    assert open_tables(spark, "mongodb://host/shop") == ConnectorTables(
        spark, "mongodb", "collection", options
    )
    expected_types = {
        "cassandra://host/shop": WideRowTarget,
        "neo4j+s://host": GraphTarget,
        "valkey://host/0": KeyValueTarget,
    }
    assert {
        uri: type(open_target(spark, uri)) for uri in expected_types
    } == expected_types
