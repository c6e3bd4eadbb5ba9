"""Resolve command-line address strings to table stores and publish targets."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from martwright.plans.publish.targets import (
    GraphTarget,
    KeyValueTarget,
    TableTarget,
    Target,
    WideRowTarget,
)
from martwright.sinks.files import FileStore
from martwright.sinks.servers import SERVER_SCHEMES, ServerStore
from martwright.sinks.store import KEY_VALUE_LAYOUT, NODE_LAYOUT, WIDE_ROW_LAYOUT
from martwright.sources.jdbc import SETTINGS_PREFIX, JdbcDatabase
from martwright.sources.tables import ConnectorTables, Options, TableFolder, TableStore
from martwright.sources.warehouse import Warehouse

ADDRESSES = """\
addresses of tables:
  PATH                  a folder with NAME.parquet for each table
  json:PATH, orc:PATH   the same in another file format
  warehouse:PATH        Parquet tables that take appends and upserts
  database:NAME         the database of the settings spark.martwright.jdbc.NAME.url, .user, .password and so on
  jdbc:...              a database by its URL, with the settings that name this URL, if any
  mongodb://HOST/DB     collections, through the MongoDB connector for Spark

addresses of targets, besides those of tables:
  cassandra://HOST/KEYSPACE, neo4j://HOST, valkey://HOST/DB
  wide-rows:PATH, graph:PATH, key-values:PATH   the same records in a folder"""

_RECORD_TARGETS = {
    "wide-rows": (WIDE_ROW_LAYOUT, WideRowTarget),
    "graph": (NODE_LAYOUT, GraphTarget),
    "key-values": (KEY_VALUE_LAYOUT, KeyValueTarget),
}


def open_tables(spark: SparkSession, address: str) -> TableStore:
    """Open the table store at `address`. See `ADDRESSES` for the supported formats."""
    scheme, path = _split(address)
    if scheme in ("json", "orc"):
        return TableFolder(spark, path, scheme)
    if scheme == "warehouse":
        # A mistyped source path must fail rather than read as empty, or a job would overwrite its target with no rows.
        return Warehouse(spark, path, must_exist=True)
    if scheme == "jdbc":
        return JdbcDatabase.at(spark, address)
    if scheme == "database":
        if database := JdbcDatabase.from_settings(spark, path):
            return database
        raise ValueError(f"{SETTINGS_PREFIX}{path}.url is not set")
    if scheme.startswith("mongodb"):
        connection_options = {
            "connection.uri": address,
            "database": urlsplit(address).path.strip("/"),
        }
        return ConnectorTables(spark, "mongodb", "collection", connection_options)
    return TableFolder(spark, address)


def open_warehouse(spark: SparkSession, address: str) -> Warehouse:
    """Open the warehouse at a path, with or without the `warehouse:` prefix."""
    return Warehouse(spark, address.removeprefix("warehouse:"))


def open_target(
    spark: SparkSession, address: str, options: Options | None = None
) -> Target:
    """Open the publish target at `address` (see `ADDRESSES`). `options` are writer options for table targets."""
    scheme, path = _split(address)
    if scheme in _RECORD_TARGETS:
        layout, target_cls = _RECORD_TARGETS[scheme]
        return target_cls(FileStore(Warehouse(spark, path), layout))
    if scheme.startswith(SERVER_SCHEMES):
        store = ServerStore.from_url(spark, address)
        return next(
            target_cls(store)
            for layout, target_cls in _RECORD_TARGETS.values()
            if layout is store.layout
        )
    return TableTarget(open_tables(spark, address), options)


def _split(address: str) -> tuple[str, str]:
    """Split an address into its scheme ('' for a plain path) and the remainder."""
    scheme, colon, rest = address.partition(":")
    return (scheme, rest) if colon else ("", address)
