"""Parallel JDBC reads and writes for tables in a relational or columnar database."""

from __future__ import annotations

import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from martwright.errors import CountMismatchError
from martwright.operators.frames import cast_to
from martwright.runtime import is_local
from martwright.sources.jdbc_splits import balanced_conditions
from martwright.sources.tables import Options, TableStore

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.martwright.jdbc."

_ROWS_PER_REQUEST = 10_000
# The number of rows that justifies opening an additional connection.
_ROWS_PER_CONNECTION = 100_000
_WRITE_ATTEMPTS = 3
# The SQLSTATE that Derby raises when a database is dropped successfully.
_DERBY_DROPPED = "08006"


@dataclass(frozen=True)
class JdbcDatabase(TableStore):
    """A table store backed by a JDBC database.

    `connection` accepts any Spark JDBC option, such as `user`, `password` and `driver`, and applies to every read,
    write and count. `connections` limits the tasks that read or write one table concurrently. Reads are partitioned
    by any `split_columns` present in the table, and then by its other integer columns.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connection: Options = field(default_factory=dict, repr=False)
    connections: int = 8
    split_columns: tuple[str, ...] = ()

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str = "") -> JdbcDatabase | None:
        """The database of `spark.martwright.jdbc.NAME.*`, or of the settings without a name; None without a URL."""
        return cls._configured(spark).get(name)

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> JdbcDatabase:
        """Return the database at `url`, using only settings for that exact URL to avoid leaking credentials."""
        return next(
            (
                database
                for database in cls._configured(spark).values()
                if database.url == url
            ),
            cls(spark, url),
        )

    @classmethod
    def _configured(cls, spark: SparkSession) -> dict[str, JdbcDatabase]:
        settings = spark.conf.getAll
        options_by_name: dict[str, dict[str, str]] = defaultdict(dict)
        for key in sorted(
            key.removeprefix(SETTINGS_PREFIX)
            for key in settings
            if key.startswith(SETTINGS_PREFIX)
        ):
            name, _, option = key.partition(".")
            is_named = f"{SETTINGS_PREFIX}{name}.url" in settings
            options_by_name[name if is_named else ""][option if is_named else key] = (
                settings[SETTINGS_PREFIX + key]
            )

        def build_database(options: dict[str, str]) -> JdbcDatabase:
            url = options.pop("url")
            max_connections = int(options.pop("numPartitions", cls.connections))
            split_columns = tuple(
                options.pop("splitColumns", "").replace(",", " ").split()
            )
            return cls(spark, url, options, max_connections, split_columns)

        return {
            name: build_database(options)
            for name, options in options_by_name.items()
            if "url" in options
        }

    def _read(self, name: str, schema: StructType) -> DataFrame:
        """Read the table in roughly equal partitions, scaling the number of connections with its row count."""
        properties = {"fetchsize": str(_ROWS_PER_REQUEST), **self.connection}
        integer_cols = [
            column.name
            for column in schema
            if isinstance(column.dataType, IntegralType)
        ]
        quote = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier
        partition_cols = [
            quote(column)
            for column in sorted(
                integer_cols, key=lambda column: column not in self.split_columns
            )
        ]
        row_count = self.count(name)
        num_partitions = min(
            self.connections, math.ceil(row_count / _ROWS_PER_CONNECTION)
        )
        predicates = (
            balanced_conditions(
                self._ask, name, partition_cols, row_count, num_partitions
            )
            if num_partitions > 1
            else None
        )
        return cast_to(
            self.spark.read.jdbc(
                self.url, name, predicates=predicates, properties=properties
            ),
            schema,
        )

    def has(self, name: str) -> bool:
        """Return whether the table can be queried. Connection errors surface on the next request instead."""
        try:
            self.spark.read.jdbc(self.url, name, properties=dict(self.connection))
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def replace(
        self, name: str, rows: DataFrame, options: Options | None = None
    ) -> int:
        """Overwrite the table with `rows` and verify the row count. `rows` is evaluated twice.

        A task that commits but is lost before reporting success is retried and inserts duplicates. The row count check
        detects this, and the table is then rewritten.
        """
        expected_count = rows.count()
        writer_options = {
            "batchsize": _ROWS_PER_REQUEST,
            "numPartitions": self.connections,
            **self.connection,
        }
        writer_options.update(options or {}, url=self.url, dbtable=name)
        for _ in range(_WRITE_ATTEMPTS):
            rows.write.save(format="jdbc", mode="overwrite", **writer_options)
            actual_count = self.count(name)
            if actual_count == expected_count:
                return expected_count
            log.warning(
                "%s holds %d rows after %d were written",
                name,
                actual_count,
                expected_count,
            )
        raise CountMismatchError(
            f"{name} does not hold its {expected_count} rows after {_WRITE_ATTEMPTS} attempts"
        )

    def count(self, name: str) -> int:
        """Return the table's row count, computed by the database."""
        return self._ask(f"SELECT COUNT(*) AS stored_rows FROM {name}")[0][0]

    def _ask(self, query: str) -> list[tuple]:
        """Push `query` down to the database and collect its result, which should be small, as tuples of integers."""
        result_df = (
            self.spark.read.format("jdbc")
            .options(**self.connection, url=self.url, query=query)
            .load()
        )
        return list(
            map(
                tuple,
                result_df.select(
                    *(F.col(name).cast("bigint") for name in result_df.columns)
                ).collect(),
            )
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[JdbcDatabase]:
    """Yield a new in-memory Derby database in the local session's JVM and drop it on exit. No port is opened."""
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot see an embedded database; set {SETTINGS_PREFIX}url"
        )
    java = spark._jvm.java
    # Prevent Derby from writing a log file to the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:sales_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield JdbcDatabase(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise
