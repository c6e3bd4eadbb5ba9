"""Record stores backed by Cassandra, Neo4j and Valkey. Each Spark task opens its own connection.

The client libraries are optional and are imported lazily on connect. They must be installed on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import Any
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.operators.frames import strings_to_dataframe
from martwright.sinks.dialects import Cassandra, Dialect, Neo4j, Record, Valkey
from martwright.sinks.store import RecordLayout, RecordStore

# URL schemes accepted by `ServerStore.from_url`. All but `cassandra` may also carry the vendor's TLS suffix.
SERVER_SCHEMES = ("cassandra", "neo4j", "bolt", "valkey", "redis")


@dataclass(frozen=True)
class ServerStore(RecordStore):
    """A server-backed record store. `open_session` is called in every task and must be picklable.

    `connections` is the maximum number of tasks that write to a container concurrently.
    """

    spark: SparkSession
    dialect: Dialect
    open_session: Callable[[], AbstractContextManager[Any]] = field(repr=False)
    connections: int = 64

    @classmethod
    def from_url(cls, spark: SparkSession, url: str) -> ServerStore:
        """Create a store from `cassandra://HOST/KEYSPACE`, `neo4j://HOST` or `valkey://HOST/DB`.

        Credentials and port are optional.
        """
        parsed_url = urlsplit(url)
        if parsed_url.scheme == "cassandra":
            return cls(
                spark,
                Cassandra(parsed_url.path.strip("/") or "reports"),
                partial(_cassandra_session, url),
            )
        if parsed_url.scheme.startswith(("neo4j", "bolt")):
            return cls(spark, Neo4j(), partial(_neo4j_session, url))
        if parsed_url.scheme.startswith(("valkey", "redis")):
            return cls(spark, Valkey(), partial(_valkey_session, url))
        raise ValueError(
            f"no record store is known by the scheme {parsed_url.scheme!r}"
        )

    @property
    def layout(self) -> RecordLayout:
        return self.dialect.layout

    def reset(self, container: str) -> None:
        with self.open_session() as session:
            self.dialect.reset(session, container)

    def write(self, container: str, records_df: DataFrame) -> int:
        dialect = self.dialect
        open_session = self.open_session
        batch_size = self.layout.batch_size

        def write_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sent_count = 0
            with open_session() as session:
                for batch in batched(
                    (record for chunk in chunks for record in chunk.to_pylist()),
                    batch_size,
                ):
                    dialect.put(session, container, list(batch))
                    sent_count += len(batch)
            yield pa.record_batch({"sent": [sent_count]})

        output_df = records_df.select(*self.layout.schema.names).coalesce(
            self.connections
        )
        # With no downstream shuffle, completed tasks are never rerun, so observed metrics are not double counted.
        return sum(
            row.sent
            for row in output_df.mapInArrow(write_partition, "sent bigint").collect()
        )

    def read(self, container: str) -> DataFrame:
        return self._get(
            container,
            self.outline(container).select(self.layout.key).coalesce(self.connections),
        )

    def outline(self, container: str) -> DataFrame:
        dialect = self.dialect

        def scan_shards(session: Any, shards: list[int]) -> Iterator[Record]:
            for shard in shards:
                yield from dialect.scan(session, container, shard)

        scanned_df = self._ask(
            self.spark.range(dialect.shards, numPartitions=dialect.shards), scan_shards
        )
        # Deduplicate, since a cursor may return a record twice while the server reorganizes its data.
        return scanned_df.drop(self.layout.schema.names[-1]).distinct()

    def fetch(self, container: str, keys: Sequence[str]) -> DataFrame:
        return self._get(
            container, strings_to_dataframe(self.spark, "key", sorted(set(keys)))
        )

    def _get(self, container: str, keys_df: DataFrame) -> DataFrame:
        dialect = self.dialect
        return self._ask(
            keys_df,
            lambda session, key_batch: dialect.get(session, container, key_batch),
        )

    def _ask(
        self, requests_df: DataFrame, query_fn: Callable[[Any, list], Iterator[Record]]
    ) -> DataFrame:
        """Query the server in batches for each partition of the single-column `requests_df`, streaming the results."""
        open_session = self.open_session
        batch_size = self.layout.batch_size
        arrow_schema = to_arrow_schema(self.layout.schema)

        def query_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = (
                value for chunk in chunks for value in chunk.column(0).to_pylist()
            )
            with open_session() as session:
                for batch in batched(values, batch_size):
                    for records in batched(query_fn(session, list(batch)), batch_size):
                        yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

        return requests_df.mapInArrow(query_partition, self.layout.schema)


def _parse_credentials(url: str) -> tuple[str, str] | None:
    parsed_url = urlsplit(url)
    return (
        (unquote(parsed_url.username), unquote(parsed_url.password or ""))
        if parsed_url.username
        else None
    )


@contextmanager
def _cassandra_session(url: str) -> Iterator[Any]:
    from cassandra.auth import PlainTextAuthProvider
    from cassandra.cluster import Cluster

    parsed_url = urlsplit(url)
    credentials = _parse_credentials(url)
    auth_provider = PlainTextAuthProvider(*credentials) if credentials else None
    with Cluster(
        [parsed_url.hostname], port=parsed_url.port or 9042, auth_provider=auth_provider
    ) as cluster:
        yield cluster.connect()


@contextmanager
def _neo4j_session(url: str) -> Iterator[Any]:
    from neo4j import GraphDatabase

    parsed_url = urlsplit(url)
    server_uri = f"{parsed_url.scheme}://{parsed_url.netloc.rpartition('@')[2]}"
    with GraphDatabase.driver(server_uri, auth=_parse_credentials(url)) as driver:
        with driver.session(database=parsed_url.path.strip("/") or None) as session:
            yield session


def _valkey_session(url: str) -> AbstractContextManager[Any]:
    import valkey

    return closing(valkey.from_url(url, decode_responses=True))
