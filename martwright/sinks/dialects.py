"""Cassandra, Neo4j and Valkey dialects for truncating, writing and reading record containers."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from martwright.sinks.store import (
    KEY_VALUE_LAYOUT,
    NODE_LAYOUT,
    WIDE_ROW_LAYOUT,
    RecordLayout,
)

Record = dict[str, Any]


class Dialect(ABC):
    """Interface for database-specific operations. `session` is the client library's connection object."""

    layout: RecordLayout
    shards: int

    @abstractmethod
    def reset(self, session: Any, container: str) -> None:
        """Create the container if it is missing, or truncate it if it exists."""

    @abstractmethod
    def put(self, session: Any, container: str, records: list[Record]) -> None:
        """Upsert a batch in a single request, and raise if the server rejects it."""

    @abstractmethod
    def scan(self, session: Any, container: str, shard: int) -> Iterator[Record]:
        """Scan one of the container's `shards` disjoint shards, omitting payloads."""

    @abstractmethod
    def get(self, session: Any, container: str, keys: list[str]) -> Iterator[Record]:
        """Fetch records by key, skipping keys that do not exist."""


@dataclass(frozen=True)
class Cassandra(Dialect):
    """Stores each container as a table of `id` and `payload`, scanned by token range."""

    keyspace: str
    replication_factor: int = 1
    shards: int = 64
    layout = WIDE_ROW_LAYOUT

    def reset(self, session: Any, container: str) -> None:
        replication = {
            "class": "SimpleStrategy",
            "replication_factor": self.replication_factor,
        }
        session.execute(
            f"CREATE KEYSPACE IF NOT EXISTS {_identifier(self.keyspace)} WITH replication = {replication}"
        )
        session.execute(
            f"CREATE TABLE IF NOT EXISTS {self._table(container)} (id text PRIMARY KEY, payload text)"
        )
        session.execute(f"TRUNCATE {self._table(container)}")

    def put(self, session: Any, container: str, records: list[Record]) -> None:
        updates = (
            f"UPDATE {self._table(container)} SET payload = %s WHERE id = %s; "
            * len(records)
        )
        values = [record[name] for record in records for name in ("payload", "id")]
        session.execute(f"BEGIN UNLOGGED BATCH {updates}APPLY BATCH", values)

    def scan(self, session: Any, container: str, shard: int) -> Iterator[Record]:
        start_token, end_token = (
            -(1 << 63) + (index << 64) // self.shards for index in (shard, shard + 1)
        )
        query = f"SELECT id FROM {self._table(container)} WHERE token(id) >= %s AND token(id) <= %s"
        return (
            {"id": id_}
            for (id_,) in session.execute(query, [start_token, end_token - 1])
        )

    def get(self, session: Any, container: str, keys: list[str]) -> Iterator[Record]:
        query = f"SELECT id, payload FROM {self._table(container)} WHERE id IN ({', '.join(['%s'] * len(keys))})"
        return (
            {"id": id_, "payload": payload}
            for id_, payload in session.execute(query, keys)
        )

    def _table(self, container: str) -> str:
        return f"{_identifier(self.keyspace)}.{_identifier(container)}"


class Neo4j(Dialect):
    """Uses one node label per container. Nodes are merged on `record_id`, and scans are sharded by its last digit."""

    layout = NODE_LAYOUT
    shards = 10

    def reset(self, session: Any, container: str) -> None:
        label = _identifier(container)
        session.run(
            f"MATCH (n:{label}) CALL {{ WITH n DETACH DELETE n }} IN TRANSACTIONS"
        ).consume()
        session.run(
            f"CREATE CONSTRAINT IF NOT EXISTS FOR (n:{label}) REQUIRE n.record_id IS UNIQUE"
        ).consume()

    def put(self, session: Any, container: str, records: list[Record]) -> None:
        labels = ":".join(map(_identifier, records[0]["labels"]))
        session.run(
            f"UNWIND $nodes AS node MERGE (n:{_identifier(container)} {{record_id: node.record_id}}) "
            f"SET n:{labels}, n.report = node.report, n.payload = node.payload",
            nodes=records,
        ).consume()

    def scan(self, session: Any, container: str, shard: int) -> Iterator[Record]:
        return self._match(session, container, "ENDS WITH", str(shard), "null")

    def get(self, session: Any, container: str, keys: list[str]) -> Iterator[Record]:
        return self._match(session, container, "IN", keys, "n.payload")

    def _match(
        self,
        session: Any,
        container: str,
        operator: str,
        operand: Any,
        payload_expr: str,
    ) -> Iterator[Record]:
        nodes = session.run(
            f"MATCH (n:{_identifier(container)}) WHERE n.record_id {operator} $wanted "
            f"RETURN labels(n) AS labels, n.report AS report, n.record_id AS record_id, {payload_expr} AS payload",
            wanted=operand,
        )
        return map(dict, nodes)


class Valkey(Dialect):
    """Treats the entire database as a single container. Also compatible with Redis.

    Scans use a single cursor, since each additional cursor would iterate over the full keyspace again.
    """

    layout = KEY_VALUE_LAYOUT
    shards = 1

    def reset(self, session: Any, container: str) -> None:
        session.flushdb()

    def put(self, session: Any, container: str, records: list[Record]) -> None:
        session.mset({record["key"]: record["value"] for record in records})

    def scan(self, session: Any, container: str, shard: int) -> Iterator[Record]:
        return (
            {"key": key}
            for key in session.scan_iter(match="*", count=self.layout.batch_size)
        )

    def get(self, session: Any, container: str, keys: list[str]) -> Iterator[Record]:
        return (
            {"key": key, "value": value}
            for key, value in zip(keys, session.mget(keys))
            if value is not None
        )


def _identifier(name: str) -> str:
    """Validate an identifier to prevent injection, since table names and labels cannot be bound as parameters."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name
