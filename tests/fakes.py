"""Stand-ins for server connections and for lost tasks. They keep their state in files, so that tasks can share it."""

from __future__ import annotations

import json
import sqlite3
import sys
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Stopped(Exception):
    """A job was cut short by the test."""


class _Connection(AbstractContextManager):
    def __call__(self) -> _Connection:
        return self

    def __exit__(self, *failure: object) -> None:
        return None


@dataclass
class FakeValkey(_Connection):
    """The four calls of a Valkey client that the library makes. With `flaky`, every task dies after its first write."""

    path: Path
    refusing: bool = False
    flaky: bool = False

    def flushdb(self) -> None:
        self._run("DELETE FROM entries")

    def mset(self, entries: dict[str, str]) -> None:
        if self.refusing:
            raise ConnectionError("the server refused the write")
        self._run(
            "REPLACE INTO entries SELECT key, value FROM json_each(?)",
            json.dumps(entries),
        )
        if self.flaky and TaskContext.get().attemptNumber() == 0:
            raise Stopped

    def mget(self, keys: list[str]) -> list[str | None]:
        entries = dict(self._run("SELECT key, value FROM entries"))
        return [entries.get(key) for key in keys]

    def scan_iter(self, match: str, count: int) -> Iterator[str]:
        return (
            key
            for (key,) in self._run("SELECT key FROM entries WHERE key GLOB ?", match)
        )

    def _run(self, statement: str, *values: str) -> list[tuple]:
        with closing(
            sqlite3.connect(self.path, timeout=60, isolation_level=None)
        ) as database:
            database.execute(
                "CREATE TABLE IF NOT EXISTS entries (key TEXT PRIMARY KEY, value TEXT)"
            )
            return database.execute(statement, values).fetchall()


@dataclass
class RecordingSession(_Connection):
    """Notes the statements that a Cassandra or Neo4j session would have been sent."""

    folder: Path

    def execute(self, statement: str, values: list | None = None) -> RecordingSession:
        (self.folder / f"{uuid.uuid4().hex}.json").write_text(
            json.dumps([statement, values])
        )
        return self

    def run(self, statement: str, nodes: list | None = None) -> RecordingSession:
        return self.execute(statement, nodes)

    def consume(self) -> None:
        return None

    def sent(self, opening: str) -> list[list]:
        """The statements that begin so, each with its bound values."""
        requests = (json.loads(path.read_text()) for path in self.folder.glob("*.json"))
        return [request for request in requests if request[0].startswith(opening)]


def fail_first_attempt(rows: DataFrame) -> DataFrame:
    """The same rows, from tasks that each produce all of theirs, die, and have to run again."""

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise Stopped

    return rows.mapInArrow(produce, rows.schema)
