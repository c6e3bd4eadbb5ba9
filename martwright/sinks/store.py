"""The common record store interface: named containers of keyed records, written in batches by Spark tasks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from martwright.schema import TEXT, columns


@dataclass(frozen=True)
class RecordLayout:
    """The record schema, key field (unique within a container) and maximum batch size for a store type."""

    schema: StructType
    key: str
    batch_size: int


WIDE_ROW_LAYOUT = RecordLayout(columns(id=TEXT, payload=TEXT), key="id", batch_size=50)
NODE_LAYOUT = RecordLayout(
    columns(labels=ArrayType(TEXT), report=TEXT, record_id=TEXT, payload=TEXT),
    key="record_id",
    batch_size=1000,
)
KEY_VALUE_LAYOUT = RecordLayout(
    columns(key=TEXT, value=TEXT), key="key", batch_size=1000
)


class RecordStore(ABC):
    """A store that upserts records by key, so writes are idempotent and task retries are safe.

    A container is a table, a node label or a keyspace, depending on the store type.
    """

    spark: SparkSession
    layout: RecordLayout

    @abstractmethod
    def reset(self, container: str) -> None:
        """Create the container if it is missing, or truncate it if it exists."""

    @abstractmethod
    def write(self, container: str, records_df: DataFrame) -> int:
        """Upsert records in batches and return the record count. Keys must be unique. Raises if a batch is rejected."""

    @abstractmethod
    def read(self, container: str) -> DataFrame:
        """Return all records in the container."""

    def outline(self, container: str) -> DataFrame:
        """Return all records without the payload (the last field), which is not needed for counting."""
        return self.read(container).drop(self.layout.schema.names[-1])

    def fetch(self, container: str, keys: Sequence[str]) -> DataFrame:
        """Return the records whose key exactly matches one of `keys`."""
        return self.read(container).filter(F.col(self.layout.key).isin(list(keys)))
