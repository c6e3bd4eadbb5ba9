"""A file-backed record store in a shared directory, for running without a server."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.sinks.store import RecordLayout, RecordStore
from martwright.sources.warehouse import Warehouse

# Limit the Parquet footer size: it holds metadata for every row group, and each reader must load all of it.
_BATCHES_PER_FILE = 1000


@dataclass(frozen=True)
class FileStore(RecordStore):
    """Stores each container as a warehouse table, with one Parquet row group per batch of records."""

    warehouse: Warehouse
    layout: RecordLayout

    @classmethod
    def scratch(cls, spark: SparkSession, layout: RecordLayout) -> FileStore:
        """Create an empty store under the cluster's shared checkpoint directory."""
        return cls(Warehouse.scratch(spark), layout)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def reset(self, container: str) -> None:
        self.warehouse.clear(container)

    def write(self, container: str, records_df: DataFrame) -> int:
        options = {
            "parquet.block.row.count.limit": str(self.layout.batch_size),
            "parquet.enable.dictionary": "false",
        }
        options["maxRecordsPerFile"] = str(_BATCHES_PER_FILE * self.layout.batch_size)
        records_df = records_df.select(*self.layout.schema.names)
        return self.warehouse.upsert(
            container, records_df, [self.layout.key], options=options
        )

    def read(self, container: str) -> DataFrame:
        return self.warehouse.read_latest(
            container, self.layout.schema, [self.layout.key]
        )
