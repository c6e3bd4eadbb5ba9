"""A streaming source and its checkpoint location."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.tables import TableFolder

# Approximate input size per core for each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 << 20


@dataclass(frozen=True)
class Feed:
    """A job's streaming input (`rows`) and its checkpoint directory on shared storage.

    Without a trigger `interval`, such as '1 minute', the job processes all available data and stops. Restarting it with
    the same `checkpoint` resumes where it left off.
    """

    rows: DataFrame
    checkpoint: str
    interval: str | None = None

    @classmethod
    def of_table(
        cls,
        folder: TableFolder,
        name: str,
        checkpoint: str,
        interval: str | None = None,
    ) -> Feed:
        """Create a source that streams a table's existing files and any added later."""
        batch_bytes = (
            _BATCH_BYTES_PER_CORE * folder.spark.sparkContext.defaultParallelism
        )
        return cls(
            folder.read_stream(name, {"maxBytesPerTrigger": str(batch_bytes)}),
            checkpoint,
            interval,
        )

    def start(
        self,
        result_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query on `result_df`, derived from `rows`, passing each micro-batch and a load ID to `write_batch`.

        A batch replayed after a restart has the same rows and load ID, so warehouse writes are idempotent.
        The load ID includes Spark's query ID, which has the same lifetime as the checkpoint.
        """
        query_id: Future[str] = Future()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            result_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, f"{query_id.result()}.{batch_id}"
                )
            )
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        query_id.set_result(query.id)
        return query
