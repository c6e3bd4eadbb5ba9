"""Co-partition queries and an index's inverted lists into tasks of bounded size.

The lists are concatenated and split into equal-sized *cells*, which handles skew such as one list holding a third of
the rows. Each query is routed only to the cells of the lists it probes. Hot cells are salted: their queries are split
into *parts* and their rows are replicated for each part, so tasks stay bounded even if all queries probe the same list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from martwright.llm.vectors import StagedVectors
from martwright.operators.joins import Lookup, join_lookup
from martwright.runtime import shuffle_partitions

_MIN_CELL_ROWS = 512
# Tasks route queries in chunks small enough to produce at most about this many probes.
_MAX_ROUTED_PROBES = 1 << 19
_PROBES_PER_BATCH = 4096


class CellLayout(NamedTuple):
    """The offsets of the concatenated inverted lists, the number of rows per cell and the number of probes per task."""

    bounds: np.ndarray
    cell_rows: int
    task_visitors: int

    @classmethod
    def of(
        cls, spark: SparkSession, list_sizes: np.ndarray, task_rows: int
    ) -> CellLayout:
        """Create a layout with `task_rows` rows per cell, or fewer if needed to use every shuffle partition."""
        rows_per_partition = max(
            int(list_sizes.sum()) // shuffle_partitions(spark) + 1, _MIN_CELL_ROWS
        )
        return cls(
            lengths_to_offsets(list_sizes),
            min(rows_per_partition, task_rows),
            task_rows,
        )

    @property
    def list_sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def number(self) -> int:
        return int(self.bounds[-1]) // self.cell_rows + 1

    def cell_of(self, list_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each row's cell by hashing its id to a position in its list, which also spreads duplicate vectors."""
        positions = (mix64(ids.view(np.uint64)) >> 1).astype(
            np.int64
        ) % self.list_sizes[list_ids]
        return (self.bounds[list_ids] + positions) // self.cell_rows

    def route(
        self, queries: DataFrame, select_lists: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Return one row per query and probed `cell`, with the `lists` to search in that cell.

        `select_lists` maps a batch of queries to a boolean mask with one row per query, true for the lists to probe.
        """
        step = max(_MAX_ROUTED_PROBES // (self.number + len(self.bounds)), 1)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[start : start + step]
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                for probes in self._visits(select_lists(chunk)).to_batches(
                    _PROBES_PER_BATCH
                ):
                    routed_queries = chunk.take(probes["query"]).append_column(
                        "cell", probes["cell"]
                    )
                    yield routed_queries.append_column("lists", probes["lists"])

        return queries.mapInArrow(
            route_batches, f"{queries.schema.toDDL()}, cell bigint, lists array<bigint>"
        )

    def _visits(self, probe_mask: np.ndarray) -> pa.Table:
        query_idx, list_ids = np.nonzero(probe_mask & (self.list_sizes > 0))
        first_cells = self.bounds[list_ids] // self.cell_rows
        spans = (self.bounds[list_ids + 1] - 1) // self.cell_rows - first_cells + 1
        pairs = pa.table(
            {
                "query": query_idx.repeat(spans),
                "cell": concat_ranges(first_cells, spans),
                "list": list_ids.repeat(spans),
            }
        )
        probes = pairs.group_by(["query", "cell"], use_threads=False).aggregate(
            [("list", "list")]
        )
        return probes.rename_columns({"list_list": "lists"})


def probe_cells(
    layout: CellLayout,
    queries: StagedVectors,
    index_df: DataFrame,
    select_lists: Callable[[pa.RecordBatch], np.ndarray],
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the queries routed by `CellLayout.route` with their cell's index rows and apply `search` to each group."""

    def assign_cells(list_ids: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(layout.cell_of(list_ids.to_numpy(), ids.to_numpy()))

    probes = layout.route(queries.rows, select_lists)
    candidates = index_df.withColumn(
        "cell", F.arrow_udf(assign_cells, "bigint")("list", "id")
    )
    max_salts = queries.size // layout.task_visitors + 1
    num_salts = F.lit(1)
    if max_salts > 1:
        salts_per_cell = probes.groupBy("cell").agg(
            F.expr(f"count(*) div {layout.task_visitors} + 1 AS parts")
        )
        hot_cells = Lookup.measured(salts_per_cell.filter("parts > 1"))
        probes, candidates = (
            join_lookup(df, hot_cells, ["cell"], "left") for df in (probes, candidates)
        )
        num_salts = F.coalesce("parts", num_salts)
    probes = probes.withColumn("part", F.pmod(F.xxhash64("id"), num_salts))
    candidates = candidates.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )

    # Search is CPU-intensive even on little data, so assign partition ids explicitly to prevent size-based coalescing.
    num_tasks = min(
        layout.number * max_salts, shuffle_partitions(index_df.sparkSession)
    )
    task_id = F.expr(f"int((cell + part * {layout.number + 1}L) % {num_tasks})")
    partitioned = (
        df.withColumn("task", task_id).repartitionById(num_tasks, "task")
        for df in (probes, candidates)
    )
    left, right = (df.groupBy("task", "cell", "part") for df in partitioned)
    return left.cogroup(right).applyInArrow(search, schema)
