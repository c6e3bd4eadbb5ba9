"""Incrementally loaded Parquet tables with atomic, idempotent appends and upserts."""

from __future__ import annotations

import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.runtime import write_and_count, new_scratch_path, with_settings
from martwright.schema import SCHEMAS
from martwright.sources.file_system import (
    get_size_bytes,
    exists,
    list_markers,
    set_marker,
)
from martwright.sources.tables import Options, TableStore

# When an upsert table has more loads than this, its most recent loads are compacted.
MAX_UPSERT_LOADS = 32
# Commit markers per page. This bounds the size of each directory listing during a commit.
PAGE_MARKERS = 100

_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
# A load of kind `from12` is a compaction that supersedes all earlier loads from number 12 onward.
_FULL = "full"
_PART = "part"
_CLEARED = "cleared"
_MERGED = "from"
# Only the DataSource V2 Parquet reader can push aggregates down to footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class _Load(NamedTuple):
    number: int
    kind: str
    load_id: str
    path: str


@dataclass(frozen=True)
class Warehouse(TableStore):
    """Tables stored as numbered Parquet directories, `TABLE/NUMBER-KIND-ATTEMPT-LOAD_ID`.

    A table consists of its last `full` load plus all later `part` loads. A directory is committed only once a marker
    with its name exists in one of the `TABLE/_loads*` pages, so writes are atomic and a committed load ID is never
    reapplied. Directories are never modified or deleted, so a job can read the table it is writing. Each table
    supports only one writer at a time.

    A table that was never written reads as empty, unless `must_exist` is set.
    """

    spark: SparkSession
    root: str
    must_exist: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse under the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if self.must_exist and not self.has(name):
            raise FileNotFoundError(f"{self.root} has no table {name}")
        return self._scan(self._current_loads(name), schema)

    def has(self, name: str) -> bool:
        return bool(self._page(name, 0))

    def has_load(self, name: str, load_id: str) -> bool:
        """Return whether this load has been committed to the table."""
        return bool(self._find(name, load_id))

    def read_load(
        self, name: str, load_id: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows written by a single load."""
        return self._scan(self._find(name, load_id), schema or SCHEMAS[name])

    def load_ids(self, name: str) -> dict[int, str]:
        """Map each current load's number to its ID ('' if it has none), in ascending order."""
        return {load.number: load.load_id for load in self._current_loads(name)}

    def read_after(self, name: str, load_number: int, schema: StructType) -> DataFrame:
        """Read the loads after `load_number`, adding each row's load number as the `load` column."""
        loads = [
            load for load in self._current_loads(name) if load.number > load_number
        ]
        load_number_col = F.regexp_extract(
            "_metadata.file_path", "/([0-9]+)-[^/]+/[^/]+$", 1
        ).cast("bigint")
        return self._scan(loads, schema).withColumn("load", load_number_col)

    def read_latest(
        self, name: str, schema: StructType, key_cols: Sequence[str]
    ) -> DataFrame:
        """Read an upsert table, returning the most recently written row for each key."""
        return self._latest(self._current_loads(name), schema, key_cols)

    def greatest(self, name: str, column: str) -> int | None:
        """Return the maximum of an integer column, if any. Footer statistics avoid a scan when available."""
        pushdown_warehouse = Warehouse(
            with_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS),
            self.root,
            self.must_exist,
        )
        try:
            return pushdown_warehouse.read(name).agg(F.max(column)).first()[0]
        except Py4JJavaError:
            # A row group has no max statistic if it contains only nulls or was written without statistics.
            return self.read(name).agg(F.max(column)).first()[0]

    def replace(
        self,
        name: str,
        rows: DataFrame,
        options: Options | None = None,
        load_id: str | None = None,
    ) -> int:
        """Overwrite the table with `rows`. Skip the write if `load_id` is already committed."""
        return self._commit(name, rows, _FULL, load_id, options)

    def append(self, name: str, rows: DataFrame, load_id: str | None = None) -> int:
        """Append `rows` and return the number written. Skip the write if `load_id` is already committed."""
        return self._commit(name, rows, _PART, load_id, None)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        load_id: str | None = None,
        options: Options | None = None,
    ) -> int:
        """Append changed rows, which must have unique, non-null keys. They override earlier rows in `read_latest`."""
        row_count = self._commit(name, rows, _PART, load_id, options)
        loads = self._current_loads(name)
        if len(loads) > MAX_UPSERT_LOADS:
            to_compact = self._worth_merging(loads)
            self._commit(
                name,
                self._latest(to_compact, rows.schema, key_cols),
                f"{_MERGED}{to_compact[0].number}",
                None,
                options,
            )
        return row_count

    def clear(self, name: str) -> None:
        """Logically truncate the table."""
        page, folder = self._next(name, _CLEARED)
        set_marker(self.spark, f"{self._page_folder(name, page)}/{folder}")

    def superseded_folders(self, name: str) -> list[str]:
        """Return the directories of superseded loads, for a retention job to delete."""
        superseded = set(self._newest_first(name, self._last_page(name))) - set(
            self._current_loads(name)
        )
        return [load.path for load in sorted(superseded) if load.kind != _CLEARED]

    def _commit(
        self,
        name: str,
        rows: DataFrame,
        kind: str,
        load_id: str | None,
        options: Options | None,
    ) -> int:
        if load_id is not None and self._find(name, load_id):
            return 0
        page, folder = self._next(name, kind, load_id or "")
        path = f"{self.root}/{name}/{folder}"
        row_count = write_and_count(
            rows, lambda df: df.write.options(**(options or {})).parquet(path)
        )
        if load_id and page:
            set_marker(self.spark, f"{self._pages_tried(name, load_id)}/{page}")
        set_marker(self.spark, f"{self._page_folder(name, page)}/{folder}")
        return row_count

    def _latest(
        self, loads: Sequence[_Load], schema: StructType, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return the latest row per key. The oldest load, usually by far the largest, needs only an anti join."""
        base_df = self._scan(loads[:1], schema)
        if len(loads) <= 1:
            return base_df
        changes_df = self._scan(loads[1:], schema)
        unchanged_df = base_df.join(
            changes_df.select(*key_cols), list(key_cols), "left_anti"
        ).select(*schema.names)
        if len(loads) > 2:
            # Directory names start with the load number, so paths sort in load order.
            latest_row = F.max_by(F.struct(*schema.names), "_metadata.file_path")
            changes_df = (
                changes_df.groupBy(*key_cols)
                .agg(latest_row.alias("latest"))
                .select("latest.*")
            )
        return unchanged_df.unionByName(changes_df)

    def _worth_merging(self, loads: Sequence[_Load]) -> Sequence[_Load]:
        """Select the loads to compact, starting at the oldest that is no larger than all later loads combined.

        This limits write amplification to about log n rewrites per row.
        """
        sizes = [get_size_bytes(self.spark, load.path) for load in loads]
        start_indices = (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        )
        return loads[next(start_indices, len(loads) - 2) :]

    def _next(self, name: str, kind: str, load_id: str = "") -> tuple[int, str]:
        """Return the marker page and directory name for a new load."""
        page = self._last_page(name)
        latest_load = next(self._newest_first(name, page), None)
        folder = f"{latest_load.number + 1 if latest_load else 1:010d}-{kind}-{uuid.uuid4().hex[:8]}-{load_id}"
        return page + (len(self._page(name, page)) >= PAGE_MARKERS), folder

    def _find(self, name: str, load_id: str) -> list[_Load]:
        """Look up a load by ID, searching the first page and any page indexed for that ID before it was committed."""
        if not _LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"a load id may hold only letters, digits, '_', '.' and '-': {load_id!r}"
            )
        pages = [
            0,
            *map(int, list_markers(self.spark, self._pages_tried(name, load_id))),
        ]
        return [
            load
            for page in pages
            for load in self._page(name, page)
            if load.load_id == load_id
        ]

    def _current_loads(self, name: str) -> list[_Load]:
        """Return the active loads since the last overwrite or truncate, oldest first. Skip fully compacted pages."""
        active_loads = []
        upper_bound = math.inf
        page = self._last_page(name)
        while page >= 0:
            for load in reversed(self._page(name, page)):
                if load.number < upper_bound and load.kind != _CLEARED:
                    active_loads.append(load)
                    upper_bound = (
                        int(load.kind.removeprefix(_MERGED))
                        if load.kind.startswith(_MERGED)
                        else load.number
                    )
                if load.kind in (_FULL, _CLEARED):
                    return active_loads[::-1]
            page = (
                min(page - 1, (upper_bound - 1) // PAGE_MARKERS)
                if active_loads
                else page - 1
            )
        return active_loads[::-1]

    def _newest_first(self, name: str, last_page: int) -> Iterator[_Load]:
        for page in range(last_page, -1, -1):
            yield from reversed(self._page(name, page))

    def _last_page(self, name: str) -> int:
        def is_missing(page: int) -> bool:
            return not exists(self.spark, self._page_folder(name, page))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _page(self, name: str, page: int) -> list[_Load]:
        loads = []
        for folder in list_markers(self.spark, self._page_folder(name, page)):
            number, kind, _, load_id = folder.split("-", 3)
            loads.append(
                _Load(int(number), kind, load_id, f"{self.root}/{name}/{folder}")
            )
        return loads

    def _page_folder(self, name: str, page: int) -> str:
        return f"{self.root}/{name}/_loads{page or ''}"

    def _pages_tried(self, name: str, load_id: str) -> str:
        return f"{self.root}/{name}/_pages/of-{load_id}"

    def _scan(self, loads: Sequence[_Load], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*(load.path for load in loads))
