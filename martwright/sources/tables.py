"""Table stores that support full reads and overwrites. Jobs can use any store as a source or target."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.errors import UnfinishedWriteError
from martwright.operators.frames import cast_to, strings_to_dataframe
from martwright.runtime import write_and_count, map_concurrently, new_scratch_path
from martwright.schema import RAW_TABLE, SCHEMAS, TEXT, columns
from martwright.sources.file_system import exists

Options = Mapping[str, str]

# Tracks the tables that belong to an incomplete multi-table write.
UNFINISHED_TABLE = "unfinished_writes"
_UNFINISHED_SCHEMA = columns(table_name=TEXT)
# A file stream skips files older than this, relative to the newest file seen. Spark's default is one week.
_MAX_FILE_AGE = "1000000d"


class TableStore(ABC):
    """Base class for a collection of named tables in one storage backend."""

    spark: SparkSession

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or the one declared for its name. Schemas are never inferred."""
        return self._read(name, schema or SCHEMAS[name])

    @abstractmethod
    def _read(self, name: str, schema: StructType) -> DataFrame: ...

    @abstractmethod
    def replace(
        self, name: str, rows: DataFrame, options: Options | None = None
    ) -> int:
        """Overwrite the table with `rows` and return the row count. `options` are passed to Spark's writer."""

    def has(self, name: str) -> bool:
        """Return whether the table may exist. Stores that read a missing table as empty need not override this."""
        return True

    def replace_together(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite related tables concurrently. If the write is interrupted, `require_whole` rejects them."""
        other_unfinished = self._unfinished() - set(tables)
        self.replace(
            UNFINISHED_TABLE,
            strings_to_dataframe(
                self.spark, "table_name", sorted({*other_unfinished, *tables})
            ),
        )
        row_counts = map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        self.replace(
            UNFINISHED_TABLE,
            strings_to_dataframe(self.spark, "table_name", sorted(other_unfinished)),
        )
        return row_counts

    def require_whole(self, names: Iterable[str]) -> None:
        """Raise `UnfinishedWriteError` if any of these tables is part of an incomplete write."""
        if unfinished := self._unfinished().intersection(names):
            raise UnfinishedWriteError(
                f"the job that writes {', '.join(sorted(unfinished))} has not finished"
            )

    def _unfinished(self) -> set[str]:
        rows = (
            self.read(UNFINISHED_TABLE, _UNFINISHED_SCHEMA).collect()
            if self.has(UNFINISHED_TABLE)
            else []
        )
        return {name for (name,) in rows}


@dataclass(frozen=True)
class TableFolder(TableStore):
    """A folder with one plain file or folder per table, such as `fact_sales.parquet`, that any tool can read."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, file_format: str = "parquet") -> TableFolder:
        """Return a new, empty store under the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "tables"), file_format)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.file_format}"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(self.path(name), self.file_format, schema)

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read_stream(self, name: str, options: Options | None = None) -> DataFrame:
        """Stream the table's existing and newly added files, regardless of their modification time."""
        # A single-alternative glob lets the path be either a file or a directory.
        pattern = f"{self.root}/{{{name}.{self.file_format}}}"
        reader_options = {"maxFileAge": _MAX_FILE_AGE, **(options or {})}
        return self.spark.readStream.load(
            pattern, self.file_format, SCHEMAS[name], **reader_options
        )

    def replace(
        self, name: str, rows: DataFrame, options: Options | None = None
    ) -> int:
        path = self.path(name)
        writer_options = options or {}
        return write_and_count(
            rows,
            lambda df: df.write.save(
                path, self.file_format, "overwrite", **writer_options
            ),
        )


@dataclass(frozen=True)
class ConnectorTables(TableStore):
    """Tables or collections accessed through a Spark connector whose JAR is on the classpath.

    `table_option` is the connector option that sets the table name, such as `collection` for MongoDB.
    """

    spark: SparkSession
    connector: str
    table_option: str
    connection: Options = field(default_factory=dict, repr=False)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        df = (
            self.spark.read.format(self.connector)
            .schema(schema)
            .options(**self._settings(name))
            .load()
        )
        return cast_to(df, schema)

    def replace(
        self, name: str, rows: DataFrame, options: Options | None = None
    ) -> int:
        def write(df: DataFrame) -> None:
            writer = (
                df.write.format(self.connector)
                .options(**(options or {}))
                .options(**self._settings(name))
            )
            writer.mode("overwrite").save()

        return write_and_count(rows, write)

    def _settings(self, name: str) -> dict[str, str]:
        return {**self.connection, self.table_option: name}


def copy_tables(
    source: TableStore, target: TableStore, names: Iterable[str]
) -> dict[str, int]:
    """Concurrently overwrite the named tables in `target` from `source`, and return the row count per table."""
    if source == target:
        raise ValueError(
            "a table that is copied onto itself would be emptied before it is read"
        )
    source.require_whole(names := list(names))
    return target.replace_together(map_concurrently(source.spark, source.read, names))


def read_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw sales table from a directory of Parquet tables."""
    return TableFolder(spark, folder).read(RAW_TABLE)
