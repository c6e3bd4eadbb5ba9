"""Read a directory of CSV files as numbered records, and write records back to CSV files.

Reads and writes are both distributed: only compressed files have to be processed by a single task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.runtime import materialize, shuffle_partitions
from martwright.schema import BIGINT, CSV_RECORDS_SCHEMA, TEXT, columns
from martwright.sources.csv_lines import assemble_records, concat_ordered_lines
from martwright.sources.file_system import (
    get_size_bytes,
    list_files,
    escape_glob,
    path_depth,
)

RECORDS_PER_PART_FILE = 1000

# A file may be stored as part files, each with a header line. This manifest maps each part to its source file.
_MANIFEST = "_pieces"
_MANIFEST_SCHEMA = columns(piece=BIGINT, name=TEXT, first_no=BIGINT)
# Spark numbers output files by partition ID and then sequentially, matching monotonically_increasing_id.
_PART_FILE_PATTERN = r"^part-([0-9]{1,9})-.*[-.]c([0-9]{1,9})[.]txt$"
# Spark's readers silently skip paths that match this pattern.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)([._][^/]*$|[.]|_[^/=]*/)|[.]_COPYING_$")


@dataclass(frozen=True)
class CsvFileListing:
    """A snapshot of the CSV files in a directory. File names are paths relative to that directory.

    `files` holds the `path`, `file_name` and `offset` of each readable file. `hidden` lists the non-empty files that
    Spark cannot read because a path component starts with `_` or `.`.
    """

    folder: str
    files: DataFrame
    hidden: list[str]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> CsvFileListing:
        """List a directory recursively, or a single file."""
        folder, paths = list_files(spark, path)
        data_paths = [name for name in paths if not name.startswith(f"{_MANIFEST}/")]
        hidden = [
            name
            for name in data_paths
            if _HIDDEN_PATH_PATTERN.search(name)
            and get_size_bytes(spark, f"{folder}/{name}")
        ]
        readable = pa.table(
            {
                "path": pa.array(
                    [
                        name
                        for name in data_paths
                        if not _HIDDEN_PATH_PATTERN.search(name)
                    ],
                    pa.string(),
                )
            }
        )
        files_df = spark.createDataFrame(readable)
        if len(data_paths) == len(paths):
            return cls(
                folder,
                files_df.selectExpr("path", "path AS file_name", "0L AS offset"),
                hidden,
            )

        partition_id, file_index = (
            F.regexp_extract("path", _PART_FILE_PATTERN, group).try_cast(BIGINT)
            for group in (1, 2)
        )
        manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{escape_glob(folder)}/{_MANIFEST}/part-*"
        )
        resolved_df = files_df.withColumn(
            "piece", F.shiftleft(partition_id, 33) + file_index
        ).join(manifest_df, "piece", "left")
        resolved_df = resolved_df.selectExpr(
            "path",
            "ifnull(name, path) AS file_name",
            "ifnull(first_no - 2, 0) AS offset",
        )
        return cls(folder, resolved_df, hidden)

    def without(self, excluded_df: DataFrame) -> CsvFileListing:
        """Return the listing without files whose `file_name` is in `excluded_df`. Those files are never opened."""
        return replace(
            self, files=self.files.join(excluded_df, "file_name", "left_anti")
        )

    def records(self, crlf: bool = False) -> DataFrame:
        """Return the `file_name`, `record_no` and `record_text` of every data record. The header counts as record 1.

        If `crlf` is set, a trailing carriage return is stripped as part of the line terminator.
        """
        spark = self.files.sparkSession
        files = self.files.toArrow()
        if not len(files):
            return spark.read.schema(CSV_RECORDS_SCHEMA).parquet()
        paths = [
            escape_glob(f"{self.folder}/{path}") for path in files["path"].to_pylist()
        ]
        prefix_pattern = (
            f"^[^/]*(//[^/]*)?(/[^/]+){{{path_depth(spark, self.folder)}}}/"
        )
        relative_path = F.url_decode(
            F.replace(
                F.regexp_replace("file_path", prefix_pattern, ""),
                F.lit("+"),
                F.lit("%2B"),
            )
        )
        lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        records_df = assemble_records(
            lines_df, relative_path, spark.createDataFrame(files)
        )
        return (
            records_df.withColumn(
                "record_text", F.regexp_replace("record_text", r"\r\z", "")
            )
            if crlf
            else records_df
        )


def write_csv_files(records_df: DataFrame, folder: str) -> None:
    """Write `file_name`, `record_no` and `record_text` to a new directory as CSV part files of consecutive records.

    Parts are named by number, so any source file name is safe. Parts that do not start a file get a blank header.
    """
    bucket = F.expr(f"floor((record_no - 1) / {RECORDS_PER_PART_FILE})")
    bucketed_df = records_df.withColumn("stretch", bucket)
    bucketed_df = bucketed_df.repartition(
        shuffle_partitions(records_df.sparkSession), "file_name", "stretch"
    )
    row_number = F.row_number().over(
        Window.partitionBy("file_name", "stretch").orderBy("record_no")
    )
    text = F.expr(r"if(record_no = 1, translate(record_text, '\n', ' '), record_text)")
    runs_df = bucketed_df.withColumns(
        {"run": F.col("record_no") - row_number, "record_text": text}
    )
    blank_header = F.when(F.min("record_no") == 1, "").otherwise("\n")
    parts_df = runs_df.groupBy("file_name", "stretch", "run").agg(
        F.expr("if(min(record_no) = 1, 2, min(record_no)) AS first_no"),
        F.concat(blank_header, concat_ordered_lines("record_text", "record_no")).alias(
            "lines"
        ),
    )
    parts_df = materialize(
        parts_df.withColumn("piece", F.monotonically_increasing_id())
    )
    parts_df.select("lines").write.option("maxRecordsPerFile", 1).text(folder)
    parts_df.selectExpr("piece", "file_name AS name", "first_no").hint(
        "rebalance"
    ).write.parquet(f"{folder}/{_MANIFEST}")
