"""Load CSV deliveries into the typed raw table, with file-level or record-level rejection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import cast_to, strings_to_dataframe, union_all
from martwright.operators.joins import Lookup, join_lookup
from martwright.runtime import materialize, run_concurrently, stage
from martwright.schema import (
    BIGINT,
    CSV_RECORDS_SCHEMA,
    RAW_SCHEMA,
    RAW_TABLE,
    TEXT,
    columns,
    get_column_types,
)
from martwright.sources.csv_files import CsvFileListing
from martwright.sources.csv_records import add_rejection_reasons, parse_records
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The raw schema plus lineage columns identifying each row's source file and record.
LOADED_SCHEMA = columns(
    file_name=TEXT, record_no=BIGINT, **get_column_types(RAW_SCHEMA)
)

# Tracks which raw table load ingested each file.
_LOADED_FILES_TABLE = "loaded_files"
_LOADED_FILES_SCHEMA = columns(file_name=TEXT, load=BIGINT)

REJECTED_FILES_TABLE = "refused_files"
REJECTED_FILES_SCHEMA = columns(
    file_name=TEXT, bad_records=BIGINT, record_no=BIGINT, reason=TEXT, bad_column=TEXT
)

QUARANTINE_TABLE = "quarantined_records"
QUARANTINE_SCHEMA = columns(
    **get_column_types(CSV_RECORDS_SCHEMA), reason=TEXT, bad_column=TEXT
)


def load_files(input_dir: str, warehouse: Warehouse, crlf: bool = False) -> DataFrame:
    """Append the CSV files in `input_dir` to the raw table, all-or-nothing per file, and return the rejected files.

    A file is rejected if it has any invalid record or a name that Spark treats as hidden. `refused_files` lists each
    rejected file with its first error; once fixed, the file loads on the next run. Files are identified by relative
    path, and those already in the raw table are not opened, so a rerun after an interruption or a new delivery never
    loads a file twice and only processes new data.
    """
    pending_files = CsvFileListing.at(warehouse.spark, input_dir).without(
        _get_loaded_files(warehouse)
    )
    parsed_df = stage(parse_records(pending_files.records(crlf)))

    first_error = F.min(F.struct("record_no", "reason", "bad_column")).alias(
        "first_fault"
    )
    errors_df = (
        get_invalid_records(parsed_df)
        .groupBy("file_name")
        .agg(F.count("*").alias("bad_records"), first_error)
    )
    errors_df = union_all(
        [
            errors_df.select("file_name", "bad_records", "first_fault.*"),
            _get_hidden_files(pending_files),
        ]
    )
    rejected_count = warehouse.replace(
        REJECTED_FILES_TABLE, cast_to(errors_df, REJECTED_FILES_SCHEMA)
    )
    rejected_files_df = warehouse.read(REJECTED_FILES_TABLE, REJECTED_FILES_SCHEMA)

    accepted_df = _exclude_files(
        parsed_df, Lookup.measured(rejected_files_df.select("file_name"))
    )
    appended_count = warehouse.append(RAW_TABLE, good_records(accepted_df))
    log.info("loaded %d sales", appended_count)
    if rejected_count:
        log.warning(
            "refused %d files; see the table %s", rejected_count, REJECTED_FILES_TABLE
        )
    return rejected_files_df


def load_files_with_quarantine(
    input_dir: str, warehouse: Warehouse, load_id: str, crlf: bool = False
) -> DataFrame:
    """Run `load_records` on files in `input_dir` that no other load ingested, such as those rejected by `load_files`.

    Returns the records quarantined by this load, plus one row with null record fields for each hidden file.
    """
    pending_files = CsvFileListing.at(warehouse.spark, input_dir).without(
        _get_loaded_files(warehouse, unless_by=load_id)
    )
    load_records(pending_files.records(crlf), warehouse, load_id)
    return union_all(
        [
            warehouse.read_load(QUARANTINE_TABLE, load_id, QUARANTINE_SCHEMA),
            _get_hidden_files(pending_files),
        ]
    )


def load_records(
    records_df: DataFrame, warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Append valid records to the raw table and invalid records to the quarantine table, once per `load_id`.

    Record 1 of each file is the header and is skipped. Returns the parsed records with their validity flag.
    """
    parsed_df = materialize(parse_records(records_df.filter("record_no != 1")))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(RAW_TABLE, good_records(parsed_df), load_id),
        lambda: warehouse.append(
            QUARANTINE_TABLE, get_invalid_records(parsed_df), load_id
        ),
    )
    return parsed_df


def good_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed records in the raw table's schema."""
    return parsed_df.filter("is_good").selectExpr(*LOADED_SCHEMA.names)


def get_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid parsed records in the quarantine table's schema."""
    return add_rejection_reasons(
        parsed_df.filter("NOT is_good").select(*CSV_RECORDS_SCHEMA.names)
    )


def _get_loaded_files(warehouse: Warehouse, unless_by: str | None = None) -> DataFrame:
    """Return the files already in the raw table, excluding those loaded under the load ID `unless_by`.

    File names are recorded in a separate tracking table so that each load is scanned only once.
    """
    raw_loads = warehouse.load_ids(RAW_TABLE)
    high_water_mark = max(
        map(int, warehouse.load_ids(_LOADED_FILES_TABLE).values()), default=0
    )
    if max(raw_loads, default=0) > high_water_mark:
        file_names_df = warehouse.read_after(
            RAW_TABLE, high_water_mark, columns(file_name=TEXT)
        )
        warehouse.append(
            _LOADED_FILES_TABLE, file_names_df.distinct(), str(max(raw_loads))
        )
    included_loads = [
        load_number
        for load_number, load_id in raw_loads.items()
        if load_id != unless_by
    ]
    return warehouse.read(_LOADED_FILES_TABLE, _LOADED_FILES_SCHEMA).filter(
        F.col("load").isin(included_loads)
    )


def _get_hidden_files(listing: CsvFileListing) -> DataFrame:
    return strings_to_dataframe(
        listing.files.sparkSession, "file_name", listing.hidden
    ).withColumn("reason", F.lit("hidden_name"))


def _exclude_files(df: DataFrame, excluded_files: Lookup) -> DataFrame:
    return (
        join_lookup(df, excluded_files, ["file_name"], "left_anti")
        if excluded_files.size
        else df
    )
