"""DuckDB SQL for the expected results of the ingest jobs."""

from __future__ import annotations

from pyspark.sql.types import DecimalType, StructField

from martwright.schema import DAY, RAW_SCHEMA, SCHEMAS, STAR_SCHEMAS, TEXT

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'


def _parse_field_sql(field: StructField, raw_expr: str) -> str:
    if field.name == "product_description":
        return raw_expr
    if field.dataType == TEXT:
        return f"if(length({raw_expr}) <= 255, {raw_expr}, NULL)"
    if field.dataType == DAY:
        return f"""CASE WHEN regexp_full_match({raw_expr}, ' *(\\d{{4}}-\\d\\d-\\d\\d|\\d\\d?/\\d\\d?/\\d{{4}}) *')
                         AND NOT contains({raw_expr}, '0000')
                        THEN try_strptime(trim({raw_expr}, ' '), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END"""
    fraction_pattern = r"(\.\d+)?" if isinstance(field.dataType, DecimalType) else ""
    return rf"""CASE WHEN regexp_full_match({raw_expr}, ' *[+-]?\d+{fraction_pattern} *')
                     THEN try_cast(regexp_extract({raw_expr}, '[+-]?\d+(\.\d{{1,3}})?') AS DECIMAL(38, 3)) END"""


def _round_and_cast_sql(field: StructField) -> str:
    if field.dataType in (TEXT, DAY):
        return field.name
    return f"try_cast(round({field.name}, 2) AS {field.dataType.simpleString()}) AS {field.name}"


def _compute_checksum_sql(table: str) -> str:
    fields = SCHEMAS[table]
    null_count_sql = " + ".join(f"count(*) - count({f.name})" for f in fields)
    text_length_sql = "".join(
        f" + coalesce(sum(length({f.name})), 0)" for f in fields if f.dataType == TEXT
    )
    decimal_sum_sql = "".join(
        f" + coalesce(sum({f.name}), 0)"
        for f in fields
        if isinstance(f.dataType, DecimalType)
    )
    max_dates_sql = "".join(f", max({f.name})" for f in fields if f.dataType == DAY)
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, {null_count_sql} AS null_cells, (0{text_length_sql})::BIGINT AS text_length,
               (0{decimal_sum_sql})::DECIMAL(25, 2) AS decimal_sum, greatest(NULL::DATE{max_dates_sql}) AS latest_date
        FROM {table}"""


_RAW_FIELD_EXPRS = {
    field.name: f"fields[{position}]"
    for position, field in enumerate(RAW_SCHEMA, start=1)
}
_BAD_COLUMN_CASES = " ".join(
    f"WHEN {name} IS NULL AND {raw_expr} IS NOT NULL THEN '{name}'"
    for name, raw_expr in _RAW_FIELD_EXPRS.items()
)

VALIDATED_RECORDS = f"""
    WITH split AS MATERIALIZED (
        SELECT *, regexp_full_match(record_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS well_quoted,
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))
                FOR f IN regexp_extract_all(record_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
        FROM csv_records WHERE record_no <> 1),
    readable AS (SELECT *, {", ".join(f"{_parse_field_sql(f, _RAW_FIELD_EXPRS[f.name])} AS {f.name}" for f in RAW_SCHEMA)} FROM split),
    typed AS MATERIALIZED (
        SELECT file_name, record_no, record_text, well_quoted, fields, {", ".join(map(_round_and_cast_sql, RAW_SCHEMA))}
        FROM readable)
    SELECT *, CASE WHEN NOT well_quoted OR len(fields) <> 50 THEN NULL {_BAD_COLUMN_CASES} END AS bad_column,
           CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(fields) <> 50 THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM typed"""

LOADED_SALES = f"""
    SELECT file_name, record_no, {", ".join(RAW_SCHEMA.names)} FROM ({VALIDATED_RECORDS})
    QUALIFY count(reason) OVER (PARTITION BY file_name) = 0"""

QUARANTINED_RECORDS = f"""
    SELECT file_name, record_no, record_text, reason, bad_column FROM ({VALIDATED_RECORDS}) WHERE reason IS NOT NULL"""

TABLE_CHECKSUMS = " UNION ALL ".join(
    map(_compute_checksum_sql, ("raw_sales", *STAR_SCHEMAS))
)
