"""Strict row-level validation and type casting of CSV records, run entirely in the JVM.

Spark's CSV reader tolerates stray quotes and cannot report which record or field is invalid, so records are validated
against this grammar instead:

- A field is either enclosed in double quotes, with inner quotes doubled, or contains no comma, quote or line break.
- An unquoted empty field is null; a quoted one is the empty string, which is not a valid number or date.
- Integers are an optional sign and ASCII digits. Decimals may also have a fractional part, and are rounded half away
  from zero. Both must fit their type.
- Dates are valid calendar dates in the years 0001 to 9999, formatted as M/D/YYYY or YYYY-MM-DD.
- Numbers and dates may be quoted and may have leading or trailing spaces. Text is preserved exactly.

A single regex validates the whole record. Only invalid records are then checked field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from martwright.schema import RAW_SCHEMA

MAX_TEXT_LENGTH = 255
UNBOUNDED_TEXT_COLUMNS = ("product_description",)

# Possessive quantifiers and atomic groups keep matching linear and avoid stack overflows on long fields.
_ANY_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_LENGTH_QUANTIFIER = f"{{0,{MAX_TEXT_LENGTH}}}+"
_SHORT_TEXT = rf'[^",\r\n]{_LENGTH_QUANTIFIER}|"[^"]{_LENGTH_QUANTIFIER}"|"(?:[^"]|""){_LENGTH_QUANTIFIER}"'
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?"
_YEAR = r"(?!0000)[0-9]{4}"
_DATE = rf"(?:{_YEAR}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR})"

# Append a trailing comma so that every field has the same terminator.
_TERMINATED_RECORD_SQL = "record_text || ','"
_SPLIT_FIELDS_SQL = f"regexp_extract_all({_TERMINATED_RECORD_SQL}, r'({_ANY_FIELD}),')"
_UNQUOTE_SQL = """f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), if(f = '', NULL, f))"""


def parse_records(records_df: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Parse `record_text` by position into the typed columns of `schema`, and add an `is_good` flag.

    `record_text` is kept for invalid records only; other columns pass through. Materialize the result before filtering
    it, or predicate pushdown duplicates the parsing in the filter.
    """
    passthrough_cols = [name for name in records_df.columns if name != "record_text"]
    record_pattern = "".join(f"(?>(?:{_field_pattern(field)}),)" for field in schema)
    is_well_formed = rf"{_TERMINATED_RECORD_SQL} RLIKE r'\A{record_pattern}\z'"
    split_df = records_df.selectExpr(
        "*",
        f"if({is_well_formed}, transform({_SPLIT_FIELDS_SQL}, {_UNQUOTE_SQL}), NULL) AS _texts",
    )

    text_exprs = {
        field.name: f"get(_texts, {index})" for index, field in enumerate(schema)
    }
    cast_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    typed_df = split_df.selectExpr(
        "*",
        *(
            f"{_cast_field_sql(text_exprs[field.name], field)} AS {field.name}"
            for field in cast_fields
        ),
    )
    all_casts_valid = " AND ".join(
        f"isnull({field.name}) = isnull({text_exprs[field.name]})"
        for field in cast_fields
    )
    validated_df = typed_df.selectExpr(
        "*", f"_texts IS NOT NULL AND {all_casts_valid or 'true'} AS is_good"
    )

    value_exprs = [
        (
            field.name
            if field in cast_fields
            else f"{text_exprs[field.name]} AS {field.name}"
        )
        for field in schema
    ]
    return validated_df.selectExpr(
        *passthrough_cols,
        *value_exprs,
        "is_good",
        "if(is_good, NULL, record_text) AS record_text",
    )


def add_rejection_reasons(
    invalid_df: DataFrame, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Add a `reason` to each invalid record: the first of 'quoting', 'field_count' and 'bad_value' that applies.

    For 'bad_value', `bad_column` names the first invalid field.
    """
    checks = []
    for index, field in enumerate(schema):
        check = rf"f RLIKE r'\A(?:{_field_pattern(field)})\z'"
        if not isinstance(field.dataType, StringType):
            check += f""" AND (f = '' OR {_cast_field_sql('''replace(f, '"')''', field)} IS NOT NULL)"""
        checks.append(f"WHEN {index} THEN if({check}, NULL, '{field.name}')")
    invalid_cols_sql = f"array_compact(transform({_SPLIT_FIELDS_SQL}, (f, place) -> CASE place {' '.join(checks)} END))"
    reason = rf"""CASE WHEN ({_TERMINATED_RECORD_SQL} RLIKE r'\A(?:(?:{_ANY_FIELD}),)*+\z') IS NOT TRUE THEN 'quoting'
                       WHEN array_size({_SPLIT_FIELDS_SQL}) != {len(schema)} THEN 'field_count'
                       ELSE 'bad_value' END"""
    with_reason_df = invalid_df.selectExpr("*", f"{reason} AS reason")
    return with_reason_df.selectExpr(
        "*",
        f"CASE WHEN reason = 'bad_value' THEN get({invalid_cols_sql}, 0) END AS bad_column",
    )


def _field_pattern(field: StructField) -> str:
    """Return the regex that the field's raw CSV text must match."""
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return _ANY_FIELD if field.name in UNBOUNDED_TEXT_COLUMNS else _SHORT_TEXT
    value_pattern = (
        _DATE
        if isinstance(data_type, DateType)
        else _DECIMAL if isinstance(data_type, DecimalType) else _INTEGER
    )
    return f' *+{value_pattern} *+|" *+{value_pattern} *+"|'


def _cast_field_sql(text_expr: str, field: StructField) -> str:
    """Return SQL that casts an unquoted, well-formed number or date, yielding null on overflow or an invalid date."""
    if isinstance(field.dataType, DateType):
        text_expr = (
            f"regexp_replace({text_expr}, '([0-9]++)/([0-9]++)/([0-9]++)', '$3-$1-$2')"
        )
    return f"try_cast({text_expr} AS {field.dataType.simpleString()})"
