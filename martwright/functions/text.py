"""Cleaning, comparing and fingerprinting text."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FINGERPRINT_BYTES = 16


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) from every string column. Other columns are unchanged."""
    expressions = []
    for field in df.schema:
        name = quoted(field.name)
        expressions.append(
            f"trim({name}) AS {name}"
            if isinstance(field.dataType, StringType)
            else name
        )
    return df.selectExpr(*expressions)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_email(email: str) -> Column:
    """Trim an email address and lowercase its ASCII letters. Returns null if the result is empty."""
    return F.nullif(ascii_lower(F.trim(email)), F.lit(""))


def normalise_phone(phone: str) -> Column:
    """Extract the ASCII digits of a phone number. Returns null if there are none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash columns into a 16-byte key for joins and streaming state: the truncated SHA-256 of their JSON encoding.

    JSON distinguishes null from '' and preserves value boundaries. Among a hundred billion distinct tuples, the
    probability of any collision is about one in 10**17.
    """
    values = ", ".join(f"string({quoted(name)})" for name in columns)
    return F.expr(
        f"unhex(left(sha2(to_json(array({values})), 256), {2 * FINGERPRINT_BYTES}))"
    )


def tuple_hash(columns: Sequence[str]) -> Column:
    """Compute a fast 64-bit hash of columns for sketches. Includes null flags because `xxhash64` skips nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'{quoted(name)}, isnull({quoted(name)})' for name in columns)})"
    )
