"""Extract distinct dimension members from sales and assign surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import trim_strings
from martwright.operators.joins import hot_keys_by_count
from martwright.operators.ordering import number_rows
from martwright.plans.star.lookup import (
    NATURAL_KEY_COLUMN,
    KeyIndex,
    look_up_keys,
    build_natural_key,
)
from martwright.runtime import map_concurrently, materialize
from martwright.schema import DATE, DIMENSIONS, RAW_TO_STAR_COLUMNS, Dimension

# English day names starting on Monday, independent of the session locale.
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


class NewMembers(NamedTuple):
    """New dimension rows with surrogate keys, their row count, and an index of both new and existing members."""

    rows: DataFrame
    size: int
    index: KeyIndex


def conform(raw_df: DataFrame) -> DataFrame:
    """Trim strings in the raw sales and rename columns to match the star schema."""
    return trim_strings(raw_df).withColumnsRenamed(RAW_TO_STAR_COLUMNS)


def assign_surrogate_keys(
    sales: DataFrame,
    dimension: Dimension,
    parent_index: KeyIndex | None = None,
    existing_index: KeyIndex | None = None,
) -> NewMembers:
    """Assign surrogate keys to the dimension members in conformed `sales` that are not in `existing_index`.

    Keys continue from the highest existing key in ascending order of the full attribute tuple, nulls last, so they
    are unaffected by input order or duplicate sales.
    """
    members = (
        sales.groupBy(*dimension.source_columns)
        .count()
        .withColumn(NATURAL_KEY_COLUMN, build_natural_key(dimension))
    )
    if dimension is DATE:
        members = _with_calendar_columns(members.dropna())
    if existing_index:
        # Row numbering reads its input twice, so materialize to avoid recomputing the aggregation and the join.
        members = materialize(
            members.join(existing_index.lookup.side, NATURAL_KEY_COLUMN, "left_anti")
        )
    if dimension.parent:
        # A non-broadcast lookup reads its input twice, so materialize unless already done above.
        members = (
            members
            if existing_index or parent_index.lookup.fits_broadcast
            else materialize(members)
        )
        members = look_up_keys(
            members,
            [parent_index],
            keep=(NATURAL_KEY_COLUMN, "count", *dimension.attributes),
        )

    sort_order = [F.asc_nulls_last(name) for name in dimension.identity]
    keyed_df, row_count = number_rows(
        members,
        sort_order,
        dimension.key,
        after=existing_index.last_key if existing_index else 0,
    )
    entries = keyed_df.select(NATURAL_KEY_COLUMN, dimension.key)
    get_hot_keys = partial(hot_keys_by_count, keyed_df, [NATURAL_KEY_COLUMN], "count")
    index = (
        existing_index.extended(entries, row_count)
        if existing_index
        else KeyIndex(
            dimension, entries, row_count, last_key=row_count, hot=get_hot_keys
        )
    )
    return NewMembers(keyed_df.select(*dimension.schema.names), row_count, index)


def build_dimension(sales: DataFrame, dimension: Dimension) -> NewMembers:
    """Build one dimension from conformed `sales`, with surrogate keys starting at 1."""
    parent_index = (
        build_dimension(sales, dimension.parent).index if dimension.parent else None
    )
    return assign_surrogate_keys(sales, dimension, parent_index)


def index_dimensions(
    spark: SparkSession,
    make_index: Callable[[Dimension, KeyIndex | None], KeyIndex],
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> list[KeyIndex]:
    """Call `make_index(dimension, parent_index)` for all dimensions concurrently, parents before their children."""

    def index_hierarchy(dimension: Dimension) -> dict[Dimension, KeyIndex]:
        ancestor_indexes = index_hierarchy(dimension.parent) if dimension.parent else {}
        return {
            **ancestor_indexes,
            dimension: make_index(dimension, ancestor_indexes.get(dimension.parent)),
        }

    parents = {dimension.parent for dimension in dimensions}
    leaves = [dimension for dimension in dimensions if dimension not in parents]
    return [
        index
        for indexes in map_concurrently(spark, index_hierarchy, leaves).values()
        for index in indexes.values()
    ]


def _with_calendar_columns(dates: DataFrame) -> DataFrame:
    return dates.withColumns(
        {
            "year": F.year("sale_date"),
            "month": F.month("sale_date"),
            "day": F.day("sale_date"),
            "quarter": F.quarter("sale_date"),
            "day_of_week": F.get(F.lit(WEEKDAYS), F.weekday("sale_date")),
        }
    )
