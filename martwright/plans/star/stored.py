"""Read access to a stored star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.joins import Salts, find_hot_keys, join_stored
from martwright.operators.key_sets import KeySet, measure_keys
from martwright.plans.star.dimensions import index_dimensions
from martwright.plans.star.lookup import KeyIndex
from martwright.schema import (
    DATE,
    DIMENSIONS,
    FACT_DIMENSIONS,
    FACT_TABLE,
    PRODUCT,
    STAR_SCHEMAS,
    SUPPLIER,
    Dimension,
)
from martwright.sources.tables import TableFolder, TableStore


class Star:
    """The fact table and its dimensions, each loaded lazily.

    Dimension primary keys must be unique and non-null. Referential integrity is not assumed. Opening a partially
    written star schema raises `UnfinishedWriteError`, since its fact table would reference reassigned surrogate keys.
    """

    def __init__(self, tables: TableStore) -> None:
        tables.require_whole(STAR_SCHEMAS)
        self.spark = tables.spark
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}
        self._hot: dict[str, Salts] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        """Open the star schema stored in a directory of Parquet tables."""
        return cls(TableFolder(spark, data_dir))

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._tables.read(name)
        return self._opened[name]

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE)

    def dimension(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return the dimension's key and the given attributes, or all columns if none are given."""
        dimension_df = self.table(dimension.table)
        return (
            dimension_df.select(dimension.key, *attributes)
            if attributes
            else dimension_df
        )

    def linked_members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return the key and attributes of the members used in reports, excluding products with no matching supplier."""
        dimension_df = self.dimension(dimension)
        if dimension.parent:
            dimension_df = self.known(dimension_df, dimension.parent)
        return dimension_df.select(dimension.key, *attributes)

    def known(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Filter to rows whose foreign key matches one of the dimension's `linked_members`."""
        valid_keys = (
            self._linked_product_keys
            if dimension is PRODUCT
            else self._stored_keys[dimension]
        )
        return valid_keys.keep(df, partial(self._hot_keys, dimension))

    def stored(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Filter to rows whose foreign key exists in the dimension, without checking the parent dimension."""
        return self._stored_keys[dimension].keep(df, partial(self._hot_keys, dimension))

    def linked_sales(self, checked_later: Sequence[Dimension] = ()) -> DataFrame:
        """Return the fact rows used in reports, filtered by `known`. The caller must validate `checked_later`."""
        sales_df = self.fact
        for dimension in FACT_DIMENSIONS:
            if dimension not in checked_later:
                sales_df = self.known(sales_df, dimension)
        return sales_df

    def dated_sales(self) -> DataFrame:
        """Inner join the fact table to the date dimension to add `sale_date`. Other foreign keys are not validated."""
        return self.describe_sales(self.fact, DATE, "sale_date")

    def describe(
        self, totals_df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        """Join attributes onto rows already aggregated by the dimension key, dropping unmatched rows."""
        return totals_df.join(self.dimension(dimension, *attributes), dimension.key)

    def describe_sales(
        self, sales_df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        """Like `describe`, but for unaggregated fact rows, where the join key may be skewed."""
        return self.join_members(
            sales_df,
            dimension,
            self.table(dimension.table).select(dimension.key, *attributes),
        )

    def join_members(
        self, df: DataFrame, dimension: Dimension, dimension_df: DataFrame
    ) -> DataFrame:
        """Join to `dimension_df` (one row per key), using a broadcast join if it is small and a salted join if not."""
        return join_stored(
            df, dimension_df, dimension.key, partial(self._hot_keys, dimension)
        )

    def key_indexes(
        self, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> list[KeyIndex]:
        """Build the indexes used to look up each sale's surrogate keys in the stored dimensions."""

        def build_index(
            dimension: Dimension, parent_index: KeyIndex | None
        ) -> KeyIndex:
            return KeyIndex.of_stored(
                dimension, self.dimension(dimension), parent_index
            )

        return index_dimensions(self.spark, build_index, dimensions)

    @cached_property
    def _stored_keys(self) -> dict[Dimension, KeySet]:
        return dict(
            zip(
                DIMENSIONS,
                measure_keys(
                    [self.dimension(dim).select(dim.key) for dim in DIMENSIONS]
                ),
            )
        )

    @cached_property
    def _linked_product_keys(self) -> KeySet:
        return self._stored_keys[PRODUCT].subset(self.linked_members(PRODUCT))

    def _hot_keys(self, dimension: Dimension) -> Salts:
        """Return the dimension's hot keys in the referencing table. One fact table scan covers all its foreign keys."""
        if dimension.key not in self._hot:
            table, dimensions = (
                (PRODUCT.table, [SUPPLIER])
                if dimension is SUPPLIER
                else (FACT_TABLE, FACT_DIMENSIONS)
            )
            self._hot.update(
                find_hot_keys(
                    self.table(table), {dim.key: [dim.key] for dim in dimensions}
                )
            )
        return self._hot[dimension.key]
