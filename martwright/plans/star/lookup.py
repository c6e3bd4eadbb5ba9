"""Look up dimension surrogate keys for sales.

A dimension member is identified by its full attribute tuple, using null-safe equality. Joining on those tuples would
repeatedly shuffle hundreds of bytes of text per row, so each tuple is first hashed to a fixed-width join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import FINGERPRINT_BYTES, fingerprint
from martwright.operators.joins import (
    HotKeys,
    Lookup,
    find_hot_keys,
    hot_keys_by_count,
    join_lookup,
    join_salted,
)
from martwright.runtime import materialize_with_metrics, materialize_with_count
from martwright.schema import DATE, Dimension

NATURAL_KEY_COLUMN = "_member"


def build_natural_key(dimension: Dimension) -> Column:
    """Build a dimension's natural key expression over conformed sales. A product's key includes its supplier's.

    Dates are not hashed, so a null date never matches.
    """
    if dimension is DATE:
        return F.col("sale_date")
    attribute_hash = fingerprint(dimension.attributes)
    return (
        F.concat(attribute_hash, build_natural_key(dimension.parent))
        if dimension.parent
        else attribute_hash
    )


@dataclass(frozen=True)
class KeyIndex:
    """A dimension's natural-to-surrogate key mapping, with its entry count and last assigned key.

    An index built directly from sales also provides `hot`, which returns the hot keys in those sales.
    """

    dimension: Dimension
    entries: DataFrame
    size: int
    last_key: int = 0
    hot: HotKeys | None = None

    @classmethod
    def of_stored(
        cls,
        dimension: Dimension,
        dimension_df: DataFrame,
        parent_index: KeyIndex | None = None,
    ) -> KeyIndex:
        """Index a stored dimension. Duplicate natural keys resolve to the lowest surrogate key to avoid join fan-out."""
        key = dimension.key
        natural_key = build_natural_key(dimension)
        if dimension.parent:
            dimension_df = dimension_df.select(
                key,
                dimension.parent.key,
                fingerprint(dimension.attributes).alias("own"),
            )
            dimension_df = join_lookup(
                dimension_df, parent_index.lookup, [dimension.parent.key], "left"
            )
            natural_key = F.concat("own", NATURAL_KEY_COLUMN)
        entries = dimension_df.groupBy(natural_key.alias(NATURAL_KEY_COLUMN)).agg(
            F.min(key).alias(key), F.max(key).alias("highest")
        )
        entries, metrics = materialize_with_metrics(
            entries, size=F.count("*"), last_key=F.zeroifnull(F.max("highest"))
        )
        return cls(dimension, entries.drop("highest"), **metrics)

    @property
    def lookup(self) -> Lookup:
        """The entries as a `Lookup`, with a byte-size bound that is independent of attribute length."""
        hashes_per_key = 2 if self.dimension.parent else 1
        return Lookup(
            self.entries, self.size, self.size * hashes_per_key * FINGERPRINT_BYTES
        )

    def narrowed(self, sales: DataFrame) -> KeyIndex:
        """Prune this index to the keys in a small batch of conformed sales if it is too large to broadcast."""
        if self.lookup.fits_broadcast:
            return self
        batch_keys = Lookup.measured(
            sales.groupBy(
                build_natural_key(self.dimension).alias(NATURAL_KEY_COLUMN)
            ).count()
        )
        entries, row_count = materialize_with_count(
            self.entries.join(batch_keys.side, NATURAL_KEY_COLUMN, "left_semi")
        )
        return replace(
            self,
            entries=entries,
            size=row_count,
            hot=partial(
                hot_keys_by_count, batch_keys.rows, [NATURAL_KEY_COLUMN], "count"
            ),
        )

    def extended(self, new_entries: DataFrame, row_count: int) -> KeyIndex:
        """Return a new index with `row_count` entries appended, whose keys must continue from `last_key`."""
        return KeyIndex(
            self.dimension,
            self.entries.unionByName(new_entries),
            self.size + row_count,
            self.last_key + row_count,
        )


def look_up_keys(
    sales: DataFrame, indexes: Sequence[KeyIndex], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns of each conformed sale plus its surrogate key from each index, or null if unmatched.

    Indexes within the broadcast threshold are joined during the scan. Each larger index requires a shuffle of the
    projected sales, with hot keys salted. If an index does not provide its hot keys, an extra scan detects them.
    """
    indexes_by_column = {f"_{index.dimension.name}": index for index in indexes}
    natural_keys = {
        column: build_natural_key(index.dimension)
        for column, index in indexes_by_column.items()
    }
    shuffle_indexes = {
        column: index
        for column, index in indexes_by_column.items()
        if not index.lookup.fits_broadcast
    }
    salts = {
        column: index.hot() for column, index in shuffle_indexes.items() if index.hot
    }
    if keys_to_profile := {
        column: [natural_keys[column]]
        for column in shuffle_indexes
        if column not in salts
    }:
        salts.update(find_hot_keys(sales, keys_to_profile))

    keyed_df = sales.select(
        *keep,
        *(natural_key.alias(column) for column, natural_key in natural_keys.items()),
    )
    for column in sorted(
        indexes_by_column, key=lambda column: column in shuffle_indexes
    ):
        lookup = indexes_by_column[column].lookup.renamed(
            column, indexes_by_column[column].dimension.key
        )
        keyed_df = join_salted(
            keyed_df, lookup.side, [column], salts.get(column, {}), "left"
        ).drop(column)
    return keyed_df
