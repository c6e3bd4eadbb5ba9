"""Key existence checks that avoid shuffling the rows being checked.

Surrogate keys are sequential, so even a key set far too large to broadcast is usually a range with few or no gaps. The
range is pushed down as a scan filter, and only the gaps, whose count is known, need a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import union_all
from martwright.operators.joins import HotKeys, Lookup, join_lookup


@dataclass(frozen=True)
class KeySet:
    """A single column of unique, non-null integer keys. If `span` (min, max) is set, `keys.size` must be exact."""

    keys: Lookup
    span: tuple[int, int] | None = None

    def keep(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Filter `df` to the rows whose key is in this set, matching on the column of the same name."""
        (key,) = self.keys.rows.columns
        if self.span:
            low, high = self.span
            df = df.filter(F.col(key).between(low, high))
            missing_count = high - low + 1 - self.keys.size
            if missing_count == 0:
                return df
            if 0 < missing_count < self.keys.size and not self.keys.fits_broadcast:
                missing_keys = (
                    df.sparkSession.range(low, high)
                    .toDF(key)
                    .join(self.keys.rows, key, "left_anti")
                )
                return join_lookup(
                    df,
                    Lookup(missing_keys, missing_count),
                    [key],
                    "left_anti",
                    hot_keys,
                )
        return join_lookup(df, self.keys, [key], "left_semi", hot_keys)

    def subset(self, keys: DataFrame) -> KeySet:
        """Build a `KeySet` from a subset of these keys, measuring it only if it may be too large to broadcast."""
        bounded = Lookup(keys, self.keys.size)
        return KeySet(bounded) if bounded.fits_broadcast else measure_keys([keys])[0]


def measure_keys(key_dfs: Sequence[DataFrame]) -> list[KeySet]:
    """Build a `KeySet` for each single-column DataFrame, computing all counts and ranges in one query."""
    keys = union_all(
        df.toDF("key").withColumn("place", F.lit(index))
        for index, df in enumerate(key_dfs)
    )
    key_sets = [KeySet(Lookup(df, 0)) for df in key_dfs]
    for index, size, low, high in (
        keys.groupBy("place").agg(F.count("key"), F.min("key"), F.max("key")).collect()
    ):
        key_sets[index] = KeySet(Lookup(key_dfs[index], size), (low, high))
    return key_sets
