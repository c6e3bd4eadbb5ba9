"""Many-to-one joins that handle skewed join keys.

This is the only module that uses broadcast hints, and only for tables whose size it has checked. Above the broadcast
limit, both sides are shuffled and hot keys are salted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from martwright.functions.text import quoted
from martwright.runtime import materialize_with_metrics, shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.martwright.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Maps the hash of each hot key value to its number of salt buckets.
Salts = Mapping[int, int]
# Lazily computes a join key's `Salts`. Called only if the join needs a shuffle.
HotKeys = Callable[[], Salts]

_SALT = "_salt"
_CELL_BYTES = 8
_SAMPLE_FRACTION = 0.01
# Salt buckets hash to arbitrary partitions, so they must be small to keep the partitions balanced.
_SPLITS_PER_PARTITION = 32


@dataclass(frozen=True)
class Lookup:
    """The unique-key side of a join, with upper bounds on its row count and the bytes in its variable-width columns."""

    rows: DataFrame
    size: int
    varying_bytes: int = 0

    @classmethod
    def measured(cls, df: DataFrame) -> Lookup:
        """Checkpoint `df` and measure its size in the same pass."""
        lengths = [
            F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
            for field in df.schema
            if not isinstance(field.dataType, NumericType | DateType | BooleanType)
        ]
        varying_bytes = F.zeroifnull(F.sum(sum(lengths, start=F.lit(0))))
        df, metrics = materialize_with_metrics(
            df, size=F.count("*"), varying_bytes=varying_bytes
        )
        return cls(df, **metrics)

    def renamed(self, *names: str) -> Lookup:
        return replace(self, rows=self.rows.toDF(*names))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the lookup is within the broadcast limit. Always false if Spark's auto-broadcast is disabled."""
        spark = self.rows.sparkSession
        limit = int(
            spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        fixed_bytes = self.size * _CELL_BYTES * (len(self.rows.columns) + 1)
        return (
            fixed_bytes + self.varying_bytes <= limit
            and _broadcast_threshold(spark) >= 0
        )

    @property
    def side(self) -> DataFrame:
        """The rows with a join hint: broadcast if they fit, sort-merge otherwise. Does not handle hot keys."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def join_lookup(
    df: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join `df` many-to-one to `lookup`, using a broadcast join if it fits and a salted join otherwise.

    If `lookup` is too large to broadcast and `hot_keys` is not given, `df` is read once more to detect its hot keys.
    """
    if lookup.fits_broadcast:
        return df.join(lookup.side, list(on), how)
    salts = hot_keys() if hot_keys else find_hot_keys(df, {"key": on})["key"]
    return join_salted(df, lookup.side, on, salts, how)


def join_stored(
    df: DataFrame, table: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Inner-join like `join_lookup`, but to columns of a stored table, whose size Spark knows from its files."""
    return (
        df.join(table, key)
        if spark_would_broadcast(table)
        else join_salted(df, table, [key], hot_keys())
    )


def spark_would_broadcast(table: DataFrame) -> bool:
    """Return whether the files behind `table` are within Spark's auto-broadcast threshold. Does not trigger a job."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= _broadcast_threshold(table.sparkSession)


def find_hot_keys(
    df: DataFrame, keys: Mapping[str, Sequence[Column | str]]
) -> dict[str, Salts]:
    """For each named key, return salt counts for the values that would each fill at least half a shuffle partition.

    Values are counted in one pass over a sample, and get salt buckets in proportion to their count. A key can have at
    most two hot values per partition. The salts only affect how `join_salted` distributes rows across tasks, never the
    join result.
    """
    hashes = df.sample(_SAMPLE_FRACTION, seed=0).select(
        *(F.xxhash64(*key).alias(name) for name, key in keys.items())
    )
    return _compute_salts(
        hashes.unpivot([], None, "name", "hash").groupBy("name", "hash").count(),
        list(keys),
    )


def hot_keys_by_count(counts: DataFrame, on: Sequence[str], count: str) -> Salts:
    """Find hot keys from precomputed `counts`, one row per key value, avoiding the sampling pass of `find_hot_keys`."""
    return _compute_salts(
        counts.select(F.lit("key"), F.xxhash64(*on), count).toDF(
            "name", "hash", "count"
        ),
        ["key"],
    )["key"]


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salts: Salts,
    how: str = "inner",
) -> DataFrame:
    """Join two large tables on a key that is unique in `lookup`, salting hot keys to spread them across tasks.

    A row's salt is a hash of its content and its input partition ID. This spreads even duplicate rows and, unlike a
    random salt, is deterministic across task retries. Only the `lookup` rows with hot keys are replicated.
    """
    if not salts:
        return df.join(lookup, list(on), how)
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in salts.items():
        hashes_by_salt_count[count].append(str(hash_value))
    cases = (
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_salt_count.items()
    )
    salt_count = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    salt = F.pmod(F.hash(F.spark_partition_id(), *map(quoted, df.columns)), salt_count)
    salted = df.withColumn(_SALT, F.when(salt_count > 1, salt).otherwise(0))
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def with_group_totals(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window over `by` but without moving a whole group into one task.

    Rows with a null in `by` get null aggregates. `df` is read more than once, so it should be a table or a checkpoint.
    """
    groups = df.groupBy(*by).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_lookup(df, Lookup.measured(groups), by, "left")


def _compute_salts(counts: DataFrame, names: Sequence[str]) -> dict[str, Salts]:
    """Compute salt counts from the `count` per `name` and `hash`. All names must be counted over the same rows.

    Salt counts are powers of two, so the join needs only a few CASE branches to look up a row's salt count.
    """
    counts, metrics = materialize_with_metrics(
        counts, total=F.zeroifnull(F.sum("count"))
    )
    rows_per_partition = (
        metrics["total"] / len(names) / shuffle_partitions(counts.sparkSession)
    )
    salts: dict[str, dict[int, int]] = {name: {} for name in names}
    for name, key_hash, count in counts.filter(
        F.col("count") >= rows_per_partition / 2
    ).collect():
        salts[name][key_hash] = 2 ** math.ceil(
            math.log2(count / rows_per_partition * _SPLITS_PER_PARTITION)
        )
    return salts


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
