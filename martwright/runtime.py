"""Spark runtime helpers for sessions, shared storage, materializing intermediate results and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")
PersistFn = Callable[[DataFrame], DataFrame]

# These settings tune performance only and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Whole-stage codegen makes a stage over all 50 raw columns about three times slower.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run many short queries, so avoid per-query remote class lookups, recompilation and call site capture.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# An aggregation hash table with this many narrow groups uses about 100 MB.
_GROUPS_PER_TASK = 1_000_000

_checkpoint_setup_lock = threading.Lock()


class SizedDataFrame(NamedTuple):
    """A DataFrame that is cheap to reread, with its row count or an upper bound on it."""

    rows: DataFrame
    size: int


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with SQL config overrides, leaving concurrent jobs in `spark` unaffected."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 1),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_aggregation(
    rows: DataFrame, max_groups: int, *keys: str
) -> DataFrame:
    """Repartition by `keys` into enough partitions to aggregate up to `max_groups` groups.

    Spark sizes a shuffle by compressed bytes and caps it at the configured partition count, so by default each task's
    hash table grows with the input.
    """
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        shuffle_partitions(rows.sparkSession),
    )
    return rows.repartition(
        max(parallelism, math.ceil(max_groups / _GROUPS_PER_TASK)), *keys
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="martwright-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory. The result preserves row order and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so later scans can prune columns. Intended for results with one row per sale."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, keep: PersistFn = materialize, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Persist `rows` with `materialize` or `stage`, collecting aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = keep(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, keep: PersistFn = materialize
) -> SizedDataFrame:
    """Persist `rows` with `materialize` or `stage`, counting them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, keep, size=F.count("*"))
    return SizedDataFrame(materialized_df, metrics["size"])


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write `rows` with `write_fn` and return the row count without recomputing the DataFrame."""
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("size")))
    return observation.get["size"]


def map_concurrently(
    spark: SparkSession, fn: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `fn` to independent items concurrently, so that small Spark jobs do not leave the cluster idle.

    Waits for all items to finish, then raises the first exception, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(fn), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent callables with `map_concurrently` and return their results in argument order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
