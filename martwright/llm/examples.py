"""Sampling of labelled training examples for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import as_text
from martwright.operators.joins import Lookup, join_lookup
from martwright.runtime import materialize

MAX_EXAMPLES = 50_000
_EXAMPLES_PER_SHARD = 2_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, id_col: str, text_col: str
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash and return their documents' `text` and boolean `label`.

    `labels` has the columns `id_col` and `label` (0 or 1). Rows with a null in either are ignored, and an id with
    several labels takes the maximum. Duplicate rows are dropped. The result is checkpointed, with partitioning and
    sort order determined by the ids alone, so training on it produces the same model on any cluster.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col("label").cast("boolean")
    ).dropna()
    id_hash = F.xxhash64("id")
    sample = Lookup.measured(
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(id_hash)
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    num_shards = sample.size // _EXAMPLES_PER_SHARD + 1
    examples = join_lookup(texts, sample, ["id"]).withColumn(
        "shard", F.pmod(id_hash, F.lit(num_shards)).cast("int")
    )
    sorted_examples = (
        examples.repartitionById(num_shards, "shard")
        .distinct()
        .sortWithinPartitions(id_hash, "text")
    )
    return materialize(sorted_examples.select(as_text("text").alias("text"), "label"))
