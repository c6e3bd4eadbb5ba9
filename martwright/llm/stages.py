"""Run the stages of a corpus pipeline in order, resuming interrupted runs from the last completed stage."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession

from martwright.llm.scratch import store
from martwright.llm.tables import read_documents
from martwright.sources.file_system import list_markers, set_marker

log = logging.getLogger(__name__)

# Takes the Spark session, the previous stage's output and the directory of corpus tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    work_dir: str,
) -> dict[str, DataFrame]:
    """Apply the stages to the corpus documents in order and return their Parquet outputs by stage name.

    Each stage attempt writes to a new directory in `work_dir` and sets a completion marker on success. Later runs reuse
    completed outputs that were built from the same input path, so only unfinished work is repeated.
    Nothing is overwritten or deleted. Use a new `work_dir` if the corpus content has changed.
    """
    docs = read_documents(spark, corpus_dir)
    path = corpus_dir
    outputs = {}
    for name, apply_stage in stages:
        marker_dir = (
            f"{work_dir}/{name}/_finished/{xxhash.xxh3_64_hexdigest(path.encode())}"
        )
        completed_attempts = list_markers(spark, marker_dir)
        attempt_id = completed_attempts[0] if completed_attempts else uuid.uuid4().hex
        path = f"{work_dir}/{name}/{attempt_id}"
        if completed_attempts:
            log.info("stage %s is taken over from %s", name, path)
            docs = spark.read.parquet(path)
        else:
            log.info("stage %s writes %s", name, path)
            docs = store(apply_stage(spark, docs, corpus_dir), path)
            set_marker(spark, f"{marker_dir}/{attempt_id}")
        outputs[name] = docs
    return outputs
