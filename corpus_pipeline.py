"""Build training sequences from raw documents: filter by quality and toxicity, deduplicate, redact PII and pack.

Each stage takes the session, the previous stage's output, and the table directory that contains the labels. Any model
a stage needs is fitted on its input documents. Every stage except the last preserves the input columns.

When run as a script, it also writes the sequences as shuffled shards and can resume an interrupted run; see `--help`.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.packing import assemble_sequences, pack_documents
from martwright.llm.quality import train_quality_model
from martwright.llm.queries import PACKING_VOCABULARY, SHARDS
from martwright.llm.sanitisation import learn_disclosures, sanitise
from martwright.llm.sharding import assign_shards, write_shards
from martwright.llm.stages import run_stages
from martwright.llm.tables import read_training_labels
from martwright.llm.toxicity import train_toxicity_model
from martwright.llm.vocabularies import read_ranks, vocabulary_path
from martwright.runtime import build_session, new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null and empty texts get the same prediction, as do duplicates."""
    return train_quality_model(
        docs, read_training_labels(spark, sf_dir, "quality")
    ).keep_good(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the toxicity grammar. Null and empty texts pass; duplicates get the same prediction."""
    return train_toxicity_model(
        docs, read_training_labels(spark, sf_dir, "toxic")
    ).keep_harmless(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Texts without words are never duplicates."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that disclose them, and update `n_chars` for changed texts. Keeps all rows."""
    input_df = docs.select("doc_id", "text", F.struct("*").alias("given"))
    length = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("given")["n_chars"]
    )
    updated_columns = {"text": F.col("text"), "n_chars": length}
    columns = [
        updated_columns.get(name, F.col("given")[name]).alias(name)
        for name in docs.columns
    ]
    return sanitise(input_df, learn_disclosures(docs)).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack the ids into segments of 1,024-token sequences. A null or empty text is one token."""
    return pack_documents(docs, read_ranks(vocabulary_path(PACKING_VOCABULARY)))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_originals),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, passing results between stages as Parquet in shared storage."""
    return run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "corpus"))[
        "packing"
    ]


def write_training_set(
    spark: SparkSession,
    corpus_dir: str,
    work_dir: str,
    output: str,
    shards: int,
    seed: int = 0,
) -> dict[str, int]:
    """Write a corpus to the new directory `output` as shuffled shards of padded sequences.

    Returns the row count after each stage. Stages that a previous run completed in `work_dir` are skipped.
    """
    assembly_stage = (
        "sequences",
        lambda spark, segments, corpus_dir: assemble_sequences(segments),
    )
    stage_outputs = run_stages(spark, [*STAGES, assembly_stage], corpus_dir, work_dir)
    write_shards(
        assign_shards(stage_outputs["sequences"], shards, ["sequence_id"], seed), output
    )
    return {name: df.count() for name, df in stage_outputs.items()}


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "work_dir",
        help="a shared folder for each stage's result; name it again to go on after a stop",
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument("--shards", type=int, default=SHARDS)
    parser.add_argument(
        "--seed", type=int, default=0, help="selects the order of the sequences"
    )
    arguments = vars(parser.parse_args())
    with build_session("corpus pipeline") as spark:
        for name, row_count in write_training_set(spark, **arguments).items():
            print(f"{name:20}{row_count:>15,} rows")


if __name__ == "__main__":
    main()
