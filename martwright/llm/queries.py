"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Text and token id outputs are reported as checksums so that results can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.bpe import decode_ids, encode_texts
from martwright.llm.identifiers import IDENTIFIER_KINDS
from martwright.llm.katz import KatzModel
from martwright.llm.near_duplicates import find_near_duplicate_groups
from martwright.llm.neighbours import NeighbourIndex
from martwright.llm.packing import pack_documents
from martwright.llm.pivot_search import top_inner_products
from martwright.llm.quality import QUALITY_THRESHOLD, train_quality_model
from martwright.llm.sanitisation import learn_disclosures, sanitise
from martwright.llm.sharding import assign_shards
from martwright.llm.tables import (
    LABEL_FOLDS,
    is_held_out,
    read_documents,
    read_embeddings,
    read_texts,
    read_training_labels,
)
from martwright.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from martwright.llm.vectors import is_finite
from martwright.llm.vocabularies import TOKEN_ID_DTYPE, read_ranks, vocabulary_path
from martwright.llm.word_ids import encode_corpus

PACKING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
NGRAM_ORDER = 2
TEXT_FOLDS = 5
SHARDS = 40
# Storage overhead per record, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_documents(spark, sf_dir), read_ranks(vocabulary_path(PACKING_VOCABULARY))
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards of equal row count and return each document's shard, slot, size and checksum."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return assign_shards(docs, SHARDS, ["doc_id", F.xxhash64("text")]).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of the token ids and the decoded bytes."""
    ranks = read_ranks(vocabulary_path(ENCODING_VOCABULARY))
    return decode_ids(encode_texts(read_texts(spark, sf_dir), ranks), ranks).select(
        "doc_id",
        F.expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality probability from a classifier trained with a third of the labels held out."""
    docs = read_texts(spark, sf_dir)
    model = train_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return _predictions(model.score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a grammar model trained with a third of the labels held out."""
    docs = read_texts(spark, sf_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _predictions(model.score(docs), TOXICITY_THRESHOLD)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, a checksum of their spans, and all sanitised spans."""
    docs = read_texts(spark, sf_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(docs, learn_disclosures(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model and a unigram baseline.

    One fifth of the documents are held out from training.
    """
    held_out = is_held_out(TEXT_FOLDS)
    vocabulary, corpus = encode_corpus(read_texts(spark, sf_dir), training=~held_out)
    scores = KatzModel.train(vocabulary, corpus, NGRAM_ORDER).score(corpus)
    train_tokens = F.lit(vocabulary.counts.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return find_near_duplicate_groups(read_texts(spark, sf_dir))


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 20 inner product matches for every twentieth embedding, quantised in steps of 1/64."""
    finite_df = read_embeddings(spark, sf_dir).filter(is_finite("embedding"))
    quantised_df = finite_df.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    )
    return top_inner_products(
        quantised_df.filter("vec_id % 20 = 0"), quantised_df, k=20
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and return the 10 nearest neighbours found for every hundredth embedding."""
    embeddings = read_embeddings(spark, sf_dir)
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def _predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
