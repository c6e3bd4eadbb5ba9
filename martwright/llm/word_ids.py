"""Encode a corpus as word ids, assigned in descending order of frequency.

The vocabulary grows with the corpus, so it stays in a table and is never broadcast. Texts are batched into *blocks* of
a few megabytes, and only each block's distinct words are joined to the vocabulary. This avoids skew, since even the
most frequent word has only one row per block. Because ids are ordered by frequency, a word's count is a step function
of its id with fewer than sqrt(2 N) steps for N tokens, which gives tasks all the unigram statistics they need.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.parcels import to_single_row_batch, pack, unpack_messages
from martwright.llm.scratch import store, stored_briefly
from martwright.llm.tasks import map_texts
from martwright.llm.words import tokenise_whitespace
from martwright.operators.ordering import number_rows
from martwright.runtime import materialize_with_metrics

UNKNOWN_ID = 0
BLOCK_BYTES = 8 << 20

_END_HASH = 0
_TEXTS_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>"


@dataclass(frozen=True)
class WordCounts:
    """Distinct word counts in descending order, the number of `words` with each count, and the end-of-text id."""

    counts: np.ndarray
    words: np.ndarray
    end_id: int

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.words)

    @property
    def size(self) -> int:
        return int(self.words.sum())

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id, or 0 for `UNKNOWN_ID`."""
        return np.append(0, self.counts)[
            np.searchsorted(np.append(UNKNOWN_ID, self.words.cumsum()), ids)
        ]


@dataclass(frozen=True)
class EncodedCorpus:
    """One row per `block`, holding the `doc_ids`, `training` flags, `lengths` and concatenated `tokens` of its texts."""

    blocks: DataFrame
    tokens: int


@dataclass(frozen=True)
class Vocabulary:
    """A table with the `id` and `count` of each training `word`, keyed by its 64-bit hash."""

    table: DataFrame
    counts: WordCounts

    @classmethod
    def of(cls, df: DataFrame) -> Vocabulary:
        end_id = F.max(
            F.when(F.col("word") == _END_HASH, F.col("id")).otherwise(UNKNOWN_ID)
        )
        histogram = (
            df.groupBy("count")
            .agg(F.count("*"), end_id)
            .toArrow()
            .sort_by([("count", "descending")])
        )
        counts, num_words, end_ids = (column.to_numpy() for column in histogram)
        return cls(
            df, WordCounts(counts, num_words, int(end_ids.max(initial=UNKNOWN_ID)))
        )

    def encode(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> EncodedCorpus:
        """Encode new documents with this vocabulary."""
        with stored_briefly(
            _tokenise_into_blocks(docs, F.lit(False), block_bytes, id_column, text)
        ) as blocks_df:
            return _map_to_vocabulary_ids(blocks_df, self.table)


def encode_corpus(
    docs: DataFrame,
    training: Column,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> tuple[Vocabulary, EncodedCorpus]:
    """Build a vocabulary from the documents where `training` is true, then encode all documents. Scans `docs` once.

    Each text is split by `tokenise_whitespace` and gets an end-of-text token, so a null or empty text has one token.
    """
    with stored_briefly(
        _tokenise_into_blocks(docs, training, block_bytes, id_column, text)
    ) as blocks_df:
        counts_df = blocks_df.select(F.inline(F.arrays_zip("words", "counts"))).where(
            "counts > 0"
        )
        totals_df = store(
            counts_df.groupBy(F.col("words").alias("word")).agg(
                F.sum("counts").alias("count")
            )
        )
        vocabulary = Vocabulary.of(
            number_rows(totals_df, [F.desc("count"), "word"], "id", keep=store).rows
        )
        return vocabulary, _map_to_vocabulary_ids(blocks_df, vocabulary.table)


def _tokenise_into_blocks(
    docs: DataFrame, training: Column, block_bytes: int, id_column: str, text: str
) -> DataFrame:
    df = docs.select(
        F.col(id_column).cast("bigint"), training.eqNullSafe(True), text
    ).toDF("id", "training", "text")
    schema = (
        f"{_TEXTS_SCHEMA}, tokens binary, words array<bigint>, counts array<bigint>"
    )
    return map_texts(df, _tokenise_block, schema, block_bytes).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _tokenise_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenise a batch into a single row, with tokens dictionary-encoded as indices into its distinct words."""
    words = tokenise_whitespace(docs["text"])
    codes, unique_hashes = pd.factorize(
        np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_HASH)
    )
    lengths = words.counts + 1
    counts = np.bincount(
        codes[np.repeat(docs["training"].to_numpy(False), lengths)],
        minlength=len(unique_hashes),
    )
    return to_single_row_batch(
        doc_ids=docs["id"],
        training=docs["training"],
        lengths=lengths,
        tokens=pack([codes]),
        words=unique_hashes,
        counts=counts,
    )


def _map_to_vocabulary_ids(
    blocks_df: DataFrame, vocabulary_df: DataFrame
) -> EncodedCorpus:
    def encode_block(block: pa.Table, id_lookup: pa.Table) -> pa.Table:
        (codes,) = unpack_messages(block["tokens"])
        ids = np.full(codes.max() + 1, UNKNOWN_ID)
        ids[id_lookup["place"].to_numpy()] = id_lookup["id"].to_numpy()
        return block.drop_columns("tokens").append_column(
            "tokens", pa.array([pack([ids[codes]])])
        )

    words_df = blocks_df.select("block", F.posexplode("words")).toDF(
        "owner", "place", "word"
    )
    grouped_ids = (
        words_df.join(vocabulary_df.hint("merge"), "word")
        .select("owner", "place", "id")
        .groupBy("owner")
    )
    grouped_texts = blocks_df.drop("words", "counts").groupBy("block")
    encoded_df = grouped_texts.cogroup(grouped_ids).applyInArrow(
        encode_block, f"{_TEXTS_SCHEMA}, block bigint, tokens binary"
    )
    token_count = F.zeroifnull(
        F.sum(F.expr("aggregate(lengths, 0L, (sum, length) -> sum + length)"))
    )
    encoded_df, metrics = materialize_with_metrics(encoded_df, store, size=token_count)
    return EncodedCorpus(encoded_df, metrics["size"])
