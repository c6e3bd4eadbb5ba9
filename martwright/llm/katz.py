"""An n-gram language model with Katz backoff (Katz, 1987), trained on all n-grams of a corpus of any size.

    P(w | h) = discounted count(h w) / total(h)        if h w was seen,
             = backoff(h) * P(w | h without its first word)   otherwise.

Low counts use Good-Turing discounting, and `backoff(h)` redistributes exactly the discounted mass to unseen words. The
discounted unigram mass goes to the unknown token. Each document is left-padded with end-of-text tokens.

For each order from 2 up, the model stores an n-gram table and a context table. Both are hash-partitioned on the full
key, so frequent words do not skew the buckets. Scoring a block of documents sends its distinct keys to their buckets as
lookup requests, receives the entries in the same order, and evaluates the recursion locally for every token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.parcels import (
    FAN_OUT,
    MESSAGES_SCHEMA,
    REQUESTS_SCHEMA,
    Columns,
    Route,
    to_single_row_batch,
    distinct_keys,
    find_keys,
    pack,
    build_responses,
    sum_by_key,
    unpack_messages,
)
from martwright.llm.scratch import store
from martwright.llm.word_ids import UNKNOWN_ID, EncodedCorpus, Vocabulary, WordCounts
from martwright.runtime import materialize_with_metrics

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
BUCKET_TOKENS = 1_500_000

_BUCKETS_SCHEMA = "bucket bigint, records binary"
# Table n holds the counts of the n-grams, and table -n the totals and backoff weights of their contexts.
_TABLES_SCHEMA = f"{_BUCKETS_SCHEMA}, table bigint"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

_Entries = Mapping[int, Columns]


def good_turing_discounts(counts_of_counts: list[int]) -> list[float]:
    """Return the amount to subtract from each count from 1 to `MAX_DISCOUNTED_COUNT`.

    `counts_of_counts` gives the number of n-grams that occur once, twice and so on. The cutoff is lowered until every
    discount ratio is strictly between 0 and 1. If the corpus is too small even for a cutoff of 2, each discount is 0.5.
    """
    n = [0, *counts_of_counts]
    for k in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if all(n[1 : k + 1]) and (correction := (k + 1) * n[k + 1] / n[1]) < 1:
            ratios = [
                ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
                for r in range(1, k + 1)
            ]
            if all(0 < ratio < 1 for ratio in ratios):
                return [r * (1 - ratio) for r, ratio in enumerate(ratios, 1)] + [
                    0.0
                ] * (MAX_DISCOUNTED_COUNT - k)
    return [0.5] * MAX_DISCOUNTED_COUNT


@dataclass(frozen=True)
class _Estimator:
    """Model state shipped to every task: the unigram counts and the discounts for each order."""

    words: WordCounts
    discounts: tuple[list[float], ...]

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self.discounts[order - 1], 0.0]).take(
            counts, mode="clip"
        )

    def probabilities(self, ngrams: Columns, entries: _Entries) -> np.ndarray:
        """Compute P(last word | context) for each n-gram from the entries for its suffixes and their contexts."""
        order = len(ngrams)
        if order == 1:
            return self._of_words(ngrams[0])
        (counts,), (totals, backoffs) = entries[order], entries[-order]
        backoff_probs = np.where(totals > 0, backoffs, 1.0) * self.probabilities(
            ngrams[1:], entries
        )
        return np.divide(
            counts - self.discount(order, counts),
            totals,
            out=backoff_probs,
            where=counts > 0,
        )

    def _of_words(self, ids: np.ndarray) -> np.ndarray:
        total, unseen_mass = _reserve_unseen_mass(
            self.words.tokens, self.discount(1, self.words.counts) @ self.words.words
        )
        counts = self.words.of(ids)
        return (
            np.where(ids == UNKNOWN_ID, unseen_mass, counts - self.discount(1, counts))
            / total
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: a vocabulary, per-order discounts, and tables partitioned into `buckets` buckets each.

    `fan_out` configures the `Route` to the buckets and does not affect scores.
    """

    vocabulary: Vocabulary
    discounts: tuple[list[float], ...]
    tables: DataFrame
    buckets: int
    fan_out: int = FAN_OUT

    @classmethod
    def train(
        cls,
        vocabulary: Vocabulary,
        corpus: EncodedCorpus,
        order: int,
        bucket_tokens: int = BUCKET_TOKENS,
        fan_out: int = FAN_OUT,
    ) -> KatzModel:
        """Train on all n-grams in the corpus's training documents. If there are none, every token has probability 1."""
        unigrams = vocabulary.counts
        spark = corpus.blocks.sparkSession
        counts_of_counts = [
            int(unigrams.words[unigrams.counts == r].sum())
            for r in range(1, MAX_DISCOUNTED_COUNT + 2)
        ]
        empty_df = spark.createDataFrame([], _TABLES_SCHEMA).limit(0)
        model = cls(
            vocabulary,
            (good_turing_discounts(counts_of_counts),),
            empty_df,
            unigrams.tokens // bucket_tokens + 1,
            fan_out,
        )
        while len(model.discounts) < order:
            model = model._one_order_higher(corpus)
        return model

    def score(
        self, corpus: EncodedCorpus, bucket_tokens: int = BUCKET_TOKENS
    ) -> DataFrame:
        """Return each document's `doc_id`, `n_tokens`, `n_known` and `score`, the log10 probability of its full text.

        `base_score` is the log10 probability under a unigram model with add-0.5 smoothing. A null or empty text is
        scored as a single end-of-text token. Each input row produces one output row, even if its id is null or
        duplicated. An empty corpus produces no rows.
        """
        unigrams = self.vocabulary.counts
        order = len(self.discounts)

        def sum_by_document(
            block: pa.RecordBatch, ngrams: Columns, probabilities: np.ndarray
        ) -> pa.RecordBatch:
            lengths = block["lengths"].flatten().to_numpy()
            counts = unigrams.of(ngrams[-1])
            base_probs = (counts + 0.5) / (unigrams.tokens + 0.5 * (unigrams.size + 1))
            token_metrics = (
                (counts > 0).astype(np.int64),
                np.log10(base_probs),
                np.log10(probabilities),
            )
            sums = [
                np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
                for values in token_metrics
            ]
            names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            return pa.record_batch([block["doc_ids"].flatten(), lengths, *sums], names)

        num_replicas = max(corpus.tokens // (self.buckets * bucket_tokens), 1)
        get_ngrams = partial(_extract_ngrams, order=order, end_id=unigrams.end_id)
        return self._evaluate(
            corpus.blocks, get_ngrams, sum_by_document, _SCORES_SCHEMA, num_replicas
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.vocabulary.table.write.parquet(f"{path}/vocabulary")
        self.tables.write.partitionBy("table").parquet(f"{path}/tables")
        settings = [(list(self.discounts), self.buckets)]
        schema = "discounts array<array<double>>, buckets bigint"
        self.tables.sparkSession.createDataFrame(settings, schema).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model written by `save`."""
        discounts, num_buckets = spark.read.parquet(f"{path}/settings").first()
        vocabulary = Vocabulary.of(spark.read.parquet(f"{path}/vocabulary"))
        return cls(
            vocabulary,
            tuple(discounts),
            spark.read.schema(_TABLES_SCHEMA).parquet(f"{path}/tables"),
            num_buckets,
        )

    def _one_order_higher(self, corpus: EncodedCorpus) -> KatzModel:
        order = len(self.discounts) + 1
        route = Route.to(self.buckets, self.fan_out)
        ngrams, counts_of_counts = _count_ngrams(
            corpus, order, self.vocabulary.counts.end_id, route
        )
        estimator = _Estimator(
            self.vocabulary.counts,
            (*self.discounts, good_turing_discounts(counts_of_counts)),
        )

        def get_suffixes(bucket: pa.RecordBatch) -> Columns:
            return unpack_messages(bucket["records"])[1:-1]

        def sum_by_context(
            bucket: pa.RecordBatch, _: Columns, lower_order_probs: np.ndarray
        ) -> pa.RecordBatch:
            *context, _, counts = unpack_messages(bucket["records"])
            context_sums = sum_by_key(
                context, [counts, estimator.discount(order, counts), lower_order_probs]
            )
            return route.parcels(*context_sums, _get_block_id(bucket))

        def compute_backoff_weights(messages: pa.Table) -> pa.Table:
            columns = unpack_messages(messages["records"])
            contexts, (counts, unseen_mass, lower_order_mass) = sum_by_key(
                columns[:-3], columns[-3:]
            )
            totals, unseen_mass = _reserve_unseen_mass(counts, unseen_mass)
            records = pack(
                [*contexts, totals, unseen_mass / totals / (1 - lower_order_mass)]
            )
            return pa.table({"bucket": messages["bucket"][:1], "records": [records]})

        sums = self._evaluate(
            ngrams.withColumnRenamed("bucket", "block"),
            get_suffixes,
            sum_by_context,
            MESSAGES_SCHEMA,
        )
        contexts = store(
            route.gather(sums, order - 1).applyInArrow(
                compute_backoff_weights, _BUCKETS_SCHEMA
            )
        )
        tables = self.tables.union(ngrams.select("*", F.lit(order))).union(
            contexts.select("*", F.lit(-order))
        )
        return replace(self, discounts=estimator.discounts, tables=tables)

    def _evaluate(
        self,
        blocks: DataFrame,
        get_ngrams: Callable[[pa.RecordBatch], Columns],
        finalize: Callable[[pa.RecordBatch, Columns, np.ndarray], pa.RecordBatch],
        schema: str,
        num_replicas: int = 1,
    ) -> DataFrame:
        """Compute n-gram probabilities and apply `finalize` to each block, its n-grams and their probabilities.

        Replicating each bucket `num_replicas` times bounds the lookups per task when the scored corpus is much larger
        than the training corpus.
        """
        estimator = _Estimator(self.vocabulary.counts, self.discounts)
        route = Route.to(self.buckets, self.fan_out)

        def evaluate_unigrams(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ngrams = get_ngrams(block)
            yield finalize(block, ngrams, estimator.probabilities(ngrams, {}))

        def build_requests(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for table_id, keys in _keys_by_table(get_ngrams(block)).items():
                yield route.requests(keys, _get_block_id(block), table_id)

        def evaluate_ngrams(block: pa.Table, responses: pa.Table) -> pa.Table:
            (block,) = block.combine_chunks().to_batches()
            ngrams = get_ngrams(block)
            entries = {
                table_id: route.values(
                    keys, responses.filter(responses["table"].to_numpy() == table_id)
                )
                for table_id, keys in _keys_by_table(ngrams).items()
            }
            return pa.table(
                finalize(block, ngrams, estimator.probabilities(ngrams, entries))
            )

        if len(self.discounts) == 1:
            return _map_rows(blocks, evaluate_unigrams, schema)
        responses = route.replies(
            _map_rows(blocks, build_requests, REQUESTS_SCHEMA),
            self.tables,
            _lookup_requests,
            num_replicas,
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(evaluate_ngrams, schema)
        )


def _count_ngrams(
    corpus: EncodedCorpus, order: int, end_id: int, route: Route
) -> tuple[DataFrame, list[int]]:
    """Return the table of training n-gram counts, and the number of n-grams that occur once, twice and so on."""

    def count_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_training = np.repeat(
            block["training"].flatten().to_numpy(False),
            block["lengths"].flatten().to_numpy(),
        )
        keys, inverse = distinct_keys(
            [column[is_training] for column in _extract_ngrams(block, order, end_id)]
        )
        yield route.parcels(keys, [np.bincount(inverse)], _get_block_id(block))

    def count_bucket(messages: pa.Table) -> pa.Table:
        *keys, counts = unpack_messages(messages["records"])
        keys, (counts,) = sum_by_key(keys, [counts])
        histogram = np.bincount(
            counts[counts <= MAX_DISCOUNTED_COUNT + 1],
            minlength=MAX_DISCOUNTED_COUNT + 2,
        )
        bucket_counts = pa.table(
            to_single_row_batch(records=pack([*keys, counts]), rare=histogram)
        )
        return bucket_counts.add_column(0, "bucket", messages["bucket"][:1])

    messages = _map_rows(corpus.blocks.drop("doc_ids"), count_block, MESSAGES_SCHEMA)
    table = route.gather(messages, order).applyInArrow(
        count_bucket, f"{_BUCKETS_SCHEMA}, rare array<bigint>"
    )
    histogram = F.array(
        *(
            F.zeroifnull(F.sum(F.col("rare")[count]))
            for count in range(1, MAX_DISCOUNTED_COUNT + 2)
        )
    )
    table, metrics = materialize_with_metrics(table, store, counts_of_counts=histogram)
    return table.drop("rare"), list(metrics["counts_of_counts"])


def _get_block_id(block: pa.RecordBatch) -> int:
    return block["block"][0].as_py()


def _extract_ngrams(block: pa.RecordBatch, order: int, end_id: int) -> Columns:
    """Return the n-gram ending at each token in a block."""
    columns = unpack_messages(block["tokens"])
    doc_starts = lengths_to_offsets(block["lengths"].flatten().to_numpy())[:-1]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][doc_starts] = end_id
    return columns


def _keys_by_table(ngrams: Columns) -> dict[int, Columns]:
    orders = range(2, len(ngrams) + 1)
    return {order: ngrams[-order:] for order in orders} | {
        -order: ngrams[-order:-1] for order in orders
    }


def _lookup_requests(
    key: tuple[pa.Scalar, ...], requests: pa.Table, stored: pa.Table
) -> pa.Table:
    """Replace the keys in each request with their stored values, using zeros for missing keys."""

    def lookup_values(keys: Columns) -> Columns:
        key_width = len(keys)
        value_width = 1 if key[0].as_py() > 0 else 2
        columns = (
            unpack_messages(stored["records"])
            if len(stored)
            else [np.empty(0, np.int64)] * (key_width + value_width)
        )
        indices = find_keys(columns[:key_width], keys)
        return [
            np.append(column, default)[indices]
            for column, default in zip(columns[key_width:], (0, 0.0))
        ]

    return build_responses(requests, lookup_values)


def _reserve_unseen_mass(
    total: np.ndarray, unseen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount for unseen words to contexts with no discounted counts, which would otherwise leave no mass."""
    return total + (unseen_mass == 0), unseen_mass + (unseen_mass == 0)


def _map_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from func(batch[i : i + 1])

    return df.mapInArrow(apply_per_row, schema)
