"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Tokens are words and runs of punctuation. Their n-grams are hashed into a fixed number of features, once by token text
and once by token shape (case, length, repetition). Shape features generalise to out-of-vocabulary words.

The optimiser is FTRL-Proximal (McMahan et al., 2013), distributed by iterative parameter mixing (McDonald, Hall and
Mann, 2010). In each epoch, every shard starts from the shared state and trains on one example at a time, then Spark
averages the shards' states.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from martwright.llm.arrays import logistic, mix64
from martwright.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from martwright.llm.model_files import load_arrays, save_arrays
from martwright.llm.tasks import as_text, broadcast_with_code, sliced_udf, text_slices
from martwright.llm.words import WordSpans, tokenise_lexical

QUALITY_THRESHOLD = 0.5

_BIAS = 0
# Character class of each byte for shape features: 0 lowercase or non-ASCII, 1 uppercase, 2 digit, 3 symbol.
_ASCII_SHAPES = [
    0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
    for c in map(chr, range(128))
]
_BYTE_SHAPES = np.array(_ASCII_SHAPES + [0] * 128)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """A hashing vectoriser that maps n-grams of up to `order` tokens to 2 ** `bits` features."""

    order: int = 2
    bits: int = 18

    def __call__(self, texts: pa.Array) -> SparseRows:
        """Return a length-normalised row per text: the square root of each feature's relative frequency, and a bias."""
        words = tokenise_lexical(texts, signs=True)
        token_hashes = words.hashes()
        num_features = 1 << self.bits
        flat_indices = [np.arange(len(texts)) << self.bits | _BIAS]
        for hashes in (token_hashes, _hash_token_shapes(words, token_hashes)):
            ngrams = hashes
            for offset in range(self.order):
                doc_idx = words.owners[offset:]
                features = (ngrams >> (64 - self.bits)).astype(np.int64).clip(_BIAS + 1)
                flat_indices.append(
                    (doc_idx << self.bits | features)[
                        doc_idx == words.owners[: len(doc_idx)]
                    ]
                )
                ngrams = mix64(ngrams[:-1] * 3 + hashes[offset + 1 :])
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.bits
        features = flat_indices & (num_features - 1)
        frequencies = counts / np.bincount(rows, counts)[rows]
        return SparseRows(
            rows, features, np.where(features == _BIAS, 1.0, np.sqrt(frequencies))
        )


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimiser, with its learning rate and regularisation parameters.

    The optimiser state has two rows: adjusted gradient sums (z in the paper) and squared gradient sums (n).
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. A weight is exactly 0 if |z| <= `l1`."""
        soft_thresholded = grad_sums - grad_sums.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: bool
    ) -> None:
        """Update `state` in place with one training example."""
        grad_sums = state[0][features]
        sq_grad_sums = state[1][features]
        weights = self.weights(grad_sums, sq_grad_sums)
        gradient = (logistic(weights @ values) - label) * values
        new_sq_grad_sums = sq_grad_sums + gradient**2
        state[0][features] = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.alpha * weights
        )
        state[1][features] = new_sq_grad_sums


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(
        self, docs: DataFrame, text: str = "text", output_column: str = "score"
    ) -> DataFrame:
        """Add `output_column` with the probability of label 1, based only on the full text. Requires no shuffle.

        Null or empty texts are scored on the bias alone. Duplicate rows get identical scores, and empty input gives
        empty output. An existing `output_column` is overwritten; all other columns pass through, including nulls.
        """
        return docs.withColumn(
            output_column, self._probability(docs.sparkSession, text)
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""
        return docs.filter(self._probability(docs.sparkSession, text) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that other corpora can be scored consistently without labels."""
        save_arrays(spark, path, **vars(self.ngrams), weights=self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        arrays = load_arrays(spark, path)
        return cls(
            HashedNgrams(int(arrays["order"]), int(arrays["bits"])), arrays["weights"]
        )

    def _probability(self, spark: SparkSession, text: str) -> Column:
        weights_bc = broadcast_with_code(spark, self.weights)
        ngrams = self.ngrams

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, features, values = ngrams(texts)
            return pa.array(
                logistic(np.bincount(rows, weights_bc.value[features] * values))
            )

        return sliced_udf(spark, predict_proba, "double")(as_text(text))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
    epochs: int = 3,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a model on the documents for up to `max_examples` labels, selected by `sample_labelled_examples`.

    With no training examples, all weights are 0, so every text scores 0.5 and passes the default threshold.
    """
    examples = sample_labelled_examples(docs, labels, max_examples, id_column, text)
    state = np.zeros((2, 1 << ngrams.bits))
    for _ in range(epochs):
        state = _train_epoch(examples, state, ngrams, learner)
    return QualityModel(ngrams, learner.weights(*state))


def _train_epoch(
    examples: DataFrame, initial_state: np.ndarray, ngrams: HashedNgrams, learner: Ftrl
) -> np.ndarray:
    state_bc = broadcast_with_code(examples.sparkSession, initial_state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = state_bc.value.copy()
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            rows, features, values = ngrams(chunk["text"])
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            for label, (start, end) in zip(
                chunk["label"].to_pylist(), pairwise(offsets)
            ):
                learner.learn(state, features[start:end], values[start:end], label)
        updated_idx = np.flatnonzero((state != state_bc.value).any(axis=0))
        yield pa.record_batch(
            {
                "feature": updated_idx,
                "sums": state[0][updated_idx],
                "squares": state[1][updated_idx],
            }
        )

    states_df = examples.mapInArrow(
        train_partition, "feature bigint, sums double, squares double"
    )
    features, *averages = (
        column.to_numpy()
        for column in states_df.groupBy("feature").avg("sums", "squares").toArrow()
    )
    averaged_state = initial_state.copy()
    averaged_state[:, features] = averages
    return averaged_state


def _hash_token_shapes(words: WordSpans, token_hashes: np.ndarray) -> np.ndarray:
    """Hash each token's first and last character class, bucketed length, and whether it repeats the previous token."""
    is_repeat = np.zeros(len(token_hashes), bool)
    is_repeat[1:] = (token_hashes[1:] == token_hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    first_class = _BYTE_SHAPES[words.data[words.starts]]
    last_class = _BYTE_SHAPES[words.data[words.ends - 1]]
    length_buckets = ((words.ends - words.starts + 4) // 3).clip(max=8)
    return mix64(
        (length_buckets << 5 | first_class << 3 | last_class << 1 | is_repeat).astype(
            np.uint64
        )
    )
