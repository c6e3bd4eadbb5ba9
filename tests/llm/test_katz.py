"""Tests for the distributed Katz backoff model against an in-memory reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.katz import MAX_DISCOUNTED_COUNT, KatzModel, good_turing_discounts
from martwright.llm.parcels import FAN_OUT, Route, unpack_messages
from martwright.llm.queries import NGRAM_ORDER, language_model_scores
from martwright.llm.word_ids import encode_corpus
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)

END = None


class ReferenceKatz:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        count_freqs = Counter(
            (len(context), count)
            for context, seen in self.followers.items()
            for count in seen.values()
        )
        counts = range(1, MAX_DISCOUNTED_COUNT + 2)
        self.discounts = [
            dict(
                zip(counts, good_turing_discounts([count_freqs[n, r] for r in counts]))
            )
            for n in range(order)
        ]
        self.estimate = cache(self._estimate)

    def events(self, text: str | None) -> list[tuple]:
        tokens = (*[END] * (self.order - 1), *split_words(text), END)
        return [
            (tokens[end - self.order + 1 : end], tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def probability(self, context: tuple, word: bytes | None) -> float:
        seen_probs, backoff = self.estimate(context)
        return seen_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text: str | None) -> tuple:
        unigram_counts = self.followers[()]
        events = self.events(text)
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        base_score = sum(
            math.log10((unigram_counts[word] + 0.5) / smoothed_total)
            for _, word in events
        )
        score = sum(math.log10(self.probability(*event)) for event in events)
        return (
            len(events),
            sum(word in unigram_counts for _, word in events),
            base_score,
            score,
        )

    def _estimate(self, context: tuple) -> tuple[dict, float]:
        counts = self.followers.get(context, Counter())
        discounted = {
            word: count - self.discounts[len(context)].get(count, 0)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)


def test_total_discount_equals_singleton_count():
    counts_of_counts = [138_741, 25_413, 10_531, 5_997, 3_565, 2_486]
    assert np.dot(
        good_turing_discounts(counts_of_counts), counts_of_counts[:-1]
    ) == pytest.approx(counts_of_counts[0])


@pytest.mark.parametrize(
    "counts_of_counts",
    [[0] * 6, [9, 0, 0, 0, 0, 0], [1, 50, 2, 90, 1, 1], [900, 200, 80, 70, 90, 1]],
)
def test_discounted_counts_stay_positive_for_irregular_counts(counts_of_counts):
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[0] > 0 and all(
        0 <= discount < count for count, discount in enumerate(discounts, 1)
    )


@pytest.mark.parametrize("buckets", [1, FAN_OUT, FAN_OUT + 1, 12_000_000, 10**9])
def test_message_count_is_bounded_by_fan_out_for_any_bucket_count(buckets):
    messages = Route.to(buckets).parcels([np.arange(500_000)], [], sender=0)
    assert (
        len(messages) <= FAN_OUT
        and (
            np.sort(unpack_messages(messages["records"])[0]) == np.arange(500_000)
        ).all()
    )


@pytest.mark.parametrize(
    "session, order, fan_out",
    [
        ("spark", 1, 64),
        ("spark_at_scale", 2, 64),
        ("spark", 4, 64),
        ("spark_at_scale", 2, 2),
        ("spark", 3, 3),
    ],
    ids=["words", "pairs", "four words", "two relays", "one relay"],
)
def test_scores_match_reference_with_many_blocks_and_buckets(
    request, session, order, fan_out
):
    rng = random.Random(order)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, generate_text(rng, rng.randrange(80), 300)) for i in range(300)),
    ]
    docs = with_conflicting_columns(
        make_documents(request.getfixturevalue(session), rows)
    )
    vocabulary, corpus = encode_corpus(
        docs, F.col("doc_id") % 3 == 0, block_bytes=10_000
    )
    model = KatzModel.train(
        vocabulary, corpus, order, bucket_tokens=1000, fan_out=fan_out
    )
    assert Route.to(model.buckets, fan_out).relays == {64: 0, 3: 1, 2: 2}[fan_out]
    scores = model.score(corpus, bucket_tokens=4000)
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3 == 0], order
    )
    assert_same_rows(
        collect_rows(scores),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_loaded_model_next_word_probabilities_sum_to_one(spark, tmp_path):
    """Recover P(w | a) by dividing the probability of the text "a w" by those of its first and last transitions."""
    rng = random.Random(6)
    texts = [generate_text(rng, 20, 60) for _ in range(100)]
    KatzModel.train(
        *encode_corpus(make_documents(spark, enumerate(texts)), F.lit(True)), order=2
    ).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatz(texts, 2)
    first = split_words(texts[0])[0]
    words = [*filter(None, reference.followers[()]), b"unseen"]
    bigram_docs = make_documents(
        spark, enumerate((first + b" " + word).decode() for word in words)
    )
    scores = model.score(model.vocabulary.encode(bigram_docs)).collect()
    boundary_probs = [
        reference.probability((END,), first) * reference.probability((word,), END)
        for word in words
    ]
    total = sum(
        10**row.score / boundary_probs[row.doc_id] for row in scores
    ) + reference.probability((first,), END)
    assert total == pytest.approx(1, abs=1e-12)


def test_high_frequency_word_does_not_skew_buckets(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'the w' || id || ' the v' || id AS text"
    )
    model = KatzModel.train(
        *encode_corpus(docs, F.lit(True)), order=2, bucket_tokens=5000
    )
    sizes = [len(row.records) for row in model.tables.filter("table = 2").collect()]
    assert len(sizes) == model.buckets > 5 and max(sizes) < 1.2 * min(sizes)


@pytest.mark.parametrize(
    "rows", [[], [(1, "never learned")]], ids=["no documents", "no training"]
)
def test_handles_empty_training_set(spark, rows):
    vocabulary, corpus = encode_corpus(make_documents(spark, rows), F.lit(False))
    assert collect_rows(KatzModel.train(vocabulary, corpus, 3).score(corpus)) == [
        (1, 3, 0, 0.0, 0.0)
    ] * len(rows)


def test_sample_scores_match_reference_and_beat_unigram_baseline(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    docs = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 1, text) for doc_id, text in rows
    ]
    reference = ReferenceKatz(
        [text for _, held_out, text in docs if not held_out], NGRAM_ORDER
    )
    scores = language_model_scores(spark, sample_dir).collect()
    assert {row.train_tokens for row in scores} == {reference.followers[()].total()}
    expected = [
        (doc_id, held_out, *reference.scores(text)) for doc_id, held_out, text in docs
    ]
    assert_same_rows([(*row[:4], *row[5:]) for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
