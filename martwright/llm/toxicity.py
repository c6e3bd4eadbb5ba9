"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Words are mapped to `abuse_grammar` symbols, and each clause containing an insult or a violent term is run through the
composed transducer. As a result, "you idiot" weighs more than the insult alone, while "you are not an idiot" or a
quoted insult weighs almost nothing. Labels are used to learn additional insult words and stems, and to calibrate the
mapping from a text's total clause weight to a probability.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import abuse_grammar as grammar
from martwright.llm.arrays import logistic, mix64
from martwright.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from martwright.llm.model_files import load_arrays, save_arrays
from martwright.llm.tasks import as_text, map_texts, broadcast_with_code, sliced_udf
from martwright.llm.words import (
    COUNTING_SLICE_BYTES,
    tokenise_lexical,
    prefix_stems,
    document_frequencies,
)
from martwright.runtime import materialize_with_metrics

TOXICITY_THRESHOLD = 0.7
MAX_INSULTS = 100_000

_STEM_LENGTHS = (7, 6, 5, 4)
# Minimum fraction of the texts containing a term that must be toxic for it to count as an insult.
_PRECISION = 0.8
# Prior log-odds coefficients for the features from `_build_score_features`, and the regularisation strength.
_PRIOR, _PRIOR_STRENGTH = (-3.0, 5.0, 0.5), 0.2
_PARAGRAPH_BYTES = 500
_CLAUSES_TYPE = "array<struct<start: bigint, end: bigint, weight: double>>"
_OCCURRENCES_SCHEMA = "term string, branch string, label boolean, family bigint, copy bigint, surroundings bigint"
_PUNCTUATION_PATTERNS = {grammar.PAUSE: "[,–—()]", grammar.STOP: "[.!?;…。！？]"}
_QUOTATION_MARK = '["“”„«»]'


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of learned insults (words, or stems ending in `*`) and the logistic coefficients used for scoring."""

    insults: Mapping[str, float] = field(default_factory=dict)
    curve: Sequence[float] = _PRIOR

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `clauses` (matches across the full text, as code point offsets) and `score` (toxicity probability).

        Does not shuffle. Null or empty texts have no clauses and score the same as any non-toxic text. Duplicate rows
        get identical results, and empty input gives empty output. Existing `clauses` or `score` columns are
        overwritten; all other columns pass through unchanged, including nulls.
        """
        matched_df = docs.withColumn("clauses", self._clauses(docs.sparkSession, text))
        return matched_df.withColumn("score", self._probability(F.col("clauses"), text))

    def keep_harmless(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return docs.filter(
            self._probability(self._clauses(docs.sparkSession, text), text) < threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that other corpora can be scored consistently without labels."""
        save_arrays(
            spark,
            path,
            insults=json.dumps(dict(self.insults)).encode(),
            curve=self.curve,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`."""
        saved = load_arrays(spark, path)
        return cls(json.loads(saved["insults"].item()), saved["curve"].tolist())

    def _clauses(self, spark: SparkSession, text: str) -> Column:
        matcher = broadcast_with_code(spark, _ClauseMatcher(self.insults))
        return sliced_udf(
            spark, lambda texts: matcher.value.clauses(texts), _CLAUSES_TYPE
        )(as_text(text))

    def _probability(self, clauses: Column, text: str) -> Column:
        return 1 / (
            1
            + F.exp(
                -sum(
                    coef * feature
                    for coef, feature in zip(
                        self.curve, _build_score_features(clauses, text)
                    )
                )
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_insults: int = MAX_INSULTS,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Learn up to `max_insults` insults from at most `max_examples` labels; see `sample_labelled_examples`.

    Falls back to the English grammar and prior coefficients unless there are both toxic and non-toxic examples.
    """
    examples_df = sample_labelled_examples(docs, labels, max_examples, id_column, text)
    bytes_by_label = dict(
        examples_df.groupBy("label").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(bytes_by_label) < 2:
        return ToxicityModel()
    insults = _learn_insults(
        examples_df, bytes_by_label[True] / sum(bytes_by_label.values()), max_insults
    )
    scored_df = ToxicityModel(insults).score(examples_df)
    features = [
        F.round(feature, 1)
        for feature in _build_score_features(F.col("clauses"), "text")
    ]
    histogram = np.array(
        sorted(scored_df.groupBy(*features, "label").count().collect()), float
    )
    return ToxicityModel(
        insults, _fit_logistic_regression(histogram[:, :-2], *histogram[:, -2:].T)
    )


class _ClauseMatcher:
    """Maps words to grammar symbols and runs the transducer on candidate clauses."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        lexicon = {term: (grammar.INSULT, weight) for term, weight in insults.items()}
        lexicon |= {
            word: (symbol, 1.0)
            for symbol, words in grammar.SEED_WORDS.items()
            for word in words.split()
        }
        self._entries = pa.array(list(lexicon))
        self._symbols, self._weights = map(
            np.array, zip(*lexicon.values(), (grammar.OTHER, 1.0))
        )
        self._grammar = grammar.abuse_transducer()

    def clauses(self, texts: pa.Array) -> pa.Array:
        words = tokenise_lexical(texts, signs=True)
        codes, unique_words = words.numbered()
        symbols, weights = (by_code[codes] for by_code in self._look_up(unique_words))

        line_bounds = np.union1d(
            words.bounds,
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
        )
        clause_bounds = np.union1d(
            line_bounds, np.flatnonzero(symbols == grammar.STOP) + 1
        )
        is_quote = (
            pc.count_substring_regex(unique_words, _QUOTATION_MARK).to_numpy() % 2 == 1
        )
        quote_indices = _find_paired_quotes(
            np.flatnonzero(is_quote[codes]), line_bounds
        )
        symbols[quote_indices[symbols[quote_indices] != grammar.STOP]] = grammar.QUOTE

        def score_clause(start: int, end: int) -> float:
            # If the clause starts inside a quotation, prepend the opening quote.
            start_symbol = (
                grammar.QUOTE
                if np.searchsorted(quote_indices, start) % 2
                else grammar.PAUSE
            )
            clause = [start_symbol, *symbols[start:end].tolist()]
            return self._grammar.total_weight(
                clause, [1.0, *weights[start:end].tolist()], grammar.HEAD
            )

        trigger_indices = np.flatnonzero(
            (symbols == grammar.INSULT) | (symbols == grammar.VIOLENCE)
        )
        end_indices = np.unique(
            np.searchsorted(clause_bounds, trigger_indices, "right")
        )
        totals = np.fromiter(
            map(
                score_clause, clause_bounds[end_indices - 1], clause_bounds[end_indices]
            ),
            float,
        )

        end_indices = end_indices[totals > 0]
        totals = totals[totals > 0]
        first_words = clause_bounds[end_indices - 1]
        last_words = clause_bounds[end_indices] - 1
        text_indices = words.owners[first_words]
        offsets = [
            words.code_points(pos, text_indices)
            for pos in (words.starts[first_words], words.ends[last_words])
        ]
        matches = pa.StructArray.from_arrays(
            [*offsets, totals], ["start", "end", "weight"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.bounds), matches
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's symbol and weight by exact match, falling back to its longest matching stem."""
        match_indices = [
            pc.index_in(form, self._entries) for form in _expand_word_forms(words)
        ]
        entry_indices = (
            pc.coalesce(*match_indices).fill_null(len(self._entries)).to_numpy()
        )
        symbols = self._symbols[entry_indices]
        for symbol, pattern in _PUNCTUATION_PATTERNS.items():
            symbols[
                pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
            ] = symbol
        return symbols, self._weights[entry_indices]


def _find_paired_quotes(
    quote_indices: np.ndarray, line_bounds: np.ndarray
) -> np.ndarray:
    """Drop the last quote index on each line with an odd number of quotes, so `5" nail` does not open a quotation."""
    line_offsets = np.searchsorted(quote_indices, line_bounds)
    return np.delete(
        quote_indices, line_offsets[1:][np.diff(line_offsets) % 2 == 1] - 1
    )


def _expand_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems, longest first. Stems are proper prefixes: "scum" does not match `scum*`."""
    lengths = pc.utf8_length(words)
    return [
        words,
        *(
            pc.if_else(pc.greater(lengths, size), prefix_stems(words, size), None)
            for size in _STEM_LENGTHS
        ),
    ]


def _build_score_features(clauses: Column, text: str) -> list[Column]:
    """Return the features: an intercept, log1p of the total clause weight and log1p of the weight per paragraph."""
    total_weight = F.aggregate(
        clauses, F.lit(0.0), lambda acc, clause: acc + clause.weight
    )
    num_paragraphs = F.greatest(F.octet_length(text) / _PARAGRAPH_BYTES, F.lit(1.0))
    return [F.lit(1.0), F.log1p(total_weight), F.log1p(total_weight / num_paragraphs)]


def _learn_insults(
    examples_df: DataFrame, base_rate: float, max_insults: int
) -> dict[str, float]:
    """Find words and stems significantly associated with toxic texts, correcting for multiple comparisons.

    Duplicates of one toxic text would make all its rare words look like insults. To prevent this, evidence is counted
    as distinct contexts of a word, taken from one text per near-duplicate cluster (`family`).

    A stem generalises to unseen words, so it is evaluated without its most frequent continuation (`branch`). This stops
    "pathetic" alone from making "path" an insult, and "idiot" and "idiots" from doing the same to "idiom".
    """

    def sum_toxic_and_all(value: Column) -> list[Column]:
        return [
            F.sum(value * F.col("label").cast("int")).alias("toxic"),
            F.sum(value).alias("all"),
        ]

    meets_precision = F.try_divide("toxic", "all") >= _PRECISION
    counts_df = map_texts(
        examples_df,
        _count_word_forms,
        "term string, texts bigint, label boolean",
        COUNTING_SLICE_BYTES,
    )
    repeated_terms_df = (
        counts_df.groupBy("term")
        .agg(*sum_toxic_and_all(F.col("texts")))
        .filter("all > 1")
    )
    repeated_terms_df, metrics = materialize_with_metrics(
        repeated_terms_df, terms=F.count("*")
    )
    candidates_df = (
        repeated_terms_df.filter(meets_precision)
        .orderBy(F.desc("toxic"), "term")
        .limit(max_insults)
    )
    candidates = broadcast_with_code(
        examples_df.sparkSession, candidates_df.toArrow()["term"].combine_chunks()
    )

    occurrences_df = map_texts(
        examples_df,
        lambda batch: _extract_occurrences(batch, candidates.value),
        _OCCURRENCES_SCHEMA,
    )
    context_set = F.collect_set(F.struct("branch", "surroundings")).alias("uses")
    by_text_df = occurrences_df.groupBy("term", "label", "family", "copy").agg(
        context_set
    )
    by_cluster_df = by_text_df.groupBy("term", "label", "family").agg(
        F.min_by("uses", "copy").alias("uses")
    )
    contexts_df = by_cluster_df.select("term", "label", F.inline("uses")).distinct()
    by_branch_df = contexts_df.groupBy("term", "branch").agg(
        *sum_toxic_and_all(F.lit(1))
    )
    top_branch = F.max(F.when(F.col("term").endswith("*"), F.struct("all", "toxic")))
    adjusted_counts = [
        (F.sum(name) - F.zeroifnull(top_branch[name])).alias(name)
        for name in ("toxic", "all")
    ]
    term_counts = (
        by_branch_df.groupBy("term")
        .agg(*adjusted_counts)
        .filter(meets_precision)
        .collect()
    )
    return {
        term: toxic_count / total_count
        for term, toxic_count, total_count in sorted(term_counts)
        if _log_likelihood_ratio(toxic_count, total_count, base_rate)
        > math.log(metrics["terms"])
    }


def _count_word_forms(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Compute document frequencies per label. For a stem, a text counts once per distinct matching word."""
    words = tokenise_lexical(examples["text"])
    codes, unique_words = words.numbered()
    labels = examples["label"].to_numpy(zero_copy_only=False)[words.owners]
    batches = []
    for label in (False, True):
        word_freqs = document_frequencies(
            words.owners[labels == label], codes[labels == label], unique_words
        )
        forms = pa.concat_arrays(
            _expand_word_forms(word_freqs["term"])
        ).dictionary_encode()
        size = len(forms.dictionary)
        counts = np.resize(word_freqs["texts"].to_numpy(), len(forms))
        counts = np.bincount(forms.indices.fill_null(size).to_numpy(), counts)[
            :size
        ].astype(np.int64)
        batches.append(
            pa.record_batch(
                {
                    "term": forms.dictionary,
                    "texts": counts,
                    "label": pa.repeat(label, size),
                }
            )
        )
    return pa.concat_batches(batches)


def _extract_occurrences(
    examples: pa.RecordBatch, candidates: pa.Array
) -> pa.RecordBatch:
    """Return one row per candidate occurrence. `family` is the text's bigram MinHash, which groups near-duplicates."""
    words = tokenise_lexical(examples["text"])
    codes, unique_words = words.numbered()
    hashes = words.hashes()
    prev_hashes, next_hashes = (np.roll(hashes, shift) for shift in (1, -1))
    prev_hashes[words.bounds[:-1][words.counts > 0]] = next_hashes[
        words.bounds[1:][words.counts > 0] - 1
    ] = 0
    bigram_hashes = mix64(prev_hashes * 3 + hashes).view(np.int64)
    min_hashes, fingerprints = np.zeros((2, len(examples)), np.int64)
    np.minimum.at(min_hashes, words.owners, -np.abs(bigram_hashes))
    np.add.at(fingerprints, words.owners, bigram_hashes)

    batches = []
    branches = [
        unique_words,
        *(prefix_stems(unique_words, length + 1) for length in _STEM_LENGTHS),
    ]
    for form, branch in zip(_expand_word_forms(unique_words), branches):
        match_indices = np.flatnonzero(
            pc.is_in(form, candidates).to_numpy(zero_copy_only=False)[codes]
        )
        text_indices = words.owners[match_indices]
        columns = {
            "term": form.take(codes[match_indices]),
            "branch": branch.take(codes[match_indices]),
            "label": examples["label"].take(text_indices),
            "family": min_hashes[text_indices],
            "copy": fingerprints[text_indices],
            "surroundings": mix64(
                prev_hashes[match_indices] * 3 + next_hashes[match_indices]
            ).view(np.int64),
        }
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _log_likelihood_ratio(
    toxic_count: int, total_count: int, base_rate: float
) -> float:
    """Return the log-likelihood ratio of a term's toxic rate against `base_rate`, or 0 if its rate is not higher."""
    outcomes = (toxic_count, base_rate), (total_count - toxic_count, 1 - base_rate)
    ratio = sum(
        count * math.log(count / total_count / rate)
        for count, rate in outcomes
        if count
    )
    return ratio if toxic_count > total_count * base_rate else 0.0


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a logistic regression, L2-regularised towards the prior, using Newton's method with a capped step size."""
    coefs = np.array(_PRIOR)
    for _ in range(100):
        predicted = logistic(features @ coefs)
        gradient = features.T @ (counts * (predicted - labels)) + _PRIOR_STRENGTH * (
            coefs - _PRIOR
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return coefs.tolist()
