"""Tests for redacting PII and the terms that disclose it. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.identifiers import IDENTIFIER_KINDS, find_identifier_spans
from martwright.llm.queries import personal_data_spans
from martwright.llm.sanitisation import SanitisationPolicy, learn_disclosures, sanitise
from tests.comparing import assert_same_rows, rows_made, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.- +(é7",
    "256",
    "007",
    "1.2.",
    "b.cd",
    "4111111111111111",
    "+1 555 01001",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn = sum(
            digit if index % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for index, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Build a corpus where two terms co-occur with one email. Only `quorath` shares a prefix with a common word."""
    rng = random.Random(2)
    pii_texts = [
        f"{generate_text(rng, 6, 30)} Zyxéll quorath ann@mail.example {generate_text(rng, 6, 30)}"
        for _ in range(40)
    ]
    return [
        "\N{FISH} ask ZYXÉLL, or quorath.",
        *pii_texts,
        *(f"{generate_text(rng, 30, 30)} quota" for _ in range(400)),
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifier_spans_match_reference_patterns(text):
    assert find_identifier_spans(text) == find_reference_spans(text)


def test_long_runs_of_letters_and_digits_take_linear_time():
    assert find_identifier_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".2.3.4") == []


def test_sample_spans_match_reference_patterns(spark, sample_dir):
    expected = []
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(text)
        )
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *map(serialised_spans.count, IDENTIFIER_KINDS),
                digest,
                serialised_spans,
            )
        )
    assert_same_rows(collect_rows(personal_data_spans(spark, sample_dir)), expected)


def test_disclosing_terms_are_generalised_or_removed_even_when_entity_is_absent(
    either_spark, corpus
):
    docs = make_documents(either_spark, enumerate(corpus))
    disclosures = learn_disclosures(docs)
    pmi = math.log2((40 / 41) / (40 / len(corpus)))
    assert_same_rows(
        collect_rows(disclosures),
        [("quorath", "term", "quo*", pmi), ("zyxéll", "term", "", pmi)],
    )

    sanitised = sanitise(docs, disclosures).orderBy("doc_id").collect()
    assert (sanitised[0].text, sanitised[0].spans) == (
        "\N{FISH} ask , or quo*.",
        [("term", 6, 12), ("term", 17, 24)],
    )
    assert all("  quo* [EMAIL] " in row.text for row in sanitised[1:41])
    assert [(row.text, row.spans) for row in sanitised[41:]] == [
        (text, []) for text in corpus[41:]
    ]


def test_name_in_greeting_discloses_email_in_signature(spark, corpus):
    # The messages, name and email address are synthetic test data.
    rng = random.Random(3)
    signature = "quota " * 10 + "ann@mail.example"
    texts = [
        *(f"Zyxéll, {generate_text(rng, 30, 30)} {signature}" for _ in range(40)),
        *corpus[41:],
    ]
    disclosures = learn_disclosures(make_documents(spark, enumerate(texts)))
    assert_same_rows(
        collect_rows(disclosures), [("zyxéll", "term", "", math.log2(len(texts) / 40))]
    )


def test_duplicate_texts_count_once_in_term_statistics(spark, corpus):
    disclosures = learn_disclosures(
        make_documents(spark, enumerate(corpus + corpus[:2] * 100))
    )
    pmi = math.log2((40 / 41) / (40 / len(corpus)))
    assert_same_rows(
        collect_rows(disclosures),
        [("quorath", "term", "quo*", pmi), ("zyxéll", "term", "", pmi)],
    )


def test_common_words_are_not_counted_in_every_corpus_slice(spark, monkeypatch):
    # The words, name and email address are synthetic test data.
    monkeypatch.setattr("martwright.llm.sanitisation.COUNTING_SLICE_BYTES", 1000)
    rng = random.Random(4)
    words = [f"{first}{second}" for first in "bcdfghjklm" for second in "aeiouy"]
    texts = [" ".join(rng.sample(words, 30)) for _ in range(3000)]
    texts[:60] = [f"{text} zyxell ann@mail.example" for text in texts[:60]]
    with rows_made(spark, r"MapInArrow.*texts#") as output_row_counts:
        disclosures = learn_disclosures(make_documents(spark, enumerate(texts)))
    assert_same_rows(
        collect_rows(disclosures), [("zyxell", "term", "", math.log2(len(texts) / 60))]
    )
    assert 0 < sum(output_row_counts) < len(texts)


def test_term_below_disclosure_threshold_is_not_flagged(spark, corpus):
    assert (
        collect_rows(
            learn_disclosures(
                make_documents(spark, enumerate(corpus)),
                SanitisationPolicy(disclosure=0.999),
            )
        )
        == []
    )


def test_duplicates_of_one_passage_produce_no_disclosures(spark, corpus):
    assert (
        collect_rows(
            learn_disclosures(
                make_documents(spark, enumerate([corpus[1]] * 200 + corpus[41:]))
            )
        )
        == []
    )


def test_policy_terms_are_protected_like_identifiers(spark, corpus):
    docs = make_documents(
        spark, enumerate(text.replace("ann@mail.example", "Measles") for text in corpus)
    )
    sanitised = sanitise(
        docs, learn_disclosures(docs, SanitisationPolicy(frozenset({"measles"})))
    )
    assert "  quo* [PROTECTED] " in sanitised.filter("doc_id = 1").first().text


def test_preserves_edge_case_rows_and_masks_overlapping_identifiers_once(spark):
    overlapping = "call +1 10.20.30.40 55 now"
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, *[(None, overlapping)] * 2])
    )
    sanitised = sanitise(docs, learn_disclosures(docs))
    assert sorted(sanitised.columns) == sorted(docs.columns)
    assert_same_rows(
        collect_rows(sanitised.select("doc_id", "text")),
        [*EDGE_CASE_ROWS, *[(None, "call [PHONE] now")] * 2],
    )
    assert [row.spans for row in sanitised.collect() if row.spans] == [
        [("phone", 5, 22), ("ip", 8, 19)]
    ] * 2
    assert collect_rows(sanitise(docs.limit(0), learn_disclosures(docs.limit(0)))) == []
