"""Tests that the backtracking encoder matches tiktoken's token IDs and that decoding restores the original bytes."""

from __future__ import annotations

import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from martwright.llm.bpe import BacktrackingEncoder, decode_ids, encode_texts
from martwright.llm.queries import ENCODING_VOCABULARY, token_round_trip
from martwright.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    WordwiseEncoder,
    read_ranks,
    vocabulary_path,
)
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    read_parquet_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(ENCODING_VOCABULARY))


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=[ENCODING_VOCABULARY, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = read_ranks(vocabulary_path(request.param))
    encoder = WordwiseEncoder(BacktrackingEncoder(ranks).encode)
    return lambda text: encoder.encode(pa.array([text]))[
        0
    ].tolist(), make_reference_encoder(ranks)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from("  \n\t\xa0 'sltedé1!")))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


def test_pretokenization_matches_tiktoken_for_every_character():
    """In this vocabulary, a character's first byte merges with a preceding `a`, `1` or `!` unless split from it."""
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encode = BacktrackingEncoder(ranks).encode
    reference_encode = make_reference_encoder(ranks)
    characters = [
        chr(code) for code in (*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode)
    ]
    assert [
        c
        for c in characters
        if encode(text := f"a{c}\n1{c}\n!{c}") != reference_encode(text)
    ] == []


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_tiktoken_for_random_ranks_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)}
    )
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, len(multibyte_tokens)),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = " ".join(
        "".join(rng.choices("ab", k=rng.randint(1, 50))) for _ in range(200)
    )
    assert BacktrackingEncoder(ranks).encode(text) == make_reference_encoder(ranks)(
        text
    )


def test_encodes_one_megabyte_word(encoders):
    encode, reference_encode = encoders
    assert encode("a" * 1_000_000) == reference_encode("a" * 10_000) * 100


def test_edge_case_rows_round_trip_without_shuffle(spark, ranks):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    encode = make_reference_encoder(ranks)
    decoded_df = decode_ids(encode_texts(docs_df, ranks), ranks)
    expected = [
        (
            doc_id,
            np.array(encode(text or ""), TOKEN_ID_DTYPE).tobytes(),
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_rows(decoded_df.select("doc_id", "ids", "decoded")), expected
    )
    assert decoded_df.columns == docs_df.columns and "Exchange" not in get_query_plan(
        decoded_df
    )
    assert collect_rows(decode_ids(encode_texts(docs_df.limit(0), ranks), ranks)) == []


def test_replaces_invalid_utf8_and_rejects_unknown_token_id(spark, ranks):
    # The invalid bytes are synthetic test data.
    invalid_df = spark.sql("SELECT string(x'61FF') AS text, x'FFFFFF00' AS ids")
    assert decode_ids(encode_texts(invalid_df, ranks), ranks).select(
        "decoded"
    ).first() == ("a�".encode(),)
    with pytest.raises(PythonException, match="IndexError"):
        decode_ids(invalid_df, ranks).select("decoded").collect()


def test_sample_checksums_match_tiktoken(spark, sample_dir, ranks):
    encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(encode(text), TOKEN_ID_DTYPE)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert_same_rows(collect_rows(token_round_trip(spark, sample_dir)), expected)
