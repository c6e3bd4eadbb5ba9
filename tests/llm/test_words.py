"""Test the vectorised tokenisation and key routines against plain Python."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.parcels import distinct_keys, find_keys, pack, unpack_messages
from martwright.llm.words import tokenise_lexical, tokenise_whitespace
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.text(st.characters(codec="utf-8") | st.sampled_from(" aA\n\0"), max_size=60),
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    words = tokenise_whitespace(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(
        zip(words.hashes().tolist(), (word for text in expected for word in text))
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@hypothesis_settings
@given(TEXTS)
def test_lexical_token_offsets_convert_to_code_points(texts):
    words = tokenise_lexical(pa.array(texts, pa.string()))
    spans = zip(
        words.owners,
        *(
            words.code_points(offsets, words.owners)
            for offsets in (words.starts, words.ends)
        ),
    )
    expected = [
        "".join(run)
        for text in texts
        for is_word, run in groupby(text, str.isalnum)
        if is_word
    ]
    assert [
        texts[text_index][start:end] for text_index, start, end in spans
    ] == expected


@hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 300, 2**40, 2**63 - 1])] * 3), max_size=30
    )
)
def test_wide_keys_support_serialisation_round_trip_and_lookup(rows):
    keys = list(np.array(rows, np.int64).reshape(-1, 3).T)
    *unpacked_keys, float_values = unpack_messages(
        pa.array([pack([*keys, keys[0] / 3])])
    )
    assert list(zip(*unpacked_keys)) == rows and (float_values == keys[0] / 3).all()
    distinct, inverse_indices = distinct_keys(keys)
    assert list(zip(*distinct)) == sorted(set(rows))
    assert (
        find_keys([column[1:] for column in distinct], keys) == inverse_indices - 1
    ).all()
