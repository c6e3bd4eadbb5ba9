"""Tests that packed token IDs match the tokenizers library exactly and in order, and that splits minimise cost."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from martwright.llm.queries import PACKING_VOCABULARY, packed_pieces
from martwright.llm.vocabularies import TOKEN_ID_DTYPE, read_ranks, vocabulary_path
from tests.comparing import collect_rows
from tests.fakes import fail_first_attempt
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN_ID_DTYPE
    )


def collect_in_stream_order(chunks, window: int) -> list:
    rows = chunks.orderBy("sequence_id", "offset").collect()
    sequence_lengths = defaultdict(int)
    for chunk in rows:
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= window
    return rows


@pytest.mark.parametrize("seed", range(20))
def test_optimal_split_cost_matches_naive_dynamic_programming(seed):
    rng, window = random.Random(seed), 12
    positions = np.cumsum(
        [0, *(rng.randint(1, rng.choice([3, window])) for _ in range(80))]
    ).tolist()
    penalty = {position: rng.choice([0, 2, 9]) for position in positions}
    costs = {0: 0}
    for end in positions[1:]:
        costs[end] = penalty[end] + min(
            costs[start] + window - end + start
            for start in costs
            if end - start <= window
        )
    splits = find_optimal_splits(positions, list(penalty.values()), window)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(
        np.diff(splits)
    ) <= window
    assert (
        sum(window - end + start + penalty[end] for start, end in pairwise(splits))
        == costs[positions[-1]]
    )


def test_sample_is_fully_packed_with_little_padding(spark, sample_dir, ids_of):
    expected = {
        doc_id: ids_of(text)
        for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    }
    chunks = collect_in_stream_order(packed_pieces(spark, sample_dir), 1024)
    token_counts = defaultdict(int)
    for chunk in chunks:
        ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (token_counts[chunk.doc_id], len(ids))
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert list(token_counts.items()) == [
        (doc_id, len(ids)) for doc_id, ids in sorted(expected.items())
    ]
    assert sum(token_counts.values()) > 0.95 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_edge_case_rows_form_one_stream_ordered_by_id_and_text(
    either_spark, ranks, ids_of
):
    chunks = pack_documents(
        with_conflicting_columns(make_documents(either_spark, EDGE_CASE_ROWS)),
        ranks,
        run_bytes=50_000,
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0], row[1])
    )
    stream = b"".join(chunk.ids for chunk in collect_in_stream_order(chunks, 1024))
    assert stream == b"".join(ids_of(text).tobytes() for _, text in sorted_rows)


def test_splits_at_sentence_boundaries_unless_sentence_exceeds_window(spark, ranks):
    texts = ["One two three. " * 4 + "End.", "word " * 19 + "word"]
    chunks = pack_documents(
        make_documents(spark, enumerate(texts)), ranks, PackingConfig(window=10)
    )
    starts = [
        (chunk.doc_id, chunk.start) for chunk in collect_in_stream_order(chunks, 10)
    ]
    assert [start % 4 for doc_id, start in starts if doc_id == 0] == [0, 0, 0]
    assert sum(doc_id == 1 for doc_id, _ in starts) == 3


def test_packs_very_long_whitespace_run(spark, ranks, ids_of):
    text = "a" + " " * 1_200_000 + "b\n\n"
    chunks = collect_in_stream_order(
        pack_documents(make_documents(spark, [(1, text)]), ranks), 1024
    )
    assert b"".join(chunk.ids for chunk in chunks) == ids_of(text).tobytes()


def test_packing_is_deterministic_across_partitioning_and_task_retries(
    spark, spark_at_scale, ranks
):
    rng = random.Random(1)
    rows = [
        (rng.getrandbits(60), generate_text(rng, rng.randrange(300)))
        for _ in range(200)
    ]
    inputs = make_documents(spark, rows), fail_first_attempt(
        make_documents(spark_at_scale, rows[::-1]).repartition(3)
    )
    first, second = (
        sorted(collect_rows(pack_documents(docs, ranks, run_bytes=20_000)))
        for docs in inputs
    )
    assert first == second


def test_packs_every_row_of_heavily_duplicated_id(spark, ranks):
    chunks = pack_documents(
        make_documents(spark, [(7, "the same again")] * 500), ranks, run_bytes=500
    )
    assert len(collect_in_stream_order(chunks, 1024)) == 500


def test_sequences_are_assembled_and_padded(spark, ranks, ids_of):
    chunks = pack_documents(
        make_documents(spark, enumerate(["one two", "three"])),
        ranks,
        PackingConfig(window=8),
    )
    (sequence,) = assemble_sequences(chunks, window=8, pad_id=70_000).collect()
    assert np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist() == [
        *ids_of("one two"),
        *ids_of("three"),
        *[70_000] * 3,
    ]
    assert (sequence.length, [chunk.doc_id for chunk in sequence.pieces]) == (5, [0, 1])


def test_empty_input_produces_no_chunks(spark, ranks):
    assert collect_rows(pack_documents(make_documents(spark, []), ranks)) == []
