"""Order-preserving sequence packing that minimises padding and document splits.

The corpus is treated as one token stream ordered by document id. Dynamic programming chooses the sequence boundaries
that minimise padding plus split penalties: splitting after a document is free, splitting after a sentence is
penalised, and a mid-sentence split is only allowed if the sentence is longer than a sequence.

The stream is divided into *runs* of a few megabytes that are packed in parallel. Run boundaries depend only on
document sizes, so the result is independent of file layout, partitioning and cluster size. Each boundary adds less
than one sequence of padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import build_binary_array, lengths_to_offsets, concat_ranges
from martwright.llm.tasks import (
    as_text,
    limit_arrow_batch_size,
    broadcast_with_code,
    text_slices,
)
from martwright.llm.vocabularies import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    Ranks,
    WordwiseEncoder,
)
from martwright.operators.ordering import running_total
from martwright.runtime import materialize_with_metrics

RUN_BYTES = 4 << 20
# The run size is increased as needed to stay within this limit, which caps the boundary array at 32 MiB.
MAX_RUNS = 1 << 22

_SEQUENCE_BITS = 40
_LONG_WORD_THRESHOLD = 10_000
# Number of evenly spaced candidate splits per sequence within a sentence that exceeds the sequence length.
_INNER_CUTS = 64
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
# Terminators that need a following space, unconditional terminators, and punctuation that may follow a terminator.
_SENTENCE_TERMINATORS = (".", "!", "?", "…")
_HARD_TERMINATORS = ("\n", "。", "！", "？")
_CLOSING_PUNCTUATION = "\"')]”’»"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and split penalties measured in padding tokens."""

    window: int = 1024
    end_id: int = 0
    sentence_cut_penalty: int = 16
    inner_cut_penalty: int = 128

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a sequence must hold at least one token")


def pack_documents(
    docs: DataFrame,
    ranks: Ranks,
    config: PackingConfig = PackingConfig(),
    run_bytes: int = RUN_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per document piece.

    The output columns are `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`. `start` is the
    piece's token offset in its document and `offset` is its token offset in the sequence. Sequence ids increase in
    stream order, with gaps between runs. Every token belongs to exactly one piece. The text is shuffled once and
    encoded once.

    A null or empty text produces only the end-of-document token, and a long text spans as many sequences as needed.
    Null ids sort first. Rows with duplicate ids are all packed, ordered by text. Empty input produces no pieces, and
    other columns are ignored.
    """
    texts_df = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), as_text(text).alias("text")
    )
    run_col, run_bytes = _assign_runs(texts_df, run_bytes)
    packer_bc = broadcast_with_code(docs.sparkSession, _Packer(ranks, config))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, run_batches in groupby(
            _split_batches_by_run(batches), itemgetter(0)
        ):
            next_sequence_id = run_id << _SEQUENCE_BITS
            for batch in _concat_run_batches(
                map(itemgetter(1), run_batches), 2 * run_bytes
            ):
                pieces = packer_bc.value.pack(batch, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    limit_arrow_batch_size(docs.sparkSession)
    runs_df = (
        texts_df.withColumn("run", run_col)
        .repartition("run")
        .sortWithinPartitions("run", "doc_id", "text")
    )
    return runs_df.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to `window`, the unpadded `length` and `pieces` metadata."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.rpad(
                token_ids,
                window * TOKEN_ID_DTYPE.itemsize,
                F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
            ).alias("ids"),
            "length",
            F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the subset of the sorted `positions`, including both endpoints, that minimises padding plus penalties.

    A sequence from position j to position i costs `window - (i - j)` plus the penalty at i. Adding the position to
    each cost makes the best j independent of i apart from the window constraint, so a monotonic queue finds it in
    amortised constant time. Adjacent positions must be at most `window` apart.
    """
    queue = deque([(0, positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += window + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))

    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


class _Packer:
    """Tokenises a batch of documents and splits it into pieces."""

    def __init__(self, ranks: Ranks, config: PackingConfig) -> None:
        self._encoder = WordwiseEncoder(_build_tiktoken_encoder(ranks))
        self._packing = config
        self._stops, self._full_stops, self._blanks = np.zeros(
            (3, max(*ranks.values(), config.end_id) + 1), bool
        )
        for token, rank in ranks.items():
            token_text = token.decode(errors="replace")
            self._stops[rank] = token_text.rstrip(_CLOSING_PUNCTUATION).endswith(
                _SENTENCE_TERMINATORS
            )
            self._full_stops[rank] = token_text.endswith(_HARD_TERMINATORS)
            self._blanks[rank] = token_text.startswith(" ")

    def pack(self, docs: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        ids, doc_offsets = self._stream(docs["text"])
        splits = np.array(
            find_optimal_splits(
                *self._allowed_cuts(ids, doc_offsets), self._packing.window
            )
        )
        piece_offsets = np.union1d(splits, doc_offsets)
        starts = piece_offsets[:-1]
        doc_idx, sequence_idx = (
            np.searchsorted(offsets, starts, "right") - 1
            for offsets in (doc_offsets, splits)
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": starts - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "ids": build_binary_array(ids, piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                "sequence_id": first_sequence_id + sequence_idx,
                "offset": starts - splits[sequence_idx],
            }
        )

    def _stream(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._encoder.encode(texts[row_slice])
            for row_slice in text_slices(texts, ENCODING_SLICE_BYTES)
        ]
        terminated = [
            np.insert(ids, offsets[1:], self._packing.end_id)
            for ids, offsets in encoded
        ]
        return np.concatenate(terminated), lengths_to_offsets(
            np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded])
        )

    def _allowed_cuts(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        config, forbidden = self._packing, -1
        penalties = np.full(len(ids) + 1, forbidden, np.int32)
        ends_sentence = (
            self._full_stops[ids[:-1]] | self._stops[ids[:-1]] & self._blanks[ids[1:]]
        )
        penalties[1:-1][ends_sentence] = config.sentence_cut_penalty
        # Keep the end-of-document token with the document's last sentence.
        penalties[doc_offsets[1:] - 1] = forbidden
        penalties[doc_offsets] = 0

        boundaries = np.flatnonzero(penalties != forbidden)
        lengths = np.diff(boundaries)
        too_long = lengths > config.window
        interior = concat_ranges(boundaries[:-1][too_long] + 1, lengths[too_long] - 1)
        penalties[interior[interior % max(config.window // _INNER_CUTS, 1) == 0]] = (
            config.inner_cut_penalty
        )
        positions = np.flatnonzero(penalties != forbidden)
        return positions.tolist(), penalties[positions].tolist()


def _build_tiktoken_encoder(ranks: Ranks) -> Callable[[str], list[int]]:
    """Build a tiktoken encoder that avoids stack overflows from regex backtracking on long runs of whitespace."""
    encoding = tiktoken.Encoding(
        "packing",
        pat_str=rf"\s+\z|{SPLIT_PATTERN}",
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(text: str) -> list[int]:
        if len(text) < _LONG_WORD_THRESHOLD:
            return encoding.encode_ordinary(text)
        return [
            token
            for part in regex.split(r"(?=\s\S)", text)
            for token in encoding.encode_ordinary(part)
        ]

    return encode


def _assign_runs(df: DataFrame, run_bytes: int) -> tuple[Column, int]:
    """Return the run id column and the effective run size in bytes, using a running total over ids and sizes only."""
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    sizes_df = df.groupBy(key.alias("key")).agg(
        F.sum(F.octet_length("text") + 1).alias("size")
    )
    sizes_df, metrics = materialize_with_metrics(
        sizes_df, total=F.zeroifnull(F.sum("size"))
    )
    run_bytes = max(run_bytes, metrics["total"] // MAX_RUNS + 1)
    cumulative_df = running_total(sizes_df, ["key"], "size", "reached")
    boundaries_df = cumulative_df.filter(
        f"reached div {run_bytes} > (reached - size) div {run_bytes}"
    ).select("key")
    boundaries_bc = broadcast_with_code(
        df.sparkSession, np.sort(boundaries_df.toArrow()["key"].to_numpy())
    )

    def get_run_ids(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries_bc.value, keys.to_numpy()))

    return F.arrow_udf(get_run_ids, "bigint")(key), run_bytes


def _split_batches_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        run_ids, starts = np.unique(batch["run"].to_numpy(), return_index=True)
        for run_id, (start, end) in zip(
            run_ids.tolist(), pairwise([*starts.tolist(), len(batch)])
        ):
            yield run_id, batch[start:end]


def _concat_run_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a run's batches, starting a new output batch once `max_bytes` is reached.

    A run only produces more than one batch when a very large number of rows share an id.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            if buffered_bytes >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += (
                batch["text"][row_slice].view(pa.binary()).total_values_length
            )
    yield pa.concat_batches(buffer)
