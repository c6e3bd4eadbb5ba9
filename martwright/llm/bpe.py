"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). The encoder therefore never runs merges over the full text. It takes the longest
matching token, keeps it if it is compatible with the previous token, and otherwise tries shorter tokens or backtracks.
Only one valid sequence ends at any position, so no position is visited twice.
"""

from __future__ import annotations

import math
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from martwright.llm.arrays import build_binary_array, get_binary_buffers
from martwright.llm.tasks import as_text, broadcast_with_code, sliced_udf
from martwright.llm.vocabularies import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    BoundedCache,
    Ranks,
    WordwiseEncoder,
)

_PAIR_CACHE_SIZE = 300_000


def encode_texts(
    docs: DataFrame, ranks: Ranks, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add `output_col` with the token ids of the full text as little-endian uint32 values. Requires no shuffle.

    Null or empty text produces no ids. Rows are encoded independently, so duplicates are preserved and empty input
    gives empty output. Other columns pass through, nulls included, but an existing `output_col` is replaced.
    """
    encoder = broadcast_with_code(
        docs.sparkSession, WordwiseEncoder(BacktrackingEncoder(ranks).encode)
    )

    def encode(texts: pa.Array) -> pa.Array:
        return build_binary_array(*encoder.value.encode(texts))

    return docs.withColumn(
        output_col,
        sliced_udf(docs.sparkSession, encode, "binary", ENCODING_SLICE_BYTES)(
            as_text(text_col)
        ),
    )


def decode_ids(
    docs: DataFrame, ranks: Ranks, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add or replace `output_col` with the decoded bytes, empty for null input. An unknown token id fails the job."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = broadcast_with_code(
        docs.sparkSession,
        pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()),
    )

    def decode(encoded: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(encoded)
        token_bytes = tokens.value.take(data.view(TOKEN_ID_DTYPE))
        if token_bytes.null_count:
            raise IndexError("an id has no token in this vocabulary")
        decoded, token_offsets = get_binary_buffers(token_bytes)
        return build_binary_array(
            decoded, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    return docs.withColumn(
        output_col,
        sliced_udf(docs.sparkSession, decode, "binary")(
            F.coalesce(ids_col, F.lit(b""))
        ),
    )


class BacktrackingEncoder:
    """BPE encoder for a single text. Bytes are stored as Latin-1 characters because the automaton works on strings."""

    def __init__(self, ranks: Ranks) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._reach = max(map(len, self._ranks))
        self._compatible = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)

        # Each automaton state outputs the longest token that is a prefix of the string matched so far.
        longest_match = {"": ""}
        for prefix in sorted(
            {token[:end] for token in self._ranks for end in range(1, len(token) + 1)}
        ):
            longest_match[prefix] = (
                prefix if prefix in self._ranks else longest_match[prefix[:-1]]
            )
        self._next_shorter = {token: longest_match[token[:-1]] for token in self._ranks}
        self._automaton = ahocorasick.Automaton()
        for prefix, token in longest_match.items():
            self._automaton.add_word(prefix, token)
        self._automaton.make_automaton()
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._careful_pattern = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")

    def encode(self, text: str) -> list[int]:
        ranks, ids = self._ranks, []
        for match in self._split(text):
            piece = match.encode().decode("latin-1")
            ids += (
                [ranks[piece]]
                if piece in ranks
                else [ranks[token] for token in self._tokens(piece)]
            )
        return ids

    def _split(self, text: str) -> list[str]:
        """Pre-tokenise text. `regex` has newer Unicode data than the tokenizer libraries, so it only gets printable text."""
        if text.lstrip().isprintable():
            return self._pattern.findall(text)
        return [match for match, _ in self._careful_pattern.pre_tokenize_str(text)]

    def _tokens(self, piece: str) -> list[str]:
        iter_matches = self._automaton.iter_long
        max_token_length = self._reach
        compatible = self._compatible
        tokens: list[str] = []
        position = 0
        _, token = next(iter_matches(piece[:max_token_length]))
        while True:
            if not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
                if position == len(piece):
                    return tokens
                _, token = next(
                    iter_matches(piece[position : position + max_token_length])
                )
            else:
                while len(token) == 1:
                    token = tokens.pop()
                    position -= len(token)
                token = self._next_shorter[token]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether applying BPE merges to the pair's bytes, lowest rank first, reproduces the same two tokens."""
        parts = list("".join(pair))
        while len(parts) > 1:
            merge_ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            min_rank = min(merge_ranks)
            if min_rank == math.inf:
                break
            index = merge_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts) == pair
