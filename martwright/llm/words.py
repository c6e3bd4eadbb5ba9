"""Vectorised tokenisation, hashing and dictionary encoding of text batches, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import build_binary_array, get_binary_buffers, mix64

SPACE, LETTER, SIGN = 0, 1, 2
# Word counting benefits from larger slices, since each slice emits its distinct words only once.
COUNTING_SLICE_BYTES = 2 << 20

_ASCII_CLASSES = bytes(
    SPACE if chr(code).isspace() else LETTER if chr(code).isalnum() else SIGN
    for code in range(256)
)
_NOT_ASCII_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare enough that hashing them individually is cheaper than additional vectorised passes.
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class WordSpans:
    """Word offsets for a batch. Word n is `data[starts[n]:ends[n]]`; text t spans words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within their respective texts."""
        continuations = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.text_bounds[text_indices]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from all of its bytes and independent of its context."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(lengths.astype(np.uint64))
            ^ uint64_windows[self.starts] & _PREFIX_BYTE_MASKS[lengths.clip(0, 8)]
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            pending = np.flatnonzero(lengths > offset)
            block = (
                uint64_windows[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[(lengths[pending] - offset).clip(0, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the lowercased words, returning the indices and the dictionary."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = build_binary_array(self.data, offsets, pa.string())
        cased = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        lowercased = pc.utf8_lower(cased.dictionary).dictionary_encode()
        return (
            lowercased.indices.to_numpy()[cased.indices.to_numpy()].astype(np.int64),
            lowercased.dictionary,
        )


def tokenise_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, bounds = get_binary_buffers(texts)
    lowercased = data.tobytes().lower()
    return _split_by_byte_class(
        np.frombuffer(lowercased, np.uint8),
        bounds,
        np.frombuffer(lowercased.translate(_NOT_ASCII_SPACE), np.uint8),
    )


def tokenise_lexical(texts: pa.Array, signs: bool = False) -> WordSpans:
    """Split texts into Unicode alphanumeric runs. With `signs`, also include runs of punctuation and symbols."""
    data, bounds = get_binary_buffers(texts)
    classes = classify_bytes(data)
    return _split_by_byte_class(data, bounds, classes if signs else classes == LETTER)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string as if it were a single word."""
    data, bounds = get_binary_buffers(strings)
    return WordSpans(
        data, bounds, bounds[:-1], bounds[1:], np.arange(len(bounds))
    ).hashes()


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each UTF-8 byte by its character: `SPACE`, `LETTER` (alphanumeric) or `SIGN` (anything else)."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    characters = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<U1"
    )
    char_classes = np.select(
        [np.strings.isalnum(characters), np.strings.isspace(characters)],
        [LETTER, SPACE],
        SIGN,
    )
    classes[non_ascii_indices] = char_classes[np.cumsum(non_ascii_bytes >= 0xC0) - 1]
    return classes


def prefix_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first `length` characters plus `*` (which no word contains), or null for shorter words."""
    stems = pc.utf8_replace_slice(words, length, 2**31 - 1, "*")
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def document_frequencies(
    text_indices: np.ndarray, codes: np.ndarray, terms: pa.Array
) -> pa.RecordBatch:
    """Count the `texts` containing each `term`, mapping words via `terms[code]`. Omits null and unused terms."""
    encoded_terms = terms.dictionary_encode()
    num_terms = len(encoded_terms.dictionary)
    pairs = np.sort(
        text_indices << 32
        | encoded_terms.indices.fill_null(num_terms).to_numpy()[codes]
    )
    counts = np.bincount(
        pairs[np.diff(pairs, prepend=-1) != 0] & 0xFFFFFFFF, minlength=num_terms
    )[:num_terms]
    return pa.record_batch({"term": encoded_terms.dictionary, "texts": counts}).filter(
        counts > 0
    )


def _split_by_byte_class(
    data: np.ndarray, bounds: np.ndarray, classes: np.ndarray
) -> WordSpans:
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[run_bounds[:-1]])
    starts = run_bounds[word_runs]
    return WordSpans(
        data, bounds, starts, run_bounds[word_runs + 1], np.searchsorted(starts, bounds)
    )
