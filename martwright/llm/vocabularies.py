"""Byte-level BPE vocabularies and a batch encoder that encodes each distinct word only once.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the layout that trainers memory-map.
"""

from __future__ import annotations

import base64
import json
import os
import struct
from collections.abc import Callable, Hashable, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import build_binary_array, get_binary_buffers, to_python_list
from martwright.llm.words import SPACE, classify_bytes

# Pre-tokenisation pattern for GPT-2 style vocabularies. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 2 << 20
_WORD_CACHE_SIZE = 300_000

Ranks = dict[bytes, int]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_ranks(path: str) -> Ranks:
    """Read the mapping of token bytes to ids from a tiktoken rank file or a `tokenizers` JSON file.

    Special tokens are excluded, so they are encoded as ordinary text if they appear in a document.
    """
    content = Path(path).read_bytes()
    if path.endswith(".json"):
        return _ranks_from_json(json.loads(content))
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


class BoundedCache(dict):
    """Memoises `compute` by key. A cache miss at `capacity` evicts all entries."""

    def __init__(self, compute: Callable[[Any], Any], capacity: int) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        result = self[key] = self._compute(key)
        return result


class WordwiseEncoder:
    """Encodes texts word by word with `encode_text`, which must split by `SPLIT_PATTERN`.

    The pattern has no lookbehind, and a match always ends where a non-whitespace character precedes a space or newline.
    Texts can therefore be split at those points and each distinct piece encoded once, without changing the token ids.
    """

    def __init__(self, encode_text: Callable[[str], Sequence[int]]) -> None:
        def encode_word(word: str) -> bytes:
            ids = encode_text(word)
            return struct.pack(f"<{len(ids)}I", *ids)

        self._ids_of = BoundedCache(encode_word, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_bounds = get_binary_buffers(texts)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
            classify_bytes(data)[:-1] != SPACE
        )
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)

        words = build_binary_array(data, offsets, pa.string()).dictionary_encode()
        encoded = pa.array(
            [self._ids_of[word] for word in to_python_list(words.dictionary)],
            pa.large_binary(),
        )
        ids, word_bounds = get_binary_buffers(encoded.take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_bounds[np.searchsorted(offsets, text_bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )


def _ranks_from_json(tokenizer: dict[str, Any]) -> Ranks:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    splits_by_pattern = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model["type"] != "BPE"
        or tokenizer["normalizer"]
        or not splits_by_pattern
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError("not a plain byte-level BPE tokenizer")

    # The format stores printable bytes as is and maps the rest (including space), in order, to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        raise ValueError("the tokenizer's ids are not in the order of its merges")
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
