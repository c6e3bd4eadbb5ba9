"""Word shingling and near-duplicate matching by Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from martwright.llm.arrays import (
    lengths_to_offsets,
    get_binary_buffers,
    mix64,
    concat_ranges,
)
from martwright.llm.set_sketch import REGISTER_DTYPE, NUM_REGISTERS, JointLikelihood
from martwright.llm.words import tokenise_whitespace

# Sketches reject a pair without exact verification only at a likelihood ratio of exp(16), about nine million, or more.
_EVIDENCE_THRESHOLD = 16.0
# Up to this many candidates, checking them directly is cheaper than prefiltering.
_SMALL_CANDIDATE_COUNT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their shingles of `words` words have a Jaccard similarity of at least `percent` percent.

    Candidate pairs collide in at least one LSH band of `band` registers. A pair with similarity J is missed with
    probability (1 - J ** band) ** (128 / band): by default, 5 in a million at 0.75 and 5 in a hundred million at 0.8.
    """

    words: int = 5
    percent: int = 75
    band: int = 4

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100 or self.band not in (1, 2, 4):
            raise ValueError(
                "a shingle needs a word, the percentage lies from 1 to 100, and a band is 1, 2 or 4"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes and the offsets that delimit them.

        A text with at least one word but too few for a full shingle produces a single shingle.
        """
        words = tokenise_whitespace(texts)
        # Zero-pad each text so that shingles do not cross document boundaries.
        padded = np.zeros(len(words.starts) + self.words * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.starts)) + self.words * words.owners] = (
            words.hashes()
        )
        hashes = np.zeros(len(padded) - self.words, np.uint64)
        for shift in range(self.words):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])

        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        shingles = hashes[
            concat_ranges(
                words.bounds[:-1] + self.words * np.arange(len(texts)), counts
            )
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def reached(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size and summed set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )


class Tile:
    """A similarity join block that matches `queries` against `targets`, both tables of `group`, `text` and `sketch`.

    Each query also lists the LSH `bands` to probe for candidates.
    """

    def __init__(
        self, queries: pa.Table, targets: pa.Table, similarity: SimilarityConfig
    ) -> None:
        docs = pa.concat_tables([queries, targets])
        shingles, self._bounds = similarity.shingle_sets(docs["text"].combine_chunks())
        self._codes, unique_shingles = pd.factorize(shingles)
        self._similarity, self._sought, self._sizes = (
            similarity,
            queries["bands"].to_pylist(),
            np.diff(self._bounds),
        )
        self._groups = docs["group"].to_numpy().copy()
        self._sketches = (
            get_binary_buffers(docs["sketch"].combine_chunks())[0]
            .view(REGISTER_DTYPE)
            .reshape(-1, NUM_REGISTERS)
        )
        self._bands = self._sketches.view(
            f"u{similarity.band * REGISTER_DTYPE.itemsize}"
        ).T.copy()
        self._marks = np.zeros(len(unique_shingles), bool)

        target_codes = self._codes[self._bounds[len(queries)] :]
        doc_indices = np.repeat(
            np.arange(len(queries), len(docs)), self._sizes[len(queries) :]
        )
        self._holders = np.sort(target_codes << 32 | doc_indices) & 0xFFFFFFFF
        self._holder_counts = np.bincount(target_codes, minlength=len(unique_shingles))
        self._holder_bounds = lengths_to_offsets(self._holder_counts)
        self._smallest_other = self._sizes[len(queries) :].min(initial=self._bounds[-1])

    def spanning_links(self) -> pa.Table:
        """Return the edges (`a`, `b`) of a spanning forest over the groups connected by query-target matches.

        A candidate is skipped if its group is already connected to the query's or it fails the prefix filter. The rest
        must pass the likelihood-ratio test and then meet the Jaccard threshold on their full shingle sets.
        """
        groups = self._groups
        target_start = len(self._sought)
        edges = []
        for query_index, bands in enumerate(self._sought):
            collides = (
                self._bands[bands, target_start:]
                == self._bands[bands, query_index, None]
            ).any(axis=0)
            candidates = target_start + np.flatnonzero(
                collides & (groups[target_start:] != groups[query_index])
            )
            if len(candidates) > _SMALL_CANDIDATE_COUNT:
                candidates = np.intersect1d(
                    candidates, self._within_reach(query_index), assume_unique=True
                )
            if len(candidates) and len(
                matched_groups := np.unique(
                    groups[
                        self._verified(
                            query_index, self._likely(query_index, candidates)
                        )
                    ]
                )
            ):
                edges += [(groups[query_index], group) for group in matched_groups]
                groups[np.isin(groups, matched_groups)] = groups[query_index]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    def _within_reach(self, query_index: int) -> np.ndarray:
        """Prefix-filter targets on the query's rarest shingles, keeping those that would match if they had the rest."""
        codes = self._shingles(query_index)
        size = self._sizes[query_index]
        threshold = self._similarity.percent / 100
        min_overlap = int(
            threshold
            / (1 + threshold)
            * (size + max(self._smallest_other, threshold * size))
        )
        prefix = codes[
            self._holder_counts[codes].argsort()[: max(size - min_overlap + 1, 0)]
        ]
        postings = self._holders[
            concat_ranges(self._holder_bounds[prefix], self._holder_counts[prefix])
        ]
        candidates, prefix_overlap = np.unique(postings, return_counts=True)
        return candidates[
            self._similarity.reached(
                prefix_overlap + size - len(prefix), self._sizes[candidates] + size
            )
        ]

    def _likely(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        likelihood = JointLikelihood(
            self._sketches[query_index],
            self._sketches[candidates],
            self._sizes[query_index],
            self._sizes[candidates],
        )
        return candidates[
            likelihood.evidence_against(self._similarity.percent / 100)
            < _EVIDENCE_THRESHOLD
        ]

    def _verified(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        self._marks[self._shingles(query_index)] = True
        in_query = self._marks[
            self._codes[
                concat_ranges(self._bounds[candidates], self._sizes[candidates])
            ]
        ]
        self._marks[self._shingles(query_index)] = False
        intersection_sizes = np.add.reduceat(
            in_query, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            self._similarity.reached(
                intersection_sizes, self._sizes[candidates] + self._sizes[query_index]
            )
        ]

    def _shingles(self, doc_index: int) -> np.ndarray:
        return self._codes[self._bounds[doc_index] : self._bounds[doc_index + 1]]
