"""Word shingle sets for a batch of texts: set sizes, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from askloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    splitmix64,
)
from askloom.llm.texts import TokenizedTexts

_SHINGLES_PER_BATCH = 512


def _build_shingle_columns(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one column of word `values` per shingle position, and the shingle count of each text.

    A non-empty text shorter than `width` words produces a single zero-padded shingle.
    """
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.first[:-1], counts)
    stops = words.first[1:].repeat(counts)
    return (
        values.take(starts + offset, mode="clip") * (starts + offset < stops)
        for offset in range(width)
    ), counts


def hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, after ASCII lowercasing."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_ids, vocabulary = words.numbered()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[word_ids]
    columns, counts = _build_shingle_columns(words, word_hashes, width)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in columns:
        hashes = splitmix64(hashes ^ column)
    sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
    return [
        np.delete(text_hashes, np.flatnonzero(text_hashes[1:] == text_hashes[:-1]))
        for text_hashes in sorted_hashes
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return each set's MinHash signature: the low 16 bits of its minimum under each permutation.

    Two signatures match at a position with probability equal to, or slightly above, the sets' Jaccard similarity.
    """
    multipliers = (
        splitmix64(np.arange(n_permutations, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.full((len(shingle_sets), n_permutations), 2**32 - 1, np.uint32)
    for hashes, signature in zip(shingle_sets, signatures):
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = (
                hashes[start : start + _SHINGLES_PER_BATCH, None].astype(np.uint32)
                * multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures.astype(np.uint16)


@dataclass(frozen=True)
class ExactShingleSets:
    """Shingle sets for a batch of texts. Shingles are dictionary-encoded, so their IDs never collide."""

    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ExactShingleSets:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        word_ids, vocabulary = words.numbered()
        columns, counts = _build_shingle_columns(words, word_ids + 1, width)
        shingles = np.zeros(counts.sum(), np.int64)
        for column in columns:
            shingles, _ = pd.factorize(shingles * (len(vocabulary) + 1) + column)
        text_indices, elements = np.divmod(
            pd.unique(lengths_to_sequence_ids(counts) * len(shingles) + shingles),
            max(len(shingles), 1),
        )
        return cls(elements, np.searchsorted(text_indices, np.arange(len(counts) + 1)))

    def spanning_links(
        self, threshold: Fraction, component_ids: np.ndarray
    ) -> np.ndarray:
        """Return a spanning forest of the pairs with Jaccard similarity >= `threshold`, as two rows of text indices.

        Texts with equal `component_ids` are treated as already connected. The traversal only compares against
        unvisited texts, so a cluster of near-duplicates costs one comparison per member instead of one per pair.
        """
        sizes = np.diff(self.offsets)
        in_current_set = np.zeros(len(self.elements), bool)
        unvisited = sizes > 0
        edges = [np.zeros((2, 0), np.int64)]

        def visit_components(text_indices: np.ndarray) -> list[int]:
            members = np.flatnonzero(
                unvisited & np.isin(component_ids, component_ids[text_indices])
            )
            unvisited[members] = False
            return members.tolist()

        frontier: list[int] = []
        while unvisited.any():
            frontier = frontier or visit_components(np.flatnonzero(unvisited)[:1])
            current = frontier.pop()
            smaller = np.minimum(sizes, sizes[current])
            larger = np.maximum(sizes, sizes[current])
            candidates = np.flatnonzero(
                unvisited
                & (threshold.denominator * smaller >= threshold.numerator * larger)
            )
            if len(candidates):
                current_shingles = self.elements[
                    self.offsets[current] : self.offsets[current + 1]
                ]
                in_current_set[current_shingles] = True
                is_shared = in_current_set[
                    self.elements[
                        concat_ranges(self.offsets[candidates], sizes[candidates])
                    ]
                ]
                in_current_set[current_shingles] = False
                intersection = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                union = sizes[current] + sizes[candidates] - intersection
                matches = candidates[
                    threshold.denominator * intersection >= threshold.numerator * union
                ]
                edges.append(np.stack((np.full(len(matches), current), matches)))
                frontier += visit_components(matches)
        return np.hstack(edges)
