"""Approximate substring search within an edit distance, using a q-gram filter and banded alignment.

One edit changes at most q of a passage's q-grams. A match of m characters with at most k edits therefore
shares at least m + 1 - q(k + 1) q-grams with the text, all on k + 1 adjacent diagonals (the q-gram lemma;
Jokinen and Ukkonen, 1991). Only diagonal bands that reach this count are aligned. The filter has no
false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from askloom.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
)
from askloom.llm.texts import NormalizedTexts

_BAND_STEP = 32
_HITS_AT_ONCE = 1 << 20
_BAND_CHARS_PER_BATCH = 1 << 18
_DIAGONAL_BITS = 32


class Matches(NamedTuple):
    """Passages found in texts. `start` and `stop` are offsets into the normalized code points."""

    text: np.ndarray
    passage: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def edit_budget(length: np.ndarray, error_rate: float) -> np.ndarray:
    """Return the maximum number of edits allowed for each passage length."""
    return np.floor(length * error_rate + 1e-9).astype(np.int64)


def max_safe_q(length: np.ndarray, error_rate: float) -> np.ndarray:
    """Return the largest q that guarantees at least one unchanged q-gram within the edit budget."""
    return length // (edit_budget(length, error_rate) + 1)


class PassageIndex:
    """Inverted index from q-gram hash to passage positions. Hash collisions can only add candidates.

    `q` must not exceed any passage's `max_safe_q`.
    """

    def __init__(self, passages: Sequence[np.ndarray], error_rate: float, q: int):
        self.q = q
        self.lengths = np.array([len(passage) for passage in passages])
        self.budgets = edit_budget(self.lengths, error_rate)
        self.needed = self.lengths + 1 - q * (self.budgets + 1)
        self.points, self.offsets = np.concatenate(passages), lengths_to_offsets(
            self.lengths
        )
        self.reach = int(self.lengths.max() + self.budgets.max())
        self.bucket_bits = (8 * len(self.points)).bit_length()

        qgram_counts = self.lengths - q + 1
        buckets = self._buckets(self.points)[
            concat_ranges(self.offsets[:-1], qgram_counts)
        ]
        # Adding a text position to an entry gives the packed passage ID and diagonal (offset by `reach`).
        entries = (
            (lengths_to_sequence_ids(qgram_counts) << _DIAGONAL_BITS)
            + self.reach
            - concat_ranges(0, qgram_counts)
        )
        self.entries = entries[np.argsort(buckets)]
        self.sizes = np.bincount(buckets, minlength=1 << self.bucket_bits).astype(
            np.int32
        )
        self.firsts, self.occupied = (
            lengths_to_offsets(self.sizes).astype(np.int32),
            self.sizes > 0,
        )

    def _buckets(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes ^= code_points[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> 32 - self.bucket_bits

    def _bands(self, texts: NormalizedTexts) -> np.ndarray:
        """Return the candidate bands, where k + 1 adjacent diagonals contain enough shared q-grams.

        Text, passage and diagonal are packed into one integer so that sorting groups the hits by band.
        """
        buckets = self._buckets(texts.points)
        positions = np.flatnonzero(self.occupied.take(buckets))
        sizes = self.sizes.take(buckets[positions])
        starts = self.firsts.take(buckets[positions])
        text_ids = lengths_to_sequence_ids(
            np.diff(np.searchsorted(positions, texts.offsets))
        )
        base_keys = positions + (text_ids * len(self.lengths) << _DIAGONAL_BITS)
        bands = [np.zeros(0, np.int64)]
        for chunk in bounded_slices(sizes, _HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + self.reach),
            )
            hits = np.sort(
                base_keys[chunk].repeat(sizes[chunk])
                + self.entries.take(concat_ranges(starts[chunk], sizes[chunk]))
            )
            passage_ids = (hits >> _DIAGONAL_BITS).astype(np.uint32) % np.uint32(
                len(self.lengths)
            )
            window_ends = np.arange(len(hits)) + self.needed.take(passage_ids) - 1
            has_enough_hits = (window_ends < len(hits)) & (
                hits.take(window_ends, mode="clip") - hits
                <= self.budgets.take(passage_ids)
            )
            bands.append(np.unique(hits[has_enough_hits] // _BAND_STEP))
        return np.unique(np.concatenate(bands)) * _BAND_STEP

    def _aligned(self, texts: NormalizedTexts, bands: np.ndarray) -> Matches:
        """Run a semi-global alignment of each passage within its band, widened by the edit budget.

        The dynamic programming matrix is computed row by row, vectorized across bands. Each cell
        stores edits * width + the start column of its alignment.
        """
        text_ids, passage_ids = np.divmod(bands >> _DIAGONAL_BITS, len(self.lengths))
        margin = int(self.budgets[passage_ids].max())
        width = _BAND_STEP + 2 * margin
        band_starts = (bands & (1 << _DIAGONAL_BITS) - 1) - self.reach - margin
        lengths = self.lengths[passage_ids]
        text_start = texts.offsets[text_ids]
        text_stop = texts.offsets[text_ids + 1]
        positions = band_starts[:, None] + np.arange(width + lengths.max())
        in_bounds = (positions >= text_start[:, None]) & (
            positions < text_stop[:, None]
        )
        text_chars = texts.points.take(positions, mode="clip") * in_bounds
        passage_chars = self.points.take(
            self.offsets[passage_ids, None] + np.arange(lengths.max()), mode="clip"
        )

        cell_dtype = np.promote_types(
            np.int32, np.min_scalar_type(-width * (int(lengths.max()) + width))
        )
        columns = np.arange(width, dtype=cell_dtype)
        edit_cost = cell_dtype.type(width)
        row = np.tile(columns, (len(bands), 1))
        last_rows = np.empty((len(bands), width), cell_dtype)
        for i in range(lengths.max()):
            previous_row = row
            row = (
                row
                + (text_chars[:, i : i + width] != passage_chars[:, i, None])
                * edit_cost
            )
            np.minimum(row[:, :-1], previous_row[:, 1:] + edit_cost, out=row[:, :-1])
            row = (
                np.minimum.accumulate(row - columns * edit_cost, axis=1)
                + columns * edit_cost
            )
            np.copyto(last_rows, row, where=(lengths == i + 1)[:, None])

        edits, start = np.divmod(last_rows.min(axis=1), width)
        start = band_starts + start
        stop = band_starts + last_rows.argmin(axis=1) + lengths
        matches = Matches(
            text_ids,
            passage_ids,
            edits,
            np.maximum(start, text_start),
            np.minimum(stop, text_stop - 1),
        )
        return Matches(
            *(column[edits <= self.budgets[passage_ids]] for column in matches)
        )

    def search(self, texts: NormalizedTexts) -> Iterator[Matches]:
        """Yield each text-passage match within the edit budget, at least once with its minimum edit distance."""
        bands = self._bands(texts)
        lengths = self.lengths[(bands >> _DIAGONAL_BITS) % len(self.lengths)]
        length_bins = np.log2(lengths).astype(np.int64)
        for in_bin in (
            length_bins == length_bin for length_bin in np.unique(length_bins)
        ):
            for chunk in bounded_slices(
                lengths[in_bin] + _BAND_STEP, _BAND_CHARS_PER_BATCH
            ):
                yield self._aligned(texts, bands[in_bin][chunk])


class PassageSearch:
    """Approximate search for non-empty passages of any length.

    Passages too short for `q` are indexed with a smaller q, possibly as a single q-gram.
    """

    def __init__(self, passages: Sequence[np.ndarray], error_rate: float, q: int):
        q_values = np.minimum(
            max_safe_q(
                np.array([len(passage) for passage in passages], np.int64), error_rate
            ),
            q,
        )
        passage_ids_by_q = {
            int(q_value): np.flatnonzero(q_values == q_value)
            for q_value in np.unique(q_values)
        }
        self.indexes = [
            (
                passage_ids,
                PassageIndex(
                    [passages[passage_id] for passage_id in passage_ids],
                    error_rate,
                    q_value,
                ),
            )
            for q_value, passage_ids in passage_ids_by_q.items()
        ]

    def search(self, texts: NormalizedTexts) -> Iterator[Matches]:
        """Run `PassageIndex.search` on each index and map the matches back to the original passage IDs."""
        for passage_ids, index in self.indexes:
            yield from (
                matches._replace(passage=passage_ids[matches.passage])
                for matches in index.search(texts)
            )
