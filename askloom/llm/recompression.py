"""Recompression (Jeż, 2015): a locally consistent parsing, so equal passages share their interior symbols.

Each round replaces runs of one symbol, or pairs of a "left" and a "right" symbol, with new symbols. Symbol IDs
and left/right assignments are content hashes, so all tasks agree on them without sharing a dictionary.

Near a passage's boundaries, the parsing depends on the surrounding words. Each symbol therefore tracks its
*context*: the range of words sufficient to produce it. A window's *anchor* is the longest symbol whose
context lies within the window. It depends on nothing else, so equal windows have equal anchors.

Anchors find candidate duplicates, and *signatures* verify them. Before each round, boundary symbols that could
merge with a neighbour outside the passage are popped (the popped sequence of I, 2017). This short sequence encodes
the whole passage regardless of its surroundings, so passages are equal if and only if their popped sequences are.
Symbol IDs have 64 bits and signatures 128; a false match requires a hash collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np

from askloom.llm.arrays import runs, splitmix64

# Run compression widens every context, and runs are rare in prose, so it only precedes every third pair round.
_ROUNDS_PER_RUN_ROUND = 4
_ROUNDS_PER_DOUBLING = 3
_LENGTH_BITS = 6
_WINDOWS_PER_BATCH = 1 << 16


class Round(NamedTuple):
    """One compression round: `new[i]` replaces `sizes[i]` symbols of `old`, starting at `firsts[i]`.

    `is_left` is only set for pair compression.
    """

    old: np.ndarray
    new: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    is_left: np.ndarray | None = None

    def parents(self) -> np.ndarray:
        """Return the index of the new symbol that replaces each old symbol."""
        start_flags = np.zeros(len(self.old), np.int64)
        start_flags[self.firsts[1:]] = 1
        return start_flags.cumsum(out=start_flags)

    def deciders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last old symbol that each new symbol depends on.

        A run depends on both neighbours; an unpaired symbol depends on the neighbour it failed to pair with.
        """
        if self.is_left is None:
            return self.firsts - 1, self.firsts + self.sizes
        last = self.firsts + self.is_left.take(self.firsts)
        return last - 1, last

    def loose_ends(
        self, parents: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the old symbols at each passage's head and tail that could merge with a symbol outside it."""
        if self.is_left is not None:
            return ~self.is_left.take(starts), self.is_left.take(stops - 1)
        first_run = parents.take(starts)
        last_run = parents.take(stops - 1)
        head_stop = np.minimum(
            self.firsts.take(first_run) + self.sizes.take(first_run), stops
        )
        return head_stop - starts, stops - np.maximum(
            self.firsts.take(last_run), head_stop
        )

    def end_names(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return an ID for each boundary run (`sizes` copies of the old symbol at `positions`), or 0 if empty."""
        symbol_ids = self.old.take(positions)
        return (
            symbol_ids * sizes
            if self.is_left is not None
            else _hash_runs(symbol_ids, sizes) * (sizes > 0)
        )


class Symbols(NamedTuple):
    """A batch of symbols. Lengths and context offsets are measured in words."""

    name: np.ndarray
    length: np.ndarray
    context_start: np.ndarray
    context_stop: np.ndarray


def _hash_runs(symbol_ids: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    return splitmix64(
        symbol_ids * np.uint64(5) + splitmix64(run_lengths.astype(np.uint64))
    )


def _hash_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return splitmix64(left_ids * np.uint64(3) + right_ids)


def _compress_runs(symbol_ids: np.ndarray) -> Round:
    """Replace each run of equal symbols with a single symbol."""
    run_starts, run_lengths = runs(symbol_ids)
    merged_indices = np.flatnonzero(run_lengths > 1)
    new_ids = symbol_ids.take(run_starts)
    new_ids[merged_indices] = _hash_runs(
        new_ids[merged_indices], run_lengths[merged_indices]
    )
    return Round(symbol_ids, new_ids, run_starts, run_lengths)


def _compress_pairs(symbol_ids: np.ndarray, round_no: int) -> Round:
    """Replace each adjacent left-right pair with a single symbol."""
    is_left = splitmix64(symbol_ids, round_no).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    is_pair = is_pair_start.take(starts)
    new_ids = symbol_ids.take(starts)
    merged_indices = np.flatnonzero(is_pair)
    new_ids[merged_indices] = _hash_pairs(
        new_ids[merged_indices], symbol_ids.take(starts[merged_indices] + 1)
    )
    return Round(symbol_ids, new_ids, starts, is_pair + 1, is_left)


def _iter_rounds(symbol_ids: np.ndarray) -> Iterator[Round]:
    """Yield compression rounds indefinitely. The input must not be empty."""
    for round_no in count():
        yield (
            step := (
                _compress_pairs(symbol_ids, round_no)
                if round_no % _ROUNDS_PER_RUN_ROUND
                else _compress_runs(symbol_ids)
            )
        )
        symbol_ids = step.new


def _iter_candidate_symbols(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield anchor candidates: the words, then each round's merged symbols whose context fits in a window."""
    bounds = np.arange(len(word_hashes) + 1)
    starts, stops = bounds[:-1], bounds[1:]
    yield Symbols(word_hashes, stops - starts, starts, stops)
    for step in islice(
        _iter_rounds(word_hashes), _ROUNDS_PER_DOUBLING * (window.bit_length() - 1) + 1
    ):
        first, last = step.deciders()
        # Pad both ends so that a context that depends on an out-of-bounds neighbour never fits in a window.
        starts = np.append(starts[0] - window, starts).take(first + 1)
        stops = np.append(stops, stops[-1] + window).take(last)
        bounds = np.append(bounds.take(step.firsts), len(word_hashes))
        selected = np.flatnonzero((step.sizes > 1) & (stops - starts <= window))
        yield Symbols(
            step.new.take(selected),
            np.diff(bounds).take(selected),
            starts.take(selected),
            stops.take(selected),
        )


def _select_best_per_window(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the highest symbol score in each window.

    A score applies to the range of windows containing the symbol's context, stored as two power-of-two ranges.
    """
    n_windows = len(word_hashes) - window + 1
    sparse_table = np.zeros((window.bit_length(), n_windows), np.uint64)
    level_by_size = np.array(
        [max(size.bit_length() - 1, 0) for size in range(window + 1)]
    )
    prefix_sums = np.append(np.uint64(0), word_hashes.cumsum())
    for symbols in _iter_candidate_symbols(word_hashes, window):
        # Mix in the context's words so that a common phrase does not produce the same anchor everywhere.
        anchor_hash = (
            symbols.name
            + prefix_sums.take(symbols.context_stop)
            - prefix_sums.take(symbols.context_start)
        )
        first = np.maximum(symbols.context_stop - window, 0)
        stop = np.minimum(symbols.context_start + 1, n_windows)
        rank = np.minimum(symbols.length, (1 << _LENGTH_BITS) - 1).astype(np.uint64)
        score = rank << 64 - _LENGTH_BITS | anchor_hash >> _LENGTH_BITS
        level = level_by_size.take(stop - first)
        for start in (first, stop - (1 << level)):
            np.maximum.at(sparse_table.ravel(), level * n_windows + start, score)
    for level in range(len(sparse_table) - 1, 0, -1):
        upper = sparse_table[level]
        lower = sparse_table[level - 1]
        half = 1 << level - 1
        np.maximum(lower, upper, out=lower)
        np.maximum(lower[half:], upper[:-half], out=lower[half:])
    return sparse_table[0]


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of each sliding window of 64-bit word hashes, packed as length followed by hash."""
    starts = range(0, len(word_hashes) - window + 1, _WINDOWS_PER_BATCH)
    blocks = [
        _select_best_per_window(
            word_hashes[start : start + _WINDOWS_PER_BATCH + window - 1], window
        )
        for start in starts
    ]
    return np.concatenate([np.zeros(0, np.uint64), *blocks]).view(np.int64)


def compute_passage_signatures(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each passage's popped sequence into a 128-bit signature, returned as two rows of 64-bit values.

    Passages must not be empty. Each costs one step per round until consumed, which is logarithmic in its length.
    """
    signatures, passages, rounds = (
        np.zeros((2, len(starts)), np.uint64),
        np.arange(len(starts)),
        _iter_rounds(word_hashes),
    )
    hash_state = splitmix64(np.arange(2, dtype=np.uint64))[:, None]
    while len(passages):
        step = next(rounds)
        parents = step.parents()
        head_sizes, tail_sizes = step.loose_ends(parents, starts, stops)
        hash_state = splitmix64(
            hash_state
            + _hash_pairs(
                step.end_names(starts, head_sizes),
                step.end_names(stops - 1, tail_sizes),
            )
        )
        starts, stops = starts + head_sizes, stops - tail_sizes
        if len(finished := np.flatnonzero(starts == stops)):
            signatures[:, passages.take(finished)], active = hash_state.take(
                finished, axis=1
            ), np.flatnonzero(starts < stops)
            passages, starts, stops, hash_state = (
                array.take(active, -1)
                for array in (passages, starts, stops, hash_state)
            )
        starts, stops = parents.take(starts), parents.take(stops - 1) + 1
    return signatures.view(np.int64)
