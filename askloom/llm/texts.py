"""Tokenize and normalize batches of text as NumPy arrays. Null texts are treated as empty."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from askloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
)

SPACE = 0x20


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch."""

    spaced: bytes  # all words, each followed by one space
    edges: (
        np.ndarray
    )  # byte offset of each word in `spaced`, followed by the total length
    first: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        encoded = encode_utf8(texts)
        data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
        is_space = (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        is_word_end = is_space & np.concatenate(([False], ~is_space[:-1]))
        spaced = np.where(is_space, np.uint8(SPACE), data)[is_word_end | ~is_space]
        text_offsets = np.searchsorted(
            np.flatnonzero(is_word_end),
            lengths_to_offsets([len(text) + 1 for text in encoded]),
        )
        return cls(
            spaced.tobytes(),
            np.concatenate(([0], np.flatnonzero(spaced == SPACE) + 1)),
            text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def numbered(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words, returning each word's ID and the vocabulary of distinct words."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.spaced)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        ).dictionary_encode()
        distinct = encoded.dictionary
        vocabulary = (
            distinct.buffers()[2][: distinct.total_values_length].to_pybytes().split()
            if len(distinct)
            else []
        )
        return encoded.indices.to_numpy().astype(np.int64), vocabulary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each `width`-word sliding window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first[:-1], counts), lengths_to_sequence_ids(counts)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each [start, stop) range, joined by single spaces."""
        bounds = map(
            slice, self.edges[starts].tolist(), (self.edges[stops] - 1).tolist()
        )
        return map(self.spaced.__getitem__, bounds)


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_code_points(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map every character through `func`, calling it once per distinct code point."""
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct = np.flatnonzero(lookup_table)
    lookup_table[distinct] = [func(chr(code_point)) for code_point in distinct]
    return lookup_table.take(code_points)


@dataclass(frozen=True)
class NormalizedTexts:
    """Lowercased texts with one space at each end and each run of excluded characters collapsed to a space."""

    points: np.ndarray
    offsets: np.ndarray  # offset of each text in `points`, followed by the total length
    sources: np.ndarray  # position of each code point in the padded input

    @classmethod
    def of(
        cls, texts: Iterable[str | None], allowed_categories: str
    ) -> NormalizedTexts:
        """Normalize texts, keeping the given major Unicode categories: L for letters, M for marks, N for numbers."""

        def normalize_character(character: str) -> int:
            return (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in allowed_categories
                else SPACE
            )

        padded = [f" {text or ''} " for text in texts]
        starts = lengths_to_offsets([len(text) for text in padded])
        code_points = map_code_points(
            to_code_points("".join(padded)), normalize_character
        )
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[starts[:-1]] = True
        source_positions = np.flatnonzero(keep_mask)
        return cls(
            code_points.take(source_positions),
            np.searchsorted(source_positions, starts),
            source_positions,
        )

    def each(self) -> list[np.ndarray]:
        """Return the code points of each text."""
        return [
            self.points[start:stop]
            for start, stop in zip(self.offsets, self.offsets[1:])
        ]

    def source_offsets(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map normalized positions back to character offsets in their original texts."""
        return np.maximum(
            self.sources[positions] - self.sources[self.offsets[text_indices]] - 1, 0
        )
