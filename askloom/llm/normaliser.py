"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from askloom.llm.texts import SPACE

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()

# Field numbers and enum values from the model file's protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_SELF_TEST = 4
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_SPACE_AS_SUFFIX_FIELD = 24


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a protobuf message."""
    start = 0
    while start < len(message):
        tag, offset = _read_varint(message, start)
        if tag & 7 == 0:
            value, end = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            end = offset + size
        yield tag >> 3, value, message[start:end]
        start = end


def _parse_field_values(message: bytes) -> dict[int, int | bytes]:
    return {field_number: value for field_number, value, _ in _iter_fields(message)}


def without_normaliser(model: bytes) -> bytes:
    """Return a copy of the model with normalisation disabled, for tokenising already normalised text."""
    disabled_spec = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    retained_fields = b"".join(
        raw
        for field_number, _, raw in _iter_fields(model)
        if field_number != _SELF_TEST
    )
    return (
        retained_fields
        + bytes([_NORMALISER << 3 | 2, len(disabled_spec)])
        + disabled_spec
    )


@dataclass(frozen=True)
class Normaliser:
    """A model's compiled character map (a double-array trie over source bytes) and whitespace settings."""

    trie: np.ndarray
    replacements: bytes  # NUL-terminated strings referenced by the trie's leaves
    protected: re.Pattern | None  # user-defined pieces, which are never rewritten
    dummy_space: bool
    squeeze_spaces: bool
    escape_spaces: bool
    space_as_suffix: bool

    @classmethod
    def of(cls, model: bytes) -> Normaliser:
        fields: dict[int, list[bytes]] = {_PIECE: [], _TRAINER: [], _NORMALISER: []}
        for field_number, value, _ in _iter_fields(model):
            fields.setdefault(field_number, []).append(value)
        normaliser_spec = _parse_field_values(b"".join(fields[_NORMALISER]))
        trainer_spec = _parse_field_values(b"".join(fields[_TRAINER]))
        symbols = [
            p[_PIECE_TEXT]
            for p in map(_parse_field_values, fields[_PIECE])
            if p.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        char_map = normaliser_spec.get(_CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(char_map[:4], "little")
        return cls(
            np.frombuffer(char_map[4:trie_end], "<u4").astype(np.int64),
            char_map[trie_end:],
            re.compile(b"(?=(" + symbol_pattern + b"))") if symbols else None,
            *(
                bool(normaliser_spec.get(flag, True))
                for flag in (_DUMMY_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES)
            ),
            bool(trainer_spec.get(_SPACE_AS_SUFFIX_FIELD, False)),
        )

    def _longest_prefixes(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each offset where a rule matches to the length and replacement of the longest match.

        The trie traversal is vectorised over all character positions and advances one byte per iteration.
        """

        def child_offset(unit: np.ndarray) -> np.ndarray:
            return unit >> 10 << ((unit & 0x200) >> 6)

        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), child_offset(self.trie[0]))
        length = 0
        matches = {}
        while len(starts):
            labels = data[starts + length]
            length, nodes = length + 1, nodes ^ labels
            units = self.trie[nodes]
            has_transition = units & 0x800000FF == labels
            nodes = nodes ^ child_offset(units)
            has_leaf = has_transition & (units & 0x100 != 0)
            for start, offset in zip(
                starts[has_leaf].tolist(),
                (self.trie[nodes[has_leaf]] & 0x7FFFFFFF).tolist(),
            ):
                matches[start] = (
                    length,
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
            is_active = has_transition & (starts + length < len(data))
            starts = starts[is_active]
            nodes = nodes[is_active]
        return matches

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Apply longest-match rules left to right, returning the output and each output byte's source offset."""
        data = np.frombuffer(text, np.uint8)
        alignment = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
        )
        matches = self._longest_prefixes(data) if len(self.trie) else {}
        if self.protected:
            matches |= {
                symbol.start(): (len(symbol[1]), symbol[1])
                for symbol in self.protected.finditer(text)
            }
        if not matches:
            return text, alignment
        parts = []
        output_lengths = np.ones(len(data), np.int64)
        cursor = 0
        for start, (length, replacement) in sorted(matches.items()):
            if start >= cursor:
                parts += text[cursor:start], replacement
                cursor = start + length
                output_lengths[start:cursor] = 0
                output_lengths[start] = len(replacement)
        return b"".join([*parts, text[cursor:]]), np.repeat(alignment, output_lengths)

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and its alignment: an offset into `text` per byte, plus an end offset."""
        normalised, alignment = self._mapped(text)
        space = SPACE_MARK if self.escape_spaces else b" "
        if self.squeeze_spaces:
            normalised, alignment = _collapse_spaces(normalised, alignment)
        if self.escape_spaces:
            alignment = np.repeat(
                alignment,
                1 + (len(space) - 1) * (np.frombuffer(normalised, np.uint8) == SPACE),
            )
            normalised = normalised.replace(b" ", space)
        alignment = np.append(alignment, np.int32(len(text)))
        if self.squeeze_spaces:
            normalised = normalised.decode().rstrip(space.decode()).encode()
            alignment = alignment[: len(normalised) + 1]
        if not self.dummy_space or not (normalised if self.squeeze_spaces else text):
            return normalised, alignment
        if self.space_as_suffix:
            return normalised + space, np.concatenate(
                (alignment, np.repeat(alignment[-1], len(space)))
            )
        start = alignment[0] if self.squeeze_spaces else np.int32(0)
        return space + normalised, np.concatenate(
            (np.repeat(start, len(space)), alignment)
        )


def _collapse_spaces(text: bytes, alignment: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces, and collapse each remaining run to the spaces emitted by its first rule."""
    data = np.frombuffer(text, np.uint8)
    run_start = np.maximum.accumulate((data != SPACE) * np.arange(1, len(data) + 1))
    keep_mask = (data != SPACE) | (
        (run_start > 0) & (alignment == alignment.take(run_start, mode="clip"))
    )
    return data[keep_mask].tobytes(), alignment[keep_mask]
