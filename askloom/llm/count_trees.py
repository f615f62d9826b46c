"""Incremental token counting that avoids re-encoding the whole text after an edit.

Each text is split into segments at pre-token boundaries, and a segment tree stores their
character and token counts. An edit descends the tree to find the affected segments, re-encodes
them, and propagates the updated counts back to the root.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct

from askloom.llm.tasks import sanitize_utf8, with_computed_columns
from askloom.llm.vocabularies import (
    BYTE_RANKS,
    make_byte_encoder,
    load_byte_ranks,
    read_vocabulary,
)
from askloom.operators.scaling import lookup_join

SEGMENT_CHARS = 128
TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>, digest: binary>"
EDITS_SCHEMA = "array<struct<start: long, deleted: long, inserted: string>>"

# Positions that are pre-token boundaries regardless of the surrounding text: before whitespace that follows
# non-whitespace, and between a letter or digit (ASCII, kana, Han) and a punctuation mark.
_SAFE_SPLIT_PATTERN = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-zぁ-ゖ一-龥])[,.;:/、。，]"
)

# An edited segment may grow to this multiple of the target size before the tree is rebuilt with more leaves.
_SLACK = 4

Leaf = tuple[int, int]


@dataclass
class CountTree:
    """Segment tree of character and token counts in heap order: node 1 is the root, the second half are leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> CountTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        )
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `offset`."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: Sequence[Leaf]) -> None:
        """Replace an inclusive range of leaves, rebuilding the tree if the new leaves do not fit."""
        free_slots = last + 1 - first - len(leaves)
        if free_slots < 0:
            old_nodes = list(zip(self.chars, self.tokens))
            spliced = [
                *old_nodes[len(old_nodes) // 2 : first],
                *leaves,
                *old_nodes[last + 1 :],
            ]
            rebuilt = CountTree.over([leaf for leaf in spliced if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (chars, tokens) in enumerate(
            [*leaves, *[(0, 0)] * free_slots], first
        ):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


@dataclass(frozen=True)
class SegmentCounter:
    """Builds and updates count trees for one vocabulary."""

    encode: Callable[[str], list[int]]
    segment_chars: int
    vocabulary_hash: int = 0

    @classmethod
    def of(cls, rank_file: bytes, segment_chars: int) -> SegmentCounter:
        return cls(
            make_byte_encoder(load_byte_ranks(rank_file)),
            segment_chars,
            xxhash.xxh3_64_intdigest(rank_file),
        )

    def digest(self, text: str) -> bytes:
        """Return a hash of the text and vocabulary, used to detect stale stored trees."""
        return xxhash.xxh3_128_digest(text.encode(), self.vocabulary_hash)

    def columns(
        self, texts: Sequence[str], trees: Sequence[CountTree]
    ) -> dict[str, object]:
        serialized_trees = [
            vars(tree) | {"digest": self.digest(text)}
            for text, tree in zip(texts, trees)
        ]
        return {
            "n_tokens": [tree.tokens[1] for tree in trees],
            "count_tree": serialized_trees,
        }

    def _leaves(self, text: str, min_chars: int) -> Iterator[Leaf]:
        start = 0
        while start < len(text):
            boundary = _SAFE_SPLIT_PATTERN.search(text, start + min_chars)
            stop = boundary.start() if boundary else len(text)
            yield stop - start, len(self.encode(text[start:stop]))
            start = stop

    def build(self, text: str) -> CountTree:
        return CountTree.over(list(self._leaves(text, self.segment_chars)))

    def edit(
        self, text: str, tree: CountTree, start: int, deleted: int, inserted: str
    ) -> tuple[str, int]:
        """Apply one edit, updating the tree in place. Return the new text and the number of characters encoded.

        The re-encoded region includes one character on either side of the edit, so its boundaries stay safe.
        """
        start = min(max(start, 0), len(text))
        stop = min(start + max(deleted, 0), len(text))
        first, region_start = tree.locate(max(start - 1, 0))
        last, last_start = tree.locate(max(min(stop, len(text) - 1), 0))
        region = (
            text[region_start:start]
            + inserted
            + text[stop : last_start + tree.chars[last]]
        )
        chars_per_leaf = -(-len(region) // (last + 1 - first))
        size = (
            chars_per_leaf
            if self.segment_chars < chars_per_leaf <= _SLACK * self.segment_chars
            else self.segment_chars
        )
        tree.replace(first, last, list(self._leaves(region, size)))
        return text[:start] + inserted + text[stop:], len(region)

    def follow(
        self, text: str, stored_tree: Mapping | None, edits: Sequence[Mapping | None]
    ) -> tuple[str, CountTree, int]:
        """Apply edits in order. Return the updated text and tree, and the number of characters encoded."""
        if stored_tree and stored_tree.get("digest") == self.digest(text):
            tree = CountTree(stored_tree["chars"], stored_tree["tokens"])
            encoded_chars = 0
        else:
            tree, encoded_chars = self.build(text), len(text)
        for edit in edits:
            if edit and edit["start"] is not None:
                text, region_chars = self.edit(
                    text,
                    tree,
                    edit["start"],
                    edit["deleted"] or 0,
                    edit["inserted"] or "",
                )
                encoded_chars += region_chars
        return text, tree, encoded_chars


def count_tokens(
    docs: DataFrame,
    text: str = "text",
    ranks_path: str = BYTE_RANKS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Add `n_tokens`, the exact token count of the whole text, and a `count_tree` for incremental updates.

    `ranks_path` points to a byte-level vocabulary. Null or empty texts have zero tokens. Duplicate rows are
    counted separately, existing columns with the same names are replaced, and no shuffle is needed.
    """
    rank_file = read_vocabulary(ranks_path)

    def make_batch_fn():
        counter = SegmentCounter.of(rank_file, segment_chars)

        def count_batch(texts: pa.Array) -> dict[str, object]:
            filled_texts = [text or "" for text in texts.to_pylist()]
            return counter.columns(filled_texts, list(map(counter.build, filled_texts)))

        return count_batch

    return with_computed_columns(
        docs,
        make_batch_fn,
        f"n_tokens long, count_tree {TREE_SCHEMA}",
        sanitize_utf8(text),
    )


def with_edits(
    counted_docs: DataFrame, edit_log: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add each document's `edits` from a log with columns `key`, `edit_no`, `start`, `deleted` and `inserted`.

    Edits are deduplicated and sorted by those columns. Documents with no edits or a null key
    get null. All edits for a document must fit in a single row, like its text.
    """
    entry = struct("edit_no", struct("start", "deleted", "inserted").alias("edit"))
    sorted_edits = edit_log.groupBy(key).agg(
        sort_array(collect_set(entry))["edit"].alias("edits")
    )
    return lookup_join(counted_docs.drop("edits"), sorted_edits, [key], "left")


def apply_edits(
    counted_docs: DataFrame,
    edits: str = "edits",
    text: str = "text",
    ranks_path: str = BYTE_RANKS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply edits to `count_tokens` output: update the text, `n_tokens` and `count_tree`, and add `n_encoded_chars`.

    `edits` is an array of (`start`, `deleted`, `inserted`) structs, applied in order. Character offsets are
    zero-based, refer to the result of the preceding edits, and are clamped to its bounds. Edits with a null
    `start` are skipped, and other nulls mean nothing to delete or insert. A null text is treated as empty and
    stays null if nothing is inserted. Trees that are null or do not match the text or vocabulary are rebuilt.
    """
    rank_file = read_vocabulary(ranks_path)

    def make_batch_fn():
        counter = SegmentCounter.of(rank_file, segment_chars)

        def edit_batch(
            texts: pa.Array, trees: pa.Array, edits: pa.Array
        ) -> dict[str, object]:
            old_texts = texts.to_pylist()
            rows = zip(old_texts, trees.to_pylist(), edits.to_pylist())
            new_texts, new_trees, encoded_chars = zip(
                *(
                    counter.follow(old or "", tree, row_edits or [])
                    for old, tree, row_edits in rows
                )
            )
            output_texts = [
                new if new or old is not None else None
                for old, new in zip(old_texts, new_texts)
            ]
            return {
                text: output_texts,
                **counter.columns(new_texts, new_trees),
                "n_encoded_chars": encoded_chars,
            }

        return edit_batch

    schema = f"`{text}` string, n_tokens long, count_tree {TREE_SCHEMA}, n_encoded_chars long"
    return with_computed_columns(
        counted_docs,
        make_batch_fn,
        schema,
        sanitize_utf8(text),
        col("count_tree"),
        col(edits).cast(EDITS_SCHEMA),
    )
