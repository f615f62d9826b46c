"""Passage-level deduplication: remove long passages that also occur in an earlier document.

1. Recompression assigns an anchor symbol to every window of words. Consecutive windows with the same
   anchor form a *span*, so a document yields about one row per ten words instead of one per word.
2. Only spans whose anchor occurs in another document are duplicate candidates.
3. A span whose signature occurs in an earlier document is a full duplicate. This covers exact copies
   and the interiors of repeated passages.
4. When different spans share an anchor, as at passage boundaries, the first occurrence of each is
   compared window by window. Only the texts containing those spans are fetched.

Passages are compared by signature, never word by word. Each step is a partial aggregate and a join that Spark
can split, so even a passage shared by a third of all documents causes no pairwise blowup or skewed task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct

from askloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    runs,
)
from askloom.llm.recompression import compute_passage_signatures, compute_window_anchors
from askloom.llm.tasks import (
    get_column_type,
    materialize,
    slice_record_batches,
    sanitize_utf8,
    with_computed_columns,
)
from askloom.llm.texts import TokenizedTexts
from askloom.operators.scaling import (
    bloom_prefilter,
    lookup_join,
    with_group_aggregates,
)

WINDOW_WORDS = 50

_DOCUMENT_KEYS = ["key", "text_hash"]
_SIGNATURE_COLUMNS = ["signature_high", "signature_low"]
_SPAN_SCHEMA = (
    "text_hash int, start int, windows int, signature_high long, signature_low long"
)
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    word_ids, vocabulary = words.numbered()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[word_ids]


def _build_span_columns(
    batch: pa.RecordBatch,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    signatures: np.ndarray,
) -> dict[str, object]:
    spans = {
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }
    return (
        {name: batch[name].take(doc_indices) for name in _DOCUMENT_KEYS}
        | spans
        | dict(zip(_SIGNATURE_COLUMNS, signatures))
    )


def _generate_anchor_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_record_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        word_hashes, (starts, doc_indices) = _hash_words(words), words.windows(window)
        anchors = compute_window_anchors(word_hashes, window)[starts]
        run_starts, counts = runs(anchors, doc_indices)
        starts = starts[run_starts]
        doc_indices = doc_indices[run_starts]
        signatures = compute_passage_signatures(
            word_hashes, starts, starts + counts + window - 1
        )
        columns = _build_span_columns(
            batch, doc_indices, starts - words.first[doc_indices], counts, signatures
        )
        yield pa.record_batch(columns | {"anchor": anchors[run_starts]})


def _expand_spans_to_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each document's `spans` into windows. Consecutive equal windows (a repeated word) share a row."""
    for batch in slice_record_batches(batches):
        words, spans = TokenizedTexts.of(batch["text"]), batch["spans"].flatten()
        starts, counts = (spans.field(name).to_numpy() for name in ("start", "windows"))
        doc_indices = lengths_to_sequence_ids(batch["spans"].value_lengths().to_numpy())
        lengths = counts + window - 1
        # Signatures are context-independent, so the spans can be concatenated and parsed without the rest of the text.
        word_hashes = _hash_words(words)[
            concat_ranges(words.first[doc_indices] + starts, lengths)
        ]
        window_offsets = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        signatures = compute_passage_signatures(
            word_hashes, window_offsets, window_offsets + window
        )
        starts = concat_ranges(starts, counts)
        doc_indices = doc_indices.repeat(counts)
        run_starts, counts = runs(
            *signatures, doc_indices, starts - np.arange(len(starts))
        )
        yield pa.record_batch(
            _build_span_columns(
                batch,
                doc_indices[run_starts],
                starts[run_starts],
                counts,
                signatures.take(run_starts, axis=1),
            )
        )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set(struct("start", "windows"))).alias("spans")
    )


def _with_document_keys(
    docs: DataFrame, key: str, text: str, *extra_columns: Column
) -> DataFrame:
    """Select the document keys and `extra_columns`. The text hash distinguishes rows that share a key."""
    return docs.select(
        col(key).alias("key"), F.hash(text).alias("text_hash"), *extra_columns
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's `spans` of windows that also occur in a document with a smaller key."""
    schema = f"key {get_column_type(texts, 'key')}, {_SPAN_SCHEMA}"
    first_key = F.min("key").alias("first_key")
    is_duplicate = col("key") > col("first_key")

    anchor_spans = materialize(
        texts.mapInArrow(
            partial(_generate_anchor_spans, window), f"{schema}, anchor long"
        )
    )
    is_shared, has_variants = (
        F.min(column) < F.max(column) for column in ("key", "signature_high")
    )
    anchors = anchor_spans.groupBy("anchor").agg(
        is_shared.alias("shared"), has_variants.alias("varies")
    )
    candidates = materialize(
        lookup_join(
            anchor_spans, anchors.filter("shared").drop("shared"), ["anchor"]
        ).drop("anchor")
    )
    span_matches = materialize(
        with_group_aggregates(candidates, _SIGNATURE_COLUMNS, first_key).drop(
            *_SIGNATURE_COLUMNS
        )
    )

    unresolved = span_matches.filter(col("varies") & ~is_duplicate)
    unresolved_texts = lookup_join(
        bloom_prefilter(texts, unresolved, _DOCUMENT_KEYS),
        _group_spans_by_document(unresolved),
        _DOCUMENT_KEYS,
    )
    windows = materialize(
        unresolved_texts.mapInArrow(partial(_expand_spans_to_windows, window), schema)
    )
    window_matches = with_group_aggregates(windows, _SIGNATURE_COLUMNS, first_key).drop(
        *_SIGNATURE_COLUMNS
    )
    return materialize(
        _group_spans_by_document(
            span_matches.drop("varies").unionByName(window_matches).filter(is_duplicate)
        )
    )


def _remove_spans(window: int, texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    cleaned_texts = []
    n_words = TokenizedTexts.of(texts).counts
    n_removed = np.zeros(len(texts), np.int64)
    for row, (text, duplicate_spans) in enumerate(
        zip(texts.cast(pa.large_binary()).to_pylist(), spans)
    ):
        if duplicate_spans.is_valid:
            words = _WORD_AND_SPACE.findall(text)
            retained_words = []
            cursor = 0
            for start, n_windows in zip(
                *(column.to_pylist() for column in duplicate_spans.values.flatten())
            ):
                retained_words += words[cursor:start]
                cursor = max(cursor, start + n_windows + window - 1)
            retained_words += words[cursor:]
            text, n_removed[row] = b"".join(retained_words).rstrip(), len(words) - len(
                retained_words
            )
        cleaned_texts.append(text)
    return {"text": cleaned_texts, "n_words": n_words, "n_removed": n_removed}


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller key.

    Returns all rows and columns with the text deduplicated, plus `n_words` (the original count) and
    `n_removed`, replacing any columns with those names. Windows are matched against the original input.
    Retained words keep the whitespace after them, and texts with no removals are unchanged, including nulls.
    Repeats within a document, or between rows with the same key, are preserved. Rows with a null key are
    excluded from matching.
    """
    texts = _with_document_keys(
        docs, key, text, sanitize_utf8(text).alias("text")
    ).filter("key IS NOT NULL")
    keyed_docs = _with_document_keys(docs, key, text, struct("*").alias("row"))
    docs_with_spans = lookup_join(
        keyed_docs, _find_repeated_windows(texts, window), _DOCUMENT_KEYS, "left"
    )
    schema = "text string, n_words long, n_removed long"
    deduplicated = with_computed_columns(
        docs_with_spans,
        lambda: partial(_remove_spans, window),
        schema,
        sanitize_utf8(col("row")[text]),
        col("spans"),
    )
    row = col("row").withField(text, col("text"))
    row = row.withField("n_words", col("n_words")).withField(
        "n_removed", col("n_removed")
    )
    return deduplicated.select(row.alias("row")).select("row.*")
