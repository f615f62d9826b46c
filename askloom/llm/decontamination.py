"""Benchmark decontamination: detect documents that would leak test data into the training set."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from askloom.llm.arrays import bounded_slices
from askloom.llm.qgrams import PassageSearch
from askloom.llm.tasks import (
    get_column_type,
    materialize,
    iter_text_slices,
    sanitize_utf8,
)
from askloom.llm.texts import NormalizedTexts

_RETAINED_UNICODE_CATEGORIES = "LMN"
_NUM_BUCKETS = 1 << 16
_TEXT_BYTES_PER_BATCH = 2 << 20
_WHOLE_ITEM = -1


def _iter_item_batches(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Collect items to the driver one size-bounded batch at a time. Empty input yields one empty batch."""
    bucketed = items.withColumn("shelf", pmod("wording", lit(_NUM_BUCKETS)))
    sizes = (
        bucketed.groupBy("shelf")
        .agg(F.sum(octet_length("text")).alias("bytes"))
        .toArrow()
    )
    bucket_bytes = np.zeros(_NUM_BUCKETS, np.int64)
    bucket_bytes[sizes["shelf"].to_numpy()] = sizes["bytes"].to_numpy()
    for bucket_range in bounded_slices(bucket_bytes, max_bytes):
        yield bucketed.filter(
            col("shelf").between(bucket_range.start, bucket_range.stop - 1)
        ).toArrow()


def _build_search_index(
    items: pa.Table, error_rate: float, q: int, passage_chars: int
) -> tuple[PassageSearch, pa.Table]:
    """Return a search index over whole items and their passages, and a metadata table with one row per pattern."""
    item_indices, passage_ids, patterns = [], [], []
    for item_index, padded in enumerate(
        NormalizedTexts.of(
            items["text"].to_pylist(), _RETAINED_UNICODE_CATEGORIES
        ).each()
    ):
        if len(code_points := padded[1:-1]):
            passages = (
                np.array_split(code_points, len(code_points) // passage_chars)
                if len(code_points) >= 2 * passage_chars
                else []
            )
            item_indices += [item_index] * (1 + len(passages))
            passage_ids += [_WHOLE_ITEM, *range(len(passages))]
            patterns += [code_points, *passages]
    lengths = np.array([len(code_points) for code_points in patterns], np.int64)
    item_keys = items.select(["item", "wording"]).take(np.array(item_indices, np.int64))
    columns = [
        *item_keys.columns,
        lengths[np.searchsorted(item_indices, item_indices)],
        np.array(passage_ids, np.int64),
        lengths,
    ]
    metadata = pa.table(columns, ["item", "wording", "item_chars", "passage", "chars"])
    return PassageSearch(patterns, error_rate, q), metadata


def _search_partition(
    shipped: Broadcast,
    block_bytes: int,
    settings: tuple,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search a partition for the broadcast items, one block at a time since an index is far larger than its items."""

    @lru_cache(maxsize=1)
    def get_search_index(block: int) -> tuple[PassageSearch, pa.Table]:
        return _build_search_index(shipped.value[blocks[block]], *settings)

    blocks = list(iter_text_slices(shipped.value["text"], block_bytes))
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
    ):
        texts = NormalizedTexts.of(
            batch["text"].to_pylist(), _RETAINED_UNICODE_CATEGORIES
        )
        for index, metadata in map(get_search_index, range(len(blocks))):
            for matches in index.search(texts):
                start, last = (
                    texts.source_offsets(matches.text, offset)
                    for offset in (matches.start, matches.stop - 1)
                )
                metadata_cols = dict(
                    zip(metadata.column_names, metadata.take(matches.passage).columns)
                )
                match_cols = {
                    "edits": matches.edits.astype(np.int32),
                    "start": start,
                    "stop": last + 1,
                }
                yield from pa.table(
                    {"key": batch["key"].take(matches.text)}
                    | metadata_cols
                    | match_cols
                ).to_batches()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.1,
    q: int = 8,
    passage_chars: int = 64,
    block_bytes: int = 500_000,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document contains the item or a passage of it.

    Both sides are normalized by lowercasing and collapsing each run of non-alphanumeric characters to one
    space; `item_chars` is an item's normalized length. An item of any length is `quoted` if it matches in full
    with at most `error_rate` edits per character. `edits`, `start` and `stop` then describe the match with the
    fewest edits (the earliest on ties), using character offsets in the original text, and `coverage` is 1.
    Otherwise they are null, and `coverage` is the fraction of the item covered by passages that match under the
    same rule. Passages are equal-sized and at least `passage_chars` long. Filter on `item_chars` to exclude
    items short enough to match by chance.

    Null texts and items with no letters or digits never match. Rows sharing a key, including null, are treated
    as one document or item, keeping the best match. Other columns are ignored, and empty inputs produce no rows.

    Documents are never shuffled, and are scanned once per `broadcast_bytes` of items. Each task indexes
    `block_bytes` of items at a time. Alignment time is quadratic in item length.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1.")
    texts = docs.select(col(key).alias("key"), sanitize_utf8(text).alias("text"))
    items = benchmark.select(
        col(item_key).alias("item"), sanitize_utf8(item_text).alias("text")
    ).dropna(subset="text")
    schema = (
        f"key {get_column_type(texts, 'key')}, item {get_column_type(items, 'item')}, "
        "wording long, item_chars long, passage long, chars long, edits int, start long, stop long"
    )
    matches = []
    for item_batch in _iter_item_batches(
        items.distinct().withColumn("wording", xxhash64("item", "text")),
        broadcast_bytes,
    ):
        broadcast_items = docs.sparkSession.sparkContext.broadcast(item_batch)
        search = partial(
            _search_partition,
            broadcast_items,
            block_bytes,
            (error_rate, q, passage_chars),
        )
        matches.append(materialize(texts.mapInArrow(search, schema)))
        broadcast_items.destroy()

    variant_keys = ["key", "item", "wording", "item_chars"]
    is_full_match = col("passage") == _WHOLE_ITEM
    by_passage = reduce(DataFrame.union, matches).groupBy(
        *variant_keys, "passage", "chars"
    )
    by_variant = by_passage.agg(
        F.min(when(is_full_match, struct("edits", "start", "stop"))).alias("match")
    ).groupBy(*variant_keys)
    variant_matches = by_variant.agg(
        F.min("match").alias("match"), F.sum("chars").alias("chars")
    )
    coverage = least(col("chars") / col("item_chars"), lit(1.0)).alias("coverage")
    best_match = F.min(
        struct(isnull("match"), -coverage, "match", coverage, "item_chars")
    ).alias("best")
    return (
        variant_matches.groupBy(col("key").alias(key), col("item").alias(item_key))
        .agg(best_match)
        .select(
            key,
            item_key,
            isnotnull("best.match").alias("quoted"),
            "best.coverage",
            "best.item_chars",
            "best.match.*",
        )
    )


def drop_contaminated_docs(
    docs: DataFrame, leaks: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the documents whose key does not appear in `leaks`, preserving all columns."""
    contaminated_keys = leaks.select(col(key).alias(key)).distinct()
    return docs.join(
        contaminated_keys, docs[key].eqNullSafe(contaminated_keys[key]), "left_anti"
    )
