"""Near-duplicate detection: group documents transitively by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, xxhash64

from askloom.llm.arrays import lengths_to_offsets, concat_ranges
from askloom.llm.components import find_connected_components
from askloom.llm.pigeonhole import BITS, spanning_links
from askloom.llm.tasks import materialize, sanitize_utf8, with_computed_columns
from askloom.llm.texts import TokenizedTexts
from askloom.operators.scaling import lookup_join, with_group_aggregates

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, object]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.first[:-1], counts)
    shingles = words.phrases(starts, starts + widths.repeat(counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )
    bit_counts = [
        np.unpackbits(text_hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ]
    return {
        "fingerprint": np.packbits(np.array(bit_counts) > counts[:, None] // 2).view(
            np.int64
        )
    }


def with_fingerprint(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace `fingerprint`: the bits set in more than half of the text's XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text shorter than `shingle_words`
    produces a single shingle, and a null or blank text has fingerprint 0.
    """
    return with_computed_columns(
        docs,
        lambda: partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        sanitize_utf8(text),
    )


def _with_component(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `component`, the smallest `member` in each row's connected component.

    Fingerprints are deduplicated before the search.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("smallest"))
    )
    roots = find_connected_components(spanning_links(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = with_group_aggregates(
        with_roots, ["root"], F.min("smallest").alias("component")
    )
    return lookup_join(
        fingerprints, components.select("fingerprint", "component"), ["fingerprint"]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `key`, `fingerprint` and `component_id` (the smallest key in the group) for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. Empty texts
    are matched like any other. Rows with a null key are grouped too, but are ignored when choosing the
    group ID. Other columns are dropped, and texts are never shuffled.
    """
    texts = docs.select(col(key).alias("member"), col(text).alias("text"))
    grouped = _with_component(
        materialize(with_fingerprint(texts, "text", shingle_words).drop("text")),
        max_distance,
    )
    return grouped.select(
        col("member").alias(key), "fingerprint", col("component").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest key in each near-duplicate group, preserving all columns.

    Null keys sort last. Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    member = struct(
        col(key).isNull().alias("no_key"),
        col(key).alias("key"),
        xxhash64(text).alias("text_hash"),
    )
    keyed_docs = docs.select(
        member.alias("member"), col(text).alias("text"), struct("*").alias("row")
    )
    fingerprints = materialize(
        with_fingerprint(keyed_docs.drop("row"), "text", shingle_words).drop("text")
    )
    representatives = materialize(
        _with_component(fingerprints, max_distance)
        .filter("member = component")
        .groupBy("member")
        .count()
    )
    deduplicated = lookup_join(keyed_docs, representatives, ["member"], "left_semi")
    if not representatives.filter("count > 1").isEmpty():
        deduplicated = deduplicated.groupBy("member").agg(
            min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        )
    return deduplicated.select("row.*")
