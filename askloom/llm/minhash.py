"""Near-duplicate detection: group documents transitively by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. Chosen Path search over MinHash signatures produces cells
of candidate sets, and every edge is then verified against the full sets:

* Overlapping cells form a candidate cluster (`clump`), sent to one task once, however many trees found it.
* An oversized cluster is hash-partitioned into *blocks*. Each cell's hub is replicated to the cell's blocks,
  which connects a group of near duplicates at a cost linear in its size.
* Members still not connected to their hub are then replicated to all their cell's blocks, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from askloom.llm.chosen_paths import SIGNATURE_LENGTH, PathPlan, find_candidate_cells
from askloom.llm.components import find_connected_components
from askloom.llm.shingles import (
    ExactShingleSets,
    hash_shingle_sets,
    compute_minhash_signatures,
)
from askloom.llm.tasks import materialize, sanitize_utf8, with_computed_columns
from askloom.operators.scaling import (
    bloom_prefilter,
    lookup_join,
    repartition_by_keys,
    with_group_aggregates,
)

# Each text counts as at least 1 / _TEXTS_PER_BLOCK of a block, which bounds the number of texts per block.
_TEXTS_PER_BLOCK = 512


@dataclass(frozen=True)
class _SimilarityVerifier:
    shingle_words: int
    threshold: Fraction
    block_bytes: int

    def shares(self) -> Column:
        """Return the number of partitions needed to split a group's texts into about `block_bytes` each."""
        effective_bytes = greatest("bytes", lit(self.block_bytes // _TEXTS_PER_BLOCK))
        return ceil(F.sum(effective_bytes) / self.block_bytes).alias("shares")

    def _links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.zeros((2, 0), np.int64)]
            for tile in batch["members"]:
                ids, roots, texts = tile.values.flatten()
                shingle_sets = ExactShingleSets.of(texts, self.shingle_words)
                edges.append(
                    ids.to_numpy()[
                        shingle_sets.spanning_links(self.threshold, roots.to_numpy())
                    ]
                )
            yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])

    def links_within(self, tiles: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) connecting similar texts in each `tile`, skipping pairs with the same `known` root."""
        members = collect_list(struct("id", "known", "text")).alias("members")
        return (
            repartition_by_keys(tiles, ["tile"])
            .groupBy("tile")
            .agg(members)
            .mapInArrow(self._links, "a long, b long")
        )


def _compute_sketches(shingle_words: int, texts: pa.Array) -> dict[str, object]:
    shingle_sets = hash_shingle_sets(texts, shingle_words)
    return {
        "n_shingles": [len(hashes) for hashes in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        "signature": [
            signature.tobytes()
            for signature in compute_minhash_signatures(shingle_sets, SIGNATURE_LENGTH)
        ],
    }


def _with_component_root(
    df: DataFrame, components: DataFrame, id_col: str = "id", root_col: str = "known"
) -> DataFrame:
    """Add each member's root from `find_connected_components`, defaulting to the member's own id."""
    with_roots = lookup_join(df, components.toDF(id_col, root_col), [id_col], "left")
    return with_roots.withColumn(root_col, coalesce(root_col, id_col))


def _build_tiles(
    probes: DataFrame, assignments: DataFrame, verifier: _SimilarityVerifier, how: str
) -> DataFrame:
    """Return the `id`s in each `tile`: a block's own members plus one salted partition of those replicated to it.

    `how` is 'left' to keep blocks that receive no replicas, or 'inner' to drop them.
    """
    probes = lookup_join(
        probes, assignments.select("id", "bytes", col("block").alias("home")), ["id"]
    )
    replicas = probes.filter("block != home")
    members = replicas.unionByName(
        assignments.select("id", "bytes", "block", col("block").alias("home"))
    )
    with_salt_counts = lookup_join(
        members, replicas.groupBy("block").agg(verifier.shares()), ["block"], how
    ).fillna(1, "shares")
    all_salts = sequence(lit(0), col("shares") - 1)
    row_salt = pmod(xxhash64("id", "block"), "shares")
    salt = explode(
        when(col("block") == col("home"), all_salts).otherwise(array(row_salt))
    )
    return with_salt_counts.withColumn("party", salt).select(
        "id", xxhash64("block", "party").alias("tile")
    )


def _find_verified_components(
    cells: DataFrame,
    shingle_sets: DataFrame,
    docs: DataFrame,
    verifier: _SimilarityVerifier,
) -> DataFrame:
    """Find the connected components of similar sets that share a cell. Only candidate texts are shuffled."""
    clusters = find_connected_components(cells.select("hub", "id").toDF("a", "b")).toDF(
        "id", "clump"
    )
    sized_clusters = with_group_aggregates(
        clusters.join(shingle_sets, "id"), ["clump"], verifier.shares()
    )
    block = xxhash64("clump", pmod(xxhash64("id"), "shares")).alias("block")
    assignments = materialize(
        sized_clusters.select(
            "id", "member", "bytes", block, (col("shares") > 1).alias("is_split")
        )
    )
    candidates = lookup_join(
        bloom_prefilter(docs, assignments, ["member"]),
        assignments.select("member", "id", "block"),
        ["member"],
    )
    texts = candidates.select("id", "block", "text").dropDuplicates(["id"])
    if assignments.filter("is_split").isEmpty():
        return find_connected_components(
            verifier.links_within(
                texts.withColumns({"tile": col("block"), "known": col("id")})
            )
        )

    texts = materialize(texts)
    cell_blocks = materialize(
        cells.join(assignments.filter("is_split"), "id").groupBy("hub", "block").count()
    )
    # Skip blocks with only one member of the cell: replicating the hub there costs at least as much as it saves.
    hub_probes = cell_blocks.filter("count > 1").select(col("hub").alias("id"), "block")
    tiles = _build_tiles(hub_probes, assignments, verifier, "left").withColumn(
        "known", col("id")
    )
    components = find_connected_components(
        verifier.links_within(lookup_join(tiles, texts, ["id"]))
    )

    disconnected = _with_component_root(
        _with_component_root(cells, components), components, "hub", "hub_known"
    ).filter("known != hub_known")
    probes = materialize(
        lookup_join(disconnected, cell_blocks, ["hub"]).select("id", "block").distinct()
    )
    if probes.isEmpty():
        return components
    tiles = _with_component_root(
        _build_tiles(probes, assignments, verifier, "inner"), components
    )
    return find_connected_components(
        components.toDF("a", "b").unionByName(
            verifier.links_within(lookup_join(tiles, texts, ["id"]))
        )
    )


def group_similar_documents(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    leaf_size: int = 200,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return `key_col`, `n_shingles` and `component_id` (the smallest key in the group) for each input row.

    Each document is a set of shingles of `shingle_words` words, with A-Z lower-cased; a shorter text is one
    shingle. Two sets match if their Jaccard similarity is at least `threshold`, with no false positives.
    A pair exactly at the threshold is found with probability at least `recall`, and more similar pairs are
    missed far less often. Nodes of up to `leaf_size` sets are compared by signature, and tasks compare about
    `block_bytes` of text at a time; a longer text forms its own block.

    A null or blank text has an empty set and matches nothing. Duplicate rows are preserved. Rows with a
    null key are grouped too, but never supply the `component_id`. Other columns are ignored, and empty
    input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1."
        )
    sanitized = docs.select(
        col(key_col).alias("key"), sanitize_utf8(text_col).alias("text")
    )
    member_key = struct(
        isnull("key").alias("no_key"), "key", xxhash64("text").alias("text_hash")
    )
    keyed_docs = sanitized.select(
        member_key.alias("member"), octet_length("text").alias("bytes"), "text"
    )
    sketch_fn = partial(_compute_sketches, shingle_words)
    schema = "n_shingles long, digest binary, signature binary"
    sketches = materialize(
        with_computed_columns(keyed_docs, lambda: sketch_fn, schema, col("text")).drop(
            "text"
        )
    )

    first_member = F.min(struct("member", "bytes", "signature")).alias("first")
    representatives = (
        sketches.filter("n_shingles > 0").groupBy("digest").agg(first_member)
    )
    shingle_sets = materialize(
        representatives.select(
            monotonically_increasing_id().alias("id"), "digest", "first.*"
        )
    )
    cells = find_candidate_cells(
        shingle_sets.select("id", "signature"), PathPlan(threshold, recall, leaf_size)
    )
    verifier = _SimilarityVerifier(
        shingle_words, Fraction(threshold).limit_denominator(10**6), block_bytes
    )
    with_roots = _with_component_root(
        shingle_sets,
        _find_verified_components(cells, shingle_sets, keyed_docs, verifier),
    )

    components = with_group_aggregates(
        with_roots, ["known"], F.min("member.key").alias("component_id")
    )
    grouped = lookup_join(
        sketches.drop("signature"),
        components.select("digest", "component_id"),
        ["digest"],
        "left",
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("member.key")
    )
    return grouped.select(
        col("member.key").alias(key_col),
        "n_shingles",
        component_id.alias("component_id"),
    )
