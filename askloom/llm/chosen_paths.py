"""Candidate generation for set similarity joins using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

The root of a tree holds all sets. Each node samples a few tokens of the MinHash signature and partitions
its members by their values, so similar sets tend to land in the same child. Small nodes compare all member
signatures pairwise; large nodes are split again. Near-duplicates would never separate, so a node dominated
by them emits them as one group. Independent trees are built until a pair at the similarity threshold is
found with the target recall.

The result is a table of *cells*: groups of candidate sets that need an exact comparison, each identified by
its most central member, the *hub*. Candidate pairs are never materialised as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pmod, sort_array, struct, xxhash64

from askloom.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    splitmix64,
)
from askloom.llm.components import contract_to_stars
from askloom.llm.tasks import materialize
from askloom.operators.scaling import (
    bloom_prefilter,
    lookup_join,
    with_group_aggregates,
)

SIGNATURE_LENGTH = 256

_ROOT_TOKENS, _BRANCH_TOKENS = 4, 8
_USUAL_DEPTH, _SPARE_TREES = 2, 2
_NODE_SAMPLE_SIZE = 24
_ROWS_PER_BATCH = 1 << 12
_PAIRS_PER_BATCH = 1 << 15


def _decode_signatures(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
        -1, SIGNATURE_LENGTH
    )


def _count_matching_tokens(tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
    return (tokens == other_tokens).sum(axis=-1)


@dataclass(frozen=True)
class PathPlan:
    """Branching factors and tree counts for finding a pair of similarity `threshold` with probability `recall`."""

    threshold: float
    recall: float
    leaf_size: int

    def agreement_chances(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(SIGNATURE_LENGTH, k) * p**k * q ** (SIGNATURE_LENGTH - k)
                for k in range(SIGNATURE_LENGTH + 1)
            ]
        )

    def least_agreement(self) -> int:
        """Return the minimum token matches for an exact comparison. This uses 1% of the false negative budget."""
        return int(
            np.searchsorted(
                self.agreement_chances().cumsum(), (1 - self.recall) / 100, "right"
            )
        )

    def branches(self, depth: int) -> int:
        """Return a large node's fan-out: just above what keeps a threshold pair's expected shared paths constant."""
        return math.ceil(self.threshold**-_BRANCH_TOKENS * (depth + 2) / (depth + 1))

    def parting_chances(self, depth: int) -> np.ndarray:
        """Return the probability that a pair shares no node at `depth` of a tree, indexed by token match count."""
        match_rates = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        miss_probs = np.zeros(SIGNATURE_LENGTH + 1)
        for level in reversed(range(depth)):
            miss_probs = (
                1 - match_rates**_BRANCH_TOKENS * (1 - miss_probs)
            ) ** self.branches(level)
        miss_probs = 1 - match_rates**_ROOT_TOKENS * (1 - miss_probs)
        return np.where(
            np.arange(SIGNATURE_LENGTH + 1) < self.least_agreement(), 1, miss_probs
        )

    def trees_needed(self, miss_probs: np.ndarray, depth: int) -> int:
        """Return how many more trees of `depth` are needed, given the combined `parting_chances` of earlier trees."""
        residual_probs = self.agreement_chances() * miss_probs
        tree_miss_probs = self.parting_chances(depth)
        num_trees = 0
        while residual_probs.sum() > 1 - self.recall:
            residual_probs = residual_probs * tree_miss_probs
            num_trees = num_trees + 1
        return num_trees

    def usual_trees(self) -> int:
        """Return the number of trees built over all sets: enough for the typical depth, plus a safety margin."""
        return (
            self.trees_needed(np.ones(SIGNATURE_LENGTH + 1), _USUAL_DEPTH)
            + _SPARE_TREES
        )


def _assign_child_nodes(
    seeds: np.ndarray, tokens: np.ndarray, count: int
) -> np.ndarray:
    """Return the child node id for each set and seed. Each seed selects `count` tokens to hash."""
    nodes = np.broadcast_to(seeds, (len(tokens), seeds.shape[1]))
    for i in range(count):
        selected = np.take_along_axis(
            tokens, (splitmix64(seeds, i) % SIGNATURE_LENGTH).astype(np.int64), axis=1
        )
        nodes = splitmix64(nodes ^ selected)
    return nodes.view(np.int64)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + _ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _assign_initial_nodes(
    trees: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root_seeds = splitmix64(np.array([trees], np.uint64))
    for batch in _split_batches(batches):
        nodes = _assign_child_nodes(
            root_seeds, _decode_signatures(batch["signature"]), _ROOT_TOKENS
        )
        yield pa.record_batch(
            {"node": nodes.ravel(), "id": batch["id"].to_numpy().repeat(len(trees))}
        )


def _build_leaf_cells(
    plan: PathPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise within each leaf, and emit each connected component of similar ones as a cell."""
    min_matches = plan.least_agreement()
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in bounded_slices(sizes * sizes // 2, _PAIRS_PER_BATCH):
            members = batch["members"][chunk].flatten()
            ids = members.field("id").to_numpy()
            tokens = _decode_signatures(members.field("signature"))
            positions = concat_ranges(0, sizes[chunk])
            pairs = np.stack(
                (
                    lengths_to_sequence_ids(positions),
                    concat_ranges(
                        lengths_to_offsets(sizes[chunk])[:-1].repeat(sizes[chunk]),
                        positions,
                    ),
                )
            )
            match_counts = _count_matching_tokens(tokens[pairs[0]], tokens[pairs[1]])
            pairs = pairs[:, match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
            by_centrality = np.lexsort(
                (ids, np.bincount(pairs.ravel(), np.tile(match_counts, 2), len(ids)))
            )
            for member_indices, roots in contract_to_stars([pairs]):
                max_ranks = np.zeros(len(ids), np.int64)
                np.maximum.at(
                    max_ranks, roots, np.argsort(by_centrality)[member_indices]
                )
                yield pa.record_batch(
                    {
                        "hub": ids[by_centrality[max_ranks[roots]]],
                        "id": ids[member_indices],
                    }
                )


def _find_dense_node_centres(
    plan: PathPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a node's `centre` (the per-position mode) if at least half of its sample are near-duplicates of it."""
    for batch in batches:
        for node, sample in zip(batch["node"].to_pylist(), batch["sample"]):
            ids, signatures = sample.values.flatten()
            tokens = _decode_signatures(signatures)
            centre = np.take_along_axis(
                tokens,
                (tokens[:, None] == tokens).sum(axis=1).argmax(axis=0)[None],
                axis=0,
            )
            centrality = _count_matching_tokens(tokens, centre)
            if np.median(centrality) >= plan.threshold * SIGNATURE_LENGTH:
                hub = ids.take([centrality.argmax()])
                yield pa.record_batch(
                    {"node": [node], "centre": [centre.tobytes()], "hub": hub}
                )


def _split_large_nodes(
    plan: PathPlan, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign the members of large nodes to child nodes. Output rows with a `hub` form their node's cell instead.

    Members near a centre are not split further. By the triangle inequality, any set similar enough to one of
    them matches the centre in at least `cell_threshold` tokens, so such sets join the cell and are also split.
    """
    near_threshold = plan.threshold * SIGNATURE_LENGTH
    branches = np.arange(plan.branches(depth), dtype=np.uint64)
    cell_threshold = near_threshold - (SIGNATURE_LENGTH - plan.least_agreement())
    for batch in _split_batches(batches):
        nodes = batch["node"].to_numpy()
        ids = batch["id"].to_numpy()
        tokens = _decode_signatures(batch["signature"])
        has_centre = batch["centre"].is_valid().to_numpy(False)
        centrality = np.zeros(len(batch), np.int64)
        centrality[has_centre] = _count_matching_tokens(
            tokens[has_centre], _decode_signatures(batch["centre"].drop_null())
        )
        yield batch.select(["node", "id", "hub"]).filter(
            has_centre & (centrality >= cell_threshold)
        )
        should_split = ~has_centre | (centrality < near_threshold)
        seeds = splitmix64(nodes[should_split, None].view(np.uint64) + branches)
        children = _assign_child_nodes(
            seeds, tokens[should_split], _BRANCH_TOKENS
        ).ravel()
        null_hubs = pa.nulls(len(children), pa.int64())
        yield pa.record_batch(
            {
                "node": children,
                "id": ids[should_split].repeat(len(branches)),
                "hub": null_hubs,
            }
        )


def _grow(
    signatures: DataFrame, plan: PathPlan, trees: range
) -> tuple[DataFrame, list[DataFrame]]:
    """Build `trees` in parallel and return their cells and, for each depth, the paths still in large nodes.

    Paths are shuffled as two longs, and signatures are joined only for nodes with several members. A large node
    is never collected into one row: it only needs a partial count, a sample and joins that Spark can split.
    """
    paths = signatures.mapInArrow(
        partial(_assign_initial_nodes, trees), "node long, id long"
    )
    leaf_dfs = []
    dense_cell_dfs = []
    large_by_depth = []
    is_large = col("size") > plan.leaf_size
    members = collect_list(struct("id", "signature"))
    while True:
        paths_with_size = with_group_aggregates(
            paths, ["node"], F.count("*").alias("size")
        )
        active_signatures = (
            bloom_prefilter(signatures, paths, ["id"]) if large_by_depth else signatures
        )
        shared_paths = materialize(
            paths_with_size.filter("size > 1").join(active_signatures, "id")
        )
        leaf_dfs.append(shared_paths.filter(~is_large))
        if (large_nodes := shared_paths.filter(is_large)).isEmpty():
            break
        sampled = large_nodes.filter(
            pmod(xxhash64("node", "id"), "size") < _NODE_SAMPLE_SIZE
        )
        samples = sampled.groupBy("node").agg(sort_array(members).alias("sample"))
        centres = samples.mapInArrow(
            partial(_find_dense_node_centres, plan),
            "node long, centre binary, hub long",
        )
        with_centres = lookup_join(large_nodes, centres, ["node"], "left")
        split_nodes = partial(_split_large_nodes, plan, len(large_by_depth))
        assignments = materialize(
            with_centres.mapInArrow(split_nodes, "node long, id long, hub long")
        )
        dense_cell_dfs.append(assignments.filter("hub IS NOT NULL").drop("node"))
        large_by_depth.append(large_nodes)
        paths = assignments.filter("hub IS NULL").drop("hub")
    leaf_nodes = (
        reduce(DataFrame.unionByName, leaf_dfs)
        .groupBy("node")
        .agg(members.alias("members"))
    )
    leaf_cells = leaf_nodes.mapInArrow(
        partial(_build_leaf_cells, plan), "hub long, id long"
    )
    return reduce(DataFrame.unionByName, dense_cell_dfs, leaf_cells), large_by_depth


def find_candidate_cells(signatures: DataFrame, plan: PathPlan) -> DataFrame:
    """Return one (`hub`, `id`) row per member of each candidate cell, given each set's `id` and `signature`.

    Two sets of similarity `plan.threshold` share a cell with probability at least `plan.recall`. Additional trees
    are built only for sets that remain in large nodes on more paths than the spare trees compensate for. The
    number of additional trees depends on the depth reached.
    """
    cell_dfs = []
    miss_probs = np.ones(SIGNATURE_LENGTH + 1)
    num_built = 0
    num_trees = plan.usual_trees()
    spare_paths = _SPARE_TREES * math.prod(map(plan.branches, range(_USUAL_DEPTH)))
    while True:
        cells, large_by_depth = _grow(
            signatures, plan, range(num_built, num_built + num_trees)
        )
        cell_dfs.append(cells)
        miss_probs = miss_probs * plan.parting_chances(len(large_by_depth)) ** num_trees
        num_built = num_built + num_trees
        if not (num_needed := plan.trees_needed(miss_probs, len(large_by_depth))):
            break
        unresolved_ids = materialize(
            large_by_depth[_USUAL_DEPTH]
            .groupBy("id")
            .count()
            .filter(col("count") > spare_paths)
        )
        if unresolved_ids.isEmpty():
            break
        signatures = materialize(signatures.join(unresolved_ids, "id", "left_semi"))
        num_trees = max(num_needed, plan.usual_trees())
    return materialize(reduce(DataFrame.unionByName, cell_dfs).distinct())
