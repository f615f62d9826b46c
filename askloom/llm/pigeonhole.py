"""Hamming distance self-join on 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, with the thresholds summing
to distance - m + 1. Any two fingerprints within the distance are then within the threshold of at
least one part (Qin et al., 2018). Thresholds are allocated per fingerprint, so the search radius is
large in parts where its value is rare, and parts where it is common are skipped. Grouping correlated
bits into one part increases this difference in selectivity. The allocation affects only the cost,
never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from askloom.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from askloom.llm.components import contract_to_stars
from askloom.llm.tasks import materialize
from askloom.operators.scaling import lookup_join

BITS = 64
TILE_SIDE = 1_024

_BLOCK_BITS = 11  # maximum bits per block of a part; each block has an exact histogram
_PROBE_COST = 32  # cost of one probe, relative to verifying one candidate
_BATCH_SIZE = 1 << 20  # probes or comparisons that a task holds in memory at a time


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64) & 1).astype(
        np.int64
    )


def _project_bits(bit_matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return bit_matrix[:, bits] @ (1 << np.arange(len(bits)))


def _generate_flip_masks(width: int, count: int) -> list[int]:
    """Return all `width`-bit masks with exactly `count` bits set."""
    return [sum(1 << bit for bit in bits) for bits in combinations(range(width), count)]


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum([comb(width, distance) for distance in range(max_distance + 1)])


def _split_into_blocks(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, -(-len(part) // _BLOCK_BITS))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each query and part.

    `costs` is indexed by query, part and threshold (starting at 0). A threshold t consumes t + 1 of a
    total budget of distance + 1, so -1 is free. Dynamic programming finds the minimum cost of
    allocating each amount of budget to each prefix of the parts.
    """
    n_queries, n_parts, budget = costs.shape
    allocation_costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_costs = allocation_costs[:, 0]
    backpointers = []
    for part in range(1, n_parts):
        candidate_costs = np.full((n_queries, budget + 1, budget + 1), np.inf)
        for allocation in range(budget + 1):
            candidate_costs[:, allocation:, allocation] = (
                min_costs[:, : budget + 1 - allocation]
                + allocation_costs[:, part, allocation, None]
            )
        min_costs = candidate_costs.min(axis=2)
        backpointers.append(candidate_costs.argmin(axis=2))
    remaining = np.full(n_queries, budget)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(n_queries), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1) - 1


def choose_num_parts(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of parts, assuming uniform fingerprints. Larger inputs need wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        threshold_costs = _hamming_ball_sizes(width, max_distance) * (
            _PROBE_COST + n_fingerprints / 2**width
        )
        thresholds = allocate_thresholds(np.tile(threshold_costs, (1, n_parts, 1)))[0]
        return threshold_costs[thresholds[thresholds >= 0]].sum()

    return min(range(2, max(2, max_distance) + 1), key=estimate_cost)


def group_correlated_bits(agreement: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Build evenly sized parts by greedily adding the unassigned bit with the highest absolute correlation."""
    abs_correlation = np.abs(agreement) * (1 - np.eye(BITS))
    unassigned = list(range(BITS))
    parts = []
    for size in map(len, np.array_split(unassigned, n_parts)):
        part = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        parts.append(np.array(part))
    return parts


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitioning and statistics for estimating candidate counts. Its size does not grow with the input."""

    max_distance: int
    n_fingerprints: int
    parts: list[np.ndarray]
    shares: list[
        list[np.ndarray]
    ]  # [part][block][value, distance]: fraction of fingerprints at that distance

    def _candidates(self, bit_matrix: np.ndarray, part: int) -> np.ndarray:
        """Estimate the candidate count per query and threshold, assuming the part's blocks are independent."""
        n_distances = self.max_distance + 1
        distance_pmf = np.eye(1, n_distances).repeat(len(bit_matrix), axis=0)
        for bits, shares in zip(
            _split_into_blocks(self.parts[part]), self.shares[part]
        ):
            previous_pmf = distance_pmf
            block_pmf = shares[_project_bits(bit_matrix, bits)]
            distance_pmf = np.zeros_like(previous_pmf)
            for distance in range(n_distances):
                distance_pmf[:, distance:] += (
                    previous_pmf[:, : n_distances - distance]
                    * block_pmf[:, distance, None]
                )
        return self.n_fingerprints * distance_pmf.cumsum(axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the probe radius in bits per fingerprint and part, or -1 where the part is skipped."""
        bit_matrix = _to_bit_matrix(fingerprints)
        costs = [
            self._candidates(bit_matrix, part)
            + _PROBE_COST * _hamming_ball_sizes(len(bits), self.max_distance)
            for part, bits in enumerate(self.parts)
        ]
        return allocate_thresholds(np.stack(costs, axis=1))


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `count_fn` to the bit matrix of each batch and sum the resulting count arrays."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(count_fn(_to_bit_matrix(_get_fingerprints(batch))) for batch in batches)
        )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    partial_sums = fingerprints.mapInArrow(compute_partial_sums, "slot long, n long")
    sums = partial_sums.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = count_fn(np.zeros((0, BITS), np.int64))
    totals.flat[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return totals


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_parts: int | None = None
) -> SearchPlan:
    """Group the bits into parts by pairwise agreement, then compute a histogram for each block."""

    def compute_agreement(bit_matrix: np.ndarray) -> np.ndarray:
        signs = 2.0 * bit_matrix - 1
        return (signs.T @ signs).astype(np.int64)

    agreement = _aggregate_counts(fingerprints, compute_agreement)
    n_fingerprints = int(agreement[0, 0])
    parts = group_correlated_bits(
        agreement, n_parts or choose_num_parts(n_fingerprints, max_distance)
    )
    blocks = [block for part in parts for block in _split_into_blocks(part)]

    def compute_histograms(bit_matrix: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(
                    _project_bits(bit_matrix, block), minlength=1 << _BLOCK_BITS
                )
                for block in blocks
            ]
        )

    def compute_distance_shares(histogram: np.ndarray, width: int) -> np.ndarray:
        values = np.arange(1 << width)[:, None]
        hamming_spheres = [
            values ^ np.array(_generate_flip_masks(width, distance), np.int64)
            for distance in range(max_distance + 1)
        ]
        return np.stack(
            [histogram[sphere].sum(axis=1) for sphere in hamming_spheres], axis=1
        ) / max(n_fingerprints, 1)

    histograms = iter(_aggregate_counts(fingerprints, compute_histograms))
    shares = [
        [
            compute_distance_shares(next(histograms), len(block))
            for block in _split_into_blocks(part)
        ]
        for part in parts
    ]
    return SearchPlan(max_distance, n_fingerprints, parts, shares)


def _generate_bucket_entries(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and part, yield one index entry and a probe for every bucket within its threshold."""

    def build_entries(
        part: int, values: np.ndarray, fingerprints: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        columns = [
            values * len(plan.parts) + part,
            fingerprints.view(np.int64),
            np.full(len(values), is_probe),
        ]
        return pa.record_batch(columns, ["bucket", "fingerprint", "is_probe"])

    for fingerprints in map(_get_fingerprints, batches):
        bit_matrix = _to_bit_matrix(fingerprints)
        thresholds = plan.thresholds(fingerprints)
        for part, bits in enumerate(plan.parts):
            values = _project_bits(bit_matrix, bits)
            yield build_entries(part, values, fingerprints, False)
            for distance in range(thresholds[:, part].max(initial=-1) + 1):
                masks = np.array(_generate_flip_masks(len(bits), distance), np.int64)
                probe_indices = np.flatnonzero(thresholds[:, part] >= distance)
                for chunk in np.array_split(
                    probe_indices, 1 + len(probe_indices) * len(masks) // _BATCH_SIZE
                ):
                    yield build_entries(
                        part,
                        (values[chunk, None] ^ masks).ravel(),
                        fingerprints[chunk].repeat(len(masks)),
                        True,
                    )


def _build_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Collect the `probes` and indexed fingerprints (`residents`) of each bucket.

    Large buckets are split into a grid of tiles of about `tile_side` by `tile_side` entries. A pair only
    needs to be found by probing from its larger fingerprint, which prunes most buckets up front.
    """
    is_probe = col("is_probe")
    fingerprint = col("fingerprint")
    probe = when(is_probe, fingerprint)
    indexed = when(~is_probe, fingerprint)
    grids = entries.groupBy("bucket").agg(
        ceil(F.count(probe) / tile_side).alias("rows"),
        ceil(F.count(indexed) / tile_side).alias("columns"),
        (F.max(probe) > F.min(indexed)).alias("may_link"),
    )

    def explode_tile_indices(count: str, is_hashed_axis: Column) -> Column:
        hashed_index = array(pmod(xxhash64(fingerprint), count))
        all_indices = sequence(lit(0), col(count) - 1)
        return explode(when(is_hashed_axis, hashed_index).otherwise(all_indices))

    tiled_entries = lookup_join(entries, grids.filter("may_link"), ["bucket"])
    tiled_entries = tiled_entries.withColumn(
        "row", explode_tile_indices("rows", is_probe)
    ).withColumn("column", explode_tile_indices("columns", ~is_probe))
    tiles = tiled_entries.groupBy("bucket", "row", "column")
    return tiles.agg(
        collect_list(probe).alias("probes"), collect_list(indexed).alias("residents")
    )


def _find_near_pairs(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in tiles:
        probes, indexed = (
            batch[name].flatten().to_numpy() for name in ("probes", "residents")
        )
        n_probes, n_indexed = (
            batch[name].value_lengths().to_numpy() for name in ("probes", "residents")
        )
        starts = lengths_to_offsets(n_indexed)[:-1].repeat(n_probes)
        counts = n_indexed.repeat(n_probes)
        for chunk in bounded_slices(counts, _BATCH_SIZE):
            a = probes[chunk].repeat(counts[chunk])
            b = indexed[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (a > b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            yield np.stack((a[is_match], b[is_match]))


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have distinct values in a long column `fingerprint`, and is scanned three times.
    Every candidate is verified against its exact Hamming distance. Each task reduces the pairs it finds
    to one edge per fingerprint, so a dense cluster never emits all of its pairs.
    """
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_search(fingerprints, max_distance, n_parts)
    entries = materialize(
        fingerprints.mapInArrow(
            partial(_generate_bucket_entries, plan),
            "bucket long, fingerprint long, is_probe boolean",
        )
    )

    def verify_candidates(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in contract_to_stars(_find_near_pairs(max_distance, tiles)):
            yield pa.record_batch({"a": a[a != b], "b": b[a != b]})

    return (
        _build_tiles(entries, tile_side)
        .select("probes", "residents")
        .mapInArrow(verify_candidates, "a long, b long")
    )
