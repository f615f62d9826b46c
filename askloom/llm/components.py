"""Connected components over 64-bit node ids, for graphs made up of many dense clusters.

Each task finds the components of a bounded subset of the edges. Only edges between components
found by different tasks carry over to the next pass, so few passes are needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from askloom.llm.arrays import splitmix64
from askloom.llm.tasks import materialize
from askloom.operators.scaling import lookup_join

EDGES_PER_TASK = 1_000_000


def _find_roots(edges: np.ndarray, seed: int) -> np.ndarray:
    """Return a two-row array of each node and its root, the node with the lowest hash in its component."""
    nodes = edges.ravel()
    _, first_indices, endpoints = np.unique(
        splitmix64(nodes.view(np.uint64), seed), return_index=True, return_inverse=True
    )
    parents = np.arange(len(first_indices))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return nodes[np.stack((first_indices, first_indices[parents]))]


def contract_to_stars(
    edge_batches: Iterable[np.ndarray], seed: int = 0, at_once: int = EDGES_PER_TASK
) -> Iterator[np.ndarray]:
    """Contract two-row edge arrays to one node-to-root edge per node in each chunk, preserving connectivity."""
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= at_once:
            yield _find_roots(np.hstack(buffer), seed)
            buffer, num_edges = [], 0
    if num_edges:
        yield _find_roots(np.hstack(buffer), seed)


def _find_partition_roots(
    seed: int, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for nodes, roots in contract_to_stars(
        (np.stack((batch["a"], batch["b"])) for batch in batches), seed, at_once
    ):
        ranks = splitmix64(roots.view(np.uint64), seed) >> 1
        yield pa.record_batch(
            {"node": nodes, "root": roots, "rank": ranks.view(np.int64)}
        )


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the long columns `a` and `b` to a `root`, the member that represents its component.

    Each pass chooses roots with a new hash seed, so that even long chains shrink by a constant factor.
    A high-degree node only needs a partial aggregate and a join that Spark can split.
    """
    edges, root_mappings = materialize(edges), []
    while (num_edges := edges.count()) or not root_mappings:
        coalesced = edges.coalesce(max(1, -(-num_edges // links_per_task)))
        stars = materialize(
            coalesced.mapInArrow(
                partial(_find_partition_roots, len(root_mappings), links_per_task),
                "node long, root long, rank long",
            )
        )
        if num_edges <= links_per_task:
            root_mappings.append(stars.drop("rank"))
            break
        node_roots = materialize(
            stars.groupBy("node").agg(min_by("root", "rank").alias("root"))
        )
        root_pairs = lookup_join(
            stars.select("node", col("root").alias("a")),
            node_roots.toDF("node", "b"),
            ["node"],
        )
        edges = materialize(root_pairs.filter("a != b").select("a", "b").distinct())
        root_mappings.append(node_roots)
    components = root_mappings.pop()
    for node_roots in reversed(root_mappings):
        resolved = lookup_join(
            node_roots, components.toDF("root", "final"), ["root"], "left"
        )
        components = resolved.select("node", coalesce("final", "root").alias("root"))
    return components
