"""Graph reachability and connected components, computed in a logarithmic number of Spark jobs.

Each iteration is materialized to the shared directory to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from askloom.operators.scaling import lookup_join, with_group_aggregates
from askloom.session import materialize_as_parquet


def follow_links(
    nodes: DataFrame,
    start_nodes: DataFrame,
    group_col: str,
    node_col: str,
    link_col: str,
) -> DataFrame:
    """Flag the nodes reachable from their group's start node as `visited`. Each node has at most one link.

    `leads_on` is true if a node's link points to an existing node. Pointer jumping doubles the distance
    covered per iteration, so a million-node chain takes twenty iterations and is never held in a single task.
    """
    node_key = [group_col, node_col]
    nodes = materialize_as_parquet(
        nodes.join(
            start_nodes.select(*node_key, lit(True).alias("visited")), node_key, "left"
        ).fillna(False)
    )
    state = nodes.select(*node_key, "visited", col(link_col).alias("jump"))
    previous_visited_count = None
    while True:
        targets = state.select(
            group_col, col(node_col).alias("jump"), col("jump").alias("onward")
        )
        reached_nodes = state.filter("visited").select(
            group_col, col("jump").alias(node_col), lit(True).alias("arrived")
        )
        state = materialize_as_parquet(
            state.join(targets, [group_col, "jump"], "left")
            .join(reached_nodes.distinct(), node_key, "left")
            .select(
                *node_key,
                coalesce("arrived", "visited").alias("visited"),
                col("onward").alias("jump"),
            )
        )
        visited_count, active_count = (
            state.filter("visited").agg(count("*"), count("jump")).first()
        )
        if visited_count == previous_visited_count or not active_count:
            break
        previous_visited_count = visited_count
    valid_targets = nodes.select(
        group_col, col(node_col).alias(link_col), lit(True).alias("leads_on")
    )
    flagged_nodes = nodes.drop("visited").join(state.drop("jump"), node_key)
    return flagged_nodes.join(valid_targets, [group_col, link_col], "left").fillna(
        False, "leads_on"
    )


def transitive_closure(edges: DataFrame, group_col: str) -> DataFrame:
    """Return each `target` reachable from a `source` in its group via one or more edges, with the minimum `hops`.

    Each iteration doubles the path length covered. Only paths of exactly the current maximum length are
    extended, since every longer shortest path starts with one. A chain therefore yields each pair once.
    """
    paths = materialize_as_parquet(
        edges.select(group_col, "source", "target", lit(1).alias("hops")).distinct()
    )
    max_hops = 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        suffixes = paths.select(
            group_col,
            col("source").alias("via"),
            "target",
            (col("hops") + max_hops).alias("hops"),
        )
        extended_paths = lookup_join(
            frontier.select(group_col, "source", col("target").alias("via")),
            suffixes,
            [group_col, "via"],
        )
        grouped_paths = paths.unionByName(extended_paths.drop("via")).groupBy(
            group_col, "source", "target"
        )
        paths = materialize_as_parquet(grouped_paths.agg(F.min("hops").alias("hops")))
        max_hops = 2 * max_hops
    return paths


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction iteration and return the node-to-component mapping and the remaining edges.

    Each node points to its lowest-hash neighbour, then merges into that neighbour or the node it points to,
    whichever has the lower hash. Looking two hops ahead contracts a star subgraph in a single iteration.
    """

    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("hash"), col(node_col).alias("node")
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    pointers = symmetric_edges.groupBy("node").agg(
        F.min(hash_sort_key("neighbour"))["node"].alias("near")
    )
    two_hop_pointers = lookup_join(pointers, pointers.toDF("near", "far"), ["near"])
    mapping = materialize_as_parquet(
        two_hop_pointers.select(
            "node",
            least(hash_sort_key("near"), hash_sort_key("far"))["node"].alias(
                "component"
            ),
        )
    )
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = relabelled.drop(endpoint).withColumnRenamed("component", endpoint)
    remaining_edges = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return mapping, materialize_as_parquet(remaining_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in columns `a` and `b` with its `component`, the smallest node reachable from it.

    Each iteration is expected to shrink the graph by a constant factor (randomised contraction;
    Bögeholz, Brand and Todor, 2020). A high-degree node costs only a partial aggregate and a join that Spark can split.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping, edges = _contract_graph(edges, len(mappings))
        mappings.append(mapping)
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    labelled = with_group_aggregates(
        materialize_as_parquet(components),
        ["component"],
        F.min("node").alias("smallest"),
    )
    return labelled.select("node", col("smallest").alias("component"))
