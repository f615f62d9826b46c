"""Per-row iteration helpers for traversing nested structures of unknown depth within a document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    flatten,
    lit,
    transform,
    when,
)

ColumnTransform = Callable[[Column], Column]


def repeat(initial: Column, step: ColumnTransform, iterations: Column) -> Column:
    """Apply `step` repeatedly, starting from `initial`, for a per-row number of iterations.

    Spark copies the state after every step, so `iterations` should not be much larger than necessary.
    Cast `initial` to an explicit type so that its fields are nullable in later steps.
    """
    return aggregate(
        array_repeat(lit(0), iterations), initial, lambda state, _: step(state)
    )


def expand_nodes(
    roots: Column, can_expand: ColumnTransform, expand: ColumnTransform, depth: Column
) -> Column:
    """Replace each node matching `can_expand` with the array `expand` returns, level by level, preserving order."""

    def expand_level(nodes: Column) -> Column:
        return flatten(
            transform(
                nodes,
                lambda node: when(can_expand(node), expand(node)).otherwise(
                    array(node)
                ),
            )
        )

    return repeat(roots, expand_level, depth)
