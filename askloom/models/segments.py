"""Segment tracker respondents using k-means clustering on their ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    explode,
    inline,
    lit,
    min_by,
    struct,
)

from askloom.analysis.tracker import get_tracker_responses
from askloom.operators.scaling import lookup_join
from askloom.session import materialize, register_pickle_by_value
from askloom.sources.tables import RATING_COLUMNS

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 300


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation.

    Returns each point's cluster label and squared distance to its centroid.
    """
    centroids = [points[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centroids) < k:
        sampling_weights = weights * np.min(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
        )
        if not sampling_weights.any():
            break
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
    centroids, labels = np.array(centroids), None
    for _ in range(_MAX_ITERATIONS):
        new_labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
            axis=1
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
        non_empty = member_weights.any(axis=1)
        centroids[non_empty] = (
            member_weights[non_empty]
            @ points
            / member_weights[non_empty].sum(axis=1, keepdims=True)
        )
    return labels, ((points - centroids[labels]) ** 2).sum(axis=1)


def segment_respondents(
    codes: DataFrame, n_segments: int = 4, n_tasks: int = 8, runs_per_task: int = 4
) -> DataFrame:
    """Return the segment and distance to its centroid for each response with no missing ratings.

    Segments are numbered in descending order of size. Eight ratings from 1 to 5 give at most 390,625
    distinct patterns regardless of the number of respondents. Spark counts the patterns, several tasks
    cluster them with different seeds, and the result with the lowest inertia is kept.
    """

    def cluster_patterns(key: tuple, patterns: pd.DataFrame) -> pd.DataFrame:
        (task_id,), sorted_patterns = key, patterns.sort_values("pattern")
        encoded_patterns = sorted_patterns["pattern"].to_numpy()
        points = (
            encoded_patterns[:, None] // 10 ** np.arange(len(RATING_COLUMNS)) % 10
        ).astype(float)
        weights = sorted_patterns["count"].to_numpy(float)
        rng = np.random.default_rng(task_id)
        runs = (
            _k_means(points, weights, n_segments, rng) for _ in range(runs_per_task)
        )
        labels, sq_distances = min(runs, key=lambda run: weights @ run[1])
        size_ranks = np.argsort(
            np.argsort(-np.bincount(labels, weights), kind="stable")
        )
        return pd.DataFrame(
            [
                (
                    weights @ sq_distances,
                    task_id,
                    encoded_patterns,
                    size_ranks[labels],
                    np.sqrt(sq_distances),
                )
            ]
        )

    pattern = (
        concat(*(col(name).cast("string") for name in RATING_COLUMNS))
        .cast("int")
        .alias("pattern")
    )
    responses = materialize(
        get_tracker_responses(codes, *RATING_COLUMNS).select("response_id", pattern)
    ).dropna()
    replicated_counts = (
        responses.groupBy("pattern")
        .count()
        .withColumn("task", explode(lit(list(range(n_tasks)))))
    )
    runs = (
        replicated_counts.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInPandas(
            cluster_patterns,
            "cost double, task int, pattern array<int>, segment array<int>, distance array<double>",
        )
    )
    best_run = runs.agg(
        min_by(
            arrays_zip("pattern", "segment", "distance"), struct("cost", "task")
        ).alias("best")
    )
    return lookup_join(responses, best_run.select(inline("best")), ["pattern"]).drop(
        "pattern"
    )
