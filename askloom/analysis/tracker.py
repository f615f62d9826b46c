"""Analysis of the tracker, a long-running survey exported as tables with named columns."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct, least

from askloom.functions.cells import (
    export_time,
    present,
    format_quarter,
    parse_scale_point,
)
from askloom.functions.text import lower_and_trim
from askloom.operators.scaling import lookup_join, with_previous
from askloom.session import materialize, register_pickle_by_value
from askloom.sources.tables import RATING_COLUMNS

register_pickle_by_value(__name__)

# Maps each tracker answer column to its question ID.
TRACKER_IMPORT_IDS = {
    "q1": "QID1",
    **{name: f"QID2-{n}" for n, name in enumerate(RATING_COLUMNS, start=1)},
    "q3": "QID3",
    "q4": "QID4-TEXT",
    "q5": "QID5-TEXT",
}
WEIGHTING_FIELDS = ("area", "age_band", "channel")
EMBEDDED_FIELDS = (*WEIGHTING_FIELDS, "device")
RAKING_ITERATIONS = 20


def tracker_value(name: str) -> Column:
    """Clean and cast a tracker column, or derive `end_quarter`. Invalid values become null."""
    cell = col(name)
    if name == "end_quarter":
        value = format_quarter(export_time(col("end_date")))
    elif name in ("start_date", "end_date"):
        value = export_time(cell)
    elif name == "q1":
        value = parse_scale_point(cell, 0, 10)
    elif name in RATING_COLUMNS:
        value = parse_scale_point(cell, 1, 5)
    elif name in EMBEDDED_FIELDS:
        value = lower_and_trim(present(cell))
    else:
        value = present(cell)
    return value.alias(name)


def get_tracker_responses(export: DataFrame, *col_names: str) -> DataFrame:
    """Return deduplicated rows of `response_id` and the given columns, cleaned by `tracker_value`.

    Only those columns are read and shuffled.
    """
    return export.select("response_id", *map(tracker_value, col_names)).distinct()


def compute_panel_transitions(labels: DataFrame) -> DataFrame:
    """Summarise changes in panel members' renewal answer and score between consecutive responses."""
    required_cols = ["panel_ref", "end_date", "q3"]
    responses = get_tracker_responses(labels, *required_cols, "q1").dropna(
        subset=required_cols
    )
    day = col("end_date").cast("date")
    order_cols = ["end_date", "response_id"]
    transitions = with_previous(
        responses, ["panel_ref"], day, order_cols, ["q1", "q3"]
    ).dropna(subset="previous")
    return transitions.groupBy(
        format_quarter(col("end_date")).alias("end_quarter"),
        col("previous.q3").alias("from_answer"),
        col("q3").alias("to_answer"),
    ).agg(
        count("*").alias("moves"),
        count_distinct("panel_ref").alias("members"),
        avg(col("q1") - col("previous.q1")).alias("mean_score_change"),
    )


def _rake(cells: pd.DataFrame) -> pd.DataFrame:
    sizes = cells["size"].to_numpy(float)
    weights = np.ones(len(cells))
    margins = []
    for field in WEIGHTING_FIELDS:
        _, first_idx, category_idx = np.unique(
            cells[field].to_numpy(), return_index=True, return_inverse=True
        )
        shares = cells[f"{field}_share"].to_numpy()[first_idx]
        margins.append((category_idx, sizes.sum() * shares / shares.sum()))
    for _ in range(RAKING_ITERATIONS):
        for category_idx, target_totals in margins:
            weights *= (target_totals / np.bincount(category_idx, sizes * weights))[
                category_idx
            ]
    return cells[["end_quarter", *WEIGHTING_FIELDS]].assign(weight=weights)


def _compute_cell_weights(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Rake the `size` of each quarter's weighting cells (category combinations) to the population shares.

    All responses in a cell have the same weight, so the row count of each quarter's task is bounded
    by the number of category combinations in the fixed targets table.
    """
    share = col("target_share")
    valid_targets = targets.filter((share > 0) & (share < float("inf")))
    for field in WEIGHTING_FIELDS:
        shares = (
            valid_targets.filter(col("field_name") == field)
            .select("category", share)
            .toDF(field, f"{field}_share")
        )
        cells = cells.join(broadcast(shares), field)
    schema = ", ".join(f"{name} string" for name in ("end_quarter", *WEIGHTING_FIELDS))
    return cells.groupBy("end_quarter").applyInPandas(_rake, f"{schema}, weight double")


def compute_raking_weights(codes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute response weights so that every quarter matches the population on all three weighting fields."""
    cell_keys = ["end_quarter", *WEIGHTING_FIELDS]
    responses = materialize(get_tracker_responses(codes, *cell_keys)).dropna()
    weights = _compute_cell_weights(
        responses.groupBy(*cell_keys).agg(count("*").alias("size")), targets
    )
    return lookup_join(responses, weights, cell_keys).select(
        "response_id", "end_quarter", "weight"
    )


def build_weighted_report(codes: DataFrame, targets: DataFrame) -> DataFrame:
    """Report unweighted and weighted mean scores and the effective sample size.

    Results are grouped by quarter, area and age band, with subtotals.
    """
    cell_keys = ["end_quarter", *WEIGHTING_FIELDS]
    group_cols = ["end_quarter", "area", "age_band"]
    cells = materialize(
        get_tracker_responses(codes, *cell_keys, "q1")
        .groupBy(*cell_keys)
        .agg(
            count("*").alias("size"),
            count("q1").alias("scored"),
            F.sum("q1").alias("points"),
        )
    ).dropna(subset=cell_keys)
    weight = col("weight")
    score_count = col("scored")
    score_sum = col("points")
    weighted_cells = cells.filter(score_count > 0).join(
        _compute_cell_weights(cells, targets), cell_keys
    )
    grouping_sets = [
        group_cols,
        ["end_quarter", "area"],
        ["end_quarter", "age_band"],
        ["end_quarter"],
    ]
    return (
        weighted_cells.groupingSets(grouping_sets, *group_cols)
        .agg(
            F.sum(score_count).alias("responses"),
            (F.sum(score_sum) / F.sum(score_count)).alias("plain_mean"),
            (F.sum(weight * score_sum) / F.sum(weight * score_count)).alias(
                "weighted_mean"
            ),
            least(
                F.sum(weight * score_count) ** 2 / F.sum(weight**2 * score_count),
                F.sum(score_count),
            ).alias("effective_n"),
        )
        .fillna("(all)", group_cols)
    )


def compute_bootstrap_intervals(
    codes: DataFrame, resamples: int = 4_000, seed: int = 0
) -> DataFrame:
    """Compute each quarter's mean score with a 95% percentile bootstrap confidence interval.

    Sampling responses with replacement is equivalent to one multinomial draw from the counts of the
    eleven scores, so the cost of a resample does not depend on the number of responses.
    """

    def bootstrap_quarter(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        (quarter,), sorted_histogram = key, histogram.sort_values("q1")
        scores = sorted_histogram["q1"].to_numpy(float)
        counts = sorted_histogram["count"].to_numpy()
        n = int(counts.sum())
        draws = np.random.default_rng([seed, zlib.crc32(quarter.encode())]).multinomial(
            n, counts / n, resamples
        )
        return pd.DataFrame(
            [
                (
                    quarter,
                    n,
                    counts @ scores / n,
                    *np.percentile(draws @ scores / n, [2.5, 97.5]),
                )
            ]
        )

    histograms = (
        get_tracker_responses(codes, "end_quarter", "q1")
        .dropna()
        .groupBy("end_quarter", "q1")
        .count()
    )
    schema = "end_quarter string, responses bigint, mean_score double, low double, high double"
    return histograms.groupBy("end_quarter").applyInPandas(bootstrap_quarter, schema)
