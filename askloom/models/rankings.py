"""Estimate preference strengths from ranking questions using the Bradley-Terry model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, sort_array, struct

from askloom.analysis.common import (
    QUESTION_KEYS,
    RESPONSE_KEYS,
    select_question_columns,
    with_item_parts,
)
from askloom.operators.exports import Exports
from askloom.operators.responses import read_answers
from askloom.operators.scaling import repartition_by_keys
from askloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

PRIOR_WINS = 0.5
_MAX_ITERATIONS = 500


def fit_bradley_terry(wins: np.ndarray) -> np.ndarray:
    """Return maximum-likelihood strengths that sum to 1, where `wins[i, j]` is the number of times i beat j.

    Uses Newton's method on the log-strengths, capping the step size to avoid overshooting on imbalanced counts.
    """
    comparisons = wins + wins.T
    log_strengths = np.zeros(len(wins))
    for _ in range(_MAX_ITERATIONS):
        win_probs = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        gradient = (wins * win_probs.T - wins.T * win_probs).sum(axis=1)
        hessian_weights = comparisons * win_probs * win_probs.T
        step = np.linalg.solve(
            (np.diag(hessian_weights.sum(axis=1)) - hessian_weights)[1:, 1:],
            gradient[1:],
        )
        step_range = np.ptp(np.append(step, 0))
        log_strengths[1:] += step / max(step_range, 1)
        if step_range < 1e-11:
            break
    strengths = np.exp(log_strengths - log_strengths.max())
    return strengths / strengths.sum()


def _fit_question(key: tuple, tallies: pd.DataFrame) -> pd.DataFrame:
    choices, winner_idx = np.unique(tallies["winner"].to_numpy(), return_inverse=True)
    loser_idx = np.searchsorted(choices, tallies["loser"].to_numpy())
    wins, mean_ranks = np.zeros((2, len(choices), len(choices)))
    wins[winner_idx, loser_idx], mean_ranks[winner_idx, loser_idx] = (
        tallies["count"],
        tallies["mean_rank"],
    )
    n_rankings = wins.diagonal().astype("int64")
    strengths = fit_bradley_terry((wins + PRIOR_WINS) * (1 - np.eye(len(choices))))
    fitted = {
        "choice_id": choices,
        "rankings": n_rankings,
        "mean_rank": mean_ranks.diagonal(),
        "strength": strengths,
    }
    return pd.DataFrame({**dict(zip(QUESTION_KEYS, key)), **fitted})


def estimate_rank_strengths(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return the ranking count, mean rank and Bradley-Terry strength of each ranked choice.

    Spark counts identical rankings and then aggregates their pairwise wins, so each question's task
    receives one row per pair of choices regardless of the number of respondents.
    """
    ranking_columns = select_question_columns(
        exports, definitions, col("QuestionType") == "RO"
    )
    answers = read_answers(
        exports.codes_only(), with_item_parts(ranking_columns, "-([0-9]+)", "choice_id")
    )
    ranking_keys = [*RESPONSE_KEYS, "question_id", "loop_no"]
    ranks = (
        answers.groupBy(*ranking_keys, "choice_id")
        .agg(F.min("num_value").alias("rank"))
        .dropna()
    )
    rankings = ranks.groupBy(*ranking_keys).agg(
        sort_array(collect_list(struct("choice_id", "rank"))).alias("ranks")
    )
    weight = col("count")
    # Each choice is also paired with itself once per ranking; that row holds its overall count and mean rank.
    tallies = (
        rankings.groupBy(*QUESTION_KEYS, "shard", "ranks")
        .count()
        .withColumn("a", explode("ranks"))
        .withColumn("b", explode("ranks"))
        .filter("a.rank < b.rank or a.choice_id = b.choice_id")
        .groupBy(
            *QUESTION_KEYS,
            col("a.choice_id").alias("winner"),
            col("b.choice_id").alias("loser"),
        )
        .agg(
            F.sum(weight).alias("count"),
            (F.sum(weight * col("a.rank")) / F.sum(weight)).alias("mean_rank"),
        )
    )
    schema = "SurveyID string, question_id string, choice_id string, rankings bigint, mean_rank double, strength double"
    return (
        repartition_by_keys(tallies, QUESTION_KEYS)
        .groupBy(*QUESTION_KEYS)
        .applyInPandas(_fit_question, schema)
    )
