"""Tests that sketch-based and bootstrap estimates stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from askloom.analysis import comments, fieldwork
from askloom.plans.quality.jobs import approx_column_profile
from askloom.plans.reports import jobs
from askloom.plans.tracker.jobs import bootstrap_score_intervals
from tests.support import (
    assert_same_rows,
    sorted_rows,
    run_crosscheck_query,
    tracker_row,
    write_tables,
)


def test_column_profile(spark, odd_dir):
    estimated = sorted_rows(approx_column_profile(spark, odd_dir))
    exact = sorted_rows(run_crosscheck_query(odd_dir, "exact_column_profile"))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05
    )


def test_panel_reach(spark, odd_dir):
    facts = (
        run_crosscheck_query(odd_dir, "respondent_facts")
        .to_pandas()
        .dropna(subset=["panel_ref", "ended_at"])
    )
    periods = pd.concat(
        facts.assign(period=facts.ended_at.dt.strftime(fmt))
        for fmt in ("%Y-%m", "%Y", "all")
    )
    exact = periods.groupby("period").panel_ref.agg(["count", "nunique"])
    estimated = (
        jobs.approx_panel_reach(spark, odd_dir)
        .toPandas()
        .set_index("period")
        .sort_index()
    )
    assert estimated.responses.to_dict() == exact["count"].to_dict()
    assert list(estimated.members) == pytest.approx(list(exact["nunique"]), rel=0.03)


def test_panel_reach_counts_returning_members_once(spark):
    facts_df = spark.range(600_000).selectExpr(
        "concat('P', id % 200000) AS panel_ref",
        "make_timestamp_ntz(2024, 1 + id div 200000, 1, 0, 0, 0) AS ended_at",
    )
    assert [
        row.members for row in fieldwork.estimate_panel_reach(facts_df).collect()
    ] == pytest.approx([200_000] * 5, rel=0.03)


def test_duration_quantiles(spark, odd_dir):
    facts = (
        run_crosscheck_query(odd_dir, "respondent_facts")
        .to_pandas()
        .query("finished == True")
        .dropna(subset="seconds")
    )
    groups = {"(all)": facts.seconds, **dict(iter(facts.groupby("SurveyID").seconds))}
    estimated = jobs.approx_duration_quantiles(spark, odd_dir).collect()
    assert {row.SurveyID: row.responses for row in estimated} == {
        name: len(values) for name, values in groups.items()
    }
    for row in estimated:
        values = groups[row.SurveyID]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in set(values)
            assert (
                (values < value).mean() - 0.001
                <= quantile
                <= (values <= value).mean() + 0.001
            )


def test_frequent_comments(spark, odd_dir):
    exact = Counter(
        text.lower().strip(" ")
        for text in run_crosscheck_query(odd_dir, "typed_answers")["text"].to_pylist()
    )
    del exact[""]
    estimated = dict(
        jobs.approx_frequent_comments(spark, odd_dir, least_share=0.05).collect()
    )
    assert estimated.items() <= exact.items()
    assert min(estimated.values()) >= 0.04 * exact.total()
    assert (
        max(count for reply, count in exact.items() if reply not in estimated)
        < 0.05 * exact.total()
    )


def test_frequent_replies_are_detected_in_high_cardinality_input(spark):
    bucket = col("id") % 1000
    repeated_reply = (
        when(bucket < 5, " Just Enough")
        .when(bucket < 8, "too rare")
        .when(bucket < 108, "no")
    )
    text = repeated_reply.otherwise(col("id").cast("string"))
    estimated = dict(
        comments.find_frequent_replies(
            spark.range(500_000).select(text.alias("text"))
        ).collect()
    )
    assert estimated == pytest.approx({"no": 50_000, "just enough": 2_500}, abs=250)


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, sample_dir
):
    scores = (
        run_crosscheck_query(sample_dir, "dated_tracker_codes")
        .to_pandas()
        .groupby("end_quarter")
        .given_score
    )
    intervals = (
        bootstrap_score_intervals(spark, sample_dir)
        .toPandas()
        .set_index("end_quarter")
        .sort_index()
    )
    assert intervals.responses.to_dict() == scores.count().to_dict()
    assert np.allclose(intervals.mean_score, scores.mean())
    assert np.allclose((intervals.low - scores.mean()) / scores.sem(), -1.96, atol=0.25)
    assert np.allclose((intervals.high - scores.mean()) / scores.sem(), 1.96, atol=0.25)
    assert_same_rows(
        bootstrap_score_intervals(spark, sample_dir), intervals.itertuples()
    )


def test_single_response_yields_zero_width_interval(spark, tmp_path):
    rows = [tracker_row("R_1", end_date="2024-05-01 10:00:00", q1=7)] * 2 + [
        tracker_row("R_2", end_date="soon", q1=3)
    ]
    assert_same_rows(
        bootstrap_score_intervals(spark, write_tables(tmp_path, tracker_codes=rows)),
        [("2024-Q2", 1, 7.0, 7.0, 7.0)],
    )
