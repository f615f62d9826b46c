"""Jobs on `tracker_labels` and `tracker_codes`, the exports of one long-running survey."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from askloom.analysis import tracker
from askloom.models import breakoff, ratings, segments, themes
from askloom.operators.responses import wide_to_long
from askloom.session import resolve_output_dir
from askloom.sinks.tables import write_table
from askloom.sources.tables import read_table

DEFAULT_TEST_START = date(2024, 7, 1)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracker_labels")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracker_codes")


def tracker_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the tracker's two wide tables to the standard long format and write them to `responses`."""
    labels_df = _labels(spark, data_dir)
    codes_df = _codes(spark, data_dir)
    long_df = wide_to_long(
        labels_df, codes_df, "tracker", "response_id", tracker.TRACKER_IMPORT_IDS
    )
    return write_table(
        long_df, f"{resolve_output_dir(spark, output_dir, 'tracker_long')}/responses"
    )


def panel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes in panel members' renewal answer and score between consecutive responses.

    Returns one row per answer pair and quarter of the later response. Responses without a renewal answer
    are skipped.
    """
    return tracker.compute_panel_transitions(_labels(spark, data_dir))


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each quarter's respondents so that area, age band and channel match the population.

    Weights are raked for 20 iterations, are not trimmed, and sum to the quarter's response count.
    Responses with a category missing from `weight_targets` get no weight.
    """
    return tracker.compute_raking_weights(
        _codes(spark, data_dir), read_table(spark, data_dir, "weight_targets")
    )


def weighted_tracker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weighted score and effective sample size by quarter, area and age band.

    '(all)' marks subtotal rows. `effective_n` is the size of an unweighted sample with the same
    precision.
    """
    return tracker.build_weighted_report(
        _codes(spark, data_dir), read_table(spark, data_dir, "weight_targets")
    )


def bootstrap_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each quarter's mean score.

    Resampling is seeded, so the same responses produce the same interval.
    """
    return tracker.compute_bootstrap_intervals(_codes(spark, data_dir))


def respondent_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 4
) -> DataFrame:
    """Cluster respondents into segments by their eight ratings.

    Only respondents with all eight ratings are included. Segment 0 is the largest, and `distance`
    measures how atypical a respondent is of their segment.
    """
    return segments.segment_respondents(_codes(spark, data_dir), segment_count)


def key_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rated aspect's contribution to the recommendation score, per quarter.

    `coefficient` is the change in score per one-point increase in that rating. A small ridge penalty keeps
    it well defined in quarters with few responses.
    """
    return ratings.fit_key_drivers(_codes(spark, data_dir))


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the eight ratings to two principal components, to show which statements are correlated.

    Each component's first non-zero loading is positive. The result is empty if the ratings have no
    variance.
    """
    return ratings.compute_rating_pca(_codes(spark, data_dir))


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rating from the respondent's other answers, and impute missing ratings.

    A rating is never used to predict itself, so comparing `predicted` with `observed` indicates how
    reliable the imputed values are.
    """
    return ratings.impute_ratings(_codes(spark, data_dir))


def breakoff_risk(
    spark: SparkSession, data_dir: str, test_from: date = DEFAULT_TEST_START
) -> DataFrame:
    """Predict which respondents will abandon the survey. Responses on or after `test_from` are held out.

    `risk` is a probability predicted from device, channel, area and age band. Compare it with `broke_off`
    where `is_test` is true.
    """
    return breakoff.predict_breakoff_risk(_codes(spark, data_dir), test_from)


def comment_theme_coding(
    spark: SparkSession, data_dir: str, test_from: date = DEFAULT_TEST_START
) -> DataFrame:
    """Classify each comment by theme, using a model trained on hand-coded comments.

    Comments coded on or after `test_from` are held out. Compare `predicted_theme` with `coded_theme`
    where `is_test` is true.
    """
    coded_themes_df = read_table(spark, data_dir, "comment_themes")
    return themes.classify_comment_themes(
        _labels(spark, data_dir), coded_themes_df, test_from
    )
