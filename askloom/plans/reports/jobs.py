"""Reports on the final answers in `export_rows`, across all surveys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from askloom.analysis import (
    association,
    comments,
    fieldwork,
    linking,
    picks,
    tabulation,
)
from askloom.models import harmonise, rankings, topics
from askloom.operators.respondents import responses_with_facts
from askloom.plans.inputs import (
    DEFAULT_TRAINING_CUTOFF,
    read_definitions,
    read_exports,
    read_judgements,
    read_versions,
)
from askloom.session import meanwhile


def _labelled_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses from label exports, the only ones that have response metadata."""
    return responses_with_facts(read_exports(spark, data_dir).labels_only())


def option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who selected each option, with the question text.

    Covers single-column questions, pooled across loop iterations. `share` is the fraction of the
    question's selections. Options are grouped by exported key and label; see `recoded_choice_counts`
    for counts by original choice.
    """
    return tabulation.option_counts(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def recoded_choice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate single-choice questions by original choice, including choices with no selections.

    Exported codes are mapped back to choices through the question's recodes. If several choices share
    a code, its selections are attributed to the first.
    """
    return tabulation.count_recoded_choices(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def matrix_scale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate each matrix statement over its full answer scale.

    Returns one row per statement and scale point, including unused points, with recodes reversed.
    `share` is the fraction of the statement's selections.
    """
    return tabulation.count_matrix_scale_points(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def side_by_side_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate side-by-side questions by sub-question and statement.

    Returns one row per selected label. Sub-question and statement texts are null if not in the questionnaire.
    """
    return tabulation.count_side_by_side_labels(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def multi_select_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach of each choice and choice pair in multi-select questions.

    `reach` is the fraction who selected either choice, among respondents with at least one selection.
    A choice paired with itself gives its own count. Supports exports with one column per choice and
    exports with comma-separated codes.
    """
    return tabulation.compute_multi_select_reach(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise numeric answers to text-entry and slider questions.

    Returns one row per column. Answers that are not plain numbers are only counted. Outliers are retained.
    """
    return tabulation.summarise_numeric_answers(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def card_sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the groups each card was sorted into and its rank within each group.

    `share` is the fraction of the card's placements. `mean_rank` ignores unranked placements.
    """
    return tabulation.summarise_card_sorts(read_exports(spark, data_dir))


def click_heatmap(
    spark: SparkSession, data_dir: str, grid_size: float = 50
) -> DataFrame:
    """Count the clicks on each image, binned into square cells of size `grid_size`.

    Clicks missing either coordinate are excluded. Cells with no clicks produce no rows.
    """
    return tabulation.click_heatmap(read_exports(spark, data_dir), grid_size)


def banner_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every single-column question by its survey's embedded fields, including totals.

    Categories are trimmed and case-insensitive, and responses without one are grouped under '(none)'.
    Totals are reported under the field '(all)'.
    """
    return tabulation.build_banner_tables(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def rank_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each choice's mean rank and preference strength from ranking answers.

    Strengths sum to 1 per question; their ratio is the odds that one choice is ranked above another.
    Every pair is smoothed with a prior of 0.5 wins each, so a choice with no wins still has a positive strength.
    """
    return rankings.estimate_rank_strengths(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def question_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every pair of single-choice questions within each survey.

    Returns one row per observed pair of codes, with the `expected` count under independence.
    Looped questions are excluded.
    """
    return association.build_question_crosstabs(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def question_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between single-choice questions, to identify informative crosstabs.

    Returns chi-square without continuity correction, and Cramer's V from 0 (no association) to 1.
    """
    return association.compute_question_associations(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cronbach's alpha to assess whether a matrix question's statements can be summed into one scale.

    Uses only responses that rated every statement, so an 'N/A' excludes the response. `alpha` is null
    if the total scores have zero variance.
    """
    return association.compute_scale_reliability(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def question_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions with identical wording across surveys, so that their answers can be pooled.

    Returns one row per wording and question type, ignoring markup, case and whitespace.
    `harmonised_questions` also matches reworded questions.
    """
    return linking.build_question_bank(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def wording_at_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers by the question wording as of each response's start time.

    Returns one row per question and version. Version 0 holds responses that started before the first
    fetch or have an unknown start time.
    """
    return linking.wording_at_response(
        read_exports(spark, data_dir), read_versions(spark, data_dir)
    )


def harmonised_trend(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime | None = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Pool each single-choice question's answers across surveys, versions and recodes into a quarterly trend.

    Uses the question and choice groups from `harmonised_questions` for the version in effect when a response
    started, falling back to the first version if unknown. Responses are assigned to quarters by end time.
    """
    exports = read_exports(spark, data_dir)
    versions = read_versions(spark, data_dir)
    single_choice_columns = picks.get_single_choice_columns(
        exports, read_definitions(spark, data_dir)
    )
    question_keys = single_choice_columns.selectExpr("SurveyID", "question_id AS QID")
    with meanwhile(
        spark,
        lambda: picks.count_quarterly_picks(exports, single_choice_columns, versions),
    ) as counts_future:
        groups = harmonise.build_question_groups(
            versions, read_judgements(spark, data_dir, training_cutoff), question_keys
        )
    return picks.compute_harmonised_trend(counts_future.result(), groups)


def question_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who reached, answered and dropped off after each question.

    A response reached a question if it finished, or answered that question or a later one. `stopped`
    counts unfinished responses whose last answer was to that question.
    """
    return fieldwork.question_funnel(read_exports(spark, data_dir))


def fieldwork_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily response counts per survey, including days with no responses.

    Responses are grouped by end date. `completes` counts finished responses.
    """
    return fieldwork.compute_fieldwork_progress(_labelled_responses(spark, data_dir))


def recommend_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Net Promoter Score (NPS) for every recommendation question.

    Promoters answer 9 or 10 and detractors 6 or less. `score` ranges from -100 to 100, and
    `score_to_date` is the cumulative score including all earlier months.
    """
    return fieldwork.compute_nps_trend(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def approx_panel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct panel members who responded per month, per year and overall.

    `responses` is exact; `members` has a relative error of about 1%.
    """
    return fieldwork.estimate_panel_reach(_labelled_responses(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each survey's completion time.

    Each percentile is an observed duration, in seconds. The '(all)' row covers all surveys.
    """
    return fieldwork.estimate_duration_quantiles(_labelled_responses(spark, data_dir))


def comment_top_terms(
    spark: SparkSession, data_dir: str, how_many: int = 10
) -> DataFrame:
    """List the most frequent terms in each question's free-text answers.

    Terms have at least four letters, are case-insensitive and are counted once per answer.
    """
    return comments.get_top_terms(
        comments.typed_answers(read_exports(spark, data_dir)), how_many
    )


def approx_frequent_comments(
    spark: SparkSession, data_dir: str, least_share: float = 0.005
) -> DataFrame:
    """Find frequent replies, such as "nothing", that make up a large share of all free-text answers.

    Replies are lowercased and trimmed before comparison. Every reply with a share of at least
    `least_share` is returned (no false negatives).
    """
    return comments.find_frequent_replies(
        comments.typed_answers(read_exports(spark, data_dir)), least_share
    )


def comment_topics(
    spark: SparkSession, data_dir: str, topic_count: int = 8
) -> DataFrame:
    """Fit an unsupervised topic model to the free-text answers and assign each answer a topic.

    `topic_terms` are the topic's top terms, and `topic_share` measures how strongly the answer belongs
    to it. Answers with no topic terms are assigned to topic 0.
    """
    return topics.assign_comment_topics(
        comments.typed_answers(read_exports(spark, data_dir)), topic_count
    )
