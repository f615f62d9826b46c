"""Jobs that detect data quality issues in exports and responses before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.analysis import identities, linking, picks, quality, screening
from askloom.operators.codebooks import codebook
from askloom.operators.exports import SHARD_JOIN_CONF
from askloom.operators.respondents import responses_with_facts
from askloom.plans.inputs import read_definitions, read_exports
from askloom.session import meanwhile, resolve_output_dir, settings_for_now
from askloom.sinks.tables import write_in_background, write_by_survey, write_table


def export_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response and column mismatches between each survey's label and code exports.

    An export without column names or an id column is treated as missing. Duplicate ids are counted
    once.
    """
    return quality.export_pair_check(read_exports(spark, data_dir))


def unmatched_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers whose join key has no match in the codebook, with the reason.

    `reason` is 'no_codebook' or 'unknown_question' for questionnaire problems, 'bare_key' or 'no_code'
    when the answer does not identify a choice, and 'unknown_choice' otherwise.
    """
    return linking.find_unmatched_answer_keys(
        read_exports(spark, data_dir), codebook(read_definitions(spark, data_dir))
    )


def number_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the free-text answers that violate their question's numeric validation rules.

    `violation` is 'not_a_number', 'below_min' or 'above_max'. Only plain numbers are valid, so '1,200'
    and '1e3' are violations.
    """
    return quality.find_number_rule_violations(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def routing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate display logic for every response to distinguish skipped questions from hidden ones.

    `shown` is true if the question depends on no choices or one of them was selected, and null if an
    answer it depends on has no code. `violation` is 'answered_hidden', or 'skipped_required' when a
    finished response omits a required question that was shown.
    """
    return picks.routing_check(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def careless_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag speeders (under a third of the median duration) and straightliners (one answer throughout every grid).

    Returns one row per finished response. A grid is a matrix question, within one loop iteration, with
    at least three statements rated.
    """
    return quality.flag_careless_respondents(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate submissions from the same address, and identify the response to keep.

    Responses are compared on all their question answers; at least three are required to rule out
    coincidental matches. `kept_id` is the response with the earliest end time.
    """
    return quality.find_duplicate_submissions(read_exports(spark, data_dir))


def value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the code-to-label mapping from the exports, and flag conflicts.

    Excludes free-text columns and columns whose labels always equal their codes. A conflict is a code
    with multiple labels or a label with multiple codes.
    """
    return quality.audit_value_labels(read_exports(spark, data_dir))


def swallowed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid answers, such as "N/A", that are dropped because they match a missing-value marker.

    Returns one row per question column and spelling. If counts are high, open the exports with fewer
    `missing_markers`.
    """
    return quality.find_labels_read_as_missing(read_exports(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every export column: completeness, label length and approximate distinct count."""
    return quality.profile_columns(read_exports(spark, data_dir))


def respondent_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve respondent identities across surveys using shared panel ids and email addresses.

    Returns one row per response. Links are transitive, so a shared address merges everyone who used it.
    Each person is identified by their lexicographically first response.
    """
    return identities.resolve_respondent_identities(
        responses_with_facts(read_exports(spark, data_dir))
    )


def screened_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    survey_id: str | None = None,
) -> DataFrame:
    """Split each survey's responses into clean and rejected sets, recording every rejection reason.

    `disposition` is the first of 'preview', 'spam', 'unfinished', 'empty', 'duplicate', 'speeder' and
    'straightliner' that applies, otherwise 'kept'. Processes one survey or all. Every final answer goes
    to `clean` or, with its disposition, to `rejects`; `read_survey` can read a single survey from either.
    Also writes the returned screening results to `verdicts` and their totals to `disposition_counts`.
    """
    exports = read_exports(spark, data_dir, survey_id)
    job_dir = resolve_output_dir(spark, output_dir, "screened_responses")
    screening_df = screening.screen_responses(
        exports, read_definitions(spark, data_dir, survey_id)
    )
    screening_df = write_table(screening_df, f"{job_dir}/verdicts")
    is_kept = screening_df["disposition"] == screening.KEPT
    clean_df, rejected_df = (
        screening.get_screened_answers(exports, screening_df.filter(condition))
        for condition in (is_kept, ~is_kept)
    )
    with (
        settings_for_now(spark, SHARD_JOIN_CONF),
        write_in_background(
            screening.disposition_counts(screening_df), f"{job_dir}/disposition_counts"
        ),
        meanwhile(spark, lambda: write_by_survey(rejected_df, f"{job_dir}/rejects")),
    ):
        write_by_survey(clean_df.drop("disposition"), f"{job_dir}/clean")
    return screening_df.drop("shard")
