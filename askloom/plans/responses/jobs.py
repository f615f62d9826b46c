"""Jobs that reshape `export_rows`, the label and code exports that landed already extracted."""

from __future__ import annotations

import secrets
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from askloom.analysis import disclosure, linking, picks
from askloom.operators import codebooks, exports, respondents, responses
from askloom.plans.inputs import read_definitions, read_exports
from askloom.session import materialize_as_parquet, resolve_output_dir
from askloom.sinks.analysis_files import write_survey_files
from askloom.sinks.tables import (
    write_in_background,
    rebalance_by_bucket,
    repartition_by_bucket_range,
    write_by_survey,
    write_table,
)
from askloom.sources.tables import read_table

DEFAULT_CUTOFF = datetime(2024, 3, 31, 23, 59, 59)


def responses_long(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    survey_id: str | None = None,
) -> DataFrame:
    """Unpivot wide exports to one row per response and column, with label, code and codebook key.

    Processes one survey or all of them. Writes `responses`, which `read_survey` can read by survey,
    and reports exports that lack column names or an id column in `unusable_exports`.
    """
    export_data = read_exports(spark, data_dir, survey_id)
    output_path = resolve_output_dir(spark, output_dir, "responses_long")
    with write_in_background(
        exports.unusable_exports(export_data), f"{output_path}/unusable_exports"
    ):
        return write_by_survey(
            responses.responses_long(export_data), f"{output_path}/responses"
        )


def responses_until_cutoff(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    cutoff_column: str = "EndDate",
) -> DataFrame:
    """Build long-format responses as of a cutoff time, so both exports cover the same respondents.

    A record is kept if its `cutoff_column` value is a valid timestamp at or before `cutoff`.
    """
    return responses.responses_long(
        read_exports(spark, data_dir), cutoff, cutoff_column
    )


def export_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export column to its question.

    Returns one row per column of each labels export. Duplicate names get a suffix, as in 'Q1.1'. `QID`
    falls back to the column name if the import id is malformed or does not identify a question.
    """
    return exports.export_column_map(read_table(spark, data_dir, "export_rows"))


def response_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long-format response rows per codebook key."""
    long_df = responses.responses_long(read_exports(spark, data_dir))
    return long_df.groupBy("SurveyID", "QID", "CQID").agg(count("*").alias("cells"))


def final_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per respondent and column from the latest submission. All reports build on this.

    Responses without an id are dropped. A question id such as '2_QID14-3' is parsed into `loop_no`,
    `question_id` and `item`, which are null for metadata columns. `num_value` is the code if it is a
    plain number.
    """
    return responses.final_answers(read_exports(spark, data_dir))


def respondent_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's timing, completion, contact fields and number of questions answered.

    Values come from the labels export. Malformed timestamps and negative durations become null.
    """
    return respondents.respondent_facts(read_exports(spark, data_dir))


def answers_with_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each submitted answer with its block, question text and choice text.

    Joins on the keys as is. Answers whose key is missing from the codebook are kept with `matched` false.
    """
    codebook = codebooks.codebook(read_definitions(spark, data_dir))
    return linking.join_answers_to_codebook(read_exports(spark, data_dir), codebook)


def repaired_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse recodes to map each answer to the key of the choice actually selected.

    Join `repaired_key` to the codebook's `CQID` where `find_unmatched_answer_keys` reports that the
    original key does not match.
    """
    return picks.repaired_answer_keys(
        read_exports(spark, data_dir), read_definitions(spark, data_dir)
    )


def answers_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cleaned answers in wide format, one row per respondent, for statistics packages.

    Writes `answers_wide`, plus each survey's codes as CSV in its own directory under `analysis_files`.
    """
    output_path = resolve_output_dir(spark, output_dir, "answers_wide")
    wide_df = write_table(
        respondents.answers_wide(read_exports(spark, data_dir)),
        f"{output_path}/answers_wide",
    )
    write_survey_files(wide_df, f"{output_path}/analysis_files")
    return wide_df


def deidentified_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    secret_file: str | None = None,
) -> DataFrame:
    """Write a shareable copy of the coded answers without ids, contact fields, free text or rare profiles.

    `release` is k-anonymous: each combination of area, age band, channel and device is shared by at least
    `k` respondents in a survey. This is validated on the written table, which `read_survey` can read by
    survey. The result, also written to `private/links`, maps responses to pseudonyms and must not be shared.
    Pseudonyms change on every run unless `secret_file` is given, in which case its contents are the key.
    The key appears in the job's query plans, so Spark's logs are as sensitive as the links table.
    """
    output_path = resolve_output_dir(spark, output_dir, "deidentified_release")
    secret = (
        Path(secret_file).read_bytes().hex() if secret_file else secrets.token_hex()
    )
    export_data = read_exports(spark, data_dir)
    candidates_df = materialize_as_parquet(
        disclosure.build_release_candidates(export_data)
    )
    status_df = materialize_as_parquet(
        disclosure.with_release_status(candidates_df, k, secret)
    )
    if export_data.n_cells > exports.CELLS_PER_TASK:
        partitioned_df = repartition_by_bucket_range(
            status_df.filter("released"), export_data.tasks(), "pseudonym"
        )
    else:
        partitioned_df = rebalance_by_bucket(status_df)
    # Sort by pseudonym so the output does not leak the order of the original ids.
    answers_df = disclosure.get_released_answers(partitioned_df)
    disclosure.check_anonymity(
        write_by_survey(answers_df, f"{output_path}/release", "pseudonym"), k
    )
    return write_table(status_df.drop("answers"), f"{output_path}/private/links")
