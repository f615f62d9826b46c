"""Jobs on `export_archives` and `export_polls`, the zipped exports and their status checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askloom.operators import pulls
from askloom.operators.batches import DEFAULT_BATCHES, split_batches
from askloom.operators.exports import apply_response_cutoff
from askloom.operators.responses import LONG_COLUMNS, responses_long
from askloom.session import resolve_output_dir
from askloom.sinks.batched import BatchedTable
from askloom.sinks.tables import write_in_background, write_by_survey, write_table
from askloom.sources.tables import read_archives, read_table

DEFAULT_ARCHIVE_CUTOFF = datetime(2024, 6, 30, 23, 59, 59)


def responses_from_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    survey_id: str | None = None,
) -> DataFrame:
    """Convert each survey's latest complete pair of archives to long-format responses.

    Processes one survey or all. Writes `responses`, which `read_survey` can read one survey at a time,
    and records invalid archives and incomplete pulls in `unusable_archives`.
    """
    archives = read_archives(spark, data_dir, survey_id)
    job_dir = resolve_output_dir(spark, output_dir, "responses_from_archives")
    validation_df = pulls.validate_archives(archives)
    with write_in_background(
        pulls.unusable_archives(validation_df), f"{job_dir}/unusable_archives"
    ):
        return write_by_survey(
            responses_long(pulls.open_latest_pulls(archives, validation_df)),
            f"{job_dir}/responses",
        )


def archives_until_cutoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    survey_id: str | None = None,
    cutoff: datetime | None = DEFAULT_ARCHIVE_CUTOFF,
) -> DataFrame:
    """Like `responses_from_archives`, but keep only the responses that had ended by a cutoff.

    Codes are exported after labels and may contain later responses, so each survey's `cutoff` is the
    earlier of its labels request time and the given cutoff. Each row includes its `cutoff` and
    `pull_id`.
    """
    archives = read_archives(spark, data_dir, survey_id)
    job_dir = resolve_output_dir(spark, output_dir, "archives_until_cutoff")
    validation_df = pulls.validate_archives(archives)
    with write_in_background(
        pulls.unusable_archives(validation_df), f"{job_dir}/unusable_archives"
    ):
        latest_pulls = pulls.get_latest_pulls(validation_df)
        unfiltered_exports = pulls.open_pulls(archives, validation_df, latest_pulls)
        exports = apply_response_cutoff(
            unfiltered_exports, pulls.pull_cutoffs(archives, latest_pulls, cutoff)
        )
        responses = responses_long(exports, carried=["cutoff"]).select(
            *LONG_COLUMNS, "pull_id", "cutoff"
        )
        return write_by_survey(responses, f"{job_dir}/responses")


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every archive into numbered records, with unique column names and missing cells as null."""
    return pulls.archive_records(read_archives(spark, data_dir))


def archive_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every archive before loading, and write invalid ones with their status to `quarantine`.

    Returns one row per archive. Valid archives get counts of columns, responses and `ragged` responses
    (too few or too many cells). `usable` is true if both archives in the pull are valid.
    """
    validation_df = pulls.validate_archives(
        read_archives(spark, data_dir), count_responses=True
    )
    archive_columns = ["pull_id", "use_labels", "SurveyID", "status"]
    invalid_df = validation_df.filter("status != 'ok'").select(
        *archive_columns, col("rejected_bytes").alias("zip_bytes")
    )
    write_table(
        invalid_df,
        f"{resolve_output_dir(spark, output_dir, 'archive_validation')}/quarantine",
    )
    return validation_df.select(
        *archive_columns, "column_count", "responses", "ragged", "usable"
    )


def responses_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert successive pulls into one answers table, applying edits and flagging deletions.

    Appends to `answers` in batches, then compacts it. Stores each archive's validation result, plus the
    content of invalid archives, in `verdicts`. Rerun with the same `output_dir` to resume, or to merge
    new pulls and previously incomplete pulls whose second archive has since arrived.
    """
    job_dir = resolve_output_dir(spark, output_dir, "responses_upsert")
    answers_table = BatchedTable(
        spark,
        f"{job_dir}/answers",
        pulls.PULLED_ANSWER_SCHEMA,
        pulls.merge_pulled_answers,
    )
    validation_table = BatchedTable(
        spark, f"{job_dir}/verdicts", pulls.VALIDATION_RESULT_SCHEMA
    )
    merged_pulls = pulls.get_usable_pulls(validation_table.read())
    new_archives = read_archives(spark, data_dir).join(
        merged_pulls, pulls.PULL_KEYS, "left_anti"
    )
    for batch, archives in split_batches(
        new_archives, "pull_id", batches, "SurveyID", "use_labels"
    ):
        if not validation_table.has(batch):
            validation_df = pulls.validate_archives(archives)
            answers_table.add(
                batch,
                pulls.extract_pulled_answers(
                    pulls.open_pulls(
                        archives, validation_df, pulls.get_usable_pulls(validation_df)
                    )
                ),
            )
            validation_table.add(batch, validation_df)
    answers_table.compact()
    return pulls.with_deletion_flag(answers_table.read(), validation_table.read())


def pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile export requests with downloaded archives, and flag the pulls that need a retry.

    `outcome` is 'loaded' if both archives are valid, else 'failed' if a request failed, 'bad_download'
    if both requests completed, and 'unfinished' otherwise. Only a survey's latest pull can need a retry,
    since each pull is a full snapshot of its responses.
    """
    validation_df = pulls.validate_archives(read_archives(spark, data_dir))
    return pulls.pull_outcomes(
        read_table(spark, data_dir, "export_polls"), validation_df
    )


def pull_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed responses and list changed columns between consecutive pulls of a survey.

    Returns one row per usable pull, excluding each survey's first. Only labels are compared, and edits
    are counted only in columns present in both pulls.
    """
    archives = read_archives(spark, data_dir)
    validation_df = pulls.validate_archives(archives)
    label_exports = pulls.open_pulls(
        archives.filter("use_labels"),
        validation_df,
        pulls.get_usable_pulls(validation_df),
    )
    return pulls.pull_changes(label_exports)
