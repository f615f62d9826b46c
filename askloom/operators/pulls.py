"""Validate, merge and compare pulls.

A pull is one download of a survey's responses, consisting of a labels archive and a codes archive.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bool_or,
    col,
    count_if,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sha2,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from askloom.functions.cells import present
from askloom.functions.headers import position_of, record_names
from askloom.operators.exports import (
    Exports,
    export_columns,
    get_latest_responses,
    join_shards,
    open_exports,
    to_utc_time,
)
from askloom.operators.responses import unpivot_answers
from askloom.operators.scaling import (
    count_rows_per_key,
    lookup_join,
    spread,
    with_group_aggregates,
    with_previous,
)
from askloom.session import materialize, materialize_as_parquet
from askloom.sources.archives import (
    ARCHIVE_KEY_SCHEMA,
    deduplicate_archives,
    export_records,
    inspect_archives,
    unpack_archives,
)

PULL_KEYS = ["SurveyID", "pull_id"]

# Statuses reported by running, completed and unsuccessful export requests.
RUNNING = "in progress"
COMPLETE = "complete"
FAILURES = ("cancelled", "failed")

VALIDATION_RESULT_SCHEMA = (
    f"{ARCHIVE_KEY_SCHEMA}, status string, usable boolean, rejected_bytes binary"
)

_ANSWER_COLUMNS = ["QID", "CQID", "NumRespAnswer", "TxtRespAnswer"]
PULLED_ANSWER_SCHEMA = (
    "SurveyID string, ResponseID string, QRecode string, QID string, CQID string, "
    "NumRespAnswer string, TxtRespAnswer string, first_pull_id bigint, last_pull_id bigint"
)
_PULLS_PER_PERIOD = 1 << 16


@cache
def _normalise_cells() -> Column:
    return (
        record_names()
        .otherwise(transform("cells", lambda cell: present(cell)))
        .alias("cells")
    )


def archive_records(archives: DataFrame) -> DataFrame:
    """Return all archive records, with unique column names in the first record and missing cells as null in the rest."""
    return export_records(archives).select(
        "pull_id", "use_labels", "record_no", "SurveyID", _normalise_cells()
    )


def with_usable_flag(validation_results: DataFrame) -> DataFrame:
    """Deduplicate validation results with `count_rows_per_key` and flag pulls with two valid archives as `usable`."""
    valid_archive_count = count_if(col("status") == "ok").over(
        Window.partitionBy(*PULL_KEYS)
    )
    return count_rows_per_key(
        validation_results, validation_results.drop("place").columns
    ).withColumn("usable", valid_archive_count == 2)


def validate_archives(archives: DataFrame, count_responses: bool = False) -> DataFrame:
    """Return one row per archive with its `status` and whether its pull is `usable`. Triggers a Spark job."""
    return materialize(
        with_usable_flag(inspect_archives(spread(archives), count_responses))
    )


def unusable_archives(validation_results: DataFrame) -> DataFrame:
    """Return the archives that cannot be loaded, with the `reason`. Invalid archives include their raw bytes."""
    reason = when(col("status") == "ok", "half_pull").otherwise(col("status"))
    return validation_results.filter("not usable").select(
        *PULL_KEYS,
        "use_labels",
        reason.alias("reason"),
        col("rejected_bytes").alias("zip_bytes"),
    )


def get_usable_pulls(validation_results: DataFrame) -> DataFrame:
    """Return the survey id and pull id of every usable pull."""
    return validation_results.filter("usable and use_labels").select(PULL_KEYS)


def get_latest_pulls(validation_results: DataFrame) -> DataFrame:
    """Return the latest usable pull for each survey."""
    return (
        get_usable_pulls(validation_results)
        .groupBy("SurveyID")
        .agg(F.max("pull_id").alias("pull_id"))
    )


def _unpack_pulls(
    archives: DataFrame, validation_results: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Unpack the archives of the given pulls, skipping duplicates.

    The validation results hold duplicate counts and, if archives have a `place` column, identify the exact
    rows to unpack. The selected keys are materialized so that Spark knows their size and can broadcast
    a small key set instead of shuffling the archives.
    """
    if "place" in archives.columns:
        candidates = spread(archives)
        selected_keys = validation_results.join(pulls, PULL_KEYS, "left_semi").select(
            *PULL_KEYS, "place"
        )
    else:
        candidates = deduplicate_archives(archives, validation_results)
        selected_keys = pulls
    selected_archives = candidates.join(
        materialize_as_parquet(selected_keys), selected_keys.columns, "left_semi"
    )
    return materialize_as_parquet(unpack_archives(selected_archives, inspected=True))


def open_pulls(
    archives: DataFrame, validation_results: DataFrame, pulls: DataFrame
) -> Exports:
    """Unpack the given pulls once, as exports keyed by survey and pull. They must have passed `validate_archives`."""
    return open_exports(_unpack_pulls(archives, validation_results, pulls), PULL_KEYS)


def open_latest_pulls(archives: DataFrame, validation_results: DataFrame) -> Exports:
    """Unpack each survey's latest usable pull. Earlier pulls are never parsed into records."""
    return open_exports(
        _unpack_pulls(
            archives, validation_results, get_latest_pulls(validation_results)
        )
    )


def pull_cutoffs(
    archives: DataFrame, pulls: DataFrame, max_cutoff: datetime | None
) -> DataFrame:
    """Return each pull's `cutoff`: the earlier of its labels request time and `max_cutoff`, truncated to seconds."""
    requests = (
        archives.filter("use_labels")
        .groupBy(*PULL_KEYS)
        .agg(F.min("requested_at").alias("requested_at"))
    )
    cutoff = (
        col("requested_at")
        if max_cutoff is None
        else least("requested_at", to_utc_time(max_cutoff))
    )
    truncated_cutoff = substring_index(cutoff.cast("string"), ".", 1).cast(
        "timestamp_ntz"
    )
    return requests.join(pulls, PULL_KEYS).select(
        *PULL_KEYS, truncated_cutoff.alias("cutoff")
    )


def extract_pulled_answers(pulls: Exports) -> DataFrame:
    """Extract the latest answers from the output of `open_pulls`, in the schema `merge_pulled_answers` expects.

    Each pull is a full snapshot that repeats earlier responses. When a response has the same columns
    in several pulls, only the latest pull's records are unpivoted.
    """
    layout_hash = unhex(sha2(to_json(array("label_names", "code_names")), 256)).alias(
        "layout"
    )
    responses = join_shards(
        pulls,
        get_latest_responses(pulls),
        pulls.headers.select(*PULL_KEYS, "shards", layout_hash),
    )
    latest_per_layout = responses.groupBy(
        "SurveyID", "ResponseID", "layout", isnull("labels"), isnull("codes")
    ).agg(
        F.min("pull_id").alias("first_pull_id"),
        max_by(struct("pull_id", "shard", "labels", "codes"), "pull_id").alias("last"),
    )
    answers = unpivot_answers(
        pulls,
        latest_per_layout.select("SurveyID", "ResponseID", "first_pull_id", "last.*"),
        export_columns(pulls),
    )
    last_pull_id = col("pull_id").alias("last_pull_id")
    return answers.select(
        "SurveyID",
        "ResponseID",
        "QRecode",
        *_ANSWER_COLUMNS,
        "first_pull_id",
        last_pull_id,
    )


def merge_pulled_answers(rows: DataFrame) -> DataFrame:
    """Return one row per response and column, from the latest pull containing it. The output can be merged again."""
    merged = rows.groupBy("SurveyID", "ResponseID", "QRecode").agg(
        max_by(struct(*_ANSWER_COLUMNS), "last_pull_id").alias("answer"),
        F.min("first_pull_id").alias("first_pull_id"),
        F.max("last_pull_id").alias("last_pull_id"),
    )
    return merged.select("*", "answer.*").select(rows.columns)


def with_deletion_flag(answers: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Set `is_deleted` on merged answers that are missing from their survey's latest usable pull.

    The flag is computed at read time, so a new pull never has to rewrite deleted rows.
    """
    with_latest_pull = lookup_join(
        answers, get_latest_pulls(validation_results), ["SurveyID"]
    )
    return with_latest_pull.withColumn(
        "is_deleted", col("last_pull_id") < col("pull_id")
    ).drop("pull_id")


def pull_outcomes(polls: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return one row per pull with the latest status of both requests, its outcome and whether it needs a retry."""
    status = col("reply.status")
    labels_status = col("labels_status")
    codes_status = col("codes_status")

    def get_latest_status(export_filter: Column) -> Column:
        return max_by(
            status,
            when(export_filter & status.isNotNull(), struct("polled_at", "export_id")),
        )

    events = polls.unionByName(
        validation_results.select(*PULL_KEYS, "usable"), allowMissingColumns=True
    )
    pulls = events.groupBy(*PULL_KEYS).agg(
        get_latest_status(col("use_labels")).alias("labels_status"),
        get_latest_status(~col("use_labels")).alias("codes_status"),
        bool_or("usable").alias("usable"),
    )
    outcome = (
        when(col("usable"), "loaded")
        .when(labels_status.isin(*FAILURES) | codes_status.isin(*FAILURES), "failed")
        .when((labels_status == COMPLETE) & (codes_status == COMPLETE), "bad_download")
        .otherwise("unfinished")
    )
    with_latest_pull = with_group_aggregates(
        pulls, ["SurveyID"], F.max("pull_id").alias("last_pull_id")
    )
    needs_retry = (outcome != "loaded") & (col("pull_id") == col("last_pull_id"))
    return with_latest_pull.select(
        *PULL_KEYS,
        labels_status,
        codes_status,
        outcome.alias("outcome"),
        needs_retry.alias("needs_retry"),
    )


def pull_changes(pulls: Exports) -> DataFrame:
    """Summarise additions, deletions and edits between each survey's consecutive pulls from `open_pulls`.

    Each response is reduced within its partition to a SHA-256 digest of the columns common to both pulls,
    so only ids and digests are shuffled afterwards.
    """
    period = col("pull_id") - pmod("pull_id", lit(_PULLS_PER_PERIOD))
    layout_columns = ["pull_id", "shards", "label_names"]
    headers = pulls.headers.select("SurveyID", *layout_columns)
    pull_pairs = materialize(
        with_previous(
            headers, ["SurveyID"], period, ["pull_id"], layout_columns
        ).dropna(subset="previous")
    )
    names = col("label_names")
    previous_names = col("previous.label_names")

    shared_positions = pull_pairs.select(
        "SurveyID",
        col("pull_id").alias("newer_pull_id"),
        array_intersect(names, previous_names).alias("shared"),
        inline(array("previous", struct(*layout_columns))),
    ).select(
        *PULL_KEYS,
        "shards",
        "newer_pull_id",
        transform("shared", lambda name: position_of(names, name)).alias("at"),
    )
    digest = unhex(
        sha2(
            to_json(transform("at", lambda position: pulls.cell("labels", position))),
            256,
        )
    )
    is_newer = col("pull_id") == col("newer_pull_id")
    versions = join_shards(pulls, get_latest_responses(pulls), shared_positions).select(
        "SurveyID",
        "newer_pull_id",
        "ResponseID",
        is_newer.alias("is_newer"),
        digest.alias("digest"),
    )
    old_digest = col("old")
    new_digest = col("new")
    change_counts = (
        versions.groupBy(
            "SurveyID", col("newer_pull_id").alias("pull_id"), "ResponseID"
        )
        .agg(
            F.max(when(~col("is_newer"), col("digest"))).alias("old"),
            F.max(when(col("is_newer"), col("digest"))).alias("new"),
        )
        .groupBy(*PULL_KEYS)
        .agg(
            count_if(old_digest.isNull()).alias("added"),
            count_if(new_digest.isNull()).alias("deleted"),
            count_if(old_digest != new_digest).alias("edited"),
        )
    )
    change_columns = ["added", "deleted", "edited"]
    return (
        pull_pairs.join(change_counts, PULL_KEYS, "left")
        .fillna(0, change_columns)
        .select(
            *PULL_KEYS,
            col("previous.pull_id").alias("previous_pull_id"),
            *change_columns,
            sort_array(array_except(names, previous_names)).alias("columns_added"),
            sort_array(array_except(previous_names, names)).alias("columns_dropped"),
        )
    )
