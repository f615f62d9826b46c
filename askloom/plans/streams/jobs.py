"""Streaming jobs. Each processes all available input in micro-batches, then stops.

Checkpoints and tables are stored under `output_dir`. Rerunning a job with the same directory completes
any interrupted batch and ingests the files that have landed since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askloom.operators.batches import DEFAULT_BATCHES
from askloom.session import resolve_output_dir
from askloom.sinks.batched import BatchedTable
from askloom.streaming import aggregates, archives, records
from askloom.streaming.runner import store_updates, stream_table


def stream_archive_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Convert each pull to long-format responses as soon as both of its archives have landed.

    Appends to `responses` exactly once per pull, even if its archives arrive far apart or more than once.
    Invalid archives are recorded in `verdicts`.
    """
    output_path = resolve_output_dir(spark, output_dir, "stream_archive_responses")
    archives_stream = stream_table(
        spark, data_dir, "export_archives", "requested_at", output_path, batches
    )
    return archives.load_archive_stream(archives_stream, output_path)


def stream_record_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Match label and code records as they arrive, and flag responses found in only one export.

    Returns one row per response id, with its first arrival in either export and a `state` of 'paired',
    'labels_only' or 'codes_only'.
    """
    output_path = resolve_output_dir(spark, output_dir, "stream_record_pairing")
    return records.pair_records(
        stream_table(
            spark, data_dir, "export_rows", "recorded_at", output_path, batches
        ),
        output_path,
    )


def stream_answer_tallies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain running counts per answer, retracting answers superseded by a retake.

    `tallies` is up to date after every batch. Text entries and clicks are not counted.
    """
    output_path = resolve_output_dir(spark, output_dir, "stream_answer_tallies")
    return records.tally_answers(
        stream_table(
            spark, data_dir, "export_rows", "recorded_at", output_path, batches
        ),
        output_path,
    )


def stream_address_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Detect bursts of submissions from one address, at most an hour apart, that may indicate ballot stuffing.

    Each labels record is counted once, including retakes. A late-arriving record may merge two bursts.
    """
    output_path = resolve_output_dir(spark, output_dir, "stream_address_bursts")
    return records.detect_bursts(
        stream_table(
            spark, data_dir, "export_rows", "recorded_at", output_path, batches
        ),
        output_path,
    )


def stream_export_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track each export request until it completes, fails or is cancelled.

    Stores all requests in `requests`, and reports failed and cancelled ones in `failed_requests`.
    """
    output_path = resolve_output_dir(spark, output_dir, "stream_export_status")
    polls_stream = stream_table(
        spark, data_dir, "export_polls", "polled_at", output_path, batches
    )
    requests_table = store_updates(
        aggregates.export_status(polls_stream), ["export_id"], output_path, "requests"
    )
    failed_table = BatchedTable(
        spark, f"{output_path}/failed_requests", requests_table.schema
    )
    failed_table.replace(
        requests_table.last_batch() or "none", requests_table.read().filter("is_failed")
    )
    return requests_table.read().drop("batch_no")


def stream_rolling_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the tracker's recommendation score by area over four-week sliding windows.

    A window starts every Monday, so each response falls into four windows. Late-arriving responses still
    update their windows.
    """
    output_path = resolve_output_dir(spark, output_dir, "stream_rolling_score")
    codes_stream = stream_table(
        spark, data_dir, "tracker_codes", "end_date", output_path, batches
    )
    scores_table = store_updates(
        aggregates.rolling_score(codes_stream),
        ["window_start", "area"],
        output_path,
        "scores",
    )
    return scores_table.read().drop("batch_no")
