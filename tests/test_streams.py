"""Tests for streaming jobs: late and duplicate rows, late headers, and recovery from mid-batch failures."""

from datetime import datetime

import pytest

from askloom.plans.streams import jobs
from tests.support import (
    to_export_rows,
    assert_same_rows,
    day,
    make_export,
    append_table_file,
    run_crosscheck_query,
    zipped,
)

COLUMNS = [("ResponseID", "id"), ("Q1", "QID1")]


def test_tallies_update_as_headers_and_resubmissions_arrive(spark, tmp_path):
    columns = [*COLUMNS, ("QID2", "QID2-TEXT")]
    records = make_export(
        columns,
        ["R_1", "Old", "a"],
        ["R_1", "No", "b"],
        ["R_2", "Yes", "c"],
        ["R_1", "Yes", "d"],
    )
    (
        name_header,
        _,
        import_id_header,
        first_submission,
        second_submission,
        other_response,
        latest_submission,
    ) = to_export_rows("SV_1", True, records)

    def ingest_and_get_tallies(*new_rows):
        data_dir = append_table_file(tmp_path, "export_rows", new_rows)
        return jobs.stream_answer_tallies(spark, data_dir, f"{tmp_path}/out").drop(
            "SurveyID"
        )

    assert_same_rows(ingest_and_get_tallies(second_submission, other_response), [])
    assert_same_rows(
        ingest_and_get_tallies(name_header, other_response),
        [("QID2", "b", 1), ("QID2", "c", 1)],
    )
    assert_same_rows(
        ingest_and_get_tallies(import_id_header, first_submission),
        [("Q1", "No", 1), ("Q1", "Yes", 1)],
    )
    assert_same_rows(
        ingest_and_get_tallies(latest_submission, name_header), [("Q1", "Yes", 2)]
    )


def test_late_record_merges_two_bursts(spark, tmp_path):
    times = ["10:00:00", "10:30:00", "12:30:00", "13:30:00", "14:30:01", "11:30:00"]
    records = make_export(
        [("IPAddress", "ip"), ("EndDate", "end")],
        *(["10.0.0.1", f"2024-05-01 {time}"] for time in times),
    )
    *initial_rows, late_row = to_export_rows("SV_1", True, records)

    def ingest_and_get_bursts(*new_rows):
        bursts_df = jobs.stream_address_bursts(
            spark,
            append_table_file(tmp_path, "export_rows", new_rows),
            f"{tmp_path}/out",
        )
        return bursts_df.select("first_end", "submissions")

    assert_same_rows(
        ingest_and_get_bursts(*initial_rows),
        [(datetime(2024, 5, 1, 10), 2), (datetime(2024, 5, 1, 12, 30), 2)],
    )
    assert_same_rows(
        ingest_and_get_bursts(late_row, initial_rows[3]),
        [(datetime(2024, 5, 1, 10), 5)],
    )


def test_pull_is_appended_exactly_once_after_both_archives_arrive(spark, tmp_path):
    labels_archive, codes_archive = (
        (7, "SV_1", use_labels, day(0), zipped(make_export(COLUMNS, ["R_1", cell])))
        for use_labels, cell in ((True, "Yes"), (False, "1"))
    )

    def ingest_and_get_keys(*new_rows):
        responses_df = jobs.stream_archive_responses(
            spark,
            append_table_file(tmp_path, "export_archives", new_rows),
            f"{tmp_path}/out",
        )
        return responses_df.select("pull_id", "CQID")

    assert_same_rows(ingest_and_get_keys(codes_archive, codes_archive), [])
    assert_same_rows(
        ingest_and_get_keys(labels_archive), [(7, "ResponseID"), (7, "QID1-1")]
    )
    assert_same_rows(
        ingest_and_get_keys(labels_archive, codes_archive),
        [(7, "ResponseID"), (7, "QID1-1")],
    )


def test_archive_stream_resumes_and_emits_every_usable_pull(
    spark, odd_dir, odd_pulls, tmp_path, interrupted
):
    interrupted(
        lambda: jobs.stream_archive_responses(spark, odd_dir, str(tmp_path)),
        writes_allowed=4,
    )
    expected = [tuple(row.values()) for row in odd_pulls.rows("responses_long")]
    assert_same_rows(
        jobs.stream_archive_responses(spark, odd_dir, str(tmp_path)), expected
    )


@pytest.mark.parametrize(
    ("name", "writes_allowed"),
    [
        ("stream_record_pairing", 4),
        ("stream_answer_tallies", 6),
        ("stream_address_bursts", 6),
        ("stream_rolling_score", 2),
    ],
)
def test_stream_resumes_after_mid_batch_failure(
    spark, odd_dir, tmp_path, interrupted, name, writes_allowed
):
    job = getattr(jobs, name)
    interrupted(lambda: job(spark, odd_dir, str(tmp_path)), writes_allowed)
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_crosscheck_query(odd_dir, name)
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 3


def test_state_survives_failure_between_batch_write_and_checkpoint_commit(
    spark, odd_dir, tmp_path, interrupted
):
    interrupted(
        lambda: jobs.stream_export_status(spark, odd_dir, str(tmp_path)),
        writes_allowed=2,
        after_writing=True,
    )
    requests_df = jobs.stream_export_status(spark, odd_dir, str(tmp_path))
    assert_same_rows(requests_df, run_crosscheck_query(odd_dir, "stream_export_status"))
    failed_requests_df = spark.read.parquet(f"{tmp_path}/failed_requests").select(
        requests_df.columns
    )
    assert_same_rows(
        failed_requests_df, requests_df.filter("status in ('failed', 'cancelled')")
    )
