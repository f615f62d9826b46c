"""Tests for jobs that upsert into stored tables: failure recovery, idempotency and incremental loads."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from askloom.operators.batches import split_batches
from askloom.plans.catalog.jobs import catalog_upsert
from askloom.plans.pulls.jobs import responses_upsert
from askloom.plans.pulls.refresh import AccountTables, account_refresh
from askloom.plans.questionnaires.jobs import codebook_upsert
from askloom.sinks.batched import BatchedTable
from askloom.sinks.tables import write_by_survey
from tests.support import (
    assert_same_rows,
    day,
    make_definition,
    make_export,
    frame,
    append_table_file,
    make_catalog_page,
    sorted_rows,
    run_crosscheck_query,
    zipped,
)

COUNT_SCHEMA = "name string, total bigint"


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("total").alias("total"))


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), COUNT_SCHEMA, add_up, rewrite_every=2)
    assert table.read().count() == 0
    for batch in ["a", "b", "a", "c", "d", "c"]:
        table.add(
            batch, frame(spark, [("all", 1), ("all", 1), (batch, 1)], COUNT_SCHEMA)
        )
    with pytest.raises(Exception, match="half way"):
        table.add(
            "e",
            spark.range(9).selectExpr(
                "'all' AS name", "if(id < 8, id, raise_error('half way')) AS total"
            ),
        )

    assert not table.has("e")
    assert_same_rows(table.read(), [("all", 8), *((name, 1) for name in "abcd")])
    assert_same_rows(table.read(before="c"), [("all", 4), ("a", 1), ("b", 1)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2

    assert len(table.superseded_folders()) == 2
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    table.add("e", frame(spark, [("all", 1)], COUNT_SCHEMA))
    assert_same_rows(table.read(), [("all", 9), *((name, 1) for name in "abcd")])


def test_find_result_reads_only_matching_files(spark, tmp_path):
    table = BatchedTable(spark, f"{tmp_path}/a table", COUNT_SCHEMA)
    for name in "ab":
        table.add(name, frame(spark, [(name, 1), ("other", 2)], COUNT_SCHEMA))
    matched_df = table.find(lambda rows: rows.filter("upper(name) = 'B'"))
    # Corrupt the non-matching batch so that any attempt to read it fails.
    for file in Path(table.folder_of("a")).glob("*.parquet"):
        file.write_bytes(b"ruined")
    assert_same_rows(matched_df, [("b", 1)])


def test_split_batches_covers_each_row_once_with_extreme_ids(spark):
    ids = [(-(2**63),), (-1,), (0,), (0,), (2**63 - 2,), (2**63 - 1,)]
    batches = split_batches(frame(spark, ids, "id bigint"), "id", 3)
    assert len({name for name, _ in batches}) == len(batches) >= 3
    assert_same_rows(
        [row for _, batch_df in batches for row in batch_df.collect()], ids
    )


def test_catalog_upsert_resumes_after_interruption(
    spark, odd_dir, tmp_path, interrupted
):
    interrupted(lambda: catalog_upsert(spark, odd_dir, str(tmp_path)), writes_allowed=1)
    assert_same_rows(
        catalog_upsert(spark, odd_dir, str(tmp_path), batches=2),
        run_crosscheck_query(odd_dir, "catalog_upsert"),
    )


def test_late_arriving_page_updates_only_first_seen_timestamp(spark, tmp_path):
    data_dir = append_table_file(
        tmp_path,
        "catalog_pages",
        [(5, 1, "list", day(9), make_catalog_page({"id": "SV_1"}))],
    )
    output_dir = f"{tmp_path}/out"
    catalog_upsert(spark, data_dir, output_dir)
    append_table_file(
        tmp_path,
        "catalog_pages",
        [(6, 0, "list", day(2), make_catalog_page({"id": "SV_1", "name": "Old"}))],
    )
    assert_same_rows(
        catalog_upsert(spark, data_dir, output_dir),
        [("SV_1", None, None, None, None, day(2), day(9))],
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/merged_pages").select("page_id"), [(5,), (6,)]
    )


def test_newer_definitions_replace_whole_surveys_after_interruption(
    spark, tmp_path, interrupted
):
    def make_definition_with_questions(*qids):
        return make_definition({qid: {} for qid in qids})

    initial = [
        (survey, day(5), make_definition_with_questions("QID1", "QID2"))
        for survey in ("SV_edited", "SV_emptied", "SV_kept")
    ]
    refetches = [
        (1, "SV_edited", day(7), make_definition_with_questions("QID3")),
        (2, "SV_kept", day(9), "{"),
        (7, "SV_edited", day(6), make_definition_with_questions("QID4")),
        (8, "SV_kept", day(4), make_definition_with_questions("QID5")),
        (9, "SV_emptied", day(5), make_definition_with_questions()),
    ]
    append_table_file(tmp_path, "survey_definitions", initial)
    data_dir = append_table_file(tmp_path, "definition_refetches", refetches)
    output_dir = f"{tmp_path}/out"
    interrupted(
        lambda: codebook_upsert(spark, data_dir, output_dir, batches=2),
        writes_allowed=3,
    )
    stored_df = codebook_upsert(spark, data_dir, output_dir, batches=1).select(
        "SurveyID", "CQID", "fetched_at"
    )
    assert_same_rows(
        stored_df,
        [
            ("SV_edited", "QID3", day(7)),
            ("SV_kept", "QID1", day(5)),
            ("SV_kept", "QID2", day(5)),
        ],
    )


def test_responses_upsert_resumes_with_different_batch_count(
    spark, odd_dir, odd_pulls, tmp_path, interrupted
):
    interrupted(
        lambda: responses_upsert(spark, odd_dir, str(tmp_path), batches=3),
        writes_allowed=1,
    )
    expected = odd_pulls.merged_answers()
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(
        responses_upsert(spark, odd_dir, str(tmp_path), batches=2), expected
    )


def test_pull_is_merged_only_after_both_archives_arrive(spark, tmp_path):
    def make_archive_row(pull_id, use_labels, response_id):
        return (
            pull_id,
            "SV_1",
            use_labels,
            day(0),
            zipped(make_export([("ResponseID", "id")], [response_id])),
        )

    def upsert_and_get_deletion_flags(*archives):
        stored_df = responses_upsert(
            spark,
            append_table_file(tmp_path, "export_archives", archives),
            f"{tmp_path}/out",
            batches=1,
        )
        return stored_df.select("ResponseID", "is_deleted")

    first_pull = make_archive_row(1, True, "R_1"), make_archive_row(1, False, "R_1")
    assert_same_rows(
        upsert_and_get_deletion_flags(*first_pull, make_archive_row(2, True, "R_2")),
        [("R_1", False)],
    )
    assert_same_rows(
        upsert_and_get_deletion_flags(make_archive_row(2, False, "R_2")),
        [("R_1", True), ("R_2", False)],
    )


def test_account_refresh_resumes_and_is_idempotent(
    spark, odd_dir, odd_pulls, tmp_path, interrupted
):
    survey_names = {
        row[0]: row[1]
        for row in sorted_rows(run_crosscheck_query(odd_dir, "catalog_upsert"))
    }
    codebook = [
        row
        for row in sorted_rows(run_crosscheck_query(odd_dir, "codebook"))
        if row[0] in survey_names
    ]
    fallback_responses = [
        row
        for row in sorted_rows(run_crosscheck_query(odd_dir, "responses_long"))
        if row[5] not in odd_pulls.usable
    ]
    responses = [
        row
        for row in odd_pulls.latest_responses() + fallback_responses
        if row[5] in survey_names
    ]

    def build_expected_report_row(survey):
        survey_rows = [row for row in responses if row[5] == survey]
        source = (
            "archive"
            if survey in odd_pulls.usable
            else "rows" if survey_rows else "none"
        )
        counts = len(survey_rows), len({row[2] for row in survey_rows} - {None})
        return (
            survey,
            survey_names[survey],
            Counter(row[0] for row in codebook)[survey],
            source,
            *counts,
        )

    interrupted(
        lambda: account_refresh(spark, odd_dir, str(tmp_path), batches=2),
        writes_allowed=7,
    )
    assert_same_rows(
        account_refresh(spark, odd_dir, str(tmp_path)),
        map(build_expected_report_row, survey_names),
    )
    files = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        account_refresh(spark, odd_dir, str(tmp_path)),
        map(build_expected_report_row, survey_names),
    )
    assert sorted(tmp_path.rglob("*")) == files

    tables = AccountTables(spark, str(tmp_path))
    assert_same_rows(tables.codebook.read(), codebook)
    assert_same_rows(tables.responses.read(), responses)
    assert_same_rows(
        tables.responses.read(survey_id="SV_8"),
        [row for row in responses if row[5] == "SV_8"],
    )
    rejected_inputs = {row.input for row in tables.rejects.read().collect()}
    assert rejected_inputs == {
        "catalog_pages",
        "survey_definitions",
        "export_archives",
        "export_rows",
    }


def test_surveys_are_sorted_within_each_written_file(spark, tmp_path):
    df = spark.range(400, numPartitions=1).selectExpr(
        "concat('SV_', id % 40) AS SurveyID", "hash(id) AS mark"
    )
    write_by_survey(df, f"{tmp_path}/table", "mark")
    rows_by_file = [
        list(zip(*pq.ParquetFile(file).read().to_pydict().values()))
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, rows_by_file)) == 400 and all(
        file_rows == sorted(file_rows) for file_rows in rows_by_file
    )


def test_long_batch_history_avoids_frequent_full_compaction(spark, tmp_path):
    for batch in range(24):
        table = BatchedTable(
            spark, str(tmp_path), COUNT_SCHEMA, add_up, rewrite_every=4
        )
        table.add(
            str(batch),
            frame(spark, [("all", 1), (f"only{batch}", 1)], COUNT_SCHEMA),
            merged=True,
        )
    assert_same_rows(
        table.read(), [("all", 24), *((f"only{batch}", 1) for batch in range(24))]
    )
    assert (
        table.read(before="20").count() == 21
        and len(list(tmp_path.glob("*.table.*"))) == 2
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
