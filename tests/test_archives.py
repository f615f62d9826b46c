"""Test the archive jobs against the Python reference implementation. All archive corruption is synthetic."""

from random import Random

from askloom.plans.catalog.jobs import survey_catalog
from askloom.plans.pulls import jobs
from askloom.plans.pulls.refresh import account_refresh
from askloom.plans.questionnaires.jobs import codebook
from askloom.sources.archives import ARCHIVE_KEYS, export_records, inspect_archives
from tests.plain_archives import parse_csv
from tests.support import (
    assert_same_rows,
    day,
    make_definition,
    executed_plan,
    make_export,
    append_table_file,
    make_catalog_page,
    make_raw_df,
    count_shuffled_rows,
    write_tables,
    zipped,
)


def archive_rows(contents):
    return [
        (pull_id, "SV_1", True, day(0), content)
        for pull_id, content in enumerate(contents)
    ]


def test_csv_parsing_matches_reference_parser(spark):
    rng = Random(0)
    texts = [
        "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\r\n", "\r", "a", " ", "é\0"],
                k=rng.randint(0, 14),
            )
        )
        for _ in range(1500)
    ]
    texts.append("id\n" + "x" * 300_000 + "\n" + "y,z\n" * 10)
    records_df = export_records(
        make_raw_df(spark, "export_archives", archive_rows(map(zipped, texts)))
    )
    expected = [
        (pull_id, record_no, cells)
        for pull_id, text in enumerate(texts)
        for record_no, cells in enumerate(parse_csv(text))
    ]
    assert_same_rows(records_df.select("pull_id", "record_no", "cells"), expected)


def test_large_archive_preserves_records_across_batches(spark):
    content = zipped([[f"R_{i}", "é" * 5_000] for i in range(2_000)])
    records_df = export_records(
        make_raw_df(spark, "export_archives", archive_rows([content]))
    )
    assert (
        records_df.filter(
            "cells[0] = concat('R_', record_no) and length(cells[1]) = 5000"
        ).count()
        == 2_000
    )


def test_archive_records_have_unique_column_names_and_nulls_for_missing_values(
    spark, tmp_path
):
    content = zipped(
        '\ufeffResponseId,NA,NA\r\n\r\n"N/A","a\nb", c ,extra\n"open', "a second member"
    )
    records_df = jobs.archive_records(
        spark,
        write_tables(tmp_path, export_archives=archive_rows([content, b"junk"]) * 2),
    )
    expected = [
        (0, ["ResponseID", "NA", "NA.1"]),
        (1, [None, "a\nb", " c ", "extra"]),
        (2, ["open"]),
    ]
    assert_same_rows(records_df.select("record_no", "cells"), expected)


def test_corrupt_archives_do_not_fail_the_job(spark):
    zip_bytes = zipped(
        make_export([("ResponseID", "id")], *([f"R_{i}"] for i in range(20)))
    )
    corrupted = [
        zip_bytes[:i] + bytes([zip_bytes[i] ^ mask]) + zip_bytes[i + 1 :]
        for i in range(len(zip_bytes))
        for mask in (1, 0x84)
    ]
    archives_df = make_raw_df(
        spark,
        "export_archives",
        archive_rows([*corrupted, *(zip_bytes[:end] for end in range(len(zip_bytes)))]),
    )
    validation_df = (
        inspect_archives(archives_df, count_responses=True)
        .select("status", "responses")
        .distinct()
    )
    assert set(validation_df.collect()) - {("empty", None)} == {
        ("ok", 20),
        ("not_zip", None),
    }


def test_validation_reports_all_archives_and_quarantines_invalid_ones(
    spark, odd_dir, odd_tables, odd_pulls, tmp_path
):
    assert_same_rows(
        jobs.archive_validation(spark, odd_dir, str(tmp_path)), odd_pulls.verdicts()
    )
    archives_with_status = {
        (
            pull_id,
            use_labels,
            survey_id,
            odd_pulls.opened[survey_id, pull_id, use_labels][0],
            content,
        )
        for pull_id, survey_id, use_labels, _, content in odd_tables["export_archives"]
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [row for row in archives_with_status if row[3] != "ok"],
    )


def test_responses_use_latest_usable_pull_per_survey(
    spark, odd_dir, odd_pulls, tmp_path
):
    assert_same_rows(
        jobs.responses_from_archives(spark, odd_dir, str(tmp_path)),
        odd_pulls.latest_responses(),
    )
    expected_unusable = [
        (row[0], row[1], row[3].replace("ok", "half_pull"))
        for row in odd_pulls.verdicts()
        if not row[-1]
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unusable_archives").select(
            "pull_id", "use_labels", "reason"
        ),
        expected_unusable,
    )


def test_pull_changes(spark, odd_dir, odd_pulls):
    assert_same_rows(jobs.pull_changes(spark, odd_dir), odd_pulls.changes())


def test_pull_outcomes(spark, odd_dir, odd_tables, odd_pulls):
    assert_same_rows(
        jobs.pull_outcomes(spark, odd_dir),
        odd_pulls.outcomes(odd_tables["export_polls"]),
    )


def test_landing_files_load_as_raw_tables(spark, tmp_path):
    columns = [("ResponseID", "id"), ("Q1", "QID1")]
    files = {
        "catalog/1.json": make_catalog_page(
            {"id": "007", "name": "Café"}, {"id": "008"}
        ).encode("utf-8-sig"),
        "catalog/2.json": "{'é'".encode("latin-1"),
        "definitions/SurveyID=007/d.json": make_definition(
            {"QID1": {"Choices": {"1": {"Display": "Sí"}}}}
        ).encode(),
        "definitions/SurveyID=008/d.json": b"",
        "exports/SurveyID=007/kind=labels/e.zip": zipped(
            make_export(columns, ["R_1", "Sí"])
        ),
        "exports/SurveyID=007/kind=codes/e.zip": zipped(
            make_export(columns, ["R_1", "1"])
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    data_dir = str(tmp_path)

    assert_same_rows(
        survey_catalog(spark, data_dir).select("SurveyID", "Survey_Name"),
        [("007", "Café"), ("008", None)],
    )
    responses_df = jobs.responses_from_archives(spark, data_dir, survey_id="007")
    answers_df = responses_df.join(codebook(spark, data_dir), ["SurveyID", "CQID"])
    assert_same_rows(
        answers_df.select("SurveyID", "CQID", "ResponseID", "Display"),
        [("007", "QID1-1", "R_1", "Sí")],
    )
    assert_same_rows(
        account_refresh(spark, data_dir),
        [("007", "Café", 1, "archive", 2, 1), ("008", None, 0, "none", 0, 0)],
    )


def test_zero_byte_archive_is_reported_as_invalid(spark, tmp_path):
    for kind, content in (("labels", b""), ("codes", zipped("ResponseID\nid\nid"))):
        partition_dir = (
            tmp_path / f"raw data+/exports/SurveyID=SV+1 %2F/pull_id=4/kind={kind}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "e [1].zip").write_bytes(content)
        (partition_dir / "notes.txt").write_bytes(b"")
    validation_df = jobs.archive_validation(spark, f"{tmp_path}/raw data+").select(
        *ARCHIVE_KEYS, "status"
    )
    assert_same_rows(
        validation_df, [("SV+1 /", 4, True, "not_zip"), ("SV+1 /", 4, False, "ok")]
    )


def test_single_survey_load_does_not_list_other_partitions(spark, tmp_path):
    # SV_2 has an inconsistent partition layout, so discovering all partitions would fail.
    files = {
        "SurveyID=SV%2F1/d.json": make_definition({"QID1": {}}),
        "SurveyID=SV_2/stray=1/d.json": "{}",
        "SurveyID=SV_3/d.json": "",
    }
    for name, content in files.items():
        (tmp_path / "definitions" / name).parent.mkdir(parents=True)
        (tmp_path / "definitions" / name).write_text(content)
    assert_same_rows(
        codebook(spark, str(tmp_path), survey_id="SV/1").select("SurveyID", "CQID"),
        [("SV/1", "QID1")],
    )
    assert codebook(spark, str(tmp_path), survey_id="SV_absent").isEmpty()
    assert codebook(spark, str(tmp_path), f"{tmp_path}/out", "SV_3").isEmpty()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable_definitions").select("SurveyID"),
        [("SV_3",)],
    )


def test_cutoff_is_earlier_of_given_timestamp_and_labels_request_time(spark, tmp_path):
    columns = [("ResponseID", "id"), ("EndDate", "end"), ("Q1", "QID1")]
    end_dates = {
        "R_1": "2024-01-02 00:00:00",
        "R_2": "2024-01-02 00:00:01",
        "R_3": "2024-01-09 00:00:00",
        "R_4": "soon",
    }
    labels_zip = zipped(
        make_export(
            columns,
            *(
                [response_id, end_date, "Yes"]
                for response_id, end_date in end_dates.items()
            ),
        )
    )
    codes_zip = zipped(
        make_export(
            columns[::-1],
            *(
                ["1", end_date, response_id]
                for response_id, end_date in end_dates.items()
            ),
        )
    )
    undated_zip = zipped(make_export(columns[:1], ["R_1"]))
    early_cutoff = day(1)
    half_second_in_days = 0.5 / 86_400
    archives = [
        (1, "SV_early", True, day(1 + half_second_in_days), labels_zip),
        (1, "SV_early", False, day(30), codes_zip),
        (2, "SV_early", True, day(40), labels_zip),
        *[
            (3, "SV_late", True, day(30), labels_zip),
            (3, "SV_late", False, day(0), codes_zip),
        ]
        * 2,
        *(
            (4, "SV_undated", use_labels, day(30), undated_zip)
            for use_labels in (True, False)
        ),
    ]
    data_dir = write_tables(tmp_path, export_archives=archives)
    responses_df = jobs.archives_until_cutoff(spark, data_dir, cutoff=day(5))
    expected = [
        ("SV_early", "R_1", "QID1-1", 1, early_cutoff),
        *(
            ("SV_late", response_id, "QID1-1", 3, day(5))
            for response_id in ("R_1", "R_2")
        ),
        ("SV_undated", None, "ResponseID", 4, day(5)),
    ]
    actual_df = responses_df.filter("QRecode = 'Q1' OR ResponseID IS NULL").select(
        "SurveyID", "ResponseID", "CQID", "pull_id", "cutoff"
    )
    assert_same_rows(actual_df, expected)
    assert responses_df.count() == 10
    single_survey_df = jobs.archives_until_cutoff(
        spark, data_dir, survey_id="SV_late", cutoff=None
    ).filter("QRecode = 'Q1'")
    assert_same_rows(
        single_survey_df.select("ResponseID", "cutoff"),
        [(response_id, day(30)) for response_id in ("R_1", "R_2", "R_3")],
    )


def test_deduplicates_archives_across_files_in_one_scan_without_shuffling_content(
    spark, odd_tables, odd_dir, tmp_path
):
    duplicated_rows = odd_tables["export_archives"] * 2
    num_files = spark.sparkContext.defaultParallelism + 1
    for part in range(num_files):
        data_dir = append_table_file(
            tmp_path, "export_archives", duplicated_rows[part::num_files]
        )
    records_df = jobs.archive_records(spark, data_dir)
    scans = [
        line
        for line in executed_plan(records_df).splitlines()
        if "FileScan" in line and "zip_bytes#" in line
    ]
    assert (
        len(scans) == 1 and count_shuffled_rows(records_df, "zip_bytes", "first") == 0
    )
    assert_same_rows(records_df, jobs.archive_records(spark, odd_dir))
    assert_same_rows(
        jobs.responses_from_archives(spark, data_dir),
        jobs.responses_from_archives(spark, odd_dir),
    )
