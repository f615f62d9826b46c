"""Tests for long-format responses, using exports with hand-computed expected rows."""

import csv
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, concat, input_file_name, lit

from askloom.operators.exports import open_exports
from askloom.operators.responses import responses_long, wide_to_long
from askloom.plans.responses import jobs
from askloom.sinks.analysis_files import write_survey_files
from askloom.sinks.tables import read_survey, write_by_survey
from tests.support import (
    to_export_rows,
    assert_same_rows,
    make_export,
    frame,
    make_raw_df,
    sorted_rows,
    run_crosscheck_query,
    write_tables,
)

ID = ("ResponseID", "responseId")
CHOICE = ("Q1", "QID1")


def build_long_responses(spark, labels, codes, markers=None, **cutoff):
    raw_df = make_raw_df(
        spark,
        "export_rows",
        to_export_rows("SV_1", True, labels) + to_export_rows("SV_1", False, codes),
    )
    exports = (
        open_exports(raw_df)
        if markers is None
        else open_exports(raw_df, missing_markers=markers)
    )
    return responses_long(exports, **cutoff).select(
        "ResponseID", "QRecode", "NumRespAnswer", "TxtRespAnswer", "CQID"
    )


def test_labels_are_joined_to_codes_regardless_of_column_order(spark):
    text_col = ("Q2", "QID2-TEXT")
    matrix_col = ("Q2", "QID3-1")
    labels = make_export(
        [ID, CHOICE, text_col, matrix_col],
        ["R_1", "Good", "new job", "High"],
        ["R_2", "", "42", "Low"],
    )
    codes = make_export(
        [text_col, matrix_col, ("ResponseId", "id"), CHOICE],
        ["42", "1", "R_2"],
        ["new job", "2", "R_1", "1", "surplus"],
    )
    expected = [
        ("R_1", "ResponseID", None, "R_1", "ResponseID"),
        ("R_1", "Q1", "1", "Good", "QID1-1"),
        ("R_1", "Q2", "", "new job", "QID2"),
        ("R_1", "Q2.1", "2", "High", "QID3-1"),
        ("R_2", "ResponseID", None, "R_2", "ResponseID"),
        ("R_2", "Q1", None, None, "QID1"),
        ("R_2", "Q2", "42", "42", "QID2"),
        ("R_2", "Q2.1", "1", "Low", "QID3-1"),
    ]
    assert_same_rows(build_long_responses(spark, labels, codes), expected)


def test_duplicate_ids_fan_out_only_matched_cells_and_null_ids_never_match(spark):
    labels = make_export([ID, CHOICE], ["R_1", "A"], ["R_1", "B"], ["", "C"])
    codes = make_export(
        [ID, CHOICE, ("Late", "x")],
        ["R_1", "1", "7"],
        ["R_1", "2", "8"],
        ["", "3", "9"],
    )
    expected = [
        *[("R_1", "ResponseID", None, "R_1", "ResponseID")] * 2,
        *[
            ("R_1", "Q1", code, label, f"QID1-{code}")
            for code in "12"
            for label in "AB"
        ],
        *[("R_1", "Late", code, None, "Late") for code in "78"],
        (None, "ResponseID", None, None, "ResponseID"),
        (None, "Q1", None, "C", "QID1-nan"),
        (None, "Q1", "3", None, "QID1"),
        (None, "Late", "9", None, "Late"),
    ]
    assert_same_rows(build_long_responses(spark, labels, codes), expected)


def test_cutoff_is_inclusive_and_preserves_columns_of_fully_filtered_survey(spark):
    records = make_export(
        [ID, ("Saved", "x")],
        ["R_1", "2024-05-01 10:00:00"],
        ["R_2", "2024-05-01 10:00:01"],
        ["R_3", "soon"],
    )
    noon_in_paris = datetime(2024, 5, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    filtered_df = build_long_responses(
        spark, records, records, cutoff=noon_in_paris, cutoff_column="Saved"
    )
    assert_same_rows(filtered_df.select("ResponseID"), [("R_1",), ("R_1",)])
    no_responses_df = build_long_responses(
        spark, records, records, cutoff=noon_in_paris
    )
    assert_same_rows(
        no_responses_df,
        [(None, name, None, None, name) for name in ("ResponseID", "Saved")],
    )


def test_missing_markers_can_be_overridden_to_keep_valid_answers(spark):
    long_df = build_long_responses(
        spark,
        make_export([ID, CHOICE], ["R_1", "N/A"]),
        make_export([ID, CHOICE], ["R_1", "99"]),
        markers=[""],
    )
    assert ("R_1", "Q1", "99", "N/A", "QID1-99") in sorted_rows(long_df)


def test_repaired_keys_join_to_choice_with_matching_label(spark, sample_dir):
    codebook = (
        run_crosscheck_query(sample_dir, "codebook")
        .to_pandas()
        .query("Selector in ('SAVR', 'SAHR', 'DL') and CQID != QID")
    )
    answers = (
        jobs.repaired_answer_keys(spark, sample_dir)
        .filter("QRecode not like '%TEXT%'")
        .dropna()
        .toPandas()
    )

    def compute_match_rate(join_key):
        joined = answers.merge(
            codebook, left_on=["SurveyID", join_key], right_on=["SurveyID", "CQID"]
        )
        return (joined.TxtRespAnswer == joined.Display).mean()

    assert compute_match_rate("repaired_key") > 0.99 > compute_match_rate("CQID")


def test_wide_tables_may_differ_in_columns_and_types(spark):
    labels_df = frame(spark, [(1, "Yes", "x")] * 2, "id int, `q.1` string, note string")
    codes_df = frame(spark, [(1, 5), (2, None)], "id int, `q.1` int")
    long_df = wide_to_long(labels_df, codes_df, "SV_1", "id", {"q.1": "QID1"}).select(
        "ResponseID", "QRecode", "CQID"
    )
    assert_same_rows(
        long_df,
        [
            ("1", "q.1", "QID1-5"),
            ("1", "note", "note"),
            ("1", "ResponseID", "ResponseID"),
            ("2", "q.1", "QID1"),
        ],
    )


def test_unusable_exports_are_reported_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    valid_export = make_export([ID, CHOICE], ["R_1", "1"])
    headerless_export = [None, *make_export([ID], ["R_1"], ["R_2"])[1:]]
    rows = to_export_rows("SV_1", True, valid_export) + to_export_rows(
        "SV_1", False, headerless_export
    )
    rows += to_export_rows("SV_2", True, make_export([CHOICE], ["1"]))
    data_dir = write_tables(tmp_path / "raw", export_rows=rows)
    output_dir = str(tmp_path / "out")
    assert jobs.responses_long(spark, data_dir, output_dir).count() == 2
    expected = [("SV_1", False, "no_names", 2), ("SV_2", True, "no_id", 1)]
    assert_same_rows(spark.read.parquet(f"{output_dir}/unusable_exports"), expected)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.responses_long(spark, data_dir, output_dir)


def test_read_survey_prunes_to_a_single_partition(spark, tmp_path):
    df = spark.range(400).select(
        concat(lit("SV_"), col("id") % 40).alias("SurveyID"), "id"
    )
    assert_same_rows(write_by_survey(df, f"{tmp_path}/long"), df)
    partition_name = Path(
        read_survey(spark, f"{tmp_path}/long", "SV_7")
        .select(input_file_name())
        .first()[0]
    ).parent.name
    survey_df = read_survey(spark, f"{tmp_path}/long", "SV_7")
    # Corrupt the files in all other partitions so that reading any of them would fail.
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != partition_name
    ]
    for file in other_files:
        file.write_bytes(b"ruined")
    assert other_files
    assert_same_rows(survey_df, [("SV_7", row_id) for row_id in range(7, 400, 40)])


def test_analysis_files_round_trip_with_per_survey_headers(spark, tmp_path):
    edge_case_values = ['say "hi"', "a,b", "two\nlines", " padded ", None]
    rows = [("SV_big", f"R_{n}", ["Q1"], [str(n)]) for n in range(50)]
    rows.append(("SV/odd", "R_1", ["a", "b,c", "d", "e", "f"], edge_case_values))
    wide_df = frame(
        spark,
        rows,
        "SurveyID string, ResponseID string, names array<string>, codes array<string>",
    )
    write_survey_files(wide_df, f"{tmp_path}/files", rows_per_file=20)

    actual_rows = []
    for file in tmp_path.glob("files/SurveyID=*/part-*"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        survey_id = unquote(file.parent.name.removeprefix("SurveyID="))
        actual_rows += [
            (survey_id, cells[0], header[1:], [cell or None for cell in cells[1:]])
            for cells in records
        ]
    assert_same_rows(actual_rows, rows)
    assert len(list(tmp_path.glob("files/SurveyID=SV_big/part-*"))) == 3
