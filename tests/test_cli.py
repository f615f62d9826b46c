import pytest

from askloom.cli import discover_jobs, main
from tests.support import (
    to_export_rows,
    assert_same_rows,
    day,
    make_definition,
    make_export,
    write_tables,
)


@pytest.fixture
def clicks(spark, tmp_path):
    records = make_export(
        [("ResponseID", "id"), ("x", "QID1-xyValues-x"), ("y", "QID1-xyValues-y")],
        ["R_1", "25", "-1"],
    )
    rows = [
        row
        for survey_id in ("SV_1", "SV_2")
        for use_labels in (True, False)
        for row in to_export_rows(survey_id, use_labels, records)
    ]
    return write_tables(tmp_path / "raw", export_rows=rows)


def test_report_job_writes_output_under_job_name(spark, clicks, tmp_path):
    main(
        [
            "click_heatmap",
            "--data",
            clicks,
            "--output",
            f"{tmp_path}/out",
            "--grid-size",
            "10",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/click_heatmap").select("cell_x", "cell_y"),
        [(2, -1)] * 2,
    )


def test_load_job_writes_its_own_tables(spark, clicks, tmp_path):
    main(
        [
            "responses_long",
            "--data",
            clicks,
            "--output",
            f"{tmp_path}/out",
            "--survey-id",
            "SV_2",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/responses").select("SurveyID"),
        [("SV_2",)] * 3,
    )


def test_pivot_job_accepts_and_validates_pivot_keys(spark, tmp_path):
    body = make_definition(
        {
            "QID1": {
                "QuestionType": "TE",
                "GradingData": "none",
                "Configuration": {"Width": 5},
            }
        }
    )
    data_dir = write_tables(
        tmp_path / "raw", survey_definitions=[("SV_1", day(0), body)]
    )
    pivot_keys = '{"attributes": ["GradingData"], "settings": ["Configuration.Width"]}'
    main(
        [
            "question_settings_join",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/out",
            "--keys",
            pivot_keys,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/question_settings_join"),
        [("SV_1", "QID1", "none", "5")],
    )
    with pytest.raises(ValueError, match="not for"):
        discover_jobs()["question_attributes"](spark, data_dir, keys={"settings": []})


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
