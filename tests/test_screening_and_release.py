"""Tests for response screening and the de-identified release. All respondents are synthetic."""

from collections import Counter, defaultdict

import pytest

from askloom.analysis.disclosure import PROFILE_FIELDS, check_anonymity
from askloom.plans.quality.jobs import screened_responses
from askloom.plans.responses.jobs import deidentified_release
from askloom.sinks.tables import BUCKET_COLUMNS, read_survey
from tests.support import (
    to_export_rows,
    assert_same_rows,
    day,
    make_definition,
    make_export,
    frame,
    run_crosscheck_query,
    write_tables,
)


def read_stored_table(spark, path):
    return spark.read.parquet(str(path)).drop(*BUCKET_COLUMNS)


def make_label_and_code_rows(survey_id, records):
    return to_export_rows(survey_id, True, records) + to_export_rows(
        survey_id, False, records
    )


def test_screening_lists_all_reasons_and_uses_first_as_disposition(spark, tmp_path):
    metadata = [
        (name, name)
        for name in (
            "ResponseID",
            "Status",
            "Finished",
            "IPAddress",
            "StartDate",
            "EndDate",
        )
    ]

    def make_response(
        response_id, ratings, status="Normal", finished="True", address=None, minutes=30
    ):
        return [
            response_id,
            status,
            finished,
            address,
            str(day(0)),
            str(day(minutes / 1_440)),
            *ratings,
        ]

    records = make_export(
        [*metadata, *((f"Q1_{n}", f"QID1-{n}") for n in (1, 2, 3))],
        make_response("good", "111"),
        make_response("good", "123"),
        make_response("tester", "", "Preview", "False"),
        make_response("bot", "321", "Spam", address="10.0.0.1", minutes=29),
        make_response("copy", "321", address="10.0.0.1"),
        make_response("hasty", "222", minutes=9),
        make_response("flat", "333", "spam"),
        make_response("unsure", "12", finished=None, minutes=1),
    )
    definitions = [
        ("SV_1", day(0), make_definition({"QID1": {"QuestionType": "Matrix"}}))
    ]
    rows = make_label_and_code_rows("SV_1", records) + make_label_and_code_rows(
        "SV_2", records[:5]
    )
    data_dir = write_tables(
        tmp_path / "raw", export_rows=rows, survey_definitions=definitions
    )
    expected = {
        "good": [],
        "tester": ["preview", "unfinished", "empty"],
        "bot": ["spam"],
        "copy": ["duplicate"],
        "hasty": ["speeder", "straightliner"],
        "flat": ["straightliner"],
        "unsure": ["unfinished"],
    }
    result_df = screened_responses(
        spark, data_dir, str(tmp_path / "out"), survey_id="SV_1"
    )
    assert_same_rows(
        result_df,
        [
            ("SV_1", response_id, [*reasons, "kept"][0], reasons, 9)
            for response_id, reasons in expected.items()
        ],
    )
    assert {
        row.ResponseID
        for row in read_survey(spark, f"{tmp_path}/out/clean", "SV_1").collect()
    } == {"good"}


def test_every_final_answer_is_either_clean_or_rejected(spark, odd_dir, tmp_path):
    screened_rows = screened_responses(spark, odd_dir, str(tmp_path)).collect()
    dispositions = {
        (row.SurveyID, row.ResponseID): row.disposition for row in screened_rows
    }
    answers = [
        tuple(row.values())
        for row in run_crosscheck_query(odd_dir, "final_answers").to_pylist()
    ]
    assert_same_rows(
        read_stored_table(spark, tmp_path / "clean"),
        [row for row in answers if dispositions[row[:2]] == "kept"],
    )
    rejected = [
        (*row, dispositions[row[:2]])
        for row in answers
        if dispositions[row[:2]] != "kept"
    ]
    assert_same_rows(read_stored_table(spark, tmp_path / "rejects"), rejected)
    counts = Counter((row.SurveyID, row.disposition) for row in screened_rows)
    assert_same_rows(
        read_stored_table(spark, tmp_path / "disposition_counts"),
        [(*key, n) for key, n in counts.items()],
    )


def test_rare_profile_fields_are_suppressed_until_k_anonymous(spark, tmp_path):
    respondents = {
        "a1": (["North", "young", "web", "phone"], ("north", "young", "web", "phone")),
        "a2": (
            [" north ", "young", "web", "PHONE"],
            ("north", "young", "web", "phone"),
        ),
        "b1": (["north", "young", "web", "tablet"], ("north", "young", "web", None)),
        "b2": (["north", "young", "web", " "], ("north", "young", "web", None)),
        "c1": (["", "old", "mail", "tv"], ("(none)", None, None, None)),
        "c2": (["N/A", "young", "mail", "tv"], ("(none)", None, None, None)),
    }
    columns = [
        ("ResponseID", "id"),
        ("Q1", "QID1"),
        ("Q2", "QID2_TEXT"),
        *((name, name) for name in PROFILE_FIELDS),
    ]
    suppressed_records = [
        ["alone", "1", "7", "south", "old", "web", "tv"],
        ["typed", "", "7", "south", "old", "web", "tv"],
    ]
    records = make_export(
        columns,
        *(
            [response_id, "1", "7", *raw_profile]
            for response_id, (raw_profile, _) in respondents.items()
        ),
        *suppressed_records,
    )
    data_dir = write_tables(
        tmp_path / "raw", export_rows=make_label_and_code_rows("SV_1", records)
    )
    (tmp_path / "key").write_text("a key made up for the test")
    links_df, rerun_links_df = (
        deidentified_release(spark, data_dir, f"{tmp_path}/{run}", 2, f"{tmp_path}/key")
        for run in "ab"
    )
    expected = [
        (response_id, True, *released_profile, 1)
        for response_id, (_, released_profile) in respondents.items()
    ]
    expected += [("alone", False, *[None] * 4, 1), ("typed", False, *[None] * 4, 0)]
    assert_same_rows(links_df.drop("SurveyID", "pseudonym"), expected)
    assert_same_rows(links_df, rerun_links_df)
    released_rows = read_survey(spark, f"{tmp_path}/a/release", "SV_1").collect()
    assert [row.pseudonym for row in released_rows] == sorted(
        row.pseudonym for row in links_df.filter("released").collect()
    )


def test_release_matches_python_reference_implementation(spark, odd_dir, tmp_path):
    profiles = defaultdict(lambda: dict.fromkeys(PROFILE_FIELDS, "(none)"))
    answers = defaultdict(list)
    for row in run_crosscheck_query(odd_dir, "final_answers").to_pylist():
        response_key = row["SurveyID"], row["ResponseID"]
        if row["QRecode"] in profiles[response_key]:
            profiles[response_key][row["QRecode"]] = (row["TxtRespAnswer"] or "").strip(
                " "
            ).lower() or "(none)"
        if (
            row["question_id"]
            and row["num_value"] is not None
            and "TEXT" not in row["item"]
        ):
            answers[response_key].append(
                (row["QRecode"], row["CQID"], row["num_value"])
            )
    released_profiles = {}
    for num_fields in range(4, -1, -1):
        candidates = {
            key: (
                *list(profiles[key].values())[:num_fields],
                *[None] * (4 - num_fields),
            )
            for key in answers.keys() - released_profiles
        }
        group_sizes = Counter((key[0], profile) for key, profile in candidates.items())
        released_profiles |= {
            key: profile
            for key, profile in candidates.items()
            if group_sizes[key[0], profile] >= 5
        }

    links_df = deidentified_release(spark, odd_dir, str(tmp_path))
    expected_links = [
        (
            *key,
            key in released_profiles,
            *released_profiles.get(key, [None] * 4),
            len(answers.get(key, [])),
        )
        for key in profiles
    ]
    assert_same_rows(links_df.drop("pseudonym"), expected_links)
    pseudonyms = {
        (row.SurveyID, row.ResponseID): row.pseudonym
        for row in links_df.collect()
        if row.pseudonym
    }
    assert 0 < len(set(pseudonyms.values())) == len(released_profiles) < len(profiles)
    expected_release = [
        (key[0], pseudonyms[key], *profile, *answer)
        for key, profile in released_profiles.items()
        for answer in answers[key]
    ]
    assert_same_rows(read_stored_table(spark, tmp_path / "release"), expected_release)


def test_anonymity_check_raises_on_rare_profile(spark):
    rows = [("SV_1", "p1", None)] * 3 + [("SV_2", "p2", None), ("SV_2", "p3", None)]
    with pytest.raises(ValueError, match="SV_1 has a profile of 1"):
        check_anonymity(
            frame(spark, rows, "SurveyID string, pseudonym string, area string"),
            2,
            ["area"],
        )
