"""Tests for quality checks and reports on small synthetic surveys with hand-computed expected results."""

import json
import math

import pytest

from askloom.plans.catalog import jobs as catalog
from askloom.plans.quality import jobs as quality
from askloom.plans.questionnaires import jobs as questionnaires
from askloom.plans.reports import jobs as reports
from askloom.plans.tracker import jobs as tracker
from tests.support import (
    to_export_rows,
    assert_same_rows,
    day,
    make_definition,
    make_export,
    make_catalog_page,
    tracker_row,
    write_tables,
)

SINGLE_CHOICE = {"QuestionType": "MC", "Selector": "SAVR"}
MATRIX = {"QuestionType": "Matrix"}


def options(*texts):
    return {str(number): {"Display": text} for number, text in enumerate(texts, 1)}


def make_exports(names, responses, survey_id="SV_1"):
    """Build label and code export rows, using import IDs as column names. Each cell is a string or a (label, code) pair."""
    columns = [(name, name) for name in ("ResponseID", *names)]

    def make_records(pair_index):
        return (
            [
                f"R_{i}",
                *(
                    cell[pair_index] if isinstance(cell, tuple) else cell
                    for cell in cells
                ),
            ]
            for i, cells in enumerate(responses, 1)
        )

    return to_export_rows(
        survey_id, True, make_export(columns, *make_records(0))
    ) + to_export_rows(survey_id, False, make_export(columns, *make_records(1)))


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on a single survey and drops the SurveyID column."""

    def run(job, definition, names, *responses):
        data_dir = write_tables(
            tmp_path,
            survey_definitions=[("SV_1", day(0), definition)],
            export_rows=make_exports(names, responses),
        )
        return job(spark, data_dir).drop("SurveyID")

    return run


def unquote_json_numbers(json_text, *literals):
    """Convert the given JSON strings to JSON numbers, preserving their exact formatting."""
    for literal in literals:
        json_text = json_text.replace(f'"{literal}"', literal)
    return json_text


def test_number_rule_violations(report):
    def make_numeric_question(**limits):
        return {
            "Validation": {
                "Settings": {"ContentType": "ValidNumber", "ValidNumber": limits}
            }
        }

    questions = {
        "QID1": make_numeric_question(Min="0.0005", Max="10000000.5"),
        "QID2": make_numeric_question(Min="1e3", Max=None),
        "QID3": {},
    }
    definition = unquote_json_numbers(
        make_definition(questions), "0.0005", "10000000.5", "1e3"
    )
    answers = [
        "0.0001",
        "99999999",
        "0.0005",
        "10000000.5",
        "1,200",
        " 7",
        ("words", ""),
        "",
    ]
    result_df = report(
        quality.number_rule_violations,
        definition,
        list(questions),
        *([text, "5", "words"] for text in answers),
    )
    expected = [
        ("R_1", "below_min"),
        ("R_2", "above_max"),
        ("R_5", "not_a_number"),
        ("R_6", "not_a_number"),
    ]
    assert_same_rows(result_df.select("ResponseID", "violation"), expected)


def test_recoded_choice_counts(report):
    recoded_question = {
        **SINGLE_CHOICE,
        "Choices": options("A", "<b>B</b>", "C", None),
        "RecodeValues": {"1": "1.50", "2": 7, "3": 7},
    }
    definition = unquote_json_numbers(
        make_definition(
            {
                "QID1": recoded_question,
                "QID2": {**SINGLE_CHOICE, "Choices": options("Unasked")},
            }
        ),
        "1.50",
    )
    result_df = report(
        reports.recoded_choice_counts,
        definition,
        ["QID1", "2_QID1"],
        ["1.50", "1.50"],
        [("C", "7"), "1.5"],
        ["4", "1"],
    )
    expected = [
        ("QID1", "1", "1.50", "A", 2, 0.5),
        ("QID1", "2", "7", "B", 1, 0.25),
        ("QID1", "3", "7", "C", 0, 0.0),
        ("QID1", "4", "4", "", 1, 0.25),
        ("QID2", "1", "1", "Unasked", 0, None),
    ]
    assert_same_rows(result_df, expected)


def test_matrix_scale_counts(report):
    matrix_question = {
        **MATRIX,
        "Choices": options("Price", "Speed"),
        "Answers": options("Low", "High"),
        "RecodeValues": {"1": "1.50"},
    }
    definition = unquote_json_numbers(
        make_definition({"QID1": matrix_question}), "1.50"
    )
    result_df = report(
        reports.matrix_scale_counts,
        definition,
        ["QID1-1", "QID1-2"],
        ["1.50", ""],
        ["1.50", "1"],
        ["2", "N/A"],
    )
    expected = [
        ("1", "1", "Low", 2, 2 / 3),
        ("1", "2", "High", 1, 1 / 3),
        ("2", "1", "Low", 0, None),
        ("2", "2", "High", 0, None),
    ]
    assert_same_rows(result_df.drop("question_id"), expected)


def test_multi_select_reach(report):
    definition = make_definition({"QID1": {"QuestionType": "MC", "Selector": "MAVR"}})
    result_df = report(
        reports.multi_select_reach,
        definition,
        ["QID1", "QID1-2"],
        ["2,10,2", "1"],
        ["", "1"],
        ["3", "0"],
        ["", "0"],
    )
    expected = [
        ("10", "10", 1, 1, 3, 1 / 3),
        ("10", "2", 1, 2, 3, 2 / 3),
        ("10", "3", 0, 2, 3, 2 / 3),
        ("2", "2", 2, 2, 3, 2 / 3),
        ("2", "3", 0, 3, 3, 1.0),
        ("3", "3", 1, 1, 3, 1 / 3),
    ]
    assert_same_rows(result_df.drop("question_id"), expected)


def test_banner_tables(report):
    fields = [{"Field": name, "Type": "Custom"} for name in ("area", "unexported")]
    definition = make_definition(
        {"QID1": SINGLE_CHOICE},
        flow=[{"FlowID": "FL_1", "Type": "EmbeddedData", "EmbeddedData": fields}],
    )
    result_df = report(
        reports.banner_tables,
        definition,
        ["area", "QID1"],
        ["North", "Yes"],
        [" north ", "No"],
        [" ", "Yes"],
        ["South", ""],
    )
    expected = [
        ("(all)", "(all)", "Yes", 2, 3, 2 / 3),
        ("(all)", "(all)", "No", 1, 3, 1 / 3),
        ("area", "north", "Yes", 1, 2, 0.5),
        ("area", "north", "No", 1, 2, 0.5),
        ("area", "(none)", "Yes", 1, 1, 1.0),
    ]
    assert_same_rows(result_df.drop("question_id"), expected)


def test_question_associations(report):
    names = ["QID1", "QID2", "QID3", "QID4"]
    responses = ["1111", "1121", "2111", "2221", ["1", "", "", "1"]]
    result_df = report(
        reports.question_associations,
        make_definition(dict.fromkeys(names, SINGLE_CHOICE)),
        names,
        *responses,
    )
    association_stats = (4, 1, 4 / 3, math.sqrt(1 / 3))
    assert_same_rows(
        result_df,
        [
            ("QID1", "QID2", *association_stats),
            ("QID1", "QID3", 4, 1, 0.0, 0.0),
            ("QID2", "QID3", *association_stats),
        ],
    )


def test_scale_reliability(report):
    definition = make_definition(dict.fromkeys(["QID1", "QID2", "QID3"], MATRIX))
    names = ["QID1-1", "QID1-2", "QID2-1", "QID2-2", "QID3-1"]
    result_df = report(
        reports.scale_reliability,
        definition,
        names,
        "11131",
        "23222",
        "32313",
        ["5", ("N/A", "99"), "", "1", "4"],
    )
    assert_same_rows(result_df, [("QID1", 2, 3, 2 * (1 - 2 / 3)), ("QID2", 2, 3, None)])


def test_careless_respondents(report):
    def make_response(seconds, ratings, finished="True"):
        return [
            "2024-01-01 00:00:00",
            "" if seconds is None else f"2024-01-01 00:00:{seconds:02}",
            finished,
            *ratings,
        ]

    names = ["StartDate", "EndDate", "Finished", "QID1-1", "QID1-2", "QID1-3"]
    rows = [
        make_response(9, "333"),
        make_response(10, "334"),
        make_response(20, ["3", "3", ""]),
        make_response(40, "111"),
    ]
    rows += [
        make_response(50, "123"),
        make_response(59, "123"),
        make_response(None, "222"),
        make_response(1, "555", "False"),
    ]
    expected = [
        ("R_1", 9, 30.0, True, 1, 1, True),
        ("R_2", 10, 30.0, False, 1, 0, False),
        ("R_3", 20, 30.0, False, 0, 0, False),
        ("R_4", 40, 30.0, False, 1, 1, True),
        ("R_5", 50, 30.0, False, 1, 0, False),
        ("R_6", 59, 30.0, False, 1, 0, False),
        ("R_7", None, 30.0, False, 1, 1, True),
    ]
    assert_same_rows(
        report(
            quality.careless_respondents,
            make_definition({"QID1": MATRIX}),
            names,
            *rows,
        ),
        expected,
    )


def test_duplicate_submissions(report):
    # The IP addresses are from a range reserved for documentation.
    ip_a = "192.0.2.1"
    ip_b = "192.0.2.2"
    noon = "2024-01-01 12:00:00"
    rows = [
        [ip_a, "", *"123"],
        [ip_a, noon, *"123"],
        [ip_a, noon, *"123"],
        [ip_a, noon, *"124"],
        [ip_b, noon, *"123"],
    ]
    rows += [["", noon, *"123"], [ip_b, noon, "1", "2", ""]] * 2
    result_df = report(
        quality.duplicate_submissions,
        None,
        ["IPAddress", "EndDate", "QID1", "QID2", "QID3"],
        *rows,
    )
    assert_same_rows(
        result_df,
        [(response_id, ip_a, "R_2", 3) for response_id in ("R_1", "R_2", "R_3")],
    )


def test_routing_check(report):
    def make_condition(choice, operator="Selected"):
        return {
            "Operator": operator,
            "ChoiceLocator": f"q://QID1/SelectableChoice/{choice}",
            "Note": {"by": "Ann"},
        }

    display_logic = {
        "0": {
            "0": make_condition(1),
            "1": [[make_condition(3)]],
            "2": make_condition(2, "NotSelected"),
            "3": json.dumps(make_condition(2)),
        }
    }
    questions = {
        "QID1": {
            **SINGLE_CHOICE,
            "Choices": options("A", "B", "C"),
            "RecodeValues": {"1": "2", "2": "1"},
        },
        "QID2": {
            "DisplayLogic": display_logic,
            "Validation": {"Settings": {"ForceResponse": "ON"}},
        },
    }
    rows = [
        ["True", "2", "x"],
        ["True", "3", ""],
        ["False", "2", ""],
        ["True", "1", "x"],
        ["True", "", ""],
        ["True", ("A", ""), "x"],
    ]
    result_df = report(
        quality.routing_check,
        make_definition(questions),
        ["Finished", "QID1", "QID2", "QID9"],
        *rows,
    )
    expected = [
        ("R_1", True, True, None),
        ("R_2", True, False, "skipped_required"),
        ("R_3", True, False, None),
        ("R_4", False, True, "answered_hidden"),
        ("R_5", False, False, None),
        ("R_6", None, True, None),
    ]
    assert_same_rows(
        result_df.filter("question_id != 'QID1' OR NOT shown").drop("question_id"),
        expected,
    )


def test_identities_link_transitively_but_never_match_references_to_emails(
    spark, tmp_path
):
    # Synthetic email addresses.
    names = ["ExternalDataReference", "RecipientEmail"]
    email_a = "one@example.org"
    email_b = "two@example.org"
    rows = make_exports(names, [["P1", ""], ["", ""], [email_a, ""]], "SV_2")
    rows += make_exports(
        names,
        [["P2", email_b], ["P2", f" {email_a.upper()}"], ["P1", email_a], ["", ""]],
    )
    result_df = quality.respondent_identities(
        spark, write_tables(tmp_path, export_rows=rows)
    )
    linked = [
        (*key, "SV_1/R_1", 4, 2)
        for key in (("SV_1", "R_1"), ("SV_1", "R_2"), ("SV_1", "R_3"), ("SV_2", "R_1"))
    ]
    unlinked = [
        (*key, "/".join(key), 1, 1)
        for key in (("SV_1", "R_4"), ("SV_2", "R_2"), ("SV_2", "R_3"))
    ]
    assert_same_rows(result_df, linked + unlinked)


def test_catalog_history(spark, tmp_path):
    def make_page_row(page_id, day_offset, *names):
        return (
            page_id,
            1,
            "list",
            day(day_offset),
            make_catalog_page(
                {"name": "No id"}, *({"id": "SV_1", "name": name} for name in names)
            ),
        )

    pages = [
        make_page_row(9, 0, "A", "A"),
        make_page_row(2, 1, "B"),
        make_page_row(1, 1, "A"),
        make_page_row(3, 2, "A", None),
        make_page_row(4, 3, None),
    ]
    expected = [
        (1, "A", day(0), day(1), 3),
        (2, "B", day(1), day(2), 1),
        (3, "A", day(2), day(2), 1),
        (4, None, day(2), None, 2),
    ]
    assert_same_rows(
        catalog.catalog_history(
            spark, write_tables(tmp_path, catalog_pages=pages)
        ).drop("SurveyID", "IsActive"),
        expected,
    )


def test_codebook_changes(spark, tmp_path):
    def make_version(**texts):
        return make_definition(
            {qid: {"QuestionText": text} for qid, text in texts.items()}
        )

    second_version = make_version(
        QID1="<b>Same</b>", QID3="Moved", QID2="New words", QID5="Added"
    )
    data_dir = write_tables(
        tmp_path,
        survey_definitions=[
            (
                "SV_1",
                day(0),
                make_version(QID1="Same", QID2="Old words", QID3="Moved", QID4="Gone"),
            )
        ],
        definition_refetches=[
            (7, "SV_1", day(0), second_version),
            (1, "SV_1", day(1), "{"),
            (2, "SV_1", day(2), second_version),
        ],
    )
    expected = [
        (2, "QID2", "reworded", "Old words", "New words"),
        (2, "QID3", "moved", "Moved", "Moved"),
        (2, "QID4", "removed", "Gone", None),
        (2, "QID5", "added", None, "Added"),
    ]
    result_df = questionnaires.codebook_changes(spark, data_dir).select(
        "version_no", "CQID", "change", "old_question", "new_question"
    )
    assert_same_rows(result_df, expected)


def test_definition_validation(spark, tmp_path):
    elements = [{"QuestionID": qid} for qid in ("QID1", "QID9", "QID9")]
    invalid = make_definition(
        {"QID1": {"DataExportTag": "Q"}, "QID2": {"DataExportTag": "Q"}},
        {"key": {"ID": "BL_1", "Type": "Default", "BlockElements": elements}},
        [{"ID": "BL_1"}, {"ID": "key"}, {"Flow": [{"ID": "BL_nested"}]}],
    )
    valid = make_definition({"QID1": {}, "QID2": {}})
    # Deliberately malformed definitions.
    malformed = [
        None,
        "",
        f'{valid},"x":1',
        f'{valid},"end":true}}',
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
    ]
    definitions = {
        "faulty": invalid,
        "sound": f" {valid}\n",
        **{f"broken{i}": definition for i, definition in enumerate(malformed)},
    }
    data_dir = write_tables(
        tmp_path,
        survey_definitions=[
            (survey_id, day(0), definition)
            for survey_id, definition in definitions.items()
        ],
    )
    issues = {
        "unplaced_question": "QID2",
        "repeated_question": "QID9",
        "unknown_question": "QID9",
        "incomplete_block": "key",
        "unknown_block": "key",
        "repeated_tag": "Q",
    }
    expected = [
        *(("faulty", *issue) for issue in issues.items()),
        *((f"broken{i}", "unreadable", "") for i in range(len(malformed))),
    ]
    assert_same_rows(questionnaires.definition_validation(spark, data_dir), expected)


def test_catalog_page_with_trailing_json_yields_no_surveys(spark, tmp_path):
    pages = [(1, 1, "list", day(0), make_catalog_page({"id": "SV_1"}) + ',"x":1')]
    assert catalog.survey_catalog(
        spark, write_tables(tmp_path, catalog_pages=pages)
    ).isEmpty()


def test_card_sort_summary(report):
    responses = ["Like", "1"], ["Like", "4"], ["Like", ""], ["Dislike", ""], ["", "2"]
    result_df = report(
        reports.card_sort_summary, None, ["QID1-7-Group", "QID1-7-Rank"], *responses
    )
    assert_same_rows(
        result_df,
        [("QID1", "7", "Like", 3, 0.75, 2.5), ("QID1", "7", "Dislike", 1, 0.25, None)],
    )


def test_comment_top_terms(report):
    result_df = report(
        reports.comment_top_terms,
        None,
        ["QID1_TEXT"],
        ["Slow, SLOW app"],
        ["slow café42"],
        ["bill"],
    )
    assert_same_rows(
        result_df,
        [("QID1", 1, "slow", 2), ("QID1", 2, "bill", 1), ("QID1", 3, "café", 1)],
    )


def test_fieldwork_progress(report):
    responses = (
        [str(day(0)), "True"],
        [str(day(0.5)), "False"],
        [str(day(7)), "True"],
        ["2024-02-30 00:00:00", "True"],
    )
    result_df = report(
        reports.fieldwork_progress, None, ["EndDate", "Finished"], *responses
    )
    daily_counts = [(2, 1, 1, 2), *[(0, 0, 1, 2)] * 6, (1, 1, 2, 1)]
    assert_same_rows(
        result_df,
        [(day(day_offset).date(), *row) for day_offset, row in enumerate(daily_counts)],
    )


def test_numeric_summary(report):
    definition = make_definition(
        {"QID1": {"QuestionType": "Slider"}, "QID2": {"QuestionType": "TE"}}
    )
    result_df = report(
        reports.numeric_summary,
        definition,
        ["QID1", "QID2"],
        *([text, "3"] for text in [*"1278", "1,200", ""]),
    )
    assert_same_rows(
        result_df, [("QID1", "QID1", 4, 1, 4.5, math.sqrt(37 / 3), 1.0, 4.5, 8.0)]
    )


def test_question_crosstabs(report):
    definition = make_definition({"QID1": SINGLE_CHOICE, "QID2": SINGLE_CHOICE})
    result_df = report(
        reports.question_crosstabs,
        definition,
        ["QID1", "QID2"],
        "11",
        "11",
        "12",
        "22",
        ["2", ""],
    )
    cells = (
        ("1", "1", 2, 2 / 3, 1.5),
        ("1", "2", 1, 1 / 3, 1.5),
        ("2", "2", 1, 1.0, 0.5),
    )
    assert_same_rows(result_df, [("QID1", "QID2", *cell) for cell in cells])


def test_nps_trend(report):
    responses = (
        [score, str(day(day_offset))]
        for score, day_offset in (("10", 0), ("7", 1), ("11", 2), ("6", 40))
    )
    definition = make_definition({"QID1": {"Selector": "NPS"}})
    result_df = report(
        reports.recommend_score_trend, definition, ["QID1", "EndDate"], *responses
    )
    assert_same_rows(
        result_df,
        [
            ("QID1", "2024-01", 2, 1, 0, 50.0, 50.0),
            ("QID1", "2024-02", 1, 0, 1, -100.0, 0.0),
        ],
    )


def test_side_by_side_counts(report):
    sub_question = {"QuestionText": "<b>Now</b>", "Choices": options("Tea")}
    definition = make_definition({"QID1": {"AdditionalQuestions": {"1": sub_question}}})
    result_df = report(
        reports.side_by_side_counts,
        definition,
        ["QID1#1-1", "QID1#2-1-1"],
        ["Yes", "5"],
        ["Yes", ""],
    )
    assert_same_rows(
        result_df,
        [
            ("QID1", "1", "1", "Yes", "Now", "Tea", 2),
            ("QID1", "2", "1", "5", None, None, 1),
        ],
    )


def test_unmatched_answer_keys(report):
    definition = make_definition({"QID1": {**SINGLE_CHOICE, "Choices": options("Tea")}})
    answers = (
        [("Tea", "1"), "7"],
        ["3", ""],
        [("Tea", ""), ""],
        [("Milk", "2"), ""],
        [("Milk", "2"), ""],
    )
    expected = [
        ("QID1", "QID1", "bare_key", 1, 1),
        ("QID1", "QID1-nan", "no_code", 1, 1),
        ("QID1", "QID1-2", "unknown_choice", 2, 2),
        ("QID9", "QID9", "unknown_question", 1, 1),
    ]
    assert_same_rows(
        report(quality.unmatched_answer_keys, definition, ["QID1", "QID9"], *answers),
        expected,
    )


def test_value_labels(report):
    answers = (
        [pair, "5"] for pair in (("Yes", "1"), ("Yes", "1"), ("No", "2"), ("no", "2"))
    )
    expected = [
        ("QID1", "1", "Yes", 2, False),
        ("QID1", "2", "No", 1, True),
        ("QID1", "2", "no", 1, True),
    ]
    assert_same_rows(
        report(quality.value_labels, None, ["QID1", "QID2"], *answers), expected
    )


def test_labels_read_as_missing(report):
    result_df = report(
        quality.swallowed_labels,
        None,
        ["QID1"],
        [("N/A", "99")],
        ["N/A"],
        [("Yes", "1")],
        [""],
    )
    assert_same_rows(result_df, [("QID1", "QID1", "N/A", 2, 1)])


def test_translation_coverage(report):
    languages = {
        "DE": {"QuestionText": "Was?", "Choices": options("Tee", "", "Kein Choice")},
        "FR": {"Choices": []},
    }
    definition = make_definition(
        {"QID1": {"Choices": options("Tea", "Milk"), "Language": languages}, "QID2": {}}
    )
    assert_same_rows(
        report(questionnaires.translation_coverage, definition, []),
        [("DE", 2, 1, 2, 1), ("FR", 2, 0, 2, 0)],
    )


def test_question_bank_lists_questions_shared_across_surveys(spark, tmp_path):
    def make_survey(*texts):
        return make_definition(
            {
                f"QID{i}": {**SINGLE_CHOICE, "QuestionText": text}
                for i, text in enumerate(texts, 1)
            }
        )

    definitions = [
        ("SV_1", day(0), make_survey("Your age?", "your  age?")),
        ("SV_2", day(0), make_survey("<b>YOUR age?</b>", "Why?")),
    ]
    rows = make_exports(["QID1", "QID2"], [["1", "2"], ["1", ""]])
    result_df = reports.question_bank(
        spark, write_tables(tmp_path, survey_definitions=definitions, export_rows=rows)
    )
    assert_same_rows(result_df, [("your age?", "MC", 2, 3, "SV_1", 3)])


def test_stale_definitions(spark, tmp_path):
    last_modified = {
        "SV_1": "2024-01-03T00:00:00Z",
        "SV_2": "2024-01-03T00:00:00Z",
        "SV_3": "soon",
        "SV_4": None,
    }
    page = make_catalog_page(
        *(
            {"id": survey_id, "lastModified": timestamp}
            for survey_id, timestamp in last_modified.items()
        )
    )
    data_dir = write_tables(
        tmp_path,
        catalog_pages=[(1, 1, "list", day(9), page)],
        survey_definitions=[
            (survey_id, day(0), make_definition({}))
            for survey_id in ("SV_1", "SV_2", "SV_3", "SV_9")
        ],
        definition_refetches=[
            (1, "SV_1", day(2), make_definition({})),
            (2, "SV_2", day(5), "{"),
        ],
    )
    expected = [("SV_2", "modified", day(2), day(0)), ("SV_3", "unknown", None, day(0))]
    assert_same_rows(
        catalog.stale_definitions(spark, data_dir),
        [*expected, ("SV_4", "no_definition", None, None)],
    )


def test_panel_transitions(spark, tmp_path):
    responses = [
        ("P1", 0, "Yes", 9),
        ("P1", 1, "No", 4),
        ("P1", 2, None, 1),
        ("P1", 95, "No", 11),
        ("P2", 0, "Yes", 5),
    ]
    rows = [
        tracker_row(
            f"R_{i}", panel_ref=member, end_date=day(day_offset), q3=renews, q1=score
        )
        for i, (member, day_offset, renews, score) in enumerate(responses)
    ]
    result_df = tracker.panel_transitions(
        spark, write_tables(tmp_path, tracker_labels=rows * 2)
    )
    assert_same_rows(
        result_df,
        [("2024-Q1", "Yes", "No", 1, 1, -5.0), ("2024-Q2", "No", "No", 1, 1, None)],
    )
