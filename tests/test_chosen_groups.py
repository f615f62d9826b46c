"""Test harmonisation restricted to the question groups a report needs. All questionnaires are synthetic."""

from askloom.models.harmonise import build_question_groups
from tests.support import assert_same_rows, make_definition, frame


def question(text, *choices):
    return {
        "QuestionText": text,
        "Choices": {str(n): {"Display": choice} for n, choice in enumerate(choices, 1)},
    }


def test_selected_groups_match_full_build_and_exclude_unrelated_groups(spark):
    contact_text = "How did you reach us?"
    visit_text = "Where did you shop?"
    unrelated_question = question("Which colour?", "Red")
    definitions = [
        (
            "SV_1",
            1,
            {
                "QID1": question(contact_text, "Phone"),
                "QID2": question(visit_text, "Mall"),
                "QID3": unrelated_question,
            },
        ),
        (
            "SV_1",
            2,
            {
                "QID1": question(contact_text, "Phone (new)"),
                "QID2": question(visit_text, "Mall (new)"),
            },
        ),
        (
            "SV_2",
            1,
            {
                "QID1": unrelated_question,
                "QID7": question(contact_text, "Phone", "Phone (new)"),
            },
        ),
    ]
    rows = [
        (survey_id, version_no, make_definition(questions))
        for survey_id, version_no, questions in definitions
    ]
    versions_df = frame(spark, rows, "SurveyID string, version_no int, body string")
    selected_questions_df = frame(
        spark,
        [("SV_1", "QID1"), ("SV_1", "QID2"), ("SV_1", "QID2")],
        "SurveyID string, QID string",
    )
    actual_rows = build_question_groups(
        versions_df, around=selected_questions_df
    ).collect()
    assert_same_rows(
        actual_rows,
        build_question_groups(versions_df).filter("QuestionText != 'Which colour?'"),
    )
    choice_groups = [
        {row.choice_group for row in actual_rows if row.QID == qid}
        for qid in ("QID1", "QID2")
    ]
    assert list(map(len, choice_groups)) == [2, 1]
