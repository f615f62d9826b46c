"""Tests for the codebook and related jobs, using a questionnaire with hand-computed expected rows."""

import pytest

from askloom.plans.questionnaires import jobs, steps
from tests.support import (
    assert_same_rows,
    day,
    make_definition,
    sorted_rows,
    run_crosscheck_query,
    write_tables,
)


def shown(*elements):
    return [
        {"Type": "Question", "QuestionID": qid} if qid else {"Type": "Page Break"}
        for qid in elements
    ]


FLOW = [
    {
        "FlowID": "FL_1",
        "Type": "EmbeddedData",
        "EmbeddedData": [
            {"Field": "source", "Type": "Recipient"},
            {"Field": "panel", "Type": "Custom", "Value": "A"},
        ],
    },
    {"FlowID": "FL_2", "Type": "Block", "ID": "BL_1"},
    {
        "FlowID": "FL_3",
        "Type": "Branch",
        "Flow": [{"FlowID": "FL_4", "Type": "Block", "ID": "BL_2"}],
    },
]
BLOCKS = {
    "BL_1": {
        "ID": "BL_1",
        "Type": "Default",
        "Description": "Main",
        "BlockElements": shown("QID1", "", "QID2", "", "QID3"),
    },
    "BL_2": {
        "ID": "BL_2",
        "Type": "Standard",
        "Description": "Extra",
        "Unheard": 1,
        "BlockElements": shown("QID4"),
    },
    "BL_3": {
        "ID": "BL_3",
        "Type": "Trash",
        "Description": None,
        "BlockElements": shown("QID5"),
    },
}
QUESTIONS = {
    "QID1": {
        "QuestionText": "Outdated",
        "QuestionText_Unsafe": "<b>Your financial outlook?</b>",
        "QuestionType": "MC",
        "Choices": {
            "1": {"Display": "Good"},
            "2": {
                "Display": "<i>Poor</i>",
                "Image": {"Display": "cloud", "ImageLocation": "IM_1"},
            },
        },
        "ChoiceOrder": [2, "1", 2],
        "RecodeValues": {"1": "5", "2": 1},
        "VariableNaming": {"1": "good", "2": "poor"},
        "Validation": {"Settings": {"ForceResponse": "ON"}},
        "Language": {"ES": {"Choices": {"1": {"Display": "Bueno"}}}},
    },
    "QID2": {
        "QuestionText": "Why &amp; how?",
        "QuestionType": "TE",
        "VariableNaming": [],
        "questiontype": "odd",
    },
    "QID3": {
        "QuestionText": "Rate us",
        "QuestionType": "Matrix",
        "Choices": {"1": {"Display": "Speed"}},
        "ChoiceOrder": ["1"],
        "ChoiceDataExportTags": {"1": "Q3_speed"},
        "Answers": {"2": {"Display": "High"}, "1": {"Display": "Low"}},
        "Labels": {"2": {"Display": "🙂"}, "1": {"Display": "Meh"}},
    },
    "QID4": {
        "QuestionText": "Compare",
        "QuestionType": "SBS",
        "Choices": {"1": {"Display": "Store"}},
        "ChoiceOrder": ["1"],
        "ChoiceDataExportTags": False,
        "AdditionalQuestions": {
            "1": {
                "QuestionText": "Visited",
                "Choices": {"1": {"Display": "Store"}},
                "Answers": {"1": {"Display": "Yes"}},
            }
        },
    },
    "QID5": {
        "QuestionText": "Only in an incomplete block",
        "QuestionType": "TE",
        "Selector": "SL",
    },
}


@pytest.fixture(scope="module")
def outlook(spark, tmp_path_factory):
    rows = [
        ("SV_1", day(0), make_definition(QUESTIONS, BLOCKS, FLOW)),
        ("SV_2", day(0), '{"result": {"Ques'),
        ("SV_3", day(0), None),
    ]
    return write_tables(tmp_path_factory.mktemp("outlook"), survey_definitions=rows)


def test_codebook_rows(spark, outlook, tmp_path):
    def row(
        placement,
        qid,
        key,
        text,
        qtype,
        display="",
        image=(None, None),
        tag=None,
        name=None,
        order=(None, None),
    ):
        return (
            "SV_1",
            *placement,
            qid,
            key,
            text,
            qtype,
            "",
            "",
            "",
            tag,
            display,
            *image,
            name,
            *order,
        )

    def main(position):
        return 1, "FL_2", position, "Main"

    extra = (None, None, 0, "Extra")
    outlook_text = "Your financial outlook?"
    expected = [
        row(
            main(0),
            "QID1",
            "QID1-2",
            outlook_text,
            "MC",
            "Poor",
            ("cloud", "IM_1"),
            name="poor",
            order=(0, "2"),
        ),
        row(
            main(0),
            "QID1",
            "QID1-1",
            outlook_text,
            "MC",
            "Good",
            name="good",
            order=(1, "1"),
        ),
        row(main(1), "", "", "", None),
        row(main(2), "QID2", "QID2", "Why & how?", "TE"),
        row(
            main(4),
            "QID3",
            "QID3-1",
            "Rate us",
            "Matrix",
            "Speed",
            tag="Q3_speed",
            order=(0, "1"),
        ),
        row(extra, "QID4", "QID4-1", "Compare", "SBS", "Store", order=(0, "1")),
        row(extra, "QID4", "QID4#1-1", "Compare", "SBS", "Store"),
    ]
    assert_same_rows(jobs.codebook(spark, outlook, str(tmp_path)), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/codebook"), expected)
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable_definitions").select(
        "SurveyID", "reason"
    )
    assert_same_rows(quarantined_df, [("SV_2", "not_json"), ("SV_3", "no_body")])


def test_single_survey_codebook_matches_filtered_full_codebook(spark, odd_dir):
    expected = [
        row
        for row in sorted_rows(run_crosscheck_query(odd_dir, "codebook"))
        if row[0] == "SV_3"
    ]
    assert_same_rows(jobs.codebook(spark, odd_dir, survey_id="SV_3"), expected)


def test_final_step_matches_codebook(spark, odd_dir):
    assert_same_rows(
        steps.conform_columns(spark, odd_dir), run_crosscheck_query(odd_dir, "codebook")
    )


def test_flow_order_lists_elements_and_embedded_fields(spark, outlook):
    actual = [
        (row.outline_no, row.FlowID, row.Field)
        for row in steps.flow_order(spark, outlook).collect()
    ]
    assert actual == [
        (0, "FL_1", "panel"),
        (1, "FL_1", "source"),
        (2, "FL_2", None),
        (3, "FL_3", None),
    ]


def test_answer_scales_preserve_source_order(spark, outlook):
    expected = [
        ("QID3", 1, "2", "High"),
        ("QID3", 2, "1", "Low"),
        ("QID4", 1, "#1-1", "Yes"),
    ]
    assert_same_rows(jobs.answer_scale(spark, outlook).drop("SurveyID"), expected)


def test_unfiltered_codebook_has_one_column_per_attribute(spark, outlook):
    rows = {
        row.CQID: row for row in jobs.codebook_all_attributes(spark, outlook).collect()
    }
    choice_row = rows["QID1-2"]
    assert (choice_row.Wording, choice_row.QuestionText) == (
        "Your financial outlook?",
        "Outdated",
    )
    assert choice_row.Validation_Settings_ForceResponse == "ON"
    assert (
        choice_row.Display,
        choice_row.Choice_Display,
        choice_row.Choice_RecodeValues,
    ) == ("Poor", "<i>Poor</i>", "1")
    assert (rows["QID2"].QuestionType, rows["QID2"].questiontype_2) == ("TE", "odd")
    assert rows["QID3-1"].Labels == '{"2":{"Display":"🙂"},"1":{"Display":"Meh"}}'
    assert rows["QID4#1-1"].AdditionalQuestions_QuestionText == "Visited"


def test_unfiltered_codebook_has_no_column_limit(spark, tmp_path):
    question = {f"Attribute{n}": n for n in range(1_005)}
    data_dir = write_tables(
        tmp_path,
        survey_definitions=[("SV_1", day(0), make_definition({"QID1": question}))],
    )
    (row,) = jobs.codebook_all_attributes(spark, data_dir).collect()
    assert {name: int(row[name]) for name in question} == question


def test_number_formatting_is_preserved_in_scalars_and_arrays(spark, tmp_path):
    numbers = ["0.0005", "10000000.5", "1.50", "1e3", "-0", "12"]
    array_json = f'[{",".join(numbers)},{{"a":[2.50]}},"3.50","x\\":1.0"]'
    question = ", ".join(
        [
            *(f'"N{i}": {number}' for i, number in enumerate(numbers)),
            f'"List": {array_json}',
            '"Text": "a:1.0"',
        ]
    )
    body = '{"result": {"Questions": {"QID1": {' + question + "}}}}"
    leaves_df = jobs.question_leaves(
        spark, write_tables(tmp_path, survey_definitions=[("SV_1", day(0), body)])
    )
    assert_same_rows(
        leaves_df.select("leaf_no", "leaf_value"),
        enumerate([*numbers, array_json, "a:1.0"]),
    )


def test_section_with_wrong_type_does_not_affect_other_sections(spark, tmp_path):
    blocks = {
        "BL_1": {
            "ID": "BL_1",
            "Type": "Default",
            "Description": "Main",
            "BlockElements": shown("QID1"),
        }
    }
    bodies = {
        "SV_1": make_definition([{"QID1": {}}], blocks),
        "SV_2": make_definition({"QID2": {}}, [blocks], False),
    }
    data_dir = write_tables(
        tmp_path,
        survey_definitions=[
            (survey_id, day(0), body) for survey_id, body in bodies.items()
        ],
    )
    assert_same_rows(
        jobs.block_layout(spark, data_dir).select("SurveyID", "FlowID", "QID"),
        [("SV_1", "FL_1", "QID1")],
    )
    assert_same_rows(jobs.question_texts(spark, data_dir), [("SV_2", "QID2", "")])


def test_long_dependency_chain_yields_each_transitive_pair_once(spark, tmp_path):
    chain = {
        f"QID{n}": {"DisplayLogic": {"QuestionID": f"QID{n - 1}"}}
        for n in range(1, 801)
    }
    data_dir = write_tables(
        tmp_path, survey_definitions=[("SV_1", day(0), make_definition(chain))]
    )
    actual = jobs.question_dependencies(spark, data_dir).toPandas()
    assert len(actual) == 800 * 801 // 2
    assert (
        actual.hops
        == actual.QID.str[3:].astype(int) - actual.depends_on.str[3:].astype(int)
    ).all()
    assert (actual.is_known == (actual.depends_on != "QID0")).all()


def test_unfiltered_codebook_matches_codebook_on_shared_columns(spark, odd_dir):
    shared_columns = [
        "SurveyID",
        "CQID",
        "QID",
        "FlowSort",
        "BlockElementSort",
        "Display",
        "ChoiceOrder_y",
        "CRecode",
    ]
    unfiltered_df = jobs.codebook_all_attributes(spark, odd_dir).select(
        *shared_columns, "Wording"
    )
    assert_same_rows(
        unfiltered_df,
        run_crosscheck_query(odd_dir, "codebook").select(
            [*shared_columns, "QuestionText"]
        ),
    )


def test_flow_and_dependency_traversal_has_no_depth_limit(spark, tmp_path):
    depth, flow = 120, []
    for level in reversed(range(depth)):
        flow = [
            {
                "FlowID": f"FL_{level}",
                "Type": "Branch" if level == 100 else "Group",
                "Flow": flow,
            }
        ]
    cyclic_questions = {
        f"QID{n}": {
            "DynamicChoices": {"Locator": f"q://QID{(n + 1) % depth}/All"},
            "Choices": {"1": {}} if n == 0 else [],
        }
        for n in range(depth)
    }
    data_dir = write_tables(
        tmp_path,
        survey_definitions=[
            ("SV_1", day(0), make_definition(cyclic_questions, flow=flow))
        ],
    )

    tree_df = jobs.flow_tree(spark, data_dir).select(
        "visit_no", "depth", "is_conditional"
    )
    assert_same_rows(tree_df, [(level, level, level > 100) for level in range(depth)])
    carried_choices_df = jobs.carried_choices(spark, data_dir).select(
        "QID", "source_qid", "hops"
    )
    assert_same_rows(
        carried_choices_df, [(f"QID{n}", "QID0", depth - n) for n in range(1, depth)]
    )
    self_dependencies_df = (
        jobs.question_dependencies(spark, data_dir)
        .filter("QID = depends_on")
        .select("hops")
    )
    assert_same_rows(self_dependencies_df, [(depth,)] * depth)
