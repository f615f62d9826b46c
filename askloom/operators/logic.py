"""Resolve dependencies between questions and detect structural issues in survey definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from askloom.functions.documents import members, parse
from askloom.functions.headers import position_of
from askloom.functions.loops import ColumnTransform
from askloom.functions.text import html_to_text
from askloom.operators.blocks import BLOCK_SCHEMA, ELEMENT_SCHEMA
from askloom.operators.definitions import (
    block_map,
    is_readable,
    with_parsed_sections,
    question_map,
)
from askloom.operators.flow import flow_steps
from askloom.operators.graphs import transitive_closure
from askloom.operators.questions import display_markup, explode_questions
from askloom.operators.scaling import lookup_join, spread

_CARRY_FORWARD_SCHEMA = "DynamicChoices struct<Locator: string>"
_QUESTION_ID_PATTERN = r'[{,]"QuestionID":("(?:[^"\\]++|\\.)*+")'


def _carry_forward_source(question: Column) -> Column:
    """Return the id of the carry-forward source question as an array, empty if there is none."""
    locator = coalesce(question["DynamicChoices"]["Locator"], lit(""))
    return regexp_extract_all(locator, lit(r"\Aq://([^/]+)/"), 1)


def _prerequisites(question: Column) -> Column:
    """Return the question ids referenced in a question's display logic, plus its carry-forward source."""
    quoted_ids = regexp_extract_all(
        to_json(question["DisplayLogic"]), lit(_QUESTION_ID_PATTERN), 1
    )
    referenced_ids = parse(
        concat(lit("["), array_join(quoted_ids, ","), lit("]")), "array<string>"
    )
    return array_union(
        coalesce(referenced_ids, array()), _carry_forward_source(question)
    )


def _find_reachable_questions(
    questions: DataFrame, get_dependencies: ColumnTransform
) -> DataFrame:
    """Return one row per question (`source`) and reachable id (`target`), with the minimum `hops`."""
    target = explode(get_dependencies(col("question"))).alias("target")
    return transitive_closure(
        questions.select("SurveyID", col("QID").alias("source"), target), "SurveyID"
    )


def carried_choices(definitions: DataFrame) -> DataFrame:
    """Return each question's carried-forward choices, with their source question and hop count."""
    questions = explode_questions(
        definitions, f"{_CARRY_FORWARD_SCHEMA}, Choices map<string,string>"
    )
    choices = questions.select(
        "SurveyID", col("QID").alias("target"), "question.Choices"
    )
    inherited_choices = lookup_join(
        _find_reachable_questions(questions, _carry_forward_source).filter(
            "source != target"
        ),
        choices,
        ["SurveyID", "target"],
    )
    return inherited_choices.select("*", inline(members(col("Choices")))).select(
        "SurveyID",
        col("source").alias("QID"),
        col("target").alias("source_qid"),
        col("key").alias("choice_id"),
        "hops",
        html_to_text(display_markup(col("value"))).alias("Display"),
    )


def question_dependencies(definitions: DataFrame) -> DataFrame:
    """Return each question's direct and transitive dependencies via display logic or carried-forward choices."""
    questions = explode_questions(
        definitions, f"{_CARRY_FORWARD_SCHEMA}, DisplayLogic variant"
    )
    known_questions = questions.select(
        "SurveyID", col("QID").alias("target"), lit(True).alias("is_known")
    )
    dependencies = lookup_join(
        _find_reachable_questions(questions, _prerequisites),
        known_questions,
        ["SurveyID", "target"],
        "left",
    ).fillna(False)
    return dependencies.select(
        "SurveyID",
        col("source").alias("QID"),
        col("target").alias("depends_on"),
        "hops",
        "is_known",
    )


def _find_duplicates(values: Column) -> Column:
    return F.filter(values, lambda value, index: position_of(values, value) < index)


def definition_issues(fetches: DataFrame) -> DataFrame:
    """Return one row per survey, `issue` and `subject` for issues that drop or merge codebook rows."""
    readable = col("readable")
    empty_array = array()
    parsed = with_parsed_sections(spread(fetches).withColumn("readable", is_readable()))
    blocks = transform_values(
        block_map(parsed), lambda _, block_json: parse(block_json, BLOCK_SCHEMA)
    )
    sections = parsed.select(
        "SurveyID",
        "readable",
        when(readable, question_map(parsed)).alias("questions"),
        when(readable, blocks).alias("blocks"),
        array_compact(when(readable, flow_steps(parsed))["BlockID"]).alias("shown"),
    )

    def extract_field_values(documents: Column, schema: str, field: str) -> Column:
        return coalesce(
            array_compact(
                transform(documents, lambda document: parse(document, schema)[field])
            ),
            empty_array,
        )

    def is_incomplete(block: Column) -> Column:
        return concat(
            *(block["value"][field] for field in ("ID", "Type", "Description"))
        ).isNull()

    elements = flatten(array_compact(map_values("blocks")["BlockElements"]))
    with_identifiers = sections.withColumns(
        {
            "defined": coalesce(map_keys("questions"), empty_array),
            "placed": extract_field_values(elements, ELEMENT_SCHEMA, "QuestionID"),
            "tags": extract_field_values(
                map_values("questions"), "DataExportTag string", "DataExportTag"
            ),
        }
    )
    subjects_by_issue = {
        "unreadable": when(~readable, array(lit(""))),
        "unplaced_question": array_except("defined", "placed"),
        "repeated_question": _find_duplicates(col("placed")),
        "unknown_question": array_except("placed", "defined"),
        "incomplete_block": F.filter(map_entries("blocks"), is_incomplete)["key"],
        "unknown_block": array_except(
            "shown", coalesce(map_values("blocks")["ID"], empty_array)
        ),
        "repeated_tag": _find_duplicates(col("tags")),
    }
    issue_structs = [
        struct(lit(issue).alias("issue"), subjects.alias("subjects"))
        for issue, subjects in subjects_by_issue.items()
    ]
    issues = with_identifiers.select("SurveyID", inline(array(*issue_structs)))
    return issues.select(
        "SurveyID", "issue", explode(array_distinct("subjects")).alias("subject")
    )
