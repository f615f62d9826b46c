"""Extract questions and choices from the fields common to all survey definitions."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    lit,
    map_keys,
    map_values,
    min_by,
    nullif,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)

from askloom.functions import paths
from askloom.functions.documents import (
    flatten_json,
    members,
    parse,
    variant_string_or_null,
    unescape_surrogate_pairs,
)
from askloom.functions.headers import position_of
from askloom.functions.text import html_to_text
from askloom.operators.definitions import carried, question_map, explode_section

KIND_COLUMNS = ["QuestionType", "Selector", "SubSelector", "DataExportTag"]
KIND_SCHEMA = ", ".join(f"{name} string" for name in KIND_COLUMNS)
WORDING_SCHEMA = "QuestionText_Unsafe string, QuestionText string"
CHOICE_COLUMNS = [
    "CQID",
    "Display",
    "Image_Display",
    "Image_ImageLocation",
    "VariableNaming",
    "ChoiceDataExportTags_y",
    "ChoiceOrder_y",
    "CRecode",
]

# Selectors of multiple-choice questions that allow one answer: vertical, horizontal and drop-down.
SINGLE_CHOICE_SELECTORS = ("SAVR", "SAHR", "DL")

_SETTINGS_SCHEMA = (
    f"{KIND_SCHEMA}, Labels string, DynamicChoices struct<Locator: string>, "
    "AdditionalQuestions map<string,string>, Validation struct<Settings: struct<"
    "ForceResponse: string, ContentType: string, ValidNumber: struct<Min: string, Max: string>>>"
)
_CHOICE_SETTINGS_SCHEMA = "VariableNaming map<string,string>, ChoiceDataExportTags map<string,string>, ChoiceOrder array<string>"


def explode_questions(definitions: DataFrame, schema: str | None = None) -> DataFrame:
    """Return one row per question with its `QID`, and `question` parsed with `schema` or left as JSON."""
    question = col("value") if schema is None else parse("value", schema)
    exploded = explode_section(definitions, question_map(definitions))
    return exploded.select(
        *carried(definitions), col("key").alias("QID"), question.alias("question")
    )


def wording(question: Column) -> Column:
    """Return the plain text of a question parsed with `WORDING_SCHEMA`."""
    return html_to_text(
        coalesce(question["QuestionText_Unsafe"], question["QuestionText"])
    )


def display_markup(option: Column) -> Column:
    """Extract the `Display` field from the JSON of a choice or an answer."""
    return parse(option, "Display string")["Display"]


def exported_codes(ids: Column, recodes: Column) -> Column:
    """Map each choice or answer id to its export code: the recode if defined, otherwise the id."""
    return transform(ids, lambda key: coalesce(recodes[key], key))


def is_single_choice() -> Column:
    """Check whether a row's `QuestionType` and `Selector` allow exactly one choice."""
    return (col("QuestionType") == "MC") & col("Selector").isin(
        *SINGLE_CHOICE_SELECTORS
    )


def question_texts(definitions: DataFrame) -> DataFrame:
    """Return the plain text of each question."""
    questions = explode_questions(definitions, WORDING_SCHEMA)
    return questions.withColumn("QuestionText", wording(col("question"))).drop(
        "question"
    )


def question_settings(definitions: DataFrame) -> DataFrame:
    """Return one row per question with its type, scale labels, validation rules and first sub-question."""
    rules = col("question.Validation.Settings")

    def get_first_sub_question_field(field: str) -> Column:
        sub_questions = map_values("question.AdditionalQuestions")
        return get(
            array_compact(
                transform(
                    sub_questions, lambda sub: parse(sub, f"{field} string")[field]
                )
            ),
            0,
        )

    return explode_questions(definitions, _SETTINGS_SCHEMA).select(
        *carried(definitions),
        "QID",
        *(f"question.{name}" for name in KIND_COLUMNS),
        unescape_surrogate_pairs(nullif("question.Labels", lit("{}"))).alias("Labels"),
        rules["ForceResponse"].alias("force_response"),
        rules["ContentType"].alias("content_type"),
        rules["ValidNumber"]["Min"].alias("min_value"),
        rules["ValidNumber"]["Max"].alias("max_value"),
        col("question.DynamicChoices.Locator").alias("carry_locator"),
        get_first_sub_question_field("QuestionText").alias("sub_question_text"),
        get_first_sub_question_field("Selector").alias("sub_question_selector"),
    )


@cache
def _choice_leaves() -> Column:
    """Return the non-null JSON leaves of `question` that describe a choice. Other fields are not traversed."""

    def may_contain_choices(node: Column) -> Column:
        mentions_choices = node["path"].contains("Choices") | (
            node["is_object"] & node["value"].contains("Choices")
        )
        return mentions_choices & ~paths.is_translation(node["path"])

    def is_choice_leaf(leaf: Column) -> Column:
        return (
            paths.is_choice(leaf["QPath"])
            & leaf["ChoiceSetting"].isNotNull()
            & leaf["value"].isNotNull()
        )

    def split_leaf_path(leaf: Column) -> Column:
        parts = (
            part.alias(name) for name, part in paths.split_path(leaf["path"]).items()
        )
        return struct(*parts, leaf["value"].alias("value"))

    leaves = flatten_json(col("question"), col("QID"), may_contain_choices)
    return F.filter(transform(leaves, split_leaf_path), is_choice_leaf)


def explode_choices(questions: DataFrame) -> DataFrame:
    """Explode rows with a `QID` and a JSON `question` into one row per choice.

    Adds the `CHOICE_COLUMNS`. Rows without choices are kept with a null `CQID`.
    """
    passthrough_columns = carried(questions, "question")
    exploded_leaves = posexplode_outer(_choice_leaves()).alias("leaf_no", "leaf")
    qpath = col("leaf.QPath")
    choice_id = col("choice_id")
    choice_attributes = (
        questions.withColumn("by_id", parse("question", _CHOICE_SETTINGS_SCHEMA))
        .select(*passthrough_columns, "by_id", exploded_leaves)
        .withColumn("choice_id", paths.own_choice_id(qpath))
        .select(
            *passthrough_columns,
            when(qpath.isNotNull(), paths.choice_key(col("QID"), qpath)).alias("CQID"),
            "choice_id",
            col("by_id.VariableNaming")[choice_id].alias("VariableNaming"),
            col("by_id.ChoiceDataExportTags")[choice_id].alias(
                "ChoiceDataExportTags_y"
            ),
            position_of("by_id.ChoiceOrder", choice_id).alias("ChoiceOrder_y"),
            paths.choice_attribute(qpath, col("leaf.ChoiceSetting")).alias("attribute"),
            "leaf_no",
            "leaf.value",
        )
    )

    def get_first_value(attribute: str) -> Column:
        return min_by("value", when(col("attribute") == attribute, col("leaf_no")))

    choices = choice_attributes.groupBy(
        carried(choice_attributes, "attribute", "leaf_no", "value")
    ).agg(
        html_to_text(get_first_value("Display")).alias("Display"),
        get_first_value("Image.Display").alias("Image_Display"),
        get_first_value("Image.ImageLocation").alias("Image_ImageLocation"),
    )
    with_recodes = choices.withColumn(
        "CRecode", when(col("ChoiceOrder_y").isNotNull(), choice_id)
    )
    return with_recodes.select(*passthrough_columns, *CHOICE_COLUMNS)


def question_choices(
    definitions: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Return one row per question or sub-question choice, optionally limited to the keys and `QID`s in `subset`."""
    questions = explode_questions(definitions)
    selected = (
        questions
        if subset is None
        else questions.join(subset, subset.columns, "left_semi")
    )
    return explode_choices(selected).dropna(subset="CQID")


def translation_coverage(definitions: DataFrame) -> DataFrame:
    """Count total and translated questions and choices per definition and language."""
    keys = carried(definitions)
    questions = explode_questions(
        definitions, "Choices string, Language string"
    ).select(
        *keys,
        array_distinct(map_keys(parse("question.Choices", "map<string,string>"))).alias(
            "choice_ids"
        ),
        parse("question.Language", "map<string,string>").alias("languages"),
    )
    translations = questions.select(
        *keys,
        "choice_ids",
        posexplode_outer(members(col("languages"))).alias("language_no", "entry"),
    ).withColumn(
        "translation",
        parse("entry.value", "QuestionText variant, Choices map<string,variant>"),
    )

    def is_translated(choice_id: Column) -> Column:
        return (
            variant_string_or_null(
                try_variant_get(
                    col("translation.Choices")[choice_id], "$.Display", "variant"
                )
            )
            != ""
        )

    # A question has one row per language, so only its first row counts towards the totals.
    is_first_row = coalesce("language_no", lit(0)) == 0
    counts = translations.groupBy(*keys, col("entry.key").alias("language")).agg(
        count_if(is_first_row).alias("questions"),
        count_if(variant_string_or_null(col("translation.QuestionText")) != "").alias(
            "translated_questions"
        ),
        F.sum(when(is_first_row, array_size("choice_ids"))).alias("choices"),
        F.sum(array_size(F.filter("choice_ids", is_translated))).alias(
            "translated_choices"
        ),
    )
    totals = {
        name: F.sum(name).over(Window.partitionBy(*keys))
        for name in ("questions", "choices")
    }
    return (
        counts.withColumns(totals)
        .dropna(subset="language")
        .fillna(0, ["choices", "translated_choices"])
    )
