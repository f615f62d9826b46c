"""Extract all question attributes from survey definitions without a fixed schema.

Questions are flattened to path/value rows, classified, and aggregated per question and per choice.
Field names only become columns in the last step, so surveys with different fields share one query plan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from askloom.functions import paths
from askloom.functions.documents import flatten_json, parse, unescape_surrogate_pairs
from askloom.functions.keys import codebook_key
from askloom.functions.text import html_to_text
from askloom.operators.blocks import BLOCK_COLUMNS, ELEMENT_COLUMNS, block_layout
from askloom.operators.codebooks import READING_ORDER, first_per_key
from askloom.operators.definitions import questions_json
from askloom.operators.questions import explode_questions, wording
from askloom.session import materialize

QUESTION_KEYS = ["SurveyID", "QID"]
CHOICE_KEYS = ["SurveyID", "CQID"]

# The four map columns of an unfiltered codebook row, and the prefix for the columns expanded from each.
_COLUMN_PREFIXES = {
    "attributes": "",
    "settings": "",
    "choice_attributes": "Choice_",
    "choice_settings": "Choice_",
}


def json_path_flatten(df: DataFrame, column: str) -> DataFrame:
    """Flatten a column of JSON objects to one row per leaf: `leaf_no` in document order, `path`, `leaf_value`."""
    compact_json = parse(
        concat(lit('{"object":'), col(column), lit("}")), "object string"
    )["object"]
    return _explode_leaves(
        df.withColumn(column, compact_json), column, flatten_json(col(column))
    )


def _explode_leaves(df: DataFrame, column: str, leaves: Column) -> DataFrame:
    passthrough_columns = [name for name in df.columns if name != column]
    exploded = df.select(
        *passthrough_columns, posexplode(leaves).alias("leaf_no", "leaf")
    )
    return exploded.select(
        *passthrough_columns,
        "leaf_no",
        "leaf.path",
        col("leaf.value").alias("leaf_value"),
    )


def drop_translations(definitions: DataFrame) -> DataFrame:
    """Flatten all questions to leaves, numbered per survey. Translations are skipped without being flattened."""
    leaves = flatten_json(
        col("Questions"), keep=lambda node: ~paths.is_translation(node["path"])
    )
    nested_leaves = F.filter(leaves, lambda leaf: leaf["path"].contains("."))
    return _explode_leaves(
        definitions.select("SurveyID", questions_json().alias("Questions")),
        "Questions",
        nested_leaves,
    )


def question_leaves(definitions: DataFrame) -> DataFrame:
    """Return question leaves with split paths and choice/answer flags, excluding translations."""
    leaf_rows = drop_translations(definitions).withColumns(
        paths.split_path(col("path"))
    )
    return leaf_rows.select(
        "SurveyID",
        "leaf_no",
        "path",
        "QID",
        "QPath",
        "ChoiceSetting",
        "leaf_value",
        paths.is_choice(col("QPath")).alias("is_choice"),
        paths.is_answer(col("QPath")).alias("is_answer"),
    )


def _is_scale_label() -> Column:
    return col("QPath").startswith("Labels.")


def collapse_labels(leaf_rows: DataFrame, definitions: DataFrame) -> DataFrame:
    """Collapse each question's scale label leaves into a single JSON attribute."""
    labels = explode_questions(definitions, "Labels string").select(
        *QUESTION_KEYS,
        unescape_surrogate_pairs(col("question.Labels")).alias("all_labels"),
    )
    collapsed = {
        "QPath": lit("Labels"),
        "ChoiceSetting": lit(None),
        "leaf_value": col("all_labels"),
    }
    updates = {
        name: when(_is_scale_label(), value).otherwise(col(name))
        for name, value in collapsed.items()
    }
    return (
        leaf_rows.join(labels, QUESTION_KEYS, "left")
        .withColumns(updates)
        .select(leaf_rows.columns)
    )


def classify_paths(leaf_rows: DataFrame) -> DataFrame:
    """Flag leaves that are question attributes, nested settings, choice settings or choice order."""
    setting = col("ChoiceSetting")
    is_nested = (
        setting.isNotNull() & ~col("is_choice") & ~col("is_answer") & ~_is_scale_label()
    )
    return leaf_rows.withColumns(
        {
            "is_attribute": setting.isNull(),
            "is_setting": is_nested & ~paths.is_choice_id(setting),
            "is_choice_setting": is_nested & paths.is_choice_id(setting),
            "is_choice_order": col("QPath") == "ChoiceOrder",
        }
    )


def _collect_first_values(
    leaf_rows: DataFrame, keys: Sequence[str], name: Column, alias: str
) -> DataFrame:
    """For each key, build a map from `name` to its first non-null value in document order."""
    first_value = min_by(
        "leaf_value", when(col("leaf_value").isNotNull(), col("leaf_no"))
    )
    values = (
        leaf_rows.repartition(*keys)
        .groupBy(*keys, name.alias("name"))
        .agg(first_value.alias("value"))
    )
    return values.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("name", "value"))).alias(alias)
    )


def question_attributes(classified: DataFrame) -> DataFrame:
    """Return one row per question with a map of its top-level `attributes`."""
    return _collect_first_values(
        classified.filter("is_attribute"), QUESTION_KEYS, col("QPath"), "attributes"
    )


def nested_settings(classified: DataFrame) -> DataFrame:
    """Return a map of nested `settings` per question, keeping the first value across sub-questions."""
    name = paths.setting_path(col("QPath"), col("ChoiceSetting"))
    return _collect_first_values(
        classified.filter("is_setting"), QUESTION_KEYS, name, "settings"
    )


def choice_settings(classified: DataFrame) -> DataFrame:
    """Return one row per choice key with a map of its `choice_settings`, such as recode and variable name."""
    key = paths.choice_setting_key(col("QID"), col("ChoiceSetting"))
    keyed = classified.filter("is_choice_setting").withColumn("CQID", key)
    return _collect_first_values(keyed, CHOICE_KEYS, col("QPath"), "choice_settings")


def choice_leaves(leaf_rows: DataFrame) -> DataFrame:
    """Return non-null choice leaves with their `CQID` and `attribute` name."""
    qpath = col("QPath")
    setting = col("ChoiceSetting")
    non_null_leaves = leaf_rows.filter(
        col("is_choice") & setting.isNotNull() & col("leaf_value").isNotNull()
    )
    return non_null_leaves.withColumns(
        {
            "CQID": paths.choice_key(col("QID"), qpath),
            "attribute": paths.choice_attribute(qpath, setting),
        }
    )


def choice_attributes(leaf_rows: DataFrame) -> DataFrame:
    """Return one row per choice with a map of its `choice_attributes`, such as `Display`."""
    return _collect_first_values(
        choice_leaves(leaf_rows),
        [*QUESTION_KEYS, "CQID"],
        col("attribute"),
        "choice_attributes",
    )


def choice_order(classified: DataFrame) -> DataFrame:
    """Return one row per id (`CRecode`) in a question's choice order, with its first 0-based position."""
    exploded_ids = posexplode(parse("leaf_value", "array<string>")).alias(
        "position", "CRecode"
    )
    entries = (
        classified.filter("is_choice_order and is_attribute")
        .select(*QUESTION_KEYS, exploded_ids)
        .dropna(subset="CRecode")
    )
    positions = entries.groupBy(*QUESTION_KEYS, "CRecode").agg(
        F.min("position").alias("ChoiceOrder_y")
    )
    return positions.select(
        *QUESTION_KEYS,
        concat_ws("-", "QID", "CRecode").alias("CQID"),
        "ChoiceOrder_y",
        "CRecode",
    )


def answer_scale(leaf_rows: DataFrame) -> DataFrame:
    """Return each question's answer scale leaves, numbered from 1 in document order."""
    return leaf_rows.filter("is_answer").select(
        *QUESTION_KEYS,
        row_number()
        .over(Window.partitionBy(*QUESTION_KEYS).orderBy("leaf_no"))
        .alias("AnswerSort"),
        paths.answer_id(col("QPath")).alias("CRecode"),
        "leaf_value",
    )


def question_settings_join(attributes: DataFrame, settings: DataFrame) -> DataFrame:
    """Join each question's nested settings to its attributes."""
    return attributes.join(settings, QUESTION_KEYS, "left")


def choice_settings_join(choices: DataFrame, settings: DataFrame) -> DataFrame:
    """Join choices to their settings. Settings of choices that no longer exist are dropped."""
    return choices.join(settings, CHOICE_KEYS, "left").select(
        *choices.columns, "choice_settings"
    )


def choice_order_join(choices: DataFrame, order: DataFrame) -> DataFrame:
    """Add each choice's display position, which is null for unlisted and sub-question choices."""
    return choices.join(order, [*QUESTION_KEYS, "CQID"], "left")


def question_choice_join(questions: DataFrame, choices: DataFrame) -> DataFrame:
    """Expand questions to one row per choice. A question without choices keeps one row."""
    return questions.join(choices, QUESTION_KEYS, "full")


def block_question_join(layout: DataFrame, questions: DataFrame) -> DataFrame:
    """Join questions to the block layout, keeping page breaks and dropping questions without a block."""
    return layout.join(questions, QUESTION_KEYS, "left")


def build_choice_details(classified: DataFrame) -> DataFrame:
    """Return one row per choice or question without choices, with all four maps and the display position."""
    questions = question_settings_join(
        question_attributes(classified), nested_settings(classified)
    )
    choices = choice_order_join(choice_attributes(classified), choice_order(classified))
    return question_choice_join(
        questions, choice_settings_join(choices, choice_settings(classified))
    )


def expand_map_columns(df: DataFrame, **keys_by_column: Sequence[str]) -> DataFrame:
    """Expand each named map column into one column per requested key, replacing dots in names with '_'."""
    columns = []
    for name in df.columns:
        if name in keys_by_column:
            columns += [
                col(name)[key].alias(key.replace(".", "_"))
                for key in keys_by_column[name]
            ]
        else:
            columns.append(name)
    return df.select(columns)


def _collect_map_keys(df: DataFrame) -> list[tuple[str, str]]:
    """Collect the distinct (map column, key) pairs to the driver, since they determine the output schema."""
    sources = [
        struct(lit(name).alias("source"), map_keys(name).alias("names"))
        for name in _COLUMN_PREFIXES
    ]
    distinct_keys = (
        df.select(inline(array(*sources))).select("source", explode("names")).distinct()
    )
    source_order = list(_COLUMN_PREFIXES)
    return sorted(
        map(tuple, distinct_keys.collect()),
        key=lambda pair: (source_order.index(pair[0]), pair[1]),
    )


def _unique_column_name(raw_name: str, used_names: set[str]) -> str:
    """Return a column name that needs no quoting and is case-insensitively unique, as Spark requires."""
    name = base = re.sub(r"\W", "_", raw_name, flags=re.ASCII) or "_"
    suffix = 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base}_{suffix}"
    used_names.add(name.lower())
    return name


def unfiltered_codebook(definitions: DataFrame) -> DataFrame:
    """Build the codebook with a column for every attribute and setting found in the definitions.

    `Wording` and `Display` are plain text; all discovered columns keep their raw values.
    """
    classified = materialize(
        classify_paths(collapse_labels(question_leaves(definitions), definitions))
    )
    joined = block_question_join(
        block_layout(definitions), build_choice_details(classified)
    )
    keyed = joined.withColumn("CQID", codebook_key(col("CQID"), col("QID")))
    deduplicated = materialize(first_per_key(keyed, CHOICE_KEYS, READING_ORDER))

    fixed_columns = [
        "SurveyID",
        "FlowSort",
        "FlowID",
        *BLOCK_COLUMNS,
        *ELEMENT_COLUMNS,
        "CQID",
        "ChoiceOrder_y",
        "CRecode",
    ]
    fixed_columns += ["Wording", "Display"]
    used_names = {name.lower() for name in fixed_columns}
    text_columns = {
        "Wording": wording(col("attributes")),
        "Display": html_to_text(col("choice_attributes")["Display"]),
    }
    dynamic_columns = [
        col(source)[name].alias(
            _unique_column_name(_COLUMN_PREFIXES[source] + name, used_names)
        )
        for source, name in _collect_map_keys(deduplicated)
    ]
    return deduplicated.withColumns(text_columns).select(
        *fixed_columns, *dynamic_columns
    )
