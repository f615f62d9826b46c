"""Intermediate stages of the codebook pipeline, for tracing where a row originated or was dropped.

Jobs that expand map columns use a default set of keys. Pass `keys` to override it per map column:
`{"attributes": ["QuestionText", "ChoiceOrder"], "settings": ["Validation.Settings.ContentType"]}`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askloom.functions import paths, text
from askloom.operators import attributes, blocks, codebooks, flow
from askloom.operators.definitions import definition_sections
from askloom.plans.inputs import read_definitions
from askloom.plans.questionnaires.jobs import CHOICE_SETTINGS, question_leaves
from askloom.session import materialize

# Keys to expand from each map column, unless overridden by a job's `keys` argument.
_DEFAULT_MAP_KEYS = {
    "attributes": [
        "QuestionText",
        "QuestionType",
        "Selector",
        "SubSelector",
        "DataExportTag",
        "Labels",
    ],
    "settings": [
        "Validation.Settings.ForceResponse",
        "DynamicChoices.Locator",
        "AdditionalQuestions.QuestionText",
    ],
    "choice_attributes": ["Display", "Image.Display", "Image.ImageLocation"],
    "choice_settings": CHOICE_SETTINGS,
}

MapKeys = Mapping[str, Sequence[str]] | None


def _expand_selected_keys(df: DataFrame, keys: MapKeys) -> DataFrame:
    default_keys = {
        column: map_keys
        for column, map_keys in _DEFAULT_MAP_KEYS.items()
        if column in df.columns
    }
    if unknown_columns := set(keys or ()) - set(default_keys):
        raise ValueError(
            f"This job has keys for {sorted(default_keys)}, but not for {sorted(unknown_columns)}."
        )
    return attributes.expand_map_columns(df, **default_keys | dict(keys or {}))


def flow_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level elements of each flow."""
    return flow.flow_elements(read_definitions(spark, data_dir))


def embedded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedded fields set by each flow element."""
    return flow.embedded_fields(flow_elements(spark, data_dir))


def flow_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow outline in reading order."""
    return flow.flow_order(flow.flow_outline(read_definitions(spark, data_dir)))


def block_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every block, including incomplete and empty blocks that produce no codebook rows."""
    return blocks.block_attributes(read_definitions(spark, data_dir))


def block_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions and page breaks of each complete block."""
    return blocks.block_elements(block_attributes(spark, data_dir))


def flow_block_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every block to each of its positions in the flow."""
    definitions = read_definitions(spark, data_dir)
    definitions_with_flow = definitions.withColumn("flow", flow.flow_steps(definitions))
    return blocks.flow_block_join(blocks.block_attributes(definitions_with_flow))


def json_path_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every question to its JSON leaves, including translations."""
    questions = definition_sections(read_definitions(spark, data_dir)).select(
        "SurveyID", "Questions"
    )
    return attributes.json_path_flatten(questions, "Questions")


def drop_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON leaves, excluding translations."""
    return attributes.drop_translations(read_definitions(spark, data_dir))


def path_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each leaf's path into its three components."""
    return (
        json_path_flatten(spark, data_dir)
        .drop("leaf_value")
        .withColumns(paths.split_path(col("path")))
    )


def collapse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaves with each question's scale labels collapsed into one attribute."""
    return attributes.collapse_labels(
        question_leaves(spark, data_dir), read_definitions(spark, data_dir)
    )


def classify_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaves with a flag for each part of the codebook that uses them."""
    return attributes.classify_paths(collapse_labels(spark, data_dir))


def setting_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the name used to group each nested setting."""
    setting_name = paths.setting_path(col("QPath"), col("ChoiceSetting")).alias(
        "setting"
    )
    settings = attributes.classify_paths(question_leaves(spark, data_dir)).filter(
        "is_setting"
    )
    return settings.select("SurveyID", "leaf_no", "QID", setting_name, "leaf_value")


def choice_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each choice leaf with its choice key and attribute name."""
    choice_leaves = attributes.choice_leaves(question_leaves(spark, data_dir))
    return choice_leaves.select(
        "SurveyID", "leaf_no", "QID", "CQID", "attribute", "leaf_value"
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all question and display texts, including sub-questions and scales, as HTML and plain text."""
    text_leaves = question_leaves(spark, data_dir).filter(
        col("path").rlike(r"\.(QuestionText(_Unsafe)?|Display)\z")
    )
    markup = col("leaf_value")
    return text_leaves.select(
        "SurveyID",
        "path",
        markup.alias("markup"),
        text.html_to_text(markup).alias("plain"),
    )


def question_attributes(
    spark: SparkSession, data_dir: str, keys: MapKeys = None
) -> DataFrame:
    """Return each question's raw top-level attributes."""
    return _expand_selected_keys(
        attributes.question_attributes(classify_paths(spark, data_dir)), keys
    )


def choice_attributes(
    spark: SparkSession, data_dir: str, keys: MapKeys = None
) -> DataFrame:
    """Return each choice's raw text and image attributes."""
    return _expand_selected_keys(
        attributes.choice_attributes(question_leaves(spark, data_dir)), keys
    )


def choice_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each question's order list, including those for deleted choices."""
    return attributes.choice_order(
        attributes.classify_paths(question_leaves(spark, data_dir))
    )


def question_settings_join(
    spark: SparkSession, data_dir: str, keys: MapKeys = None
) -> DataFrame:
    """Join questions to their nested settings."""
    leaves = materialize(classify_paths(spark, data_dir))
    questions = attributes.question_attributes(leaves)
    settings = attributes.nested_settings(leaves)
    return _expand_selected_keys(
        attributes.question_settings_join(questions, settings), keys
    )


def choice_settings_join(
    spark: SparkSession, data_dir: str, keys: MapKeys = None
) -> DataFrame:
    """Join choices to their recodes and other settings."""
    leaves = materialize(classify_paths(spark, data_dir))
    choices = attributes.choice_attributes(leaves)
    settings = attributes.choice_settings(leaves)
    return _expand_selected_keys(
        attributes.choice_settings_join(choices, settings), keys
    )


def choice_order_join(
    spark: SparkSession, data_dir: str, keys: MapKeys = None
) -> DataFrame:
    """Join choices to their display positions."""
    leaves = materialize(classify_paths(spark, data_dir))
    choices = attributes.choice_attributes(leaves)
    display_order = attributes.choice_order(leaves)
    return _expand_selected_keys(
        attributes.choice_order_join(choices, display_order), keys
    )


def question_choice_join(
    spark: SparkSession, data_dir: str, keys: MapKeys = None
) -> DataFrame:
    """Join all questions to their choices, including questions that are not in any block."""
    return _expand_selected_keys(
        attributes.build_choice_details(materialize(classify_paths(spark, data_dir))),
        keys,
    )


def block_question_join(
    spark: SparkSession, data_dir: str, keys: MapKeys = None
) -> DataFrame:
    """Join the block layout to its questions and choices."""
    layout = blocks.block_layout(read_definitions(spark, data_dir))
    return attributes.block_question_join(
        layout, question_choice_join(spark, data_dir, keys)
    )


def codebook_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate codebook row with its key and plain-text fields."""
    return codebooks.join_choices_to_layout(
        codebooks.repartition_by_definition(read_definitions(spark, data_dir))
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candidate rows, keeping the first per key in reading order."""
    return codebooks.first_per_key(
        codebook_key(spark, data_dir), ["SurveyID", "CQID"], codebooks.READING_ORDER
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final codebook without writing it."""
    return codebooks.conform_columns(first_per_key(spark, data_dir), ["SurveyID"])
