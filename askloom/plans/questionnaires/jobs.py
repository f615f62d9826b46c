"""Jobs on `survey_definitions` and `definition_refetches`, which store questionnaires as JSON."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from askloom.models import harmonise
from askloom.operators import attributes, blocks, codebooks, flow, logic, questions
from askloom.operators.batches import DEFAULT_BATCHES, split_batches, as_single_batch
from askloom.operators.definitions import (
    get_latest_definitions,
    filter_readable_definitions,
    parse_readable_sections,
    unreadable_definitions,
)
from askloom.plans.inputs import (
    DEFAULT_TRAINING_CUTOFF,
    read_definitions,
    read_fetches,
    read_judgements,
    read_versions,
)
from askloom.session import materialize, resolve_output_dir
from askloom.sinks.batched import BatchedTable
from askloom.sinks.tables import write_in_background, write_table
from askloom.sources.tables import read_table

# Question-level JSON objects that map each choice id to a setting.
CHOICE_SETTINGS = [
    "RecodeValues",
    "VariableNaming",
    "ChoiceDataExportTags",
    "AnalyzeChoices",
]

_FETCH_SCHEMA = "SurveyID string, fetched_at timestamp_ntz, fetch_id bigint"


def codebook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    survey_id: str | None = None,
) -> DataFrame:
    """Flatten questionnaires to one row per choice (or question without choices), with the answers' join key.

    Processes one survey or all. Writes `codebook`, and records unreadable input in `unreadable_definitions`.
    """
    fetches = read_table(spark, data_dir, "survey_definitions", survey_id)
    job_dir = resolve_output_dir(spark, output_dir, "codebook")
    with write_in_background(
        unreadable_definitions(fetches), f"{job_dir}/unreadable_definitions"
    ):
        return write_table(
            codebooks.codebook(filter_readable_definitions(fetches)),
            f"{job_dir}/codebook",
        )


def codebook_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the codebook from each survey's latest readable questionnaire.

    Loads the initial fetches into `current_codebook`, then merges the refetches in batches, and
    records both in `merged_fetches`. Each survey is replaced in full or not at all. Rerun with the
    same `output_dir` to resume or to merge new fetches.
    """
    job_dir = resolve_output_dir(spark, output_dir, "codebook_upsert")
    merged_fetches = BatchedTable(spark, f"{job_dir}/merged_fetches", _FETCH_SCHEMA)
    codebook_table = BatchedTable(
        spark,
        f"{job_dir}/current_codebook",
        codebooks.VERSIONED_CODEBOOK_SCHEMA,
        codebooks.merge_codebooks,
    )
    new_fetches = merged_fetches.not_yet_stored(read_fetches(spark, data_dir))
    initial_batches = as_single_batch(
        new_fetches.filter("fetch_id is null"), "SurveyID", "fetched_at"
    )
    for batch, fetches in initial_batches + split_batches(
        new_fetches.filter("fetch_id is not null"), "fetch_id", batches
    ):
        codebook_table.add(
            batch,
            codebooks.versioned_codebook(materialize(get_latest_definitions(fetches))),
            merged=True,
        )
        merged_fetches.add(batch, fetches)
    return codebook_table.read().dropna(subset="CQID").drop("fetch_id")


def codebook_all_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the codebook with a column for every attribute and setting found in any questionnaire.

    Has the same rows as the codebook. Nested settings are named by path, as in
    `Validation_Settings_ForceResponse`, and choice columns are prefixed with `Choice_`. Writes
    `unfiltered_codebook`.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'codebook_all_attributes')}/unfiltered_codebook"
    return write_table(
        attributes.unfiltered_codebook(read_definitions(spark, data_dir)), path
    )


def codebook_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions and choices that each new version added, removed, reworded or moved.

    Returns one row per version and key that differs from the previous version. Versions are a survey's
    readable fetches in time order. Text is compared without markup, so formatting changes are ignored.
    """
    return codebooks.codebook_changes(read_versions(spark, data_dir))


def definition_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report issues that cause codebook rows to be dropped or merged. Writes `definition_issues`.

    `issue` is 'unreadable', 'unplaced_question', 'repeated_question', 'unknown_question',
    'incomplete_block', 'unknown_block' or 'repeated_tag', and `subject` is the offending id or tag.
    """
    issues = logic.definition_issues(read_table(spark, data_dir, "survey_definitions"))
    return write_table(
        issues,
        f"{resolve_output_dir(spark, output_dir, 'definition_validation')}/definition_issues",
    )


def question_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every question's JSON leaf values by dotted path, excluding translations, for ad hoc queries.

    `leaf_no` preserves document order within a survey. An array is treated as a single value and
    serialised as JSON.
    """
    return attributes.question_leaves(read_definitions(spark, data_dir))


def question_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's text with markup stripped.

    Uses `QuestionText_Unsafe`, falling back to `QuestionText` when it is missing.
    """
    return questions.question_texts(read_definitions(spark, data_dir))


def question_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every choice with its key, text, image, variable name and display position.

    Choices of sub-questions are included. `ChoiceOrder_y` and `CRecode` are null for choices missing
    from the question's order list.
    """
    return questions.question_choices(
        codebooks.repartition_by_definition(read_definitions(spark, data_dir))
    )


def question_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's type, scale labels, validation rules and first sub-question.

    Returns one row per question, whether or not it appears in a block. Values are raw strings.
    """
    return questions.question_settings(read_definitions(spark, data_dir))


def choice_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recodes, variable names, export tags and analysis flags by choice key.

    A setting with a composite id, such as '1-2', is assigned to the question's key. Settings of deleted
    choices are retained.
    """
    classified_leaves = attributes.classify_paths(question_leaves(spark, data_dir))
    return attributes.expand_map_columns(
        attributes.choice_settings(classified_leaves), choice_settings=CHOICE_SETTINGS
    )


def answer_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the answer scales of matrix and side-by-side questions, which the codebook omits.

    Returns one row per value of a scale point, markup included. `AnswerSort` follows document order,
    not display order.
    """
    return attributes.answer_scale(question_leaves(spark, data_dir))


def block_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions and page breaks of every block, with the block's position in the flow.

    A block referenced twice in the flow appears twice. `FlowSort` is null for blocks that are
    unreferenced or referenced only within a branch.
    """
    fetches = read_table(spark, data_dir, "survey_definitions")
    return blocks.block_layout(parse_readable_sections(fetches, "Blocks", "SurveyFlow"))


def flow_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each survey's top-level flow elements with the embedded fields they set.

    An element that sets fields produces one row per field with a name and a type; any other element
    produces a single row.
    """
    return flow.flow_outline(read_definitions(spark, data_dir))


def flow_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each survey's full flow, including elements nested under branches and randomisers.

    `flow_path` is the element's path in the tree, such as '2.0.1'. `is_conditional` flags elements
    under a branch, which some respondents never see.
    """
    return flow.flow_tree(read_definitions(spark, data_dir))


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions and choices translated into each of a survey's languages.

    A text counts as translated if its translation is a non-empty string. Surveys without
    translations produce no rows.
    """
    return questions.translation_coverage(read_definitions(spark, data_dir))


def carried_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the choices carried forward from other questions, directly or transitively.

    `hops` is 1 for the direct source. Traversal continues through questions with no choices of their
    own, and stops when it detects a cycle.
    """
    return logic.carried_choices(read_definitions(spark, data_dir))


def question_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each question's transitive dependencies, to show what deleting a question would break.

    `hops` is the shortest path length. A question in a cycle depends on itself, and `is_known` is false
    for a reference to a question that no longer exists.
    """
    return logic.question_dependencies(read_definitions(spark, data_dir))


def harmonised_questions(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime | None = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Assign question and choice ids that are stable across surveys and rewordings, for trend analysis.

    Returns one row per choice (or question without choices) per version, with its `question_group` and
    `choice_group`. Paraphrases are learned from `question_judgements` recorded before `training_cutoff`, if
    that table exists. `askloom.models.harmonise.describe_groups` formats the result for manual review.
    """
    judgements = read_judgements(spark, data_dir, training_cutoff)
    return harmonise.build_question_groups(read_versions(spark, data_dir), judgements)
