"""Join answers to their codebook entries and survey definition versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    substring_index,
    when,
)

from askloom.analysis.common import (
    QUESTION_KEYS,
    key_by_question_id,
    count_with_respondents,
)
from askloom.functions.cells import format_hour
from askloom.functions.text import normalise_wording
from askloom.operators.exports import Exports, get_latest_responses
from askloom.operators.questions import (
    WORDING_SCHEMA,
    explode_questions,
    question_texts,
    wording,
)
from askloom.operators.respondents import (
    question_columns,
    responses_with_facts,
    with_questions_answered,
)
from askloom.operators.responses import read_answers
from askloom.operators.scaling import lookup_join, with_running_max
from askloom.session import materialize

_DESCRIPTION_COLUMNS = ["BlockDescription", "QuestionText", "QuestionType", "Display"]


def join_answers_to_codebook(exports: Exports, codebook: DataFrame) -> DataFrame:
    """Enrich each non-empty answer with the block, wording and choice text of its codebook row, if any.

    An answer's key is its column's key, optionally followed by a code. Each column therefore carries a
    small map of candidate codebook rows, and answers are matched by map lookup to avoid shuffling them.
    """
    column_keys = array_distinct(array("CQID", substring_index("CQID", "-", 1)))
    candidates = (
        codebook.withColumn("column_key", explode(column_keys))
        .groupBy("SurveyID", "column_key")
        .agg(
            map_from_entries(
                collect_list(struct("CQID", struct(*_DESCRIPTION_COLUMNS)))
            ).alias("candidates")
        )
    )
    columns = question_columns(exports).join(
        candidates, ["SurveyID", "column_key"], "left"
    )
    answers = (
        read_answers(exports, columns)
        .filter("answered")
        .withColumn("entry", col("candidates")[col("CQID")])
    )
    return answers.select(
        "SurveyID",
        "ResponseID",
        "QRecode",
        "CQID",
        "NumRespAnswer",
        "TxtRespAnswer",
        isnotnull("entry").alias("matched"),
        "entry.*",
    )


def find_unmatched_answer_keys(exports: Exports, codebook: DataFrame) -> DataFrame:
    """Find the keys of non-empty answers that are missing from the codebook, each with the likely `reason`."""
    answer_key = col("CQID")
    question_id = col("question_id")
    answers = read_answers(exports, question_columns(exports)).filter("answered")
    key_counts = count_with_respondents(answers, [*QUESTION_KEYS, "CQID"], "cells")
    codebook_keys = codebook.groupBy("SurveyID").agg(
        collect_set("QID").alias("questions"), collect_set(answer_key).alias("keys")
    )
    reason = (
        when(isnull("keys"), "no_codebook")
        .when(~array_contains("questions", question_id), "unknown_question")
        .when(answer_key == question_id, "bare_key")
        .when(answer_key.endswith("-") | answer_key.endswith("-nan"), "no_code")
        .otherwise("unknown_choice")
    )
    unmatched = lookup_join(key_counts, codebook_keys, ["SurveyID"], "left").filter(
        isnull("keys") | ~array_contains("keys", answer_key)
    )
    return unmatched.select(
        *QUESTION_KEYS, answer_key, reason.alias("reason"), "cells", "respondents"
    )


def build_question_bank(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return the pairs of normalised wording and question type used in multiple surveys, with answer counts."""
    questions = explode_questions(
        definitions, f"{WORDING_SCHEMA}, QuestionType string"
    ).select(
        "SurveyID",
        "QID",
        normalise_wording(wording(col("question"))).alias("wording"),
        "question.QuestionType",
    )
    responses = with_questions_answered(exports, get_latest_responses(exports))
    answer_counts = (
        responses.withColumn("question_id", explode_outer("question_ids"))
        .groupBy(*QUESTION_KEYS)
        .count()
    )
    wording_stats = (
        key_by_question_id(questions)
        .join(answer_counts, QUESTION_KEYS, "left")
        .groupBy("wording", "QuestionType")
        .agg(
            count_distinct("SurveyID").alias("surveys"),
            count("*").alias("questions"),
            F.min("SurveyID").alias("first_survey"),
            coalesce(F.sum("count"), lit(0)).alias("answers"),
        )
    )
    return wording_stats.filter(
        "surveys > 1 and wording != '' and QuestionType is not null"
    )


def with_version(
    responses: DataFrame, versions: DataFrame, if_none: int = 1
) -> DataFrame:
    """Add `version_no`: the latest of a survey's `definition_versions` fetched at or before a row's `started_at`.

    This is an as-of join that unions a survey's fetches and responses into one timeline. Rows that
    started before the first fetch, or have a null start time, default to version `if_none`.
    """
    start_events = responses.withColumns(
        {"version_no": lit(0), "is_response": lit(True)}
    )
    fetch_events = versions.select(
        "SurveyID", col("fetched_at").alias("started_at"), "version_no"
    )
    timeline = materialize(
        start_events.unionByName(fetch_events, allowMissingColumns=True)
    )
    timestamped_events = timeline.dropna(subset="started_at")
    order_by = ["started_at", desc("version_no")]
    versioned = with_running_max(
        timestamped_events,
        ["SurveyID"],
        format_hour(col("started_at")),
        order_by,
        "version_no",
    )
    versioned = (
        versioned.unionByName(timeline.filter("started_at is null"))
        .filter("is_response")
        .drop("is_response")
    )
    return versioned.withColumn("version_no", greatest("version_no", lit(if_none)))


def wording_at_response(exports: Exports, versions: DataFrame) -> DataFrame:
    """Count responses per question and the `definition_versions` wording in effect when they started.

    Version 0 means that no version matched.
    """
    responses = with_questions_answered(exports, responses_with_facts(exports))
    versioned = with_version(
        responses.select("SurveyID", "started_at", "question_ids"), versions, if_none=0
    )
    join_keys = ["SurveyID", "version_no", "question_id"]
    counts = (
        versioned.withColumn("question_id", explode("question_ids"))
        .groupBy(*join_keys)
        .agg(count("*").alias("responses"))
    )
    texts = key_by_question_id(
        question_texts(versions.select("SurveyID", "version_no", "body"))
    )
    return counts.join(texts, join_keys, "left").select(
        *join_keys, "QuestionText", "responses"
    )
