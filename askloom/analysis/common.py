"""Transformations and aggregates shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    regexp_extract,
    try_divide,
)

from askloom.operators.exports import Exports
from askloom.operators.questions import question_settings
from askloom.operators.respondents import question_columns
from askloom.operators.responses import read_answers

QUESTION_KEYS = ["SurveyID", "question_id"]
# Each response belongs to one shard, so grouping by any superset of these columns needs no shuffle.
RESPONSE_KEYS = ["SurveyID", "shard", "ResponseID"]


def key_by_question_id(questions: DataFrame) -> DataFrame:
    """Rename `QID` to `question_id` to match the join key used by answers."""
    return questions.withColumnRenamed("QID", "question_id")


def select_question_columns(
    exports: Exports, definitions: DataFrame, condition: Column, *settings: Column | str
) -> DataFrame:
    """Return the export columns of the questions whose `question_settings` satisfy `condition`."""
    questions = (
        question_settings(definitions)
        .filter(condition)
        .select("SurveyID", "QID", *settings)
    )
    return question_columns(exports).join(key_by_question_id(questions), QUESTION_KEYS)


def with_item_parts(columns: DataFrame, pattern: str, *group_names: str) -> DataFrame:
    """Keep the export columns whose `item` fully matches `pattern`, and extract its groups as `group_names`."""
    anchored_pattern = rf"\A{pattern}\z"
    parts = {
        name: regexp_extract("item", anchored_pattern, group)
        for group, name in enumerate(group_names, start=1)
    }
    return columns.filter(col("item").rlike(anchored_pattern)).withColumns(parts)


def get_labelled_answers(exports: Exports, columns: DataFrame) -> DataFrame:
    """Return the final answers in the given export columns, excluding those with a null label."""
    return read_answers(exports, columns).filter(isnotnull("TxtRespAnswer"))


def count_with_respondents(
    answers: DataFrame, keys: Sequence[str], count_alias: str
) -> DataFrame:
    """Count rows and distinct `respondents` per key. No response spans shards, so per-shard counts are additive."""
    shard_counts = answers.groupBy(*keys, "shard").agg(
        F.count("*").alias("rows"), count_distinct("ResponseID").alias("ids")
    )
    return shard_counts.groupBy(*keys).agg(
        F.sum("rows").alias(count_alias), F.sum("ids").alias("respondents")
    )


def total(count: Column | str, *partition_cols: str) -> Column:
    """Sum `count` over a window partitioned by `partition_cols`."""
    return F.sum(count).over(Window.partitionBy(*partition_cols))


def share(count: str, *partition_cols: str) -> Column:
    """Return `count` as a fraction of its window `total`, or null if the total is 0."""
    return try_divide(count, total(count, *partition_cols)).alias("share")


def net_promoter_score(
    promoters: Column, detractors: Column, answers: Column
) -> Column:
    """Return promoters minus detractors as a percentage of all answers to a 0-to-10 question."""
    return 100 * (promoters - detractors) / answers


def promoter_counts(score: Column) -> list[Column]:
    """Return aggregates that count `promoters` (score 9 or 10) and `detractors` (score 6 or less)."""
    return [
        count_if(score >= 9).alias("promoters"),
        count_if(score <= 6).alias("detractors"),
    ]
