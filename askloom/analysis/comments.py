"""Analysis of free-text answers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    row_number,
)

from askloom.analysis.common import QUESTION_KEYS, get_labelled_answers
from askloom.functions.text import lower_and_trim, words
from askloom.operators.exports import Exports, export_columns


def typed_answers(exports: Exports) -> DataFrame:
    """Return one row per non-empty free-text answer, with its `text`."""
    answers = get_labelled_answers(
        exports.labels_only(),
        export_columns(exports).filter(col("item").endswith("TEXT")),
    )
    return answers.select(
        "SurveyID",
        "ResponseID",
        "QRecode",
        "question_id",
        col("TxtRespAnswer").alias("text"),
    )


def get_top_terms(
    text_answers: DataFrame, top_n: int = 10, min_length: int = 4
) -> DataFrame:
    """Return each question's `top_n` terms, ranked by the number of answers that contain them."""
    terms = text_answers.select(
        *QUESTION_KEYS,
        explode(array_distinct(words(col("text"), min_length))).alias("term"),
    )
    counts = terms.groupBy(*QUESTION_KEYS, "term").agg(count("*").alias("answers"))
    rank = row_number().over(
        Window.partitionBy(*QUESTION_KEYS).orderBy(desc("answers"), "term")
    )
    return counts.select(
        *QUESTION_KEYS, rank.alias("term_rank"), "term", "answers"
    ).filter(col("term_rank") <= top_n)


def find_frequent_replies(
    text_answers: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the replies that make up at least `min_share` of all free-text answers.

    Most replies are unique, so exact counts would shuffle nearly all the text. Each task builds a
    frequent-items sketch instead, with an error below a tenth of `min_share`. Replies that miss
    the threshold by less than twice that error may also be returned.
    """
    replies = text_answers.select(lower_and_trim(col("text")).alias("reply")).filter(
        "reply != ''"
    )
    top_k = math.ceil(1.25 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    sketch = expr(f"approx_top_k(reply, {top_k}, {max_items_tracked})")
    top_replies = replies.agg(sketch.alias("top"), count("*").alias("total"))
    reply_counts = top_replies.select(
        "total", inline("top").alias("reply", "occurrences")
    )
    return reply_counts.filter(
        col("occurrences") >= 0.9 * min_share * col("total")
    ).drop("total")
