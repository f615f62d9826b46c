"""Crosstabs, association measures and scale reliability for survey questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from askloom.analysis.common import (
    QUESTION_KEYS,
    RESPONSE_KEYS,
    select_question_columns,
    total,
    with_item_parts,
)
from askloom.operators.exports import Exports
from askloom.operators.questions import is_single_choice
from askloom.operators.responses import read_answers

_QUESTION_PAIR_KEYS = ["SurveyID", "question_a", "question_b"]


def _build_contingency_tables(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return the non-empty contingency cells and marginal totals for each pair of single-choice questions.

    Pairs are generated within each response, which avoids a self-join, and are partially
    aggregated in the same task.
    """
    columns = select_question_columns(exports, definitions, is_single_choice()).filter(
        "item = '' and loop_no = ''"
    )
    coded_answers = read_answers(exports.codes_only(), columns).filter(
        "NumRespAnswer != ''"
    )
    sorted_answers = sort_array(
        collect_list(struct("question_id", "NumRespAnswer"))
    ).alias("form")

    def is_first_of_question(answer: Column, index: Column) -> Column:
        return ~answer["question_id"].eqNullSafe(get("form", index - 1)["question_id"])

    pairs = (
        coded_answers.groupBy(*RESPONSE_KEYS)
        .agg(sorted_answers)
        .select("SurveyID", F.filter("form", is_first_of_question).alias("form"))
        .select("*", posexplode_outer("form").alias("at", "a"))
        .select(
            "SurveyID",
            "a",
            explode(F.slice("form", col("at") + 2, size("form"))).alias("b"),
        )
        .select(
            "SurveyID",
            "a.question_id",
            "b.question_id",
            "a.NumRespAnswer",
            "b.NumRespAnswer",
        )
        .toDF(*_QUESTION_PAIR_KEYS, "code_a", "code_b")
    )
    cells = pairs.groupBy(pairs.columns).agg(count("*").alias("responses"))
    margins = {
        "row_total": total("responses", *_QUESTION_PAIR_KEYS, "code_a").cast("double"),
        "column_total": total("responses", *_QUESTION_PAIR_KEYS, "code_b").cast(
            "double"
        ),
        "table_total": total("responses", *_QUESTION_PAIR_KEYS).cast("double"),
    }
    expected = col("row_total") * col("column_total") / col("table_total")
    return (
        cells.repartition(*_QUESTION_PAIR_KEYS)
        .withColumns(margins)
        .withColumn("expected", expected)
    )


def build_question_crosstabs(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Count responses by code pair for every pair of single-choice questions."""
    cells = _build_contingency_tables(exports, definitions).withColumn(
        "row_share", col("responses") / col("row_total")
    )
    return cells.select(
        *_QUESTION_PAIR_KEYS, "code_a", "code_b", "responses", "row_share", "expected"
    )


def compute_question_associations(
    exports: Exports, definitions: DataFrame
) -> DataFrame:
    """Compute chi-square and Cramer's V for every pair of single-choice questions where both answers vary."""
    responses, expected, rows, columns = (
        col(name) for name in ("responses", "expected", "rows", "columns")
    )
    # Proportions within a row or column sum to 1, so their overall sum is the number of rows or columns.
    tables = (
        _build_contingency_tables(exports, definitions)
        .groupBy(*_QUESTION_PAIR_KEYS)
        .agg(
            F.sum(responses).alias("responses"),
            F.round(F.sum(responses / col("row_total"))).cast("bigint").alias("rows"),
            F.round(F.sum(responses / col("column_total")))
            .cast("bigint")
            .alias("columns"),
            F.sum((responses - expected) ** 2 / expected).alias("of_filled_cells"),
            F.sum(col("row_total") * col("column_total")).alias("filled_margins"),
        )
    )
    # Empty cells contribute their expected counts: the table total minus the expected counts of non-empty cells.
    empty_cell_contribution = (
        greatest(responses**2 - col("filled_margins"), lit(0.0)) / responses
    )
    chi_square = col("of_filled_cells") + empty_cell_contribution
    return tables.filter((rows > 1) & (columns > 1)).select(
        *_QUESTION_PAIR_KEYS,
        responses,
        ((rows - 1) * (columns - 1)).alias("degrees"),
        chi_square.alias("chi_square"),
        least(
            sqrt(chi_square / (responses * (least(rows, columns) - 1))), lit(1.0)
        ).alias("cramers_v"),
    )


def compute_scale_reliability(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Compute Cronbach's alpha for each matrix question, using only responses that rated all its statements."""
    k = col("statements")
    value = col("value")
    variance = col("variance")
    matrix_columns = select_question_columns(
        exports, definitions, col("QuestionType") == "Matrix"
    ).filter("loop_no = ''")
    statement_count = count("*").over(Window.partitionBy(*QUESTION_KEYS))
    columns = (
        with_item_parts(matrix_columns, "-[0-9]+")
        .withColumn("statements", statement_count)
        .filter(k > 1)
    )
    ratings = read_answers(exports, columns).dropna(
        subset=["num_value", "TxtRespAnswer"]
    )
    ordered_ratings = sort_array(collect_list(struct("QRecode", "num_value")))[
        "num_value"
    ]
    # Append each response's total score as an extra series to compute all variances in one pass.
    series = (
        ratings.groupBy(*RESPONSE_KEYS, "question_id", k)
        .agg(ordered_ratings.alias("values"), F.sum("num_value").alias("total"))
        .filter(size("values") == k)
        .select(
            *QUESTION_KEYS,
            k,
            posexplode(array_append("values", col("total"))).alias("series", "value"),
        )
    )
    variances = series.groupBy(*QUESTION_KEYS, k, "series").agg(
        count("*").alias("responses"),
        when(F.min(value) < F.max(value), var_samp(value))
        .otherwise(0.0)
        .alias("variance"),
    )
    is_total = col("series") == k
    variance_ratio = try_divide(
        F.sum(when(~is_total, variance)), F.max(when(is_total, variance))
    )
    alpha = (k / (k - 1) * (1 - variance_ratio)).alias("alpha")
    return (
        variances.filter("responses > 1")
        .groupBy(*QUESTION_KEYS, k, "responses")
        .agg(alpha)
    )
