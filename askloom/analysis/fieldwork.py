"""Fieldwork metrics: response volume, panel reach, NPS trends, completion time and drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_prepend,
    asc_nulls_last,
    col,
    count_if,
    date_add,
    datediff,
    dense_rank,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from askloom.analysis.common import (
    QUESTION_KEYS,
    select_question_columns,
    net_promoter_score,
    promoter_counts,
)
from askloom.functions.cells import format_month, parse_scale_point
from askloom.operators.exports import Exports
from askloom.operators.respondents import (
    answered_columns,
    question_columns,
    responses_with_facts,
    with_column_list,
)
from askloom.operators.responses import unpivot_answers, has_cell

_PERCENTILES = (50, 90, 99)


def _get_ordered_question_columns(exports: Exports) -> DataFrame:
    """Return the question columns with `place`, their question's 1-based position in the export."""
    first_column = F.min("column_no").over(Window.partitionBy(*QUESTION_KEYS))
    position_window = Window.partitionBy("SurveyID").orderBy(
        asc_nulls_last("first_column"), "question_id"
    )
    columns = (
        question_columns(exports)
        .repartition("SurveyID")
        .withColumn("first_column", first_column)
    )
    return columns.withColumn("place", dense_rank().over(position_window))


def _count_progress_by_position(exports: Exports, columns: DataFrame) -> DataFrame:
    """Count the responses that answered, ended or dropped off at each question position of each survey."""
    is_finished = col("finished").eqNullSafe(True)
    is_end = col("event") == 0
    last_position = when(is_finished, array_max("columns.place")).otherwise(
        zeroifnull(array_max("places"))
    )
    events = (
        with_column_list(exports, responses_with_facts(exports), columns, "place")
        .withColumn("places", array_distinct(answered_columns(exports)["place"]))
        .withColumns(
            {
                "furthest": last_position,
                "has_labels": isnotnull("labels"),
                "has_codes": isnotnull("codes"),
            }
        )
        .select(
            "*",
            posexplode(array_prepend("places", col("furthest"))).alias(
                "event", "place"
            ),
        )
    )
    return events.groupBy("SurveyID", "place").agg(
        count_if(~is_end).alias("answered"),
        count_if(is_end).alias("ended"),
        count_if(is_end & ~is_finished).alias("stopped"),
        F.max("has_labels").alias("has_labels"),
        F.max("has_codes").alias("has_codes"),
    )


def question_funnel(exports: Exports) -> DataFrame:
    """Count the responses that reached, answered and dropped off after each question, in export order.

    Each response is counted once, at the last position it reached. A reverse cumulative sum then
    gives the number that reached each position, without a row for every question a response passed.
    """
    survey_window = Window.partitionBy("SurveyID")
    columns = _get_ordered_question_columns(exports)
    questions = columns.groupBy(*QUESTION_KEYS, "place").agg(
        *(F.max(name).alias(name) for name in ("label_at", "code_at"))
    )
    funnel = (
        questions.join(
            _count_progress_by_position(exports, columns), ["SurveyID", "place"], "full"
        )
        .fillna(0, ["answered", "ended", "stopped"])
        .withColumn(
            "reached", F.sum("ended").over(survey_window.orderBy(desc("place")))
        )
        .withColumn(
            "was_asked",
            has_cell(
                F.max("has_labels").over(survey_window),
                F.max("has_codes").over(survey_window),
            ),
        )
    )
    return funnel.filter("was_asked").select(
        *QUESTION_KEYS,
        row_number().over(survey_window.orderBy("place")).alias("step"),
        "reached",
        "answered",
        "stopped",
        try_divide(col("reached") - col("answered"), "reached").alias("skip_rate"),
    )


def compute_fieldwork_progress(facts: DataFrame) -> DataFrame:
    """Compute daily response counts and running totals per survey, filling date gaps with zero counts."""
    day = col("day")
    survey_window = Window.partitionBy("SurveyID")
    gap_days = zeroifnull(datediff(lead(day).over(survey_window.orderBy(day)), day) - 1)
    counts = (
        when(col("later") == 0, col(name)).otherwise(0).alias(name)
        for name in ("responses", "completes")
    )
    daily_window = survey_window.orderBy("end_day")
    return (
        facts.groupBy("SurveyID", col("ended_at").cast("date").alias("day"))
        .agg(F.count("*").alias("responses"), count_if("finished").alias("completes"))
        .dropna(subset="day")
        .withColumn("idle_days", gap_days)
        .withColumn("later", explode(sequence(lit(0), "idle_days")))
        .select("SurveyID", date_add(day, "later").alias("end_day"), *counts)
        .withColumn("running_completes", F.sum("completes").over(daily_window))
        .withColumn(
            "last_7_days",
            F.sum("responses").over(daily_window.rowsBetween(-6, Window.currentRow)),
        )
    )


def compute_nps_trend(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Compute the monthly and cumulative Net Promoter Score of every 0-to-10 recommendation question."""
    columns = select_question_columns(
        exports, definitions, col("Selector") == "NPS"
    ).filter("item = ''")
    scores = unpivot_answers(exports, responses_with_facts(exports), columns).select(
        *QUESTION_KEYS,
        format_month(col("ended_at")).alias("end_month"),
        parse_scale_point(col("raw_code"), 0, 10).alias("given"),
    )
    monthly_counts = (
        scores.dropna()
        .groupBy(*QUESTION_KEYS, "end_month")
        .agg(F.count("*").alias("answers"), *promoter_counts(col("given")))
    )
    counts = [col(name) for name in ("promoters", "detractors", "answers")]
    cumulative_window = Window.partitionBy(*QUESTION_KEYS).orderBy("end_month")
    return monthly_counts.withColumns(
        {
            "score": net_promoter_score(*counts),
            "score_to_date": net_promoter_score(
                *(F.sum(count).over(cumulative_window) for count in counts)
            ),
        }
    )


def estimate_panel_reach(facts: DataFrame) -> DataFrame:
    """Count responses and estimate distinct panel members (about 1% error) per month, per year and for 'all'.

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    panel_responses = facts.select(
        format_month(col("ended_at")).alias("month"), "panel_ref"
    ).dropna()
    sketch = hll_sketch_agg("panel_ref", 15).alias("sketch")
    monthly_sketches = panel_responses.groupBy("month").agg(
        F.count("*").alias("responses"), sketch
    )
    periods = monthly_sketches.withColumn(
        "period", explode(array("month", substring("month", 1, 4), lit("all")))
    )
    return periods.groupBy("period").agg(
        F.sum("responses").alias("responses"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("members"),
    )


def estimate_duration_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate duration percentiles (seconds) of finished responses, per survey and for '(all)', with 0.01% rank error."""
    finished_responses = facts.filter("finished and seconds is not null")
    quantiles = percentile_approx(
        "seconds", [percent / 100 for percent in _PERCENTILES], 10_000
    )
    percentile_cols = (
        quantiles[index].alias(f"p{percent}")
        for index, percent in enumerate(_PERCENTILES)
    )
    return (
        finished_responses.rollup("SurveyID")
        .agg(F.count("*").alias("responses"), *percentile_cols)
        .fillna("(all)", "SurveyID")
    )
