"""Response screening: run all quality checks together and assign each response a single disposition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    size,
    when,
)

from askloom.analysis.common import RESPONSE_KEYS
from askloom.analysis.quality import (
    count_grids,
    flag_careless,
    flag_grid_columns,
    group_duplicate_submissions,
    with_form_digest,
)
from askloom.operators.exports import (
    Exports,
    export_columns,
    get_latest_responses,
    is_leading_column,
)
from askloom.operators.respondents import (
    responses_with_facts,
    with_answer_row_count,
    with_label_columns,
    with_questions_answered,
)
from askloom.operators.responses import ANSWER_COLUMNS, unpivot_answers
from askloom.session import materialize_as_parquet

KEPT = "kept"

# SQL predicate for each rejection reason, in order of precedence.
REJECTION_RULES = {
    "preview": "Status = 'Preview'",
    "spam": "Status = 'Spam'",
    "unfinished": "finished IS NOT TRUE",
    "empty": "is_empty",
    "duplicate": "kept_id != ResponseID",
    "speeder": "is_speeder",
    "straightliner": "is_straightliner",
}

_RESPONSE_KEYS = ["SurveyID", "ResponseID"]


def _compute_screening_metrics(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Compute the inputs to all checks in a single pass, returning one narrow row per response."""
    responses = with_answer_row_count(
        exports, with_label_columns(exports, responses_with_facts(exports), "Status")
    )
    flagged = with_questions_answered(exports, responses).withColumn(
        "is_empty", size("question_ids") == 0
    )
    metric_cols = [
        "Status",
        "finished",
        "is_empty",
        "seconds",
        "ended_at",
        "address",
        "digest",
        "answer_rows",
    ]
    enriched = with_form_digest(exports, flagged.drop("columns")).select(
        *RESPONSE_KEYS, "labels", "codes", *metric_cols
    )
    columns = flag_grid_columns(exports, definitions).filter(
        col("in_grid") | is_leading_column()
    )
    return count_grids(exports, enriched, columns, metric_cols)


def screen_responses(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return each response's rejection `reasons`, `disposition` and number of `answer_rows`.

    Checks run independently over all responses of a survey, so a spam response still counts towards the median
    duration and may be the one retained in its duplicate group. Rows keep their `shard`. Triggers a Spark job.
    """
    metrics = materialize_as_parquet(_compute_screening_metrics(exports, definitions))
    careless_flags = flag_careless(metrics.filter("finished")).select(
        *_RESPONSE_KEYS, "is_speeder", "is_straightliner"
    )
    duplicates = group_duplicate_submissions(metrics).select(*_RESPONSE_KEYS, "kept_id")
    reasons = array_compact(
        array(
            *(
                when(expr(predicate), reason)
                for reason, predicate in REJECTION_RULES.items()
            )
        )
    )
    return (
        metrics.join(careless_flags, _RESPONSE_KEYS, "left")
        .join(duplicates, _RESPONSE_KEYS, "left")
        .select(
            *RESPONSE_KEYS,
            coalesce(get(reasons, 0), lit(KEPT)).alias("disposition"),
            reasons.alias("reasons"),
            "answer_rows",
        )
    )


def get_screened_answers(exports: Exports, screened: DataFrame) -> DataFrame:
    """Return the final answers and `disposition` for a subset of the `screen_responses` output.

    Only the selected responses are unpivoted. Run with `SHARD_JOIN_CONF` so that the dispositions are
    co-partitioned with the records' shards; otherwise the records are shuffled two more times.
    """
    responses = get_latest_responses(exports).join(
        screened.select(*RESPONSE_KEYS, "disposition"), RESPONSE_KEYS
    )
    return unpivot_answers(exports, responses, export_columns(exports)).select(
        "SurveyID", *ANSWER_COLUMNS, "disposition"
    )


def disposition_counts(screened: DataFrame) -> DataFrame:
    """Count `responses` by survey and disposition."""
    return screened.groupBy("SurveyID", "disposition").agg(
        count("*").alias("responses")
    )
