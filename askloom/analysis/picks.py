"""Decode answers into selected choices (picks) for key repair, routing validation and trend reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from askloom.analysis.common import (
    QUESTION_KEYS,
    RESPONSE_KEYS,
    key_by_question_id,
    share,
    total,
)
from askloom.analysis.linking import with_version
from askloom.functions.cells import format_quarter
from askloom.functions.documents import (
    extract_nested_objects,
    parse,
    variant_string_or_null,
)
from askloom.functions.headers import position_of
from askloom.functions.text import html_to_text
from askloom.operators.exports import Exports, get_latest_responses
from askloom.operators.questions import (
    display_markup,
    exported_codes,
    is_single_choice,
    explode_questions,
)
from askloom.operators.respondents import question_columns, responses_with_facts
from askloom.operators.responses import unpivot_answers
from askloom.operators.scaling import bloom_prefilter
from askloom.session import materialize_as_parquet

_QUESTION_SCHEMA = (
    "QuestionType string, Selector string, Choices map<string,string>, RecodeValues map<string,string>, "
    "AdditionalQuestions map<string,string>, DisplayLogic string, "
    "Validation struct<Settings: struct<ForceResponse: string>>"
)
_CHOICE_LOCATOR = r"\Aq://([^/]+)/SelectableChoice/([^/]+)\z"
_ITEM_KEYS = ["SurveyID", "version_no", "QID", "CQID"]


def _get_column_metadata(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return the question columns with their question's definition fields and the choice each column represents."""
    # `inline` blocks predicate pushdown. Without it, Spark would reparse the question for each field in a filter.
    questions = key_by_question_id(
        explode_questions(definitions, _QUESTION_SCHEMA)
    ).select(*QUESTION_KEYS, inline(array("question")))
    choices = questions.withColumns(
        {
            "choice_ids": coalesce(map_keys("Choices"), array()),
            "choice_codes": exported_codes(map_keys("Choices"), col("RecodeValues")),
            "choice_texts": transform(
                map_values("Choices"),
                lambda choice: html_to_text(display_markup(choice)),
            ),
        }
    ).withColumn(
        "coded_texts",
        zip_with("choice_codes", "choice_texts", lambda code, text: array(code, text)),
    )

    question_id = col("question_id")
    sub_id, choice_id = (
        regexp_extract("item", r"\A(?:#([0-9]+))?-([0-9]+)", group) for group in (1, 2)
    )
    sub_question = parse(
        col("AdditionalQuestions")[sub_id], "Choices map<string,string>"
    )
    sub_question_key = concat(question_id, lit("#"), sub_id, lit("-"), choice_id)
    key = (
        when(
            sub_id != "",
            when(
                map_contains_key(sub_question["Choices"], choice_id), sub_question_key
            ),
        )
        .when(array_size("choice_ids") == 0, question_id)
        .when(
            array_contains("choice_ids", choice_id),
            concat_ws("-", question_id, choice_id),
        )
    )
    keyed_columns = (
        question_columns(exports)
        .join(choices, QUESTION_KEYS, "left")
        .withColumn("own_key", key)
    )
    return keyed_columns.withColumn(
        "own_option", when(col("own_key") != question_id, choice_id)
    )


def _decode_picks() -> Column:
    """Decode an answer in a `_get_column_metadata` column into structs of `code`, `option_id` and `repaired_key`."""
    has_choice_codes = (
        (col("item") == "") & (array_size("choice_ids") > 0) & isnotnull("raw_code")
    )

    def resolve_choice(code: Column) -> Column:
        label_match_index = position_of("coded_texts", array(code, "TxtRespAnswer"))
        option_id = get(
            "choice_ids", coalesce(label_match_index, position_of("choice_codes", code))
        )
        return struct(code, option_id, concat("question_id", lit("-"), option_id))

    picks_schema = (
        "array<struct<code: string, option_id: string, repaired_key: string>>"
    )
    picks_from_codes = transform(
        array_distinct(split("raw_code", ",")), resolve_choice
    ).cast(picks_schema)
    picks_from_column = array(struct("raw_code", "own_option", "own_key")).cast(
        picks_schema
    )
    return when(has_choice_codes, picks_from_codes).when(
        col("answered"), picks_from_column
    )


def repaired_answer_keys(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return each non-empty answer with `repaired_key`, its key according to the survey definition.

    The original key is built from the exported code, so it matches no codebook row, or the wrong one,
    when choices were recoded, labels equal their codes or a question has sub-questions. Choices that
    share a code are disambiguated by label, falling back to the first. An answer with multiple codes
    yields one row per code. The repaired key and `option_id` are null if no choice matches.
    """
    answers = unpivot_answers(
        exports,
        get_latest_responses(exports),
        _get_column_metadata(exports, definitions),
    )
    return answers.select(
        "SurveyID",
        "ResponseID",
        "QRecode",
        "question_id",
        "TxtRespAnswer",
        "CQID",
        inline(_decode_picks()),
    )


def _parse_display_conditions(display_logic: Column) -> Column:
    """Parse display logic into choices (`source` question and `key`). Selecting any of them shows the question."""

    def get_selected_locator(condition: Column) -> Column:
        return when(
            variant_string_or_null(condition["Operator"]) == "Selected",
            variant_string_or_null(condition["ChoiceLocator"]),
        )

    def parse_locator(locator: Column) -> Column:
        source = regexp_extract(locator, _CHOICE_LOCATOR, 1)
        return struct(
            source.alias("source"),
            regexp_replace(locator, _CHOICE_LOCATOR, "$1-$2").alias("key"),
        )

    locators = F.filter(
        transform(extract_nested_objects(display_logic), get_selected_locator),
        lambda locator: locator.rlike(_CHOICE_LOCATOR),
    )
    return transform(locators, parse_locator)


def routing_check(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return the `shown` and `answered` flags and any routing `violation` for each response and question.

    A response's cells are aggregated within their partition, so only its two export records are shuffled.
    """
    is_required = col("Validation.Settings.ForceResponse").eqNullSafe("ON")
    rules = {
        "conditions": _parse_display_conditions(col("DisplayLogic")),
        "required": is_required,
    }
    columns = (
        _get_column_metadata(exports, definitions)
        .dropna(subset="choice_ids")
        .withColumns(rules)
    )
    cells = unpivot_answers(exports, responses_with_facts(exports), columns).withColumn(
        "picks", _decode_picks()
    )
    is_missing_code = col("answered") & isnull("raw_code")
    responses = cells.groupBy(*RESPONSE_KEYS, "finished").agg(
        collect_set(struct("question_id", *rules)).alias("questions"),
        collect_set(when(col("answered"), col("question_id"))).alias("given"),
        collect_set(when(is_missing_code, col("question_id"))).alias("uncoded"),
        array_compact(flatten(collect_list("picks.repaired_key"))).alias("picked"),
    )
    is_condition_met = (size("conditions") == 0) | arrays_overlap(
        "conditions.key", "picked"
    )
    is_shown = when(is_condition_met, True).when(
        ~arrays_overlap("conditions.source", "uncoded"), False
    )
    response_questions = responses.select("*", inline("questions"))
    response_questions = response_questions.withColumns(
        {"shown": is_shown, "answered": array_contains("given", col("question_id"))}
    )
    violation = when(expr("answered AND NOT shown"), "answered_hidden").when(
        expr("shown AND NOT answered AND required AND finished"), "skipped_required"
    )
    return response_questions.select(
        "SurveyID",
        "ResponseID",
        "question_id",
        "shown",
        "answered",
        violation.alias("violation"),
    )


def get_single_choice_columns(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return single-choice question columns with the metadata needed to decode their picks. Triggers a Spark job."""
    exported_definitions = bloom_prefilter(definitions, exports.headers, ["SurveyID"])
    columns = _get_column_metadata(exports, exported_definitions).filter(
        is_single_choice()
    )
    choice_cols = ["choice_ids", "choice_codes", "coded_texts", "own_key", "own_option"]
    return materialize_as_parquet(
        columns.select(*question_columns(exports).columns, *choice_cols)
    )


def count_quarterly_picks(
    exports: Exports, columns: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count each pick in the columns from `get_single_choice_columns`, by version and quarter. Triggers a Spark job.

    Start times matter only for surveys with multiple versions. All other picks are pre-aggregated per shard.
    """
    revised_surveys = versions.filter("version_no = 2").select(
        "SurveyID", lit(True).alias("revised")
    )
    responses = responses_with_facts(exports).dropna(subset="ended_at")
    responses = responses.withColumn("end_quarter", format_quarter(col("ended_at")))
    answers = unpivot_answers(
        exports, responses, columns.join(revised_surveys, "SurveyID", "left")
    )
    answers = answers.withColumn("started_at", when(col("revised"), col("started_at")))
    picks = answers.select("*", inline(_decode_picks())).dropna(subset="option_id")
    group_keys = ["SurveyID", "shard", "started_at", "end_quarter"]
    pick_counts = picks.groupBy(
        *group_keys, col("question_id").alias("QID"), col("repaired_key").alias("CQID")
    ).count()
    nested_counts = pick_counts.groupBy(group_keys).agg(
        collect_list(struct("QID", "CQID", "count")).alias("chosen")
    )
    versioned_counts = with_version(nested_counts.drop("shard"), versions).select(
        "*", inline("chosen")
    )
    return materialize_as_parquet(
        versioned_counts.groupBy(*_ITEM_KEYS, "end_quarter").agg(
            F.sum("count").alias("count")
        )
    )


def compute_harmonised_trend(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate the output of `count_quarterly_picks` by quarter and each version's question and choice `groups`."""
    counts_with_groups = counts.join(groups, _ITEM_KEYS)
    trend_keys = ["question_group", "end_quarter"]
    pooled_counts = counts_with_groups.groupBy(
        "question_group", "choice_group", "end_quarter"
    ).agg(F.sum("count").alias("picks"), count_distinct("SurveyID").alias("surveys"))
    return pooled_counts.select(
        "*", total("picks", *trend_keys).alias("base"), share("picks", *trend_keys)
    )
