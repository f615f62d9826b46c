"""Frequency tables and summary statistics for each question type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_keys,
    median,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from askloom.analysis.common import (
    QUESTION_KEYS,
    RESPONSE_KEYS,
    key_by_question_id,
    select_question_columns,
    count_with_respondents,
    get_labelled_answers,
    share,
    with_item_parts,
)
from askloom.functions.documents import members, parse
from askloom.functions.headers import position_of
from askloom.functions.text import lower_and_trim, html_to_text
from askloom.operators.exports import (
    Exports,
    export_columns,
    get_latest_responses,
    join_shards,
)
from askloom.operators.flow import embedded_fields, flow_elements
from askloom.operators.questions import (
    display_markup,
    exported_codes,
    is_single_choice,
    explode_questions,
    question_texts,
)
from askloom.operators.respondents import with_column_list
from askloom.operators.responses import unpivot_answers, read_answers, with_answer
from askloom.operators.scaling import with_group_aggregates, with_median_band
from askloom.session import materialize

ALL, NO_CATEGORY = "(all)", "(none)"

_OPTIONS_SCHEMA = (
    "QuestionType string, Selector string, "
    "Choices map<string,string>, Answers map<string,string>, RecodeValues map<string,string>"
)


def _get_whole_question_columns(exports: Exports) -> DataFrame:
    return export_columns(exports).filter("item = ''")


def option_counts(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Count picks for each option of the single-column questions, by answer key and label."""
    picks = get_labelled_answers(exports, _get_whole_question_columns(exports))
    counts = materialize(
        count_with_respondents(
            picks, [*QUESTION_KEYS, "CQID", "TxtRespAnswer"], "picks"
        )
    )
    counts_with_base = with_group_aggregates(
        counts, QUESTION_KEYS, F.sum("picks").alias("base")
    )
    return counts_with_base.join(
        key_by_question_id(question_texts(definitions)), QUESTION_KEYS, "left"
    ).select(
        "SurveyID",
        "CQID",
        "TxtRespAnswer",
        "question_id",
        "QuestionText",
        "picks",
        "respondents",
        (col("picks") / col("base")).alias("share"),
    )


def _get_coded_options(
    definitions: DataFrame, predicate: Column, options_field: str
) -> DataFrame:
    """Return one row per `options_field` entry of the questions matching `predicate`, with its exported `code`.

    If several options share a code, only the first has a `NumRespAnswer`, so all picks are attributed to it.
    """
    questions = (
        key_by_question_id(explode_questions(definitions, _OPTIONS_SCHEMA))
        .select(*QUESTION_KEYS, "question.*")
        .filter(predicate)
    )
    options = (
        questions.withColumns(
            {"options": members(col(options_field)), "choice_ids": map_keys("Choices")}
        )
        .withColumn("codes", exported_codes(col("options.key"), col("RecodeValues")))
        .select(
            *QUESTION_KEYS,
            "choice_ids",
            "codes",
            posexplode("options").alias("position", "option"),
        )
    )
    code = get("codes", "position")
    return options.select(
        *QUESTION_KEYS,
        "choice_ids",
        col("option.key").alias("option_id"),
        html_to_text(display_markup(col("option.value"))).alias("text"),
        code.alias("code"),
        when(position_of("codes", code) == col("position"), code).alias(
            "NumRespAnswer"
        ),
    )


def _with_pick_counts(exports: Exports, options: DataFrame) -> DataFrame:
    """Count each option's `picks` by question, `item` and code, for surveys that have responses."""
    options = materialize(options)
    item_keys = [*QUESTION_KEYS, "item"]
    # The left join keeps a row for every response, so the counts also identify the surveys that have responses.
    columns = export_columns(exports).join(options, item_keys, "left_semi")
    cells = with_answer(
        join_shards(exports, get_latest_responses(exports), columns, "left"),
        exports.missing_markers,
    )
    counts = materialize(
        cells.groupBy(*item_keys, "NumRespAnswer").agg(count("*").alias("picks"))
    )
    fielded_options = options.join(counts.select("SurveyID").distinct(), "SurveyID")
    return fielded_options.join(counts, [*item_keys, "NumRespAnswer"], "left").fillna(
        0, "picks"
    )


def count_recoded_choices(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Count picks per choice of the single-choice questions, reversing recodes and including zero counts."""
    choices = _get_coded_options(definitions, is_single_choice(), "Choices").drop(
        "choice_ids"
    )
    return _with_pick_counts(exports, choices.withColumn("item", lit(""))).select(
        *QUESTION_KEYS,
        col("option_id").alias("choice_id"),
        "code",
        col("text").alias("Display"),
        "picks",
        share("picks", *QUESTION_KEYS),
    )


def count_matrix_scale_points(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Count picks per matrix statement and scale point, reversing recodes and including zero counts."""
    scale_points = _get_coded_options(
        definitions, col("QuestionType") == "Matrix", "Answers"
    )
    grid = scale_points.withColumn(
        "choice_id", explode(array_distinct("choice_ids"))
    ).drop("choice_ids")
    return _with_pick_counts(
        exports, grid.withColumn("item", concat(lit("-"), "choice_id"))
    ).select(
        *QUESTION_KEYS,
        "choice_id",
        col("option_id").alias("answer_id"),
        col("text").alias("answer_text"),
        "picks",
        share("picks", *QUESTION_KEYS, "choice_id"),
    )


def count_side_by_side_labels(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Count picks per label by sub-question and statement, adding the text of both where available."""
    keys = [*QUESTION_KEYS, "sub_id", "choice_id", "TxtRespAnswer"]
    columns = with_item_parts(
        export_columns(exports), "#([0-9]+)-([0-9]+)(?:-[0-9]+)?", "sub_id", "choice_id"
    )
    counts = (
        get_labelled_answers(exports.labels_only(), columns)
        .groupBy(*keys)
        .agg(count("*").alias("picks"))
    )
    questions = key_by_question_id(
        explode_questions(definitions, "AdditionalQuestions map<string,string>")
    )
    sub_questions = questions.select(
        *QUESTION_KEYS, inline(members(col("question.AdditionalQuestions")))
    ).select(
        *QUESTION_KEYS,
        col("key").alias("sub_id"),
        parse("value", "QuestionText string, Choices map<string,string>").alias("sub"),
    )

    def html_to_text_or_null(markup: Column) -> Column:
        return when(markup.isNotNull(), html_to_text(markup))

    return counts.join(sub_questions, [*QUESTION_KEYS, "sub_id"], "left").select(
        *keys,
        html_to_text_or_null(col("sub.QuestionText")).alias("sub_question_text"),
        html_to_text_or_null(
            display_markup(col("sub.Choices")[col("choice_id")])
        ).alias("statement"),
        "picks",
    )


def compute_multi_select_reach(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Compute the reach of each pair of selected choices in a multi-select question.

    Pairs are generated within each question, once per distinct set of selected choices, so the number
    of pairs is quadratic only in the number of choices.
    """
    columns = select_question_columns(
        exports,
        definitions,
        (col("QuestionType") == "MC") & (col("Selector") == "MAVR"),
    )
    parsed_codes = regexp_extract_all("raw_code", lit("(?<![^,])[0-9]++(?![^,])"), 0)
    selected_choices = when(col("item") == "", parsed_codes).when(
        col("num_value") == 1, array("choice_id")
    )
    picks = read_answers(
        exports.codes_only(), with_item_parts(columns, "(?:-([0-9]+))?", "choice_id")
    ).select(*RESPONSE_KEYS, "question_id", explode(selected_choices).alias("choice"))
    choice_sets = picks.groupBy(*RESPONSE_KEYS, "question_id").agg(
        sort_array(collect_set("choice")).alias("choices")
    )
    choice_set_counts = materialize(
        choice_sets.groupBy(*QUESTION_KEYS, "choices").count()
    )

    exploded_choices = choice_set_counts.select(
        "*", posexplode("choices").alias("at", "choice_a")
    )
    pair_counts = (
        exploded_choices.withColumn(
            "choice_b", explode(F.slice("choices", col("at") + 1, size("choices")))
        )
        .groupBy(*QUESTION_KEYS, "choice_a", "choice_b")
        .agg(F.sum("count").alias("ticked_both"))
    )
    choice_counts = exploded_choices.groupBy(*QUESTION_KEYS, "choice_a").agg(
        F.sum("count").alias("ticked_a")
    )
    pairs = choice_counts.join(
        choice_counts.toDF(*QUESTION_KEYS, "choice_b", "ticked_b"), QUESTION_KEYS
    ).filter("choice_a <= choice_b")
    bases = choice_set_counts.groupBy(*QUESTION_KEYS).agg(F.sum("count").alias("base"))
    keys = [*QUESTION_KEYS, "choice_a", "choice_b"]
    union_count = col("ticked_a") + col("ticked_b") - col("ticked_both")
    return (
        pairs.join(bases, QUESTION_KEYS)
        .join(pair_counts, keys, "left")
        .fillna(0, "ticked_both")
        .select(
            *keys,
            "ticked_both",
            union_count.alias("ticked_either"),
            "base",
            (union_count / col("base")).alias("reach"),
        )
    )


def summarise_numeric_answers(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Compute summary statistics, including the exact median, for each slider and numeric entry column."""
    is_numeric = (col("QuestionType") == "Slider") | (
        col("content_type") == "ValidNumber"
    )
    keys = ["SurveyID", "QRecode", "question_id"]
    value_col = "num_value"
    answers = read_answers(
        exports, select_question_columns(exports, definitions, is_numeric)
    ).filter("answered")
    return (
        with_median_band(materialize(answers.select(*keys, value_col)), keys, value_col)
        .groupBy(*keys)
        .agg(
            count(value_col).alias("numbers"),
            count_if(isnull(value_col)).alias("not_numbers"),
            avg(value_col).alias("mean"),
            stddev_samp(value_col).alias("std_dev"),
            F.min(value_col).alias("minimum"),
            median("banded").alias("median"),
            F.max(value_col).alias("maximum"),
        )
    )


def _min_aspect_value(aspect: str) -> Column:
    return F.min(when(col("aspect") == aspect, col("num_value")))


def summarise_card_sorts(exports: Exports) -> DataFrame:
    """Compute the placement count and mean rank of each card in each box."""
    columns = with_item_parts(
        export_columns(exports), "-([0-9]+)-(Group|Rank)", "choice_id", "aspect"
    )
    cards = (
        read_answers(exports, columns)
        .groupBy(*RESPONSE_KEYS, "question_id", "loop_no", "choice_id")
        .agg(
            collect_list(when(col("aspect") == "Group", col("TxtRespAnswer"))).alias(
                "boxes"
            ),
            _min_aspect_value("Rank").alias("rank"),
        )
    )
    card_keys = [*QUESTION_KEYS, "choice_id"]
    counts = (
        cards.withColumn("box", explode("boxes"))
        .groupBy(*card_keys, "box")
        .agg(count("*").alias("placements"), avg("rank").alias("mean_rank"))
    )
    return counts.select(
        *card_keys, "box", "placements", share("placements", *card_keys), "mean_rank"
    )


def click_heatmap(exports: Exports, grid_size: float = 50) -> DataFrame:
    """Bin each click question's image coordinates into a square grid and count the clicks per cell."""
    if grid_size <= 0:
        raise ValueError("grid_size must be positive")
    columns = with_item_parts(export_columns(exports), "-xyValues-([xy])", "aspect")
    clicks = (
        read_answers(exports.codes_only(), columns)
        .groupBy(*RESPONSE_KEYS, "question_id", "loop_no")
        .agg(
            *(
                floor(_min_aspect_value(axis) / grid_size).alias(f"cell_{axis}")
                for axis in "xy"
            )
        )
    )
    counts = (
        clicks.dropna()
        .groupBy(*QUESTION_KEYS, "cell_x", "cell_y")
        .agg(count("*").alias("clicks"))
    )
    return counts.select("*", share("clicks", *QUESTION_KEYS))


def build_banner_tables(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Cross-tabulate every single-column question by each embedded field of its survey, including totals."""
    fields = embedded_fields(flow_elements(definitions)).select(
        "SurveyID", col("Field").alias("QRecode")
    )
    mapped_columns = export_columns(exports).dropna(subset="column_no")
    field_columns = mapped_columns.join(fields, ["SurveyID", "QRecode"], "left_semi")

    def build_heading(name: Column, category: Column) -> Column:
        return struct(name.alias("field_name"), category.alias("category"))

    def build_field_heading(field: Column) -> Column:
        value = nullif(
            lower_and_trim(exports.cell("labels", field["label_at"])), lit("")
        )
        return build_heading(field["QRecode"], coalesce(value, lit(NO_CATEGORY)))

    banner = array_append(
        transform("columns", build_field_heading), build_heading(lit(ALL), lit(ALL))
    )
    responses = with_column_list(
        exports, get_latest_responses(exports.labels_only()), field_columns, "QRecode"
    )
    picks = unpivot_answers(
        exports,
        responses.withColumn("banner", banner),
        _get_whole_question_columns(exports),
    )
    banner_keys = [*QUESTION_KEYS, "field_name", "category"]
    counts = (
        picks.filter(isnotnull("TxtRespAnswer"))
        .select(*QUESTION_KEYS, inline_outer("banner"), "TxtRespAnswer")
        .groupBy(*banner_keys, "TxtRespAnswer")
        .agg(count("*").alias("picks"))
    )
    counts_with_base = with_group_aggregates(
        materialize(counts), banner_keys, F.sum("picks").alias("base")
    )
    return counts_with_base.withColumn("share", col("picks") / col("base"))
