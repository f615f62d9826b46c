"""Data quality checks for survey exports and responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    length,
    lit,
    median,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    zip_with,
)

from askloom.analysis.common import (
    QUESTION_KEYS,
    RESPONSE_KEYS,
    key_by_question_id,
    select_question_columns,
)
from askloom.functions.cells import plain_number, present
from askloom.functions.headers import ID_COLUMN
from askloom.operators.exports import (
    Exports,
    anonymous_record,
    export_body,
    export_columns,
    get_latest_responses,
)
from askloom.operators.questions import question_settings
from askloom.operators.respondents import (
    aligned_answers,
    question_columns,
    responses_with_facts,
    with_column_list,
)
from askloom.operators.responses import unpivot_answers, read_answers
from askloom.operators.scaling import lookup_join, with_median_band
from askloom.session import materialize

SPEEDING_FACTOR = 3
MIN_GRID_SIZE = 3
MIN_FORM_ANSWERS = 3


def export_pair_check(exports: Exports) -> DataFrame:
    """Reconcile response IDs and columns between the label and code exports, returning one row per survey."""
    is_label_export = col("use_labels")
    has_id = isnotnull("ResponseID")

    def has_duplicates_in(export_filter: Column) -> Column:
        """Return whether the ID has multiple records in an export, or null if it has none."""
        record_no = when(export_filter, col("record_no"))
        return F.min(record_no) < F.max(record_no)

    ids = (
        export_body(exports)
        .groupBy(*RESPONSE_KEYS, anonymous_record())
        .agg(
            has_duplicates_in(is_label_export).alias("in_labels"),
            has_duplicates_in(~is_label_export).alias("in_codes"),
        )
    )
    counts = ids.groupBy("SurveyID").agg(
        count_if(has_id & isnotnull("in_labels") & isnotnull("in_codes")).alias(
            "ids_both"
        ),
        count_if(has_id & isnull("in_codes")).alias("ids_labels_only"),
        count_if(has_id & isnull("in_labels")).alias("ids_codes_only"),
        count_if(has_id & (col("in_labels") | col("in_codes"))).alias("repeated_ids"),
        count_if(~has_id).alias("missing_ids"),
    )
    has_labels = isnotnull("label_id_at")
    has_codes = isnotnull("code_id_at")
    label_names = when(has_labels, col("label_names")).otherwise(array())
    code_names = when(has_codes, col("code_names")).otherwise(array())
    num_unmatched = size(array_union(label_names, code_names)) - size(
        array_intersect(label_names, code_names)
    )
    return (
        exports.headers.join(counts, "SurveyID", "left")
        .select(
            "SurveyID",
            has_labels.alias("has_labels"),
            has_codes.alias("has_codes"),
            *counts.columns[1:],
            num_unmatched.cast("bigint").alias("columns_one_side"),
        )
        .fillna(0)
    )


def find_number_rule_violations(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return non-numeric or out-of-range answers to questions with numeric validation."""
    limits = (
        plain_number(col(name)).alias(name) for name in ("min_value", "max_value")
    )
    answers = read_answers(
        exports,
        select_question_columns(
            exports, definitions, col("content_type") == "ValidNumber", *limits
        ),
    )
    value = col("num_value")
    violation = (
        when(value.isNull(), "not_a_number")
        .when(value < col("min_value"), "below_min")
        .when(value > col("max_value"), "above_max")
    )
    return answers.filter(isnotnull("raw_code") & violation.isNotNull()).select(
        "SurveyID",
        "ResponseID",
        "QRecode",
        "question_id",
        "TxtRespAnswer",
        violation.alias("violation"),
    )


def flag_grid_columns(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return all `export_columns`, with `in_grid` set to true for matrix question columns."""
    matrix_questions = question_settings(definitions).filter("QuestionType = 'Matrix'")
    grid_flags = key_by_question_id(matrix_questions).select(
        *QUESTION_KEYS, lit(True).alias("in_grid")
    )
    return export_columns(exports).join(grid_flags, QUESTION_KEYS, "left")


def count_grids(
    exports: Exports,
    responses: DataFrame,
    columns: DataFrame,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Count the rated `grids` and straight-lined `flat_grids` of each response that has `cells` in `columns`.

    `columns` must be a subset of the `flag_grid_columns` output.
    """
    rating = when(col("in_grid"), col("num_value"))
    grids = (
        unpivot_answers(exports, responses, columns)
        .groupBy(*RESPONSE_KEYS, *extra_cols, "question_id", "loop_no")
        .agg(
            count("*").alias("cells"),
            (count(rating) >= MIN_GRID_SIZE).alias("counts"),
            (F.min(rating) == F.max(rating)).alias("flat"),
        )
    )
    return grids.groupBy(*RESPONSE_KEYS, *extra_cols).agg(
        F.sum("cells").alias("cells"),
        count_if("counts").alias("grids"),
        count_if(col("counts") & col("flat")).alias("flat_grids"),
    )


def flag_careless(responses: DataFrame) -> DataFrame:
    """Flag speeders and straightliners in the output of `count_grids`.

    The input must include `seconds` and is read multiple times.
    """
    durations = with_median_band(
        responses.select("SurveyID", "seconds"), ["SurveyID"], "seconds"
    )
    medians = durations.groupBy("SurveyID").agg(
        median("banded").alias("median_seconds")
    )
    return lookup_join(responses, medians, ["SurveyID"]).select(
        "SurveyID",
        "ResponseID",
        "seconds",
        "median_seconds",
        coalesce(
            SPEEDING_FACTOR * col("seconds") < col("median_seconds"), lit(False)
        ).alias("is_speeder"),
        "grids",
        "flat_grids",
        ((col("grids") > 0) & (col("grids") == col("flat_grids"))).alias(
            "is_straightliner"
        ),
    )


def flag_careless_respondents(exports: Exports, definitions: DataFrame) -> DataFrame:
    """Return one row per finished response with speeder and straightliner flags."""
    # Include the ID column so every response gets a row, even if its survey has no grid.
    columns = flag_grid_columns(exports, definitions).filter(
        col("in_grid") | (col("QRecode") == ID_COLUMN)
    )
    finished = responses_with_facts(exports).filter("finished")
    return flag_careless(
        materialize(count_grids(exports, finished, columns, ["seconds"]))
    )


def with_form_digest(exports: Exports, responses: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` of each response's question answers, or null if there are too few to compare."""
    forms = with_column_list(exports, responses, question_columns(exports), "QRecode")
    forms = forms.withColumn("form", array(*aligned_answers(exports).values()))
    answers = zip_with(
        col("form")[0], col("form")[1], lambda code, label: coalesce(code, label)
    )
    digest = when(
        size(array_compact(answers)) >= MIN_FORM_ANSWERS,
        unhex(sha2(to_json("form"), 256)),
    )
    return forms.withColumn("digest", digest).drop("form", "columns")


def group_duplicate_submissions(digests: DataFrame) -> DataFrame:
    """Return responses that share a survey, `address` and `digest`, with the earliest by `ended_at` as `kept_id`."""
    dedup_keys = ["SurveyID", "address", "digest"]
    submissions = digests.dropna(subset=dedup_keys)
    earliest_id = F.min(struct(isnull("ended_at"), "ended_at", "ResponseID"))[
        "ResponseID"
    ]
    groups = submissions.groupBy(*dedup_keys).agg(
        earliest_id.alias("kept_id"), count("*").alias("group_size")
    )
    duplicates = lookup_join(submissions, groups.filter("group_size > 1"), dedup_keys)
    return duplicates.select(
        "SurveyID", "ResponseID", "address", "kept_id", "group_size"
    )


def find_duplicate_submissions(exports: Exports) -> DataFrame:
    """Return responses with the same survey, address and answers, along with the ID of the one to keep.

    Answers are compared by digest, so only a few bytes per response are shuffled.
    """
    forms = with_form_digest(
        exports, responses_with_facts(exports).filter(isnotnull("address"))
    )
    return group_duplicate_submissions(
        materialize(
            forms.select("SurveyID", "ResponseID", "address", "ended_at", "digest")
        )
    )


def audit_value_labels(exports: Exports) -> DataFrame:
    """Count the code-label pairs in each coded column and flag conflicting mappings."""
    column_keys = ["SurveyID", "QRecode"]
    code_col = "NumRespAnswer"
    label_col = "TxtRespAnswer"
    answers = read_answers(
        exports, export_columns(exports).filter(~col("QID").contains("TEXT"))
    )
    labelled_codes = answers.filter((col(code_col) != "") & isnotnull(label_col))
    pairs = materialize(
        labelled_codes.groupBy(*column_keys, code_col, label_col).agg(
            count("*").alias("cells")
        )
    )
    coded_columns = (
        pairs.filter(col(code_col) != col(label_col)).select(column_keys).distinct()
    )

    def has_multiple_mappings(col_name: str) -> Column:
        return count("*").over(Window.partitionBy(*column_keys, col_name)) > 1

    coded_pairs = lookup_join(pairs, coded_columns, column_keys)
    return coded_pairs.withColumn(
        "is_conflict",
        has_multiple_mappings(code_col) | has_multiple_mappings(label_col),
    )


def find_labels_read_as_missing(exports: Exports) -> DataFrame:
    """Count, per column, the answer labels that are parsed as missing values, such as 'N/A' or 'NA'.

    `coded` counts those with a non-missing code, which confirms that the label is an answer option.
    """
    markers = exports.missing_markers
    marker = col("TxtRespAnswer").alias("marker")
    raw_exports = replace(exports, missing_markers=[""])
    raw_answers = unpivot_answers(
        raw_exports, get_latest_responses(exports), question_columns(exports)
    )
    return (
        raw_answers.filter(col("TxtRespAnswer").isin(*markers))
        .groupBy("SurveyID", "QRecode", "question_id", marker)
        .agg(
            count("*").alias("cells"),
            count(present(col("raw_code"), markers)).alias("coded"),
        )
    )


def profile_columns(exports: Exports) -> DataFrame:
    """Profile each export column: exact fill counts and maximum length, and distinct labels to within about 1%.

    Labels are pre-aggregated within each shard, so only an HLL sketch of each shard's labels is shuffled.
    """
    column_keys = ["SurveyID", "QRecode"]
    label = col("TxtRespAnswer")
    label_counts = (
        read_answers(exports)
        .groupBy(*column_keys, "shard", label)
        .agg(count("*").alias("cells"), count("num_value").alias("numbers"))
    )
    return label_counts.groupBy(*column_keys).agg(
        F.sum("cells").alias("cells"),
        F.sum(when(label.isNotNull(), col("cells")).otherwise(0)).alias("filled"),
        F.sum("numbers").alias("numbers"),
        F.max(length(label)).alias("longest"),
        hll_sketch_estimate(hll_sketch_agg(label, 13)).alias("distinct_labels"),
    )
