"""Build tables with one row per response: typed facts and wide-format answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from askloom.functions.cells import export_time, numeric_or_blank
from askloom.functions.headers import position_of
from askloom.functions.text import lower_and_trim
from askloom.operators.exports import (
    Exports,
    export_columns,
    get_latest_responses,
    join_shards,
)
from askloom.operators.takes import has_cell

FACT_COLUMNS = [
    "started_at",
    "ended_at",
    "seconds",
    "finished",
    "panel_ref",
    "address",
    "email",
]

# Export metadata columns that the facts are derived from.
_METADATA_COLUMNS = (
    "StartDate",
    "EndDate",
    "Finished",
    "ExternalDataReference",
    "IPAddress",
    "RecipientEmail",
)


def responses_with_facts(exports: Exports) -> DataFrame:
    """Return `get_latest_responses` with the `FACT_COLUMNS`, read directly from each labels record."""
    positions = struct(
        *(position_of("label_names", name).alias(name) for name in _METADATA_COLUMNS)
    )
    lookup = exports.headers.select(
        *exports.keys, "shards", positions.alias("metadata_at")
    )

    def get_raw_cell(name: str) -> Column:
        return get("labels", f"metadata_at.{name}")

    def get_cell(name: str) -> Column:
        return exports.cell("labels", f"metadata_at.{name}")

    started = col("started_at")
    ended = col("ended_at")
    facts = {
        "started_at": export_time(get_raw_cell("StartDate")),
        "ended_at": export_time(get_raw_cell("EndDate")),
        "finished": when(get_raw_cell("Finished") == "True", True).when(
            get_raw_cell("Finished") == "False", False
        ),
        "panel_ref": get_cell("ExternalDataReference"),
        "address": get_cell("IPAddress"),
        "email": nullif(lower_and_trim(get_cell("RecipientEmail")), lit("")),
    }
    responses = (
        join_shards(exports, get_latest_responses(exports), lookup)
        .withColumns(facts)
        .drop("metadata_at")
    )
    return responses.withColumn(
        "seconds", when(ended >= started, (ended - started).cast("bigint"))
    )


def with_label_columns(
    exports: Exports, responses: DataFrame, *names: str
) -> DataFrame:
    """Add the named columns from the labels export to each response, or null where the export lacks the column."""
    positions = array(*(position_of("label_names", name) for name in names)).alias(
        "labels_at"
    )
    with_positions = join_shards(
        exports, responses, exports.headers.select(*exports.keys, "shards", positions)
    )
    labels = {
        name: exports.cell("labels", col("labels_at")[index])
        for index, name in enumerate(names)
    }
    return with_positions.withColumns(labels).drop("labels_at")


def with_answer_row_count(exports: Exports, responses: DataFrame) -> DataFrame:
    """Add `answer_rows`, the number of `export_columns` in which a response has a cell, without unpivoting it."""
    positions = col("label_at"), col("code_at"), coalesce("label_at", "code_at")
    counts = array(*map(count, positions)).alias("widths")
    widths = export_columns(exports).groupBy(*exports.keys, "shards").agg(counts)
    index = when(isnull("codes"), 0).when(isnull("labels"), 1).otherwise(2)
    return (
        join_shards(exports, responses, widths)
        .withColumn("answer_rows", get("widths", index))
        .drop("widths")
    )


def question_columns(exports: Exports) -> DataFrame:
    """Return the `export_columns` that belong to a question."""
    return export_columns(exports).filter(isnotnull("question_id"))


def with_column_list(
    exports: Exports, responses: DataFrame, columns: DataFrame, *fields: Column | str
) -> DataFrame:
    """Add the survey's `columns` to each response as an array, for operations that need the whole response.

    Each entry holds `fields`, `label_at` and `code_at`. Entries are sorted by `fields`.
    """
    entries = sort_array(collect_list(struct(*fields, "label_at", "code_at")))
    lookup = columns.groupBy(*exports.keys, "shards").agg(entries.alias("columns"))
    return join_shards(exports, responses, lookup, "left").withColumn(
        "columns", coalesce("columns", array())
    )


def answered_columns(exports: Exports) -> Column:
    """Filter a response's `columns` array to the entries for which it has a label or a code."""

    def is_answered(column: Column) -> Column:
        label = exports.cell("labels", column["label_at"])
        code = exports.cell("codes", column["code_at"])
        return label.isNotNull() | code.isNotNull()

    return F.filter("columns", is_answered)


def aligned_answers(exports: Exports) -> dict[str, Column]:
    """Return a response's `codes` and `labels`, aligned with its `columns` array and cleaned as in the long table."""
    codes = transform(
        "columns.code_at", lambda position: exports.cell("codes", position)
    )
    labels = transform(
        "columns.label_at", lambda position: exports.cell("labels", position)
    )
    return {"codes": transform(codes, numeric_or_blank), "labels": labels}


def with_questions_answered(exports: Exports, responses: DataFrame) -> DataFrame:
    """Add `question_ids`, the distinct questions that a response answered at least in part."""
    with_columns = with_column_list(
        exports, responses, question_columns(exports), "question_id"
    )
    return with_columns.withColumn(
        "question_ids", array_distinct(answered_columns(exports)["question_id"])
    )


def respondent_facts(exports: Exports) -> DataFrame:
    """Return one row per response id with its typed facts and the number of questions answered."""
    responses = with_questions_answered(exports, responses_with_facts(exports))
    answered_count = size("question_ids").cast("bigint").alias("questions_answered")
    return responses.select(*exports.keys, "ResponseID", *FACT_COLUMNS, answered_count)


def answers_wide(exports: Exports) -> DataFrame:
    """Return one row per response id with the `names`, `codes` and `labels` of its survey's question columns."""
    keys = list(exports.keys)
    responses = get_latest_responses(exports)
    counts = responses.groupBy(*keys).agg(
        count("labels").alias("labels"), count("codes").alias("codes")
    )
    columns = (
        question_columns(exports)
        .join(counts, keys)
        .filter(has_cell(col("labels") > 0, col("codes") > 0))
    )
    with_columns = with_column_list(
        exports, responses, columns, isnull("column_no"), "column_no", "QRecode"
    )

    def has_question(record: str, position: str) -> Column:
        return isnotnull(record) & array_max(f"columns.{position}").isNotNull()

    with_questions = with_columns.filter(
        has_question("labels", "label_at") | has_question("codes", "code_at")
    )
    wide = with_questions.withColumns(
        {"names": col("columns.QRecode"), **aligned_answers(exports)}
    )
    return wide.select(*keys, "ResponseID", "names", "codes", "labels")
