"""Intermediate steps from the label and code exports to long-format responses, for tracing a row or key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from askloom.functions import keys
from askloom.operators import exports, responses
from askloom.operators.census import collect_export_stats
from askloom.plans.inputs import read_exports
from askloom.plans.responses.jobs import DEFAULT_CUTOFF
from askloom.sources import archives
from askloom.sources.tables import read_archives, read_table

_RECORD_COLUMNS = ["SurveyID", "use_labels", "record_no", "ResponseID", "cells"]
_CELL_KEYS = ["SurveyID", "ResponseID", "QRecode"]


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every archive with their raw cell values."""
    return archives.export_records(read_archives(spark, data_dir))


def export_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated response records of the usable exports, with their ids."""
    export_data = read_exports(spark, data_dir)
    return exports.deduplicate_records(
        export_data, exports.export_body(export_data)
    ).select(_RECORD_COLUMNS)


def response_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the deduplicated response records at or before `cutoff`."""
    filtered_exports = exports.apply_response_cutoff(
        read_exports(spark, data_dir), cutoff
    )
    return exports.deduplicate_records(
        filtered_exports, exports.export_body(filtered_exports)
    ).select(_RECORD_COLUMNS)


def unpivot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the labels exports to one row per cell."""
    return responses.unpivot_labels(read_exports(spark, data_dir))


def unpivot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the codes exports to one row per cell."""
    return responses.unpivot_codes(read_exports(spark, data_dir))


def response_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra response id row generated for each labels record."""
    return responses.response_id_rows(read_exports(spark, data_dir))


def code_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join codes to labels on response and column name, keeping cells found in only one export."""
    export_data = read_exports(spark, data_dir)
    return responses.code_label_join(
        export_data, collect_export_stats(export_data)
    ).select(*_CELL_KEYS, "NumRespAnswer", "TxtRespAnswer")


def column_map_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cells of all submissions to their question ids, keeping one row for each column without cells."""
    export_data = read_exports(spark, data_dir)
    return responses.column_map_join(
        export_data, collect_export_stats(export_data)
    ).select(*_CELL_KEYS, "QID", "NumRespAnswer", "TxtRespAnswer")


def numeric_or_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned code of each final answer, to show which text values were blanked."""
    answers_df = responses.read_answers(read_exports(spark, data_dir))
    return answers_df.filter(isnotnull("raw_code")).select(
        *_CELL_KEYS, "raw_code", "NumRespAnswer"
    )


def question_id_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question id of every column in either export, with its source import id, if any."""
    headers_df = exports.export_headers(
        read_table(spark, data_dir, "export_rows").filter(exports.is_header())
    )
    return exports.header_columns(headers_df, ["SurveyID"]).select(
        "SurveyID", "QRecode", "import_id", "QID"
    )


def loop_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's question id and the key shared by all iterations of its loop."""
    columns_df = question_id_fallback(spark, data_dir).drop("import_id")
    return columns_df.withColumn("unlooped", keys.loop_key(col("QID")))


def response_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final answer's codebook key and the three values it is derived from."""
    answers_df = responses.read_answers(read_exports(spark, data_dir))
    return answers_df.select(
        *_CELL_KEYS, "QID", "NumRespAnswer", "TxtRespAnswer", "CQID"
    )
