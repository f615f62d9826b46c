"""Read the raw download tables, each stored as a file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from askloom.folders import exists
from askloom.sources import landed

RATING_COLUMNS = tuple(f"q2_{n}" for n in range(1, 9))
TRACKER_COLUMNS = (
    "response_id",
    "start_date",
    "end_date",
    "finished",
    "panel_ref",
    "area",
    "age_band",
    "channel",
    "device",
    "q1",
    *RATING_COLUMNS,
    "q3",
    "q4",
    "q5",
)
_TRACKER_SCHEMA = ", ".join(f"{name} string" for name in TRACKER_COLUMNS)

SCHEMAS = {
    "catalog_pages": "page_id bigint, listing_id bigint, page_url string, fetched_at timestamp_ntz, body string",
    "survey_definitions": "survey_id string, fetched_at timestamp_ntz, body string",
    "definition_refetches": "fetch_id bigint, survey_id string, fetched_at timestamp_ntz, body string",
    "export_archives": (
        "pull_id bigint, survey_id string, use_labels boolean, requested_at timestamp_ntz, zip_bytes binary"
    ),
    "export_polls": (
        "export_id string, pull_id bigint, survey_id string, use_labels boolean, polled_at timestamp_ntz, "
        "reply struct<status: string, percentComplete: double, file: string>"
    ),
    "export_rows": (
        "survey_id string, use_labels boolean, record_no bigint, recorded_at timestamp_ntz, cells array<string>"
    ),
    "tracker_labels": _TRACKER_SCHEMA,
    "tracker_codes": _TRACKER_SCHEMA,
    "comment_themes": "response_id string, theme string, coded_at timestamp_ntz",
    "weight_targets": "field_name string, category string, target_share double",
    "question_judgements": (
        "judgement_id bigint, survey_a string, version_a bigint, item_a string, "
        "survey_b string, version_b bigint, item_b string, is_same boolean, judged_at timestamp_ntz"
    ),
}

_LANDED_FILES = {
    "catalog_pages": ("catalog", landed.catalog_scan),
    "survey_definitions": ("definitions", landed.definition_scan),
    "export_archives": ("exports", landed.export_archive_scan),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def with_survey_key(df: DataFrame) -> DataFrame:
    """Rename `survey_id` to `SurveyID`, the name used in all outputs."""
    return df.withColumnRenamed("survey_id", "SurveyID")


def filter_by_survey(df: DataFrame, survey_id: str | None) -> DataFrame:
    """Filter to one survey, or return all rows if `survey_id` is None. The filter is pushed down to the scan."""
    return df if survey_id is None else df.filter(df["SurveyID"] == survey_id)


def _has_landed_files(spark: SparkSession, data_dir: str, name: str) -> bool:
    return name in _LANDED_FILES and exists(
        spark, f"{data_dir}/{_LANDED_FILES[name][0]}"
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table is available to `read_table`, as Parquet or as landed files."""
    return exists(spark, table_path(data_dir, name)) or _has_landed_files(
        spark, data_dir, name
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    survey_id: str | None = None,
    placed: bool = False,
) -> DataFrame:
    """Read a raw table with its declared schema, optionally filtered to one survey.

    If the Parquet table is missing, fall back to its landed files in `data_dir`, if any.
    For Parquet tables, `placed` adds `place`, a physical row ID that distinguishes even identical rows.
    """
    path = table_path(data_dir, name)
    if _has_landed_files(spark, data_dir, name) and not exists(spark, path):
        scan = _LANDED_FILES[name][1]
        df = (
            scan(spark, data_dir)
            if survey_id is None
            else scan(spark, data_dir, survey_id)
        )
    else:
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
        if placed:
            df = df.withColumn(
                "place", xxhash64("_metadata.file_path", "_metadata.row_index")
            )
    return filter_by_survey(with_survey_key(df), survey_id)


def read_archives(
    spark: SparkSession, data_dir: str, survey_id: str | None = None
) -> DataFrame:
    """Read the zipped exports with their `place` row IDs, which allow deduplication without shuffling the archives."""
    return read_table(spark, data_dir, "export_archives", survey_id, placed=True)
