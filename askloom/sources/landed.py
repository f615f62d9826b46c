"""Read downloads that landed as individual files, using the same schemas as the raw tables.

    <root>/catalog/*.json
    <root>/definitions/SurveyID=<id>/*.json
    <root>/exports/SurveyID=<id>/[pull_id=<n>/]kind=<labels or codes>/*.zip

If `survey_id` is given, only that survey's partition directory is listed.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_add,
    try_url_decode,
    try_validate_utf8,
    unix_micros,
    xxhash64,
)

from askloom.folders import find_empty_files, exists
from askloom.session import empty_dataframe

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PARTITION_COLUMNS = ("SurveyID", "pull_id", "kind")
# Characters that Spark and Hive escape in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


def _unescape_partition_value(value: Column) -> Column:
    return coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)


def _survey_partition_paths(
    spark: SparkSession, base_path: str, survey_id: str
) -> list[str]:
    """Return a survey's existing partition paths, checking both Spark-escaped and URL-encoded names."""
    escaped_ids = {
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", survey_id),
        quote(survey_id, safe=""),
    }
    return [
        path
        for name in sorted(escaped_ids)
        if exists(spark, path := f"{base_path}/SurveyID={name}")
    ]


def _files(
    spark: SparkSession,
    base_path: str,
    suffix: str,
    survey_id: str | None,
    *partition_fields: str,
) -> DataFrame:
    """Return one row per file. Spark skips zero-byte files (failed downloads), so they are added with null content."""
    schema = ", ".join((_BINARY_FILE_SCHEMA, *partition_fields))
    paths = (
        [base_path]
        if survey_id is None
        else _survey_partition_paths(spark, base_path, survey_id)
    )
    if not paths:
        return empty_dataframe(spark, schema)
    files = spark.read.load(
        paths, "binaryFile", schema, pathGlobFilter=f"*{suffix}", basePath=base_path
    )
    partition_values = {
        name: _unescape_partition_value(
            regexp_extract("path", f".*/{name}=([^/]*)/", 1)
        ).cast(dtype)
        for name, dtype in files.dtypes
        if name in _PARTITION_COLUMNS
    }
    for path in paths:
        empty_files = find_empty_files(spark, path).filter(col("path").endswith(suffix))
        files = files.unionByName(
            empty_files.withColumns(partition_values), allowMissingColumns=True
        )
    return files


def _landed_at() -> Column:
    return timestamp_add(
        "MICROSECOND",
        unix_micros("modificationTime"),
        expr("TIMESTAMP_NTZ '1970-01-01'"),
    )


def _decode_body() -> Column:
    """Decode file content and strip the byte-order mark. Invalid UTF-8 yields null, which marks it as unreadable."""
    return regexp_replace(
        try_validate_utf8(col("content").cast("string")), r"\A\uFEFF", ""
    ).alias("body")


def catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per survey catalog page. All files are treated as a single listing."""
    return _files(spark, f"{root}/catalog", ".json", None).select(
        xxhash64("path").alias("page_id"),
        lit(0).cast("bigint").alias("listing_id"),
        col("path").alias("page_url"),
        _landed_at().alias("fetched_at"),
        _decode_body(),
    )


def definition_scan(
    spark: SparkSession, root: str, survey_id: str | None = None
) -> DataFrame:
    """Return one row per survey definition file. Each survey partition contains one file."""
    files = _files(spark, f"{root}/definitions", ".json", survey_id, "SurveyID string")
    return files.select("SurveyID", _landed_at().alias("fetched_at"), _decode_body())


def export_archive_scan(
    spark: SparkSession, root: str, survey_id: str | None = None
) -> DataFrame:
    """Return one row per export archive. `pull_id` defaults to 0 if the files are not partitioned by it."""
    files = _files(
        spark, f"{root}/exports", ".zip", survey_id, "SurveyID string", "kind string"
    )
    return files.filter(col("kind").isin("labels", "codes")).select(
        (col("pull_id") if "pull_id" in files.columns else lit(0))
        .cast("bigint")
        .alias("pull_id"),
        "SurveyID",
        (col("kind") == "labels").alias("use_labels"),
        _landed_at().alias("requested_at"),
        col("content").alias("zip_bytes"),
    )
