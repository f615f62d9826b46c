"""Min/max key ranges per file and survey, used for file skipping in lookups.

A survey collects responses for a few weeks, while its table grows for years. The index has one row per survey
and file rather than per response, so a lookup reads the requested surveys' files and little else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull

RANGE_SCHEMA = "file string, SurveyID string, least string, greatest string"


def file_name() -> Column:
    """Return a row's source file name. Unlike the path, it stays the same if the table is moved."""
    return col("_metadata.file_name")


def compute_key_ranges(df: DataFrame, key_col: str) -> DataFrame:
    """Compute the min (`least`) and max (`greatest`) of a string column per `file` and survey of a Parquet scan."""
    return df.groupBy(file_name().alias("file"), "SurveyID").agg(
        F.min(key_col).alias("least"), F.max(key_col).alias("greatest")
    )


def find_files_in_range(
    ranges_df: DataFrame, lookup_df: DataFrame, key_col: str
) -> DataFrame:
    """Return each `file` that may contain a survey and key in `lookup_df`. A null key matches the entire survey.

    Lookup keys are first aggregated to one range per survey, so large surveys do not skew the join.
    """
    lookup_ranges_df = lookup_df.groupBy("SurveyID").agg(
        F.min(key_col).alias("lowest"),
        F.max(key_col).alias("highest"),
        bool_or(isnull(key_col)).alias("whole"),
    )
    overlapping_df = ranges_df.join(lookup_ranges_df, "SurveyID").filter(
        "whole OR least <= highest AND lowest <= greatest"
    )
    return overlapping_df.select("file").distinct()
