"""Split a backlog of downloads into batches for loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    lit,
    sha2,
    spark_partition_id,
    substring,
    xxhash64,
)

from askloom.session import empty_dataframe

DEFAULT_BATCHES = 3


def _content_hash(*key_columns: str) -> Column:
    checksum = F.sum(xxhash64(*key_columns).cast("decimal(38,0)"))
    return substring(sha2(concat_ws(" ", count("*"), checksum), 256), 1, 16)


def as_single_batch(df: DataFrame, *key_columns: str) -> list[tuple[str, DataFrame]]:
    """Return `df` as one batch named by a hash of its `key_columns`, or no batches if it is empty."""
    row_count, batch_id = df.agg(count("*"), _content_hash(*key_columns)).first()
    return [(batch_id, df)] if row_count else []


def split_batches(
    df: DataFrame, id_column: str, num_batches: int, *key_columns: str
) -> list[tuple[str, DataFrame]]:
    """Split all rows into batches by equal-width id ranges, using filters that are pushed down to the scan.

    Each batch is named by a hash of its ids and any additional `key_columns`, so only an identical
    batch is ever skipped as already processed.
    """
    if num_batches < 1:
        raise ValueError("batches must be at least 1")
    ids = col(id_column)
    min_id, max_id = df.agg(F.min(ids), F.max(ids)).first()
    if min_id is None:
        return []
    batch_index = floor(
        (ids.cast("decimal(20,0)") - min_id) / float(max_id - min_id + 1) * num_batches
    )
    ranges = (
        df.groupBy(batch_index)
        .agg(F.min(ids), F.max(ids), _content_hash(id_column, *key_columns))
        .collect()
    )
    return [
        (batch_id, df.filter(ids.between(lower, upper)))
        for _, lower, upper, batch_id in sorted(ranges)
    ]


def compute_survey_boundaries(surveys: DataFrame, num_batches: int) -> DataFrame:
    """Split surveys into ranges of similar size and return the starting `SurveyID` of each range but the first."""
    if num_batches == 1:
        return empty_dataframe(surveys.sparkSession, "SurveyID string")
    partitioned = surveys.select("SurveyID").repartitionByRange(num_batches, "SurveyID")
    lower_bounds = partitioned.groupBy(spark_partition_id()).agg(
        F.min("SurveyID").alias("SurveyID")
    )
    return lower_bounds.select("SurveyID").orderBy("SurveyID").offset(1)


def survey_range_filters(boundaries: DataFrame) -> list[Column]:
    """Return one predicate per range from `compute_survey_boundaries`. Every `SurveyID` matches exactly one."""
    starts = sorted(row["SurveyID"] for row in boundaries.collect())
    survey_id = col("SurveyID")
    lower_filters = [lit(True), *(survey_id >= start for start in starts)]
    upper_filters = [*(survey_id < start for start in starts), lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]
