"""Parquet result tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod

from askloom.session import meanwhile, get_shuffle_partitions

BUCKET_COLUMNS = ("survey_buckets", "survey_bucket")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_in_background(df: DataFrame, path: str) -> AbstractContextManager[None]:
    """Write a side output, such as a job's rejected inputs, concurrently with the `with` block."""
    return meanwhile(df.sparkSession, lambda: df.write.parquet(path))


def _bucket(survey_id: Column, num_buckets: Column) -> Column:
    """Return a survey's bucket: its first shard's shuffle partition, so most tasks write to a single directory."""
    return pmod(F.hash(survey_id, lit(0)), num_buckets)


def rebalance_by_bucket(df: DataFrame) -> DataFrame:
    """Rebalance rows by bucket so that `survey_writer` produces few files. Spark splits oversized buckets."""
    bucket = _bucket(col("SurveyID"), lit(get_shuffle_partitions(df.sparkSession)))
    return df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")


def repartition_by_bucket_range(
    df: DataFrame, num_partitions: int, *sort_cols: str
) -> DataFrame:
    """Range-partition rows into `num_partitions` evenly sized partitions in write order. Scans `df` twice.

    Use instead of `rebalance_by_bucket` when rows are exploded before writing, so Spark underestimates their size.
    """
    bucket = _bucket(col("SurveyID"), lit(get_shuffle_partitions(df.sparkSession)))
    return df.repartitionByRange(num_partitions, bucket, "SurveyID", *sort_cols)


def survey_writer(df: DataFrame, *sort_cols: str) -> DataFrameWriter:
    """Return a writer that partitions and sorts rows so that `select_survey` can skip nearly all of the table.

    Partitioning by survey would create millions of small files. Instead, surveys are hashed into one bucket
    directory per shuffle partition, and each file is sorted by survey, then by `sort_cols`. There is
    no shuffle, so a large survey is written by many tasks.
    """
    num_buckets = lit(get_shuffle_partitions(df.sparkSession))
    bucket = _bucket(col("SurveyID"), num_buckets)
    # `greatest` always returns `num_buckets`. Spark would fold a literal out of the sort, then substitute its own sort.
    bucketed_df = df.withColumns(
        dict(zip(BUCKET_COLUMNS, (greatest(num_buckets, bucket), bucket)))
    )
    return bucketed_df.sortWithinPartitions(
        *BUCKET_COLUMNS, "SurveyID", *sort_cols
    ).write.partitionBy(*BUCKET_COLUMNS)


def write_by_survey(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    """Write a new table with `survey_writer` and read it back."""
    survey_writer(df, *sort_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).drop(*BUCKET_COLUMNS)


def select_survey(df: DataFrame, survey_id: str) -> DataFrame:
    """Filter a table written by `survey_writer` to one survey, using partition pruning and row group skipping."""
    num_buckets_col, bucket_col = BUCKET_COLUMNS
    if bucket_col in df.columns:
        df = df.filter(col(bucket_col) == _bucket(lit(survey_id), col(num_buckets_col)))
    return df.filter(col("SurveyID") == survey_id).drop(*BUCKET_COLUMNS)


def select_buckets(df: DataFrame, surveys_df: DataFrame) -> DataFrame:
    """Prune a table written by `survey_writer` to the buckets that may contain the given surveys.

    Collects at most one id per bucket to the driver. Rows written with a different bucket count are all kept.
    """
    (num_buckets_col, bucket_col), num_buckets = BUCKET_COLUMNS, get_shuffle_partitions(
        df.sparkSession
    )
    if bucket_col not in df.columns:
        return df
    bucket_ids = [
        row[0]
        for row in surveys_df.select(_bucket(col("SurveyID"), lit(num_buckets)))
        .distinct()
        .collect()
    ]
    return df.filter(
        (col(num_buckets_col) != num_buckets) | col(bucket_col).isin(bucket_ids)
    )


def read_survey(spark: SparkSession, path: str, survey_id: str) -> DataFrame:
    """Read a single survey from a table written by `write_by_survey`."""
    return select_survey(spark.read.parquet(path), survey_id)
