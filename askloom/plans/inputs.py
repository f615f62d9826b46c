"""Readers for the preprocessed inputs shared by most jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from askloom.operators.definitions import (
    union_fetches,
    definition_versions,
    filter_readable_definitions,
)
from askloom.operators.exports import Exports, open_exports, to_utc_time
from askloom.session import materialize
from askloom.sources.tables import has_table, read_table

# Later judgements are held out from training and used to evaluate question harmonisation.
DEFAULT_TRAINING_CUTOFF = datetime(2024, 7, 1)


def read_definitions(
    spark: SparkSession, data_dir: str, survey_id: str | None = None
) -> DataFrame:
    """Read each survey's definition from the initial load, skipping unreadable ones."""
    return filter_readable_definitions(
        read_table(spark, data_dir, "survey_definitions", survey_id)
    )


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all survey definition fetches, including unreadable ones."""
    return union_fetches(
        read_table(spark, data_dir, "survey_definitions"),
        read_table(spark, data_dir, "definition_refetches"),
    )


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered versions of every survey definition."""
    return materialize(definition_versions(read_fetches(spark, data_dir)))


def read_judgements(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame | None:
    """Read human judgements of whether two questions match (before `cutoff`, if given), or None if the table is absent."""
    if not has_table(spark, data_dir, "question_judgements"):
        return None
    judgements = read_table(spark, data_dir, "question_judgements")
    return (
        judgements
        if cutoff is None
        else judgements.filter(judgements["judged_at"] < to_utc_time(cutoff))
    )


def read_exports(
    spark: SparkSession, data_dir: str, survey_id: str | None = None
) -> Exports:
    """Read the exports that were ingested already unzipped."""
    return open_exports(read_table(spark, data_dir, "export_rows", survey_id))
