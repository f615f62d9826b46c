"""Streaming aggregations backed by Spark's state store.

There is no watermark, because late rows must still be counted. State therefore grows with the number
of distinct rows; on a cluster, use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, struct, when, window

from askloom.analysis.common import net_promoter_score, promoter_counts
from askloom.analysis.tracker import tracker_value
from askloom.operators.pulls import FAILURES, RUNNING


def export_status(polls: DataFrame) -> DataFrame:
    """Return the poll count, progress and outcome of each export request."""
    status = col("reply.status")
    percent = col("reply.percentComplete")
    terminal_poll = when(status != RUNNING, struct("polled_at", status, "reply.file"))
    requests = (
        polls.dropDuplicates(["export_id", "polled_at"])
        .groupBy("export_id")
        .agg(
            count("*").alias("polls"),
            F.min("polled_at").alias("first_polled_at"),
            F.min(terminal_poll).alias("ending"),
            F.max(when(~isnan(percent), percent)).alias("percent"),
        )
    )
    outcome = coalesce("ending.status", lit(RUNNING))
    return requests.select(
        "export_id",
        "polls",
        "first_polled_at",
        outcome.alias("status"),
        col("ending.polled_at").alias("ended_at"),
        "ending.file",
        outcome.isin(*FAILURES).alias("is_failed"),
        "percent",
    )


def rolling_score(codes: DataFrame) -> DataFrame:
    """Compute the tracker's Net Promoter Score by area over four-week sliding windows starting every Monday."""
    values = codes.select(
        "response_id", *map(tracker_value, ("end_date", "area", "q1"))
    )
    scored = values.fillna("(none)", "area").dropna()
    # Spark aligns windows to 1970-01-01, a Thursday, so offset by 4 days to start on Monday.
    sliding_window = window("end_date", "28 days", "7 days", startTime="4 days")
    counts = (
        scored.dropDuplicates(["response_id"])
        .groupBy(sliding_window, "area")
        .agg(count("*").alias("responses"), *promoter_counts(col("q1")))
    )
    score = net_promoter_score(col("promoters"), col("detractors"), col("responses"))
    return counts.select(
        col("window.start").alias("window_start"),
        "area",
        "responses",
        score.alias("score"),
    )
