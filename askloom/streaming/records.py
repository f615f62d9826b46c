"""Streaming jobs over export records.

A record cannot be parsed until its export's header arrives, which may be arbitrarily late. Buffering
such records in Spark's state store would put an entire survey under one key, so they are buffered in a
table instead. Each job stores its results in tables that batches only append to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
    max_by,
    shiftright,
    when,
)

from askloom.functions.cells import export_time, format_hour, present
from askloom.functions.headers import (
    ID_COLUMN,
    IMPORT_RECORD,
    NAME_RECORD,
    column_names,
    position_of,
)
from askloom.operators.exports import (
    export_headers,
    header_columns,
    is_header,
    is_response,
)
from askloom.operators.scaling import bloom_prefilter, lookup_join
from askloom.session import materialize, materialize_as_parquet
from askloom.sinks.batched import BatchedTable
from askloom.sinks.tables import rebalance_by_bucket
from askloom.streaming.runner import run_stream

BURST_GAP = "INTERVAL 60 MINUTES"

_EXPORT_KEYS = ["SurveyID", "use_labels"]
_RESPONSE_KEYS = ["SurveyID", "ResponseID"]
_SENDER_KEYS = ["SurveyID", "address"]
_ANSWER_KEYS = ["SurveyID", "QRecode", "TxtRespAnswer"]
_RECORD_SCHEMA = "SurveyID string, use_labels boolean, record_no bigint, recorded_at timestamp_ntz, cells array<string>"
_ARRIVAL_SCHEMA = "SurveyID string, ResponseID string, labels_at timestamp_ntz, codes_at timestamp_ntz"
_ATTEMPT_SCHEMA = (
    "SurveyID string, ResponseID string, record_no bigint, cells array<string>"
)
_ANSWER_COUNT_SCHEMA = (
    "SurveyID string, QRecode string, TxtRespAnswer string, responses bigint"
)
_SEEN_BITMAP_SCHEMA = "SurveyID string, word bigint, bits bigint"
_BURST_SCHEMA = "SurveyID string, address string, first_end timestamp_ntz, last_end timestamp_ntz, submissions bigint"


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.distinct()


class RecordBuffer:
    """Stores the header records seen so far and buffers responses that arrive before their header."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.headers = BatchedTable(
            spark, f"{work_dir}/headers", _RECORD_SCHEMA, _deduplicate_records
        )
        self.waiting = BatchedTable(
            spark, f"{work_dir}/waiting", _RECORD_SCHEMA, _deduplicate_records
        )

    def admit(self, records: DataFrame, batch_id: str, *columns: str) -> DataFrame:
        """Ingest a batch and return the responses it makes parseable, with `columns` extracted from their cells.

        Delivery is at-least-once, so a response may also be returned more than once.
        """
        self.headers.add(batch_id, records.filter(is_header()).dropna(subset="cells"))
        is_name_record = col("record_no") == NAME_RECORD
        name_records = self.headers.read(merged=False).filter(is_name_record)
        batch_headers = name_records.join(
            records.select(_EXPORT_KEYS).distinct(), _EXPORT_KEYS
        )
        parsed_headers = batch_headers.withColumn("names", column_names(col("cells")))
        positions = parsed_headers.select(
            *_EXPORT_KEYS, *(position_of("names", name).alias(name) for name in columns)
        )
        position_lookup = materialize_as_parquet(positions.distinct())

        responses = records.filter(is_response())
        self.waiting.add(
            batch_id,
            lookup_join(
                responses,
                position_lookup.select(_EXPORT_KEYS),
                _EXPORT_KEYS,
                "left_anti",
            ),
            merged=True,
        )
        new_header_keys = records.filter(is_name_record).select(_EXPORT_KEYS)
        buffered = self.waiting.find(
            lambda df: lookup_join(df, new_header_keys, _EXPORT_KEYS, "left_semi"),
            before=batch_id,
        )
        parseable = lookup_join(
            buffered.unionByName(responses), position_lookup, _EXPORT_KEYS
        )
        return parseable.withColumns(
            {name: present(get("cells", name)) for name in columns}
        )


def _earliest_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_RESPONSE_KEYS).agg(
        F.min("labels_at").alias("labels_at"), F.min("codes_at").alias("codes_at")
    )


def pair_records(stream: DataFrame, work_dir: str) -> DataFrame:
    """Return each response ID's earliest timestamps in the labels and codes exports, and its pairing state."""
    spark = stream.sparkSession
    use_labels = col("use_labels")
    recorded_at = col("recorded_at")
    buffer = RecordBuffer(spark, work_dir)
    arrivals = BatchedTable(
        spark, f"{work_dir}/arrivals", _ARRIVAL_SCHEMA, _earliest_arrivals
    )

    def process_batch(records: DataFrame, batch_id: str) -> None:
        responses = buffer.admit(records, batch_id, ID_COLUMN).dropna(subset=ID_COLUMN)
        arrival_columns = {
            "labels_at": when(use_labels, recorded_at),
            "codes_at": when(~use_labels, recorded_at),
        }
        arrivals.add(batch_id, responses.withColumns(arrival_columns))

    run_stream(stream, work_dir, process_batch)
    state = (
        when(isnull("codes_at"), "labels_only")
        .when(isnull("labels_at"), "codes_only")
        .otherwise("paired")
    )
    return arrivals.read().withColumn("state", state)


def _latest_attempts(takes: DataFrame) -> DataFrame:
    return takes.groupBy(*_RESPONSE_KEYS).agg(
        F.max("record_no").alias("record_no"),
        max_by("cells", "record_no").alias("cells"),
    )


def _sum_answer_counts(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_ANSWER_KEYS)
        .agg(F.sum("responses").alias("responses"))
        .filter("responses != 0")
    )


def _build_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union both inputs into a changelog, with `responses` set to -1 for retractions and 1 for their replacements."""
    return after.withColumn("responses", lit(1)).unionByName(
        before.withColumn("responses", lit(-1))
    )


def _find_affected_attempts(
    takes: BatchedTable, batch_id: str, incoming: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the stored attempts a batch may affect: resubmitted responses, and all in surveys with new import IDs.

    Only files whose IDs overlap the batch's range for one of its surveys are read. Their IDs are prefiltered with
    a Bloom filter built from the batch, which keeps the shuffle small regardless of table size.
    """
    remapped_surveys = (
        records.filter(col("record_no") == IMPORT_RECORD).select("SurveyID").distinct()
    )

    def filter_affected(stored: DataFrame) -> DataFrame:
        resubmitted, remapped_attempts = (
            lookup_join(
                bloom_prefilter(stored, lookup, keys), lookup, keys, "left_semi"
            ).select(stored.columns)
            for lookup, keys in (
                (incoming, _RESPONSE_KEYS),
                (remapped_surveys, ["SurveyID"]),
            )
        )
        return resubmitted.union(remapped_attempts)

    affected_keys = incoming.select(_RESPONSE_KEYS).unionByName(
        remapped_surveys, allowMissingColumns=True
    )
    return _latest_attempts(
        takes.find(filter_affected, before=batch_id, surveys=affected_keys)
    )


def _extract_closed_answers(responses: DataFrame, headers: DataFrame) -> DataFrame:
    """Extract closed-ended answer labels, parsing each side of `_build_changelog` with its own headers."""
    join_keys = ["SurveyID", "responses"]
    layouts = materialize(export_headers(headers, join_keys))
    columns = header_columns(layouts, join_keys).filter(
        ~col("item").rlike("TEXT|xyValues")
    )
    cells = lookup_join(
        responses, columns.select(*join_keys, "QRecode", "label_at"), join_keys
    )
    return cells.withColumn("TxtRespAnswer", present(get("cells", "label_at"))).dropna(
        subset="TxtRespAnswer"
    )


def tally_answers(stream: DataFrame, work_dir: str) -> DataFrame:
    """Count responses per label in each closed-ended question column, using only each response's latest attempt.

    For the responses a batch affects, the old answers are retracted and the new ones added.
    Late import IDs change which columns are questions, so they affect their entire survey.
    """
    spark = stream.sparkSession
    buffer = RecordBuffer(spark, work_dir)
    attempts = BatchedTable(
        spark,
        f"{work_dir}/takes",
        _ATTEMPT_SCHEMA,
        _latest_attempts,
        by_survey=True,
        ranged_by="ResponseID",
    )
    answer_counts = BatchedTable(
        spark, f"{work_dir}/tallies", _ANSWER_COUNT_SCHEMA, _sum_answer_counts
    )

    def process_batch(records: DataFrame, batch_id: str) -> None:
        incoming = materialize_as_parquet(
            _latest_attempts(
                buffer.admit(records, batch_id, ID_COLUMN).dropna(subset=ID_COLUMN)
            )
        )
        attempts.add(batch_id, rebalance_by_bucket(incoming), merged=True)
        previous = materialize(
            _find_affected_attempts(attempts, batch_id, incoming, records)
        )
        responses = _build_changelog(
            previous, _latest_attempts(previous.unionByName(incoming))
        )
        headers = _build_changelog(
            *(buffer.headers.read(before, merged=False) for before in (batch_id, None))
        )
        answer_counts.add(
            batch_id,
            _extract_closed_answers(
                responses,
                headers.join(records.select("SurveyID").distinct(), "SurveyID"),
            ),
        )

    run_stream(stream.filter("use_labels"), work_dir, process_batch)
    return answer_counts.read()


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge a sender's bursts that overlap or are within `BURST_GAP` of each other.

    Bursts that start in the same hour always merge, so they are pre-aggregated. This limits skew:
    even a high-volume address contributes at most one row per hour to its window partition.
    """
    aggregations = [
        F.min("first_end").alias("first_end"),
        F.max("last_end").alias("last_end"),
        F.sum("submissions").alias("submissions"),
    ]
    hourly = bursts.groupBy(
        *_SENDER_KEYS, format_hour(col("first_end")).alias("hour")
    ).agg(*aggregations)
    sender_window = Window.partitionBy(*_SENDER_KEYS).orderBy("hour")
    gap_cutoff = F.max("last_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + expr(BURST_GAP)
    flagged = hourly.withColumn("is_new", col("first_end") > gap_cutoff)
    numbered = flagged.withColumn("burst", count_if("is_new").over(sender_window))
    return numbered.groupBy(*_SENDER_KEYS, "burst").agg(*aggregations).drop("burst")


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy("SurveyID", "word").agg(bit_or("bits").alias("bits"))


def detect_bursts(stream: DataFrame, work_dir: str) -> DataFrame:
    """Detect bursts of two or more submissions to the same survey from the same IP address.

    Redelivered records must not be double-counted. Counted record numbers are tracked in a bitmap per
    survey, so a batch reads one bit per earlier record instead of the submissions themselves.
    """
    spark = stream.sparkSession
    bitmap_keys = ["SurveyID", "word"]
    seen = col("seen")
    buffer = RecordBuffer(spark, work_dir)
    seen_bitmaps = BatchedTable(
        spark, f"{work_dir}/counted", _SEEN_BITMAP_SCHEMA, _merge_bitmaps
    )
    bursts = BatchedTable(spark, f"{work_dir}/bursts", _BURST_SCHEMA, merge_bursts)

    def process_batch(records: DataFrame, batch_id: str) -> None:
        submissions = buffer.admit(records, batch_id, "IPAddress", "EndDate").select(
            "SurveyID",
            shiftright("record_no", 6).alias("word"),
            expr("shiftleft(1L, int(record_no % 64))").alias("bits"),
            col("IPAddress").alias("address"),
            export_time(col("EndDate")).alias("ended_at"),
        )
        incoming = materialize_as_parquet(submissions.dropna().distinct())
        stored = bloom_prefilter(
            seen_bitmaps.read(before=batch_id, merged=False), incoming, bitmap_keys
        )
        with_seen = incoming.join(
            _merge_bitmaps(stored).withColumnRenamed("bits", "seen"),
            bitmap_keys,
            "left",
        )
        burst_columns = {
            "first_end": col("ended_at"),
            "last_end": col("ended_at"),
            "submissions": lit(1),
        }
        seen_bitmaps.add(batch_id, incoming)
        bursts.add(
            batch_id,
            with_seen.filter(
                seen.isNull() | (seen.bitwiseAND(col("bits")) == 0)
            ).withColumns(burst_columns),
        )

    run_stream(stream.filter("use_labels"), work_dir, process_batch)
    return bursts.read().filter("submissions > 1")
