"""Read raw tables as streams and write streaming results to tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from askloom.folders import count_files, is_file
from askloom.session import SHUFFLE_PARTITIONS, settings_for_now, get_shuffle_partitions
from askloom.sinks.batched import BatchedTable
from askloom.sources.tables import SCHEMAS, table_path, with_survey_key

# Upper bound on files per micro-batch, regardless of backlog size.
MAX_FILES_PER_BATCH = 1_000

BatchHandler = Callable[[DataFrame, str], None]


def stream_folder(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a raw table's Parquet files as they land in a directory."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files that are a week older than the newest it has seen.
    return with_survey_key(reader.option("maxFileAge", "36500d").parquet(path))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival_column: str,
    work_dir: str,
    num_batches: int,
) -> DataFrame:
    """Read a raw table as a stream that delivers its current contents in roughly `num_batches` batches or more.

    A directory is streamed in place, so later runs pick up new files. Spark cannot stream a single
    file, so it is first range-partitioned by `arrival_column` and written once under `work_dir`.
    """
    path = table_path(data_dir, table)
    if is_file(spark, path):
        source = spark.read.schema(SCHEMAS[table]).parquet(path)
        replay_table = BatchedTable(spark, f"{work_dir}/replay", SCHEMAS[table])
        replay_table.add(
            table,
            source.repartitionByRange(
                num_batches * spark.sparkContext.defaultParallelism, arrival_column
            ),
        )
        path = replay_table.folder_of(table)
    file_count = count_files(spark, path, at_most=num_batches * MAX_FILES_PER_BATCH)
    return stream_folder(
        spark, path, table, max(1, math.ceil(file_count / num_batches))
    )


def run_stream(
    stream: DataFrame, work_dir: str, handler: BatchHandler, output_mode: str = "append"
) -> None:
    """Call `handler` with each available micro-batch and its ID, then stop.

    On restart, Spark replays the unfinished batch with the same rows and ID, which
    `BatchedTable` relies on for exactly-once writes.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{work_dir}/progress"
    )
    with settings_for_now(
        stream.sparkSession,
        {SHUFFLE_PARTITIONS: get_shuffle_partitions(stream.sparkSession)},
    ):
        query = (
            writer.foreachBatch(lambda df, batch_id: handler(df, str(batch_id)))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def store_updates(
    aggregate: DataFrame, keys: Sequence[str], work_dir: str, name: str
) -> BatchedTable:
    """Upsert a streaming aggregate into a table, recording the batch that last updated each row in `batch_no`."""
    value_columns = [column for column in aggregate.columns if column not in keys]

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest = df.groupBy(*keys).agg(
            max_by(struct(*value_columns, "batch_no"), "batch_no").alias("latest")
        )
        return latest.select(*keys, "latest.*").select(df.columns)

    schema = ", ".join(f"{column} {dtype}" for column, dtype in aggregate.dtypes)
    table = BatchedTable(
        aggregate.sparkSession,
        f"{work_dir}/{name}",
        f"{schema}, batch_no bigint",
        get_latest_records,
    )

    def write_batch(df: DataFrame, batch_id: str) -> None:
        if table.has(batch_id):
            # Spark only commits its state when the batch is consumed, so consume it even if already written.
            df.write.format("noop").mode("append").save()
        table.add(
            batch_id,
            df.withColumn("batch_no", lit(batch_id).cast("bigint")),
            merged=True,
        )

    run_stream(aggregate, work_dir, write_batch, "update")
    return table
