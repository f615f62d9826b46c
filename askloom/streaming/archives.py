"""Load long-format responses from a stream of export archives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askloom.operators.exports import open_exports
from askloom.operators.pulls import PULL_KEYS, get_usable_pulls, with_usable_flag
from askloom.operators.responses import LONG_SCHEMA, responses_long
from askloom.session import materialize, materialize_as_parquet
from askloom.sinks.batched import BatchedTable
from askloom.sources.archives import (
    ARCHIVE_KEY_SCHEMA,
    ARCHIVE_KEYS,
    export_records,
    inspect_archives,
)
from askloom.streaming.runner import run_stream

_INSPECTION_SCHEMA = f"{ARCHIVE_KEY_SCHEMA}, status string, rejected_bytes binary"


def load_archive_stream(stream: DataFrame, work_dir: str) -> DataFrame:
    """Append each pull's long-format responses in the batch that completes the pull, and return all responses.

    Under `work_dir`, `verdicts` stores every archive's inspection result, including the content of invalid ones,
    and `waiting` buffers valid archives that arrived before their labels or codes counterpart.
    """
    spark = stream.sparkSession
    inspections = BatchedTable(spark, f"{work_dir}/verdicts", _INSPECTION_SCHEMA)
    pending = BatchedTable(
        spark, f"{work_dir}/waiting", f"{ARCHIVE_KEY_SCHEMA}, zip_bytes binary"
    )
    responses = BatchedTable(
        spark, f"{work_dir}/responses", f"pull_id bigint, {LONG_SCHEMA}"
    )

    def find_complete_pulls(inspected: DataFrame, affected: DataFrame) -> DataFrame:
        return get_usable_pulls(
            with_usable_flag(
                inspected.drop("rejected_bytes").join(affected, PULL_KEYS, "left_semi")
            )
        )

    def process_batch(archives: DataFrame, batch_id: str) -> None:
        incoming = archives.select(*ARCHIVE_KEYS, "zip_bytes")
        inspections.add(batch_id, inspect_archives(incoming))
        valid = inspections.read_batch(batch_id).filter("status = 'ok'")
        complete = materialize(find_complete_pulls(inspections.read(), valid))
        pending.add(
            batch_id,
            incoming.join(
                valid.join(complete, PULL_KEYS, "left_anti"), ARCHIVE_KEYS, "left_semi"
            ),
        )

        already_complete = find_complete_pulls(inspections.read(before=batch_id), valid)
        newly_complete = materialize_as_parquet(
            complete.join(already_complete, PULL_KEYS, "left_anti")
        )
        if not responses.has(batch_id) and not newly_complete.isEmpty():
            buffered = pending.find(
                lambda df: df.join(newly_complete, PULL_KEYS, "left_semi"),
                before=batch_id,
            )
            paired_archives = buffered.unionByName(incoming).join(
                newly_complete, PULL_KEYS, "left_semi"
            )
            records = materialize_as_parquet(
                export_records(paired_archives, inspected=True)
            )
            responses.add(batch_id, responses_long(open_exports(records, PULL_KEYS)))

    run_stream(stream, work_dir, process_batch)
    return responses.read()
