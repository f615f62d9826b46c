"""Tests that large exports shuffle compactly and keep task sizes bounded. All responses are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from askloom.functions.cells import pack_cells, unpack_cells
from askloom.operators import exports
from askloom.operators.responses import final_answers, responses_long
from askloom.plans.quality.jobs import screened_responses
from askloom.session import settings_for_now
from askloom.sources.tables import read_table
from tests.support import (
    to_export_rows,
    assert_same_rows,
    make_export,
    frame,
    make_raw_df,
    run_crosscheck_query,
    collect_task_metrics,
    write_tables,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_pack_and_unpack_cells_round_trip(spark):
    plain_cases = [[""], ["", ""], ["a", "", "é😀\n", ""]]
    edge_cases = [
        [],
        [None],
        ["a", None],
        ["\x1f"],
        ["a\x1fb", "c"],
        ["a\x1fb", None],
        ["\x1f", None],
    ]
    records_df = frame(
        spark, [(cells,) for cells in plain_cases + edge_cases], "cells array<string>"
    )
    invalid_utf8_df = spark.sql("SELECT array('a', cast(x'ff' AS string)) AS cells")
    packed_df = records_df.union(invalid_utf8_df).withColumn(
        "record", pack_cells(col("cells"))
    )
    assert (
        packed_df.filter(unpack_cells(col("record")) == col("cells")).count()
        == len(plain_cases + edge_cases) + 1
    )
    assert_same_rows(
        packed_df.filter("record[0] IS NOT NULL").select("cells"),
        [(cells,) for cells in plain_cases],
    )


def test_partition_size_stays_bounded_as_cell_count_grows(spark, monkeypatch):
    monkeypatch.setattr(exports, "CELLS_PER_TASK", 400)
    records = make_export(
        [("ResponseID", "id"), ("Q1", "QID1")], *([f"R_{n}", "yes"] for n in range(10))
    )
    rows = [
        row
        for survey in range(800)
        for row in to_export_rows(f"SV_{survey}", True, records)
    ]
    answers_df = final_answers(
        exports.open_exports(make_raw_df(spark, "export_rows", rows))
    )
    partition_sizes = [
        row["count"]
        for row in answers_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) <= 800


@pytest.mark.parametrize("build", [final_answers, responses_long])
def test_small_task_size_does_not_change_results(spark, odd_dir, monkeypatch, build):
    opened_exports = exports.open_exports(
        read_table(spark, odd_dir, "export_rows"), large_above=20
    )
    monkeypatch.setattr(exports, "CELLS_PER_TASK", opened_exports.n_cells // 12)
    assert opened_exports.tasks() == 16
    assert_same_rows(
        build(opened_exports), run_crosscheck_query(odd_dir, build.__name__)
    )


def test_screening_result_join_does_not_shuffle_paired_records(spark, tmp_path):
    rng = Random(0)
    columns = [("ResponseID", "id"), ("Finished", "finished"), ("Q1", "QID1")]
    records = make_export(
        columns,
        *([f"R_{n}", str(n % 2 == 0), rng.randbytes(2_000).hex()] for n in range(200)),
    )
    data_dir = write_tables(
        tmp_path / "raw", export_rows=to_export_rows("SV_1", True, records)
    )
    with settings_for_now(spark, NO_BROADCAST_SETTINGS):
        stages = collect_task_metrics(
            spark, lambda: screened_responses(spark, data_dir, f"{tmp_path}/out")
        )
    shuffle_bytes = sum(
        task.shuffleWriteMetrics().bytesWritten() for tasks in stages for task in tasks
    )
    assert shuffle_bytes < 3.5 * 200 * 4_000
