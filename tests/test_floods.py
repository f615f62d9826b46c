"""Tests that skewed response IDs (hot keys) are detected, spread across tasks and joined correctly. Data is synthetic."""

from collections import Counter
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from askloom.operators import census, takes
from askloom.operators.exports import open_exports
from askloom.operators.responses import responses_long
from askloom.plans.responses.jobs import DEFAULT_CUTOFF
from askloom.session import settings_for_now
from askloom.sources.tables import read_table
from tests.support import (
    to_export_rows,
    assert_same_rows,
    make_export,
    append_table_file,
    make_raw_df,
    run_crosscheck_query,
    collect_task_shuffle_counts,
    write_tables,
)

COLUMNS = [("ResponseID", "id"), ("Q1", "QID1")]
NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": 8,
}


def round_trip_eight_files(spark, data_dir, rows):
    for part in range(8):
        append_table_file(data_dir, "export_rows", rows[part::8])
    return read_table(spark, str(data_dir), "export_rows")


def test_hot_key_join_output_is_balanced_across_partitions(spark):
    labels = make_export(
        COLUMNS, ["R_1", "once"], *(["R_hot", f"label {n}"] for n in range(1_000))
    )
    codes = make_export(
        [*COLUMNS, ("Late", "x")],
        ["R_1", "1", "-1"],
        *(["R_hot", str(n), str(n)] for n in range(1_000)),
    )
    rows = to_export_rows("SV_1", True, labels) + to_export_rows("SV_1", False, codes)
    long_df = responses_long(
        open_exports(make_raw_df(spark, "export_rows", rows + rows[:200]))
    )
    actual = long_df.select(
        "QRecode", "NumRespAnswer", "TxtRespAnswer", spark_partition_id().alias("task")
    ).toPandas()
    assert actual.QRecode.value_counts().to_dict() == {
        "Q1": 1_000_001,
        "ResponseID": 1_001,
        "Late": 1_001,
    }
    assert (
        not actual[actual.QRecode != "ResponseID"]
        .duplicated(["QRecode", "NumRespAnswer", "TxtRespAnswer"])
        .any()
    )
    assert actual.task.value_counts(normalize=True).max() < 0.2


@pytest.mark.parametrize(("n_labels", "n_codes"), [(2_000, 2_000), (30_000, 1)])
def test_hot_key_does_not_skew_any_shuffle_stage(spark, tmp_path, n_labels, n_codes):
    rows = to_export_rows(
        "SV_1", True, make_export(COLUMNS, *[["R_hot", "label"]] * n_labels)
    )
    rows += to_export_rows(
        "SV_1", False, make_export(COLUMNS, *[["R_hot", "1"]] * n_codes)
    )

    def run_job():
        assert responses_long(
            open_exports(round_trip_eight_files(spark, tmp_path, rows))
        ).count() == n_labels * (n_codes + 1)

    with settings_for_now(spark, NO_COALESCE_SETTINGS):
        large_shuffles = [
            counts
            for counts in collect_task_shuffle_counts(spark, run_job)
            if sum(counts) >= n_labels
        ]
    assert len(large_shuffles) >= 4 and all(
        max(counts) < 0.25 * sum(counts) for counts in large_shuffles
    )


@pytest.mark.parametrize("large_above", [2_000, 100_000])
def test_export_stats_detect_all_hot_keys_without_shuffling_raw_records(
    spark, tmp_path, large_above
):
    hot_key_counts = {f"R_flood{count}": count for count in (65, 66, 90, 400, 9_000)}
    ids = [
        *Counter({**hot_key_counts, "R_some": 20, "": 500, "N/A": 500}).elements(),
        *(f"R_{n}" for n in range(40_000)),
    ]
    Random(0).shuffle(ids)
    rows = to_export_rows(
        "SV_1",
        True,
        make_export(COLUMNS, *([response_id, "same answer"] for response_id in ids)),
    )
    rows += to_export_rows(
        "SV_2", False, make_export(COLUMNS[::-1], *[["same answer", "R_other"]] * 70)
    )
    exports = open_exports(
        round_trip_eight_files(spark, tmp_path, rows), large_above=large_above
    )
    actual = []
    shuffle_counts = collect_task_shuffle_counts(
        spark,
        lambda: actual.extend(census.collect_export_stats(exports).floods().collect()),
    )
    assert_same_rows(
        actual,
        [
            *(("SV_1", response_id) for response_id in hot_key_counts),
            ("SV_2", "R_other"),
        ],
    )
    assert max(map(sum, shuffle_counts)) < len(rows) / 20


@pytest.mark.parametrize("job", ["responses_long", "responses_until_cutoff"])
def test_skewed_and_empty_surveys_retain_their_rows(spark, tmp_path, job):
    columns = [*COLUMNS, ("EndDate", "end")]
    early = str(DEFAULT_CUTOFF)
    late = str(datetime(2030, 1, 1))

    def make_skewed_export(count, end_date, *extra_columns):
        return make_export(
            [*columns, *extra_columns],
            *(["R_hot", str(n), end_date, "x"] for n in range(count)),
        )

    surveys = {
        "SV_both": (
            make_skewed_export(150, early, ("Own", "QID2")),
            make_skewed_export(140, early, ("Other", "QID3")),
        ),
        "SV_few_codes": (make_skewed_export(150, early), make_skewed_export(2, early)),
        "SV_late_codes": (
            make_skewed_export(150, early),
            make_skewed_export(140, late, ("Other", "QID3")),
        ),
        "SV_late_labels": (
            make_skewed_export(150, late, ("Own", "QID2")),
            make_skewed_export(70, early),
        ),
        "SV_all_late": (make_skewed_export(70, late), make_skewed_export(70, late)),
        "SV_no_labels": (
            make_skewed_export(0, early, ("Own", "QID2")),
            make_skewed_export(140, early),
        ),
        "SV_no_codes": (make_skewed_export(140, early), []),
        "SV_empty": (make_skewed_export(0, early), make_skewed_export(0, early)),
    }
    rows = [
        row
        for survey_id, pair in surveys.items()
        for side in (0, 1)
        for row in to_export_rows(survey_id, not side, pair[side])
    ]
    data_dir = write_tables(tmp_path, export_rows=rows + rows[::3])
    exports = open_exports(read_table(spark, data_dir, "export_rows"))
    actual = responses_long(
        exports, None if job == "responses_long" else DEFAULT_CUTOFF
    ).toArrow()
    assert set(actual["SurveyID"].to_pylist()) == set(surveys)
    assert_same_rows(actual, run_crosscheck_query(data_dir, job))


@pytest.mark.parametrize(
    ("large_above", "most_broadcast"), [(20, 100_000), (10_000, 100_000), (20, 0)]
)
def test_treating_every_duplicate_id_as_hot_key_preserves_results(
    spark, odd_dir, monkeypatch, large_above, most_broadcast
):
    monkeypatch.setattr(takes, "TILE_TAKES", 1)
    monkeypatch.setattr(census, "FLOOD_TAKES", 1)
    monkeypatch.setattr(census, "MOST_BROADCAST_FLOODS", most_broadcast)
    exports = open_exports(
        read_table(spark, odd_dir, "export_rows"), large_above=large_above
    )
    assert census.collect_export_stats(exports).n_floods
    assert_same_rows(
        responses_long(exports, DEFAULT_CUTOFF),
        run_crosscheck_query(odd_dir, "responses_until_cutoff"),
    )


def test_missing_cutoff_column_returns_only_column_placeholder_rows(spark):
    exports = open_exports(
        make_raw_df(
            spark,
            "export_rows",
            to_export_rows("SV_1", True, make_export(COLUMNS, ["R_1", "a"])),
        )
    )
    actual_df = responses_long(exports, DEFAULT_CUTOFF).select("QRecode", "ResponseID")
    assert_same_rows(actual_df, [("ResponseID", None), ("Q1", None)])
