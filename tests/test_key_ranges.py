"""Tests for data skipping: table lookups read only the files whose key ranges overlap the lookup keys."""

from pathlib import Path

from askloom.sinks import batched
from askloom.sinks.batched import BatchedTable
from tests.support import assert_same_rows, frame

SCHEMA = "SurveyID string, ResponseID string"
BATCHES = {
    "closed": [("SV_0", "R_5"), ("SV_0", "R_6")],
    "early": [("SV_1", "R_1"), ("SV_1", "R_2")],
    "empty": [],
    "late": [("SV_1", "R_4"), ("SV_1", "R_6"), ("SV_2", "R_1"), ("SV_2", None)],
}


def make_populated_table(spark, base_dir, **options):
    table = BatchedTable(
        spark,
        f"{base_dir}/takes",
        SCHEMA,
        by_survey=True,
        ranged_by="ResponseID",
        **options,
    )
    for batch, rows in BATCHES.items():
        table.add(batch, frame(spark, rows, SCHEMA))
    return table


def look_up(table, survey_id, response_id):
    condition = f"upper(SurveyID) = '{survey_id}'" + (
        f" AND upper(ResponseID) = '{response_id}'" if response_id else ""
    )
    return table.find(
        lambda df: df.filter(condition),
        surveys=frame(table.spark, [(survey_id, response_id)], SCHEMA),
    )


def test_lookup_skips_files_outside_key_range(spark, tmp_path):
    table = make_populated_table(spark, tmp_path)
    assert_same_rows(look_up(table, "SV_1", "R_2"), [("SV_1", "R_2")])
    for batch in ("closed", "early"):
        for file in Path(table.folder_of(batch)).rglob("*.parquet"):
            # Deliberately corrupt the file so that any task that opens it fails.
            file.write_bytes(b"?" * file.stat().st_size)
    reopened = make_populated_table(spark, tmp_path)
    assert_same_rows(look_up(reopened, "SV_1", "R_6"), [("SV_1", "R_6")])
    assert_same_rows(look_up(reopened, "SV_1", "R_3"), [])
    assert_same_rows(look_up(reopened, "SV_2", None), [("SV_2", "R_1"), ("SV_2", None)])


def test_lookup_finds_rows_after_compaction_and_above_file_list_limit(
    spark, tmp_path, monkeypatch
):
    table = make_populated_table(spark, tmp_path, merge=lambda df: df.distinct())
    assert_same_rows(look_up(table, "SV_0", "R_5"), [("SV_0", "R_5")])
    table.compact()
    table.add("last", frame(spark, [("SV_0", "R_7")], SCHEMA))
    assert len(table.superseded_folders()) == 2 * len(BATCHES)
    assert_same_rows(look_up(table, "SV_0", "R_5"), [("SV_0", "R_5")])
    monkeypatch.setattr(batched, "_FEW_FILES", 1)
    assert_same_rows(
        look_up(table, "SV_0", None), [*BATCHES["closed"], ("SV_0", "R_7")]
    )
