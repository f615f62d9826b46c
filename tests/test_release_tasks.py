"""Tests that the de-identified release limits the number of rows written per task. All respondents are synthetic."""

import pyarrow.parquet as pq

from askloom.operators import exports
from askloom.plans.responses.jobs import deidentified_release
from tests.support import to_export_rows, make_export, write_tables


def test_single_survey_release_is_evenly_range_partitioned_by_pseudonym(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "CELLS_PER_TASK", 500)
    columns = [("ResponseID", "id"), *((f"Q{n}", f"QID{n}") for n in range(9))]
    records = make_export(columns, *([f"R_{n}", *"123456789"] for n in range(400)))
    data_dir = write_tables(
        tmp_path / "raw",
        export_rows=to_export_rows("SV_1", True, records)
        + to_export_rows("SV_1", False, records),
    )
    deidentified_release(spark, data_dir, f"{tmp_path}/out")
    files = (tmp_path / "out" / "release").rglob("*.parquet")
    pseudonyms_per_file = sorted(
        pq.ParquetFile(file).read()["pseudonym"].to_pylist() for file in files
    )
    pseudonyms = [
        pseudonym
        for file_pseudonyms in pseudonyms_per_file
        for pseudonym in file_pseudonyms
    ]
    assert len(pseudonyms) == 3_600 and pseudonyms == sorted(pseudonyms)
    assert max(map(len, pseudonyms_per_file)) <= 500
