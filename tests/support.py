"""Helpers for building test data, comparing results and inspecting Spark execution."""

from __future__ import annotations

import csv
import io
import json
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.plans.crosscheck import crosscheck_sql
from askloom.sources.tables import SCHEMAS, TRACKER_COLUMNS, with_survey_key

NEW_YEAR = datetime(2024, 1, 1)


def day(offset: float) -> datetime:
    return NEW_YEAR + timedelta(days=offset)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return with_survey_key(frame(spark, rows, SCHEMAS[table_name]))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each raw table as a single Parquet file. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Append a Parquet part file to a raw table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def make_definition(
    questions: object, blocks: object = None, flow: object = None
) -> str:
    """Build a survey definition's JSON body. By default, all questions are in one block, shown once."""
    if blocks is None:
        elements = [{"Type": "Question", "QuestionID": qid} for qid in questions]
        blocks = {
            "BL_1": {
                "ID": "BL_1",
                "Type": "Default",
                "Description": "Main",
                "BlockElements": elements,
            }
        }
    steps = (
        [{"FlowID": "FL_1", "Type": "Block", "ID": "BL_1"}] if flow is None else flow
    )
    return json.dumps(
        {
            "result": {
                "Questions": questions,
                "Blocks": blocks,
                "SurveyFlow": {"Flow": steps},
            }
        }
    )


def make_catalog_page(*entries: Mapping, next_page: str | None = None) -> str:
    return json.dumps({"result": {"elements": entries, "nextPage": next_page}})


def make_export(columns: Sequence[tuple[str, str]], *responses: Sequence) -> list[list]:
    """Build export records: three header rows from (name, import ID) pairs, followed by the responses."""
    names = [name for name, _ in columns]
    return [
        names,
        names,
        [f"{{'ImportId': '{qid}'}}" for _, qid in columns],
        *map(list, responses),
    ]


def to_export_rows(survey_id: str, use_labels: bool, records: Sequence) -> list[tuple]:
    return [
        (survey_id, use_labels, record_no, day(record_no / 24), cells)
        for record_no, cells in enumerate(records)
    ]


def zipped(*members: bytes | str | Sequence[Sequence]) -> bytes:
    """Build a ZIP archive from members given as bytes, text or CSV records."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, member in enumerate(members):
            if not isinstance(member, bytes | str):
                csv_buffer = io.StringIO()
                csv.writer(csv_buffer).writerows(member)
                member = csv_buffer.getvalue()
            archive.writestr(f"{9 - i}.csv", member)
    return zip_buffer.getvalue()


def tracker_row(response_id: str, **cells: object) -> tuple:
    values = {"response_id": response_id, **cells}
    return tuple(
        None if values.get(name) is None else str(values[name])
        for name in TRACKER_COLUMNS
    )


def run_crosscheck_query(data_dir: str, query_name: str) -> pa.Table:
    """Run a cross-check query in DuckDB against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(table_name)
        return connection.sql(crosscheck_sql(query_name)).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values for order-independent comparison."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and comparing floats with a tolerance."""

    def apply_tolerance(value: object, expected_value: object) -> object:
        both_floats = isinstance(value, float) and isinstance(expected_value, float)
        return (
            expected_value
            if both_floats
            and math.isclose(value, expected_value, rel_tol=1e-9, abs_tol=1e-9)
            else value
        )

    actual_rows, expected_rows = sorted_rows(actual), sorted_rows(expected)
    if list(map(len, actual_rows)) == list(map(len, expected_rows)):
        actual_rows = [
            tuple(map(apply_tolerance, row, expected_row))
            for row, expected_row in zip(actual_rows, expected_rows)
        ]
    assert actual_rows == expected_rows


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    if plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    for i in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(i))


def count_shuffled_rows(df: DataFrame, *columns: str) -> int:
    """Execute the query and count the rows written by shuffles that include any of the given columns."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    shuffles = (
        node for node in _iter_plan_nodes(plan) if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node
        for node in shuffles
        if any(f"{name}#" in node.output().toString() for name in columns)
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[list]:
    """Run `action` and return its Spark task metrics, grouped by stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_metrics = []
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = store.taskList(stage_id, 0, 1_000)
        stage_metrics.append(
            [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        )
    return stage_metrics


def collect_task_shuffle_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[list[int]]:
    """Run `action` and list each stage's per-task shuffle read and write row counts, omitting all-zero lists."""
    shuffle_counts = []
    for metrics in collect_task_metrics(spark, action):
        shuffle_counts.append(
            [task.shuffleReadMetrics().recordsRead() for task in metrics]
        )
        shuffle_counts.append(
            [task.shuffleWriteMetrics().recordsWritten() for task in metrics]
        )
    return [counts for counts in shuffle_counts if any(counts)]
