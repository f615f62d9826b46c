"""Parse the headers, columns and responses of wide survey exports stored as arrays of cells.

Each survey has its own schema, so a record is an array whose columns are defined by the survey's
header. Joining records to headers is the library's only large join. It is designed so that
records are partitioned once and unpivoted cells are never shuffled:

* Records are partitioned by survey and `shard`. Most surveys have one shard; large surveys are
  split by response id into a number of shards proportional to their size.
* Per-survey metadata is replicated to each shard. Pairing labels with codes, reading cells and
  grouping by response then need no further shuffle.
* Records are paired before they are unpivoted, and only the requested columns are unpivoted.
* The task count scales with the cell count, so each partition can be sorted or grouped in memory.

Constant expressions are cached because every batch and streaming step reuses them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from askloom.functions import keys as key_rules
from askloom.functions.cells import (
    MISSING_MARKERS,
    export_time,
    pack_cells,
    present,
    unpack_cells,
)
from askloom.functions.headers import (
    FIRST_RESPONSE,
    ID_COLUMN,
    IMPORT_RECORD,
    NAME_RECORD,
    import_id,
    position_of,
    record_names,
)
from askloom.session import materialize_with_metrics, get_shuffle_partitions

# A survey is large, and gets sharded, if its record count exceeds both `LARGE_SURVEY_THRESHOLD` and
# 1 / `MAX_LARGE_SURVEYS` of all records. This caps the number of large surveys at `MAX_LARGE_SURVEYS`.
LARGE_SURVEY_THRESHOLD = 10_000
MAX_LARGE_SURVEYS = 100_000
# Shards are this many times smaller than the threshold, so they are distributed evenly across tasks.
_SHARDS_AT_THRESHOLD = 4
# Approximate maximum cells per task, across both exports. Unpivoted, they use about 100 MB of memory.
CELLS_PER_TASK = 1_000_000
# Lets a join on the shard key plus other columns reuse the existing partitioning.
SHARD_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class Exports:
    """The labels and codes exports of multiple surveys, as returned by `open_exports`."""

    records: DataFrame
    headers: DataFrame
    keys: tuple[str, ...]
    large_above: int
    has_large_surveys: bool
    missing_markers: Sequence[str]
    id_positions: frozenset[int]  # positions of the id column across all exports
    time_positions: frozenset[int] = (
        frozenset()
    )  # positions of the cutoff timestamp column across all exports
    n_cells: int = 0  # total response cells, estimated from header widths

    def tasks(self) -> int:
        """Return the number of tasks needed for the cell count.

        This is a multiple of the session's shuffle partitions, so each task writes to one table directory.
        """
        shuffle_partitions = get_shuffle_partitions(self.records.sparkSession)
        return shuffle_partitions * max(
            1, math.ceil(self.n_cells / (shuffle_partitions * CELLS_PER_TASK))
        )

    def cell(self, record: str, position: Column | str) -> Column:
        """Return a record's cell at `position`, or null if it is missing or out of bounds."""
        return present(get(record, position), self.missing_markers)

    def labels_only(self) -> Exports:
        """Drop the records of the codes export, which halves the work for label-only reports."""
        return replace(self, records=self.records.filter("use_labels"))

    def codes_only(self) -> Exports:
        """Drop the records of the labels export. Its header is still used to identify questions."""
        return replace(self, records=self.records.filter("not use_labels"))

    def only(self, surveys: DataFrame) -> Exports:
        """Filter the exports to the given surveys.

        If at most `MAX_LARGE_SURVEYS` match, their ids are broadcast and other records are dropped
        at the scan. Otherwise those records are dropped by the later join with the headers.
        """
        matched_headers = self.headers.join(surveys, "SurveyID", "left_semi")
        headers, metrics = materialize_with_metrics(
            matched_headers, n=count("*"), cells=_cell_count()
        )
        matched_records = self.records.join(
            broadcast(headers.select("SurveyID")), "SurveyID", "left_semi"
        )
        records = matched_records if metrics["n"] <= MAX_LARGE_SURVEYS else self.records
        return replace(self, headers=headers, records=records, n_cells=metrics["cells"])


@cache
def _cell_count() -> Column:
    label_cells, code_cells = (
        f"zeroifnull({export}_responses * array_size({export}_names))"
        for export in ("label", "code")
    )
    return expr(f"coalesce(sum({label_cells} + {code_cells}), 0)")


@cache
def is_header() -> Column:
    """Return whether a record is the column name header or the import id header."""
    return col("record_no").isin(NAME_RECORD, IMPORT_RECORD)


@cache
def is_response() -> Column:
    """Return whether a record contains a response."""
    return (col("record_no") >= FIRST_RESPONSE) & col("cells").isNotNull()


@cache
def own_export(for_labels: str, for_codes: str) -> Column:
    """Select the `for_labels` column for label records and the `for_codes` column otherwise."""
    return when(col("use_labels"), col(for_labels)).otherwise(col(for_codes))


@cache
def _parse_header() -> Column:
    import_ids = when(col("use_labels"), transform("cells", import_id))
    return record_names().otherwise(import_ids).alias("header")


@cache
def _header_aggregates() -> tuple[Column, ...]:
    use_labels = col("use_labels")

    def first_header(export_filter: Column, record_no: int) -> Column:
        return first(
            when(export_filter & (col("record_no") == record_no), col("header")),
            ignorenulls=True,
        )

    return (
        first_header(use_labels, NAME_RECORD).alias("label_names"),
        first_header(~use_labels, NAME_RECORD).alias("code_names"),
        first_header(use_labels, IMPORT_RECORD).alias("import_ids"),
        F.sum(when(use_labels, col("count"))).alias("label_responses"),
        F.sum(when(~use_labels, col("count"))).alias("code_responses"),
    )


@cache
def _column_positions(what: str, column: str) -> dict[str, Column]:
    """Build expressions for the position of `column` in the labels and codes exports."""
    return {
        f"{export}_{what}_at": position_of(f"{export}_names", column)
        for export in ("label", "code")
    }


def export_headers(
    records: DataFrame, keys: Sequence[str] = ("SurveyID",)
) -> DataFrame:
    """Return one row per survey with each export's column names, id position and response count.

    `import_ids` come from the labels export. Cells are read only for header records and are parsed during
    the scan, so only names and ids are shuffled. Responses are counted from `record_no` alone; the
    count is null for an export with no records.
    """
    export_keys = [*keys, "use_labels"]
    counts = records.groupBy(*export_keys).agg(
        expr(f"count_if(record_no >= {FIRST_RESPONSE}) AS count")
    )
    headers = records.filter(is_header()).select(
        *export_keys, "record_no", _parse_header()
    )
    aggregated = (
        headers.unionByName(counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*_header_aggregates())
    )
    return aggregated.withColumns(_column_positions("id", ID_COLUMN))


@cache
def _distinct_positions(what: str) -> dict[str, Column]:
    """Collect a column's distinct positions across exports. The result size is bounded by the widest export."""
    return {export: collect_set(f"{export}_{what}_at") for export in ("label", "code")}


def open_exports(
    records: DataFrame,
    keys: Sequence[str] = ("SurveyID",),
    missing_markers: Sequence[str] = MISSING_MARKERS,
    large_above: int = LARGE_SURVEY_THRESHOLD,
) -> Exports:
    """Read the headers of `records` and compute each survey's shard count. Triggers a Spark job.

    `records` must have `use_labels`, `record_no`, `cells` and the `keys` that identify a pair of exports.
    """
    record_count = zeroifnull("label_responses") + zeroifnull("code_responses")
    size_aggregates = {
        "total": F.sum(record_count),
        "largest": F.max(record_count),
        "cells": _cell_count(),
    }
    headers, metrics = materialize_with_metrics(
        export_headers(records, keys), **size_aggregates, **_distinct_positions("id")
    )
    threshold = max(large_above, math.ceil((metrics["total"] or 0) / MAX_LARGE_SURVEYS))
    shard_count = (
        when(
            record_count > threshold,
            ceil(record_count * _SHARDS_AT_THRESHOLD / threshold),
        )
        .otherwise(1)
        .cast("int")
    )
    has_large_surveys = (metrics["largest"] or 0) > threshold
    id_positions = frozenset(metrics["label"] + metrics["code"])
    sharded_headers = headers.withColumn("shards", shard_count)
    n_cells = metrics["cells"]
    return Exports(
        records,
        sharded_headers,
        tuple(keys),
        threshold,
        has_large_surveys,
        missing_markers,
        id_positions,
        n_cells=n_cells,
    )


def to_utc_time(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC `timestamp_ntz` literal, as used in exports. Naive values are assumed to be UTC."""
    utc_timestamp = (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(utc_timestamp.isoformat()).cast("timestamp_ntz")


def apply_response_cutoff(
    exports: Exports, cutoff: datetime | DataFrame, column: str = "EndDate"
) -> Exports:
    """Keep the records whose value in `column` is a valid timestamp at or before the cutoff.

    `cutoff` is either a single datetime or a DataFrame with a `cutoff` column for each export key.
    """
    if isinstance(cutoff, DataFrame):
        with_cutoff = exports.headers.join(
            cutoff.select(*exports.keys, "cutoff"), list(exports.keys)
        )
    else:
        with_cutoff = exports.headers.withColumn("cutoff", to_utc_time(cutoff))
    headers, positions = materialize_with_metrics(
        with_cutoff.withColumns(_column_positions("time", column)),
        **_distinct_positions("time"),
    )
    return replace(
        exports, headers=headers, time_positions=frozenset().union(*positions.values())
    )


def unusable_exports(exports: Exports) -> DataFrame:
    """Return the unreadable exports, with the `reason` and the number of `responses` lost."""

    def build_validation_sql(export: str) -> str:
        reason = f"CASE WHEN {export}_names IS NULL THEN 'no_names' WHEN {export}_id_at IS NULL THEN 'no_id' END"
        return f"struct({export == 'label'} AS use_labels, {reason} AS reason, {export}_responses AS responses)"

    validation_results = expr(
        f"inline(array({build_validation_sql('label')}, {build_validation_sql('code')}))"
    )
    return exports.headers.select(*exports.keys, validation_results).dropna()


@cache
def _column_keys() -> tuple[Column, dict[str, Column]]:
    qid = col("QID")
    derived_columns = {
        "column_key": key_rules.column_key(qid),
        "takes_code": key_rules.takes_code(qid),
    }
    resolved_qid = key_rules.resolve_question_id(col("import_id"), col("QRecode"))
    return resolved_qid, derived_columns | key_rules.split_question_id(qid)


def with_column_keys(columns: DataFrame) -> DataFrame:
    """Add the attributes shared by all of a column's answers, derived from `QRecode` and `import_id`."""
    qid, derived_columns = _column_keys()
    return columns.withColumn("QID", qid).withColumns(derived_columns)


@cache
def _column_position_fields() -> tuple[Column, ...]:
    name = col("QRecode")
    position = col("position")
    column_no = when(position < array_size("label_names"), position)
    return (
        column_no.alias("column_no"),
        name,
        get("import_ids", column_no).alias("import_id"),
        when(isnotnull("label_id_at"), column_no).alias("label_at"),
        when(
            isnotnull("code_id_at") & (name != ID_COLUMN),
            position_of("code_names", name),
        ).alias("code_at"),
    )


def header_columns(headers: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Return one row per column name across a survey's two exports.

    `column_no` is the column's position in the labels export. `label_at` and `code_at` are its cell
    indexes in each export's records, and are null if that export supplies no cells for it.
    """
    names = "array_union(coalesce(label_names, array()), coalesce(code_names, array()))"
    columns = headers.selectExpr("*", f"posexplode({names}) AS (position, QRecode)")
    return with_column_keys(columns.select(*carried, *_column_position_fields()))


def export_columns(exports: Exports, carried: Sequence[str] = ()) -> DataFrame:
    """Return `header_columns` for all surveys. Filter or join the result to select which cells are read."""
    return header_columns(exports.headers, [*exports.keys, "shards", *carried])


@cache
def is_leading_column() -> Column:
    """Match up to three of a survey's `export_columns`.

    Every response from `get_latest_responses` has a cell in at least one of them.
    """
    return expr("label_at = 0 OR code_at <= 1")


def export_column_map(records: DataFrame) -> DataFrame:
    """Return one row per column of each labels export, with its unique name and question id."""
    headers = export_headers(records.filter(col("use_labels") & is_header()))
    return header_columns(headers, ["SurveyID"]).select(
        "SurveyID", "column_no", "QRecode", "import_id", "QID"
    )


def replicate_to_shards(lookup: DataFrame) -> DataFrame:
    """Replicate each row of a per-survey lookup table to all of the survey's shards. Requires a `shards` column."""
    return lookup.withColumn("shard", expr("explode(sequence(0, shards - 1))")).drop(
        "shards"
    )


def join_shards(
    exports: Exports,
    df: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join a sharded DataFrame to a per-survey lookup table without reshuffling `df` or broadcasting."""
    return df.join(
        replicate_to_shards(lookup).hint(strategy), [*exports.keys, "shard"], how
    )


def response_id(exports: Exports) -> Column:
    """Return the response id of a record already joined to `get_export_layouts`."""
    return exports.cell("cells", own_export("label_id_at", "code_id_at"))


def get_export_layouts(exports: Exports) -> DataFrame:
    """Select the header metadata needed to shard and filter each survey's records."""
    cutoff_columns = [
        name
        for name in ("cutoff", "label_time_at", "code_time_at")
        if name in exports.headers.columns
    ]
    code_column_count = "array_size(code_names) AS code_columns"
    return exports.headers.selectExpr(
        *exports.keys,
        "shards",
        "label_id_at",
        "code_id_at",
        code_column_count,
        *cutoff_columns,
    )


def filter_within_cutoff(records: DataFrame) -> DataFrame:
    """Keep records at or before the cutoff, if one is set. They must already be joined to `get_export_layouts`."""
    if "cutoff" not in records.columns:
        return records
    return records.filter(
        export_time(get("cells", own_export("label_time_at", "code_time_at")))
        <= col("cutoff")
    )


def compute_shard(by: Column, shard_count: Column) -> Column:
    """Hash a value into one of `shard_count` shards."""
    return pmod(xxhash64(by), shard_count).cast("int")


def _assign_shards(
    exports: Exports, responses: DataFrame, last_takes_only: bool
) -> DataFrame:
    """Add a `shard` column to the response records.

    Only large surveys are sharded by response id. There are at most `MAX_LARGE_SURVEYS` of them,
    so their id positions are broadcast. Only they can be skewed by duplicate records or by many
    versions of one response, so only they are deduplicated with a partial aggregate.
    """
    keys = list(exports.keys)
    record_no = col("record_no")
    # Always 0. A literal would be constant-folded out of the shuffle key, and `survey_writer` relies on that key.
    single_shard = responses.withColumn("shard", compute_shard(record_no, lit(1)))
    if not exports.has_large_surveys:
        return single_shard
    large_surveys = broadcast(get_export_layouts(exports).filter("shards > 1"))
    # Records without an id are never paired, so they can go to any shard.
    shard_key = coalesce(response_id(exports), record_no.cast("string"))
    dedup_key = response_id(exports) if last_takes_only else record_no
    deduplicated = (
        filter_within_cutoff(responses.join(large_surveys, keys))
        .withColumns(
            {
                "shard": compute_shard(shard_key, col("shards")),
                "alike": dedup_key,
                "cells": pack_cells(col("cells")),
            }
        )
        .groupBy("alike", *keys, "shard", "use_labels")
        .agg(
            F.max(record_no).alias("record_no"),
            max_by("cells", record_no).alias("cells"),
        )
        .withColumn("cells", unpack_cells(col("cells")))
    )
    return single_shard.join(large_surveys, keys, "left_anti").unionByName(
        deduplicated.drop("alike")
    )


def _repartition_by_shard(exports: Exports, sharded: DataFrame) -> DataFrame:
    """Repartition records into `Exports.tasks` partitions, unless the default partitioning is sufficient.

    Spark would size partitions from the compressed records, which grow many times larger once unpivoted.
    """
    spark = sharded.sparkSession
    cells = col("cells")
    if exports.n_cells <= CELLS_PER_TASK * min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return sharded
    repartitioned = sharded.withColumn("cells", pack_cells(cells)).repartition(
        exports.tasks(), *exports.keys, "shard"
    )
    return repartitioned.withColumn("cells", unpack_cells(cells))


def export_body(exports: Exports, last_takes_only: bool = False) -> DataFrame:
    """Return the sharded response records of all usable exports, with their `ResponseID`.

    `has_cells` is false for a codes export that contains only ids. Duplicate records may remain,
    as may earlier versions of a response, even when `last_takes_only` allows dropping them.
    """
    keys = list(exports.keys)
    record_columns = ["use_labels", "record_no", "cells"]
    sharded = _assign_shards(
        exports,
        exports.records.filter(is_response()).selectExpr(*keys, *record_columns),
        last_takes_only,
    )
    return (
        filter_within_cutoff(
            join_shards(
                exports,
                _repartition_by_shard(exports, sharded),
                get_export_layouts(exports),
                strategy="shuffle_hash",
            )
        )
        .filter(own_export("label_id_at", "code_id_at").isNotNull())
        .withColumn("ResponseID", response_id(exports))
        .selectExpr(
            *keys,
            "shard",
            *record_columns,
            "ResponseID",
            "use_labels OR code_columns > 1 AS has_cells",
        )
    )


def deduplicate_records(exports: Exports, records: DataFrame) -> DataFrame:
    """Drop duplicate records from the output of `export_body`."""
    return records.dropDuplicates([*exports.keys, "shard", "use_labels", "record_no"])


@cache
def anonymous_record() -> Column:
    """Return a surrogate key for `export_body` records that have no response id, and null for all others."""
    return when(isnull("ResponseID"), struct("use_labels", "record_no"))


def get_latest_responses(exports: Exports) -> DataFrame:
    """Return one row per response id with its latest `labels` and `codes` records."""
    use_labels = col("use_labels")
    record_no = col("record_no")
    records = export_body(exports, last_takes_only=True).filter(
        isnotnull("ResponseID") & col("has_cells")
    )
    return records.groupBy(*exports.keys, "shard", "ResponseID").agg(
        max_by("cells", when(use_labels, record_no)).alias("labels"),
        max_by("cells", when(~use_labels, record_no)).alias("codes"),
    )
