"""Pair the labels and codes records of a response across all of its submissions.

Every labels record pairs with every codes record of the same id, so an id that a broken form repeats a
thousand times yields a million pairs. Records of such hot keys are split off at the scan, before any
shuffle by id. Regular responses are then paired within their shards. Hot key records are distributed across
all tasks by record number and joined in a grid of tiles: a labels record is replicated to one row of tiles
and a codes record to one column, so each pair is produced exactly once (Okcan and Riedewald, 2011).
"""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from askloom.operators.census import ExportStats
from askloom.operators.exports import (
    Exports,
    anonymous_record,
    export_body,
    filter_within_cutoff,
    is_response,
    join_shards,
    get_export_layouts,
    response_id,
)
from askloom.operators.scaling import repartition_by_keys
from askloom.session import materialize, get_shuffle_partitions

# Approximate limits: at least `TILE_TAKES` records per tile side, at most `TILES_PER_TASK` tiles per hot key and task.
TILE_TAKES = 64
TILES_PER_TASK = 32

_RECORD_COLUMNS = ["use_labels", "record_no", "cells"]
_POSITION_COLUMNS = {"labels": "label_at", "codes": "code_at"}


def _is_from_export(side: str) -> Column:
    return col("use_labels") == (side == "labels")


def has_cell(has_labels: Column, has_codes: Column) -> Column:
    """Check whether a column exists in an export for which the response or survey has records."""
    return (has_labels & isnotnull("label_at")) | (has_codes & isnotnull("code_at"))


@cache
def _pairing_expressions() -> tuple[list[Column], Column]:
    submissions = {
        side: collect_list(when(_is_from_export(side), struct("record_no", "cells")))
        for side in _POSITION_COLUMNS
    }
    aggregates = [
        array_distinct(records)["cells"].alias(side)
        for side, records in submissions.items()
    ]
    is_redundant = expr(
        "codes_take > 0 AND code_at IS NULL OR labels_take > 0 AND label_at IS NULL"
    )
    return aggregates, has_cell(
        isnotnull("labels"), isnotnull("codes")
    ) & ~is_redundant.eqNullSafe(True)


def _pair_in_shards(exports: Exports, columns: DataFrame) -> DataFrame:
    aggregates, cell_filter = _pairing_expressions()
    pairs = (
        export_body(exports)
        .groupBy(*exports.keys, "shard", "ResponseID", anonymous_record())
        .agg(*aggregates)
    )
    for side, other_columns in (
        ("labels", ["codes"]),
        ("codes", ["labels_take", "labels"]),
    ):
        explode_expr = f"posexplode_outer({side}) AS ({side}_take, {side})"
        pairs = pairs.selectExpr(
            *exports.keys, "shard", "ResponseID", *other_columns, explode_expr
        )
    return (
        join_shards(exports, pairs, columns)
        .filter(cell_filter)
        .drop("shard", "labels_take", "codes_take")
    )


def split_hot_keys(exports: Exports, stats: ExportStats) -> tuple[Exports, DataFrame]:
    """Return the exports without hot keys, and the hot key records, deduplicated and evenly repartitioned."""
    keys = list(exports.keys)
    hot_keys = stats.floods()
    hot_survey_layouts = stats.join_per_flood(
        get_export_layouts(exports), hot_keys, keys, "left_semi"
    )
    responses = exports.records.filter(is_response()).select(*keys, *_RECORD_COLUMNS)

    def join_hot_keys(layout_join_type: str, hot_key_join_type: str) -> DataFrame:
        with_layouts = stats.join_per_flood(
            responses, hot_survey_layouts, keys, layout_join_type
        )
        with_ids = with_layouts.withColumn("ResponseID", response_id(exports))
        return stats.join_per_flood(
            with_ids, hot_keys, [*keys, "ResponseID"], hot_key_join_type
        )

    record_keys = [*keys, "use_labels", "record_no"]
    hot_records = filter_within_cutoff(join_hot_keys("inner", "left_semi")).select(
        *keys, "ResponseID", *_RECORD_COLUMNS
    )
    if exports.has_large_surveys:
        # Only large surveys can have enough duplicates of one record to require deduplication before the shuffle.
        hot_records = hot_records.dropDuplicates(record_keys)
    regular_exports = replace(
        exports,
        records=join_hot_keys("left", "left_anti").select(*keys, *_RECORD_COLUMNS),
    )
    return regular_exports, repartition_by_keys(
        hot_records, record_keys
    ).dropDuplicates(record_keys)


def _compute_tile_grids(records: DataFrame, response_keys: list[str]) -> DataFrame:
    """Compute each hot key's record count (`n_*`) and grid dimension (`*_lines`) for both exports."""
    num_tasks = get_shuffle_partitions(records.sparkSession)
    counts = records.groupBy(*response_keys).agg(
        *(
            count_if(_is_from_export(side)).alias(f"n_{side}")
            for side in _POSITION_COLUMNS
        )
    )
    max_tiles = num_tasks * TILES_PER_TASK
    n_labels = col("n_labels").cast("double")
    n_codes = col("n_codes")
    # With at least `num_tasks` pairs per tile, enumerating a hot key's tiles costs no more than one task's pairs.
    tile_size = greatest(
        lit(max(TILE_TAKES, num_tasks**0.5)),
        sqrt(n_labels * n_codes / max_tiles),
        (n_labels + n_codes) / max_tiles,
    )
    return counts.withColumns(
        {
            f"{name}_lines": greatest(ceil(col(f"n_{name}") / tile_size), lit(1))
            for name in _POSITION_COLUMNS
        }
    )


def _pair_in_tiles(
    records: DataFrame, stats: ExportStats, columns: DataFrame
) -> DataFrame:
    """Join each (tile, column) row to the tile's records from both exports, using sort-merge joins that can spill."""
    response_keys = [*stats.keys, "ResponseID"]
    tile_keys = [*response_keys, "labels_line", "codes_line"]
    grids = _compute_tile_grids(records, response_keys)
    with_grids = stats.join_per_flood(records, grids, response_keys)

    # An export with no cells for a column is excluded from its tiles, so each record of the other export counts once.
    has_cells = {
        side: (col(f"n_{side}") > 0) & isnotnull(position)
        for side, position in _POSITION_COLUMNS.items()
    }
    pairs = stats.join_per_flood(columns, grids, list(stats.keys)).filter(
        has_cells["labels"] | has_cells["codes"]
    )
    for side in _POSITION_COLUMNS:
        last_index = when(has_cells[side], col(f"{side}_lines") - 1).otherwise(0)
        pairs = pairs.withColumn(f"{side}_line", explode(sequence(lit(0), last_index)))
    pairs = repartition_by_keys(pairs, tile_keys)

    for side, other in zip(_POSITION_COLUMNS, reversed(_POSITION_COLUMNS)):
        replicas = with_grids.filter(_is_from_export(side)).select(
            *response_keys,
            pmod(xxhash64("record_no"), col(f"{side}_lines")).alias(f"{side}_line"),
            explode(sequence(lit(0), col(f"{other}_lines") - 1)).alias(f"{other}_line"),
            col("cells").alias(side),
        )
        replicas = replicas.withColumnsRenamed(
            {name: f"{side}_{name}" for name in tile_keys}
        ).hint("merge")
        pairs = pairs.join(
            replicas,
            [
                has_cells[side],
                *(col(name) == col(f"{side}_{name}") for name in tile_keys),
            ],
            "left",
        )
    is_complete = (isnotnull("labels") == has_cells["labels"]) & (
        isnotnull("codes") == has_cells["codes"]
    )
    return pairs.filter(is_complete).select(
        "ResponseID", *_POSITION_COLUMNS, *columns.drop("shards").columns
    )


def pair_records(exports: Exports, stats: ExportStats, columns: DataFrame) -> DataFrame:
    """Pair `labels` and `codes` records by id, returning one row per pair and row of `columns` it has a cell in.

    Unmatched records are kept, records without an id never match, and duplicates count once. A column
    present in only one export yields one row per record of that export. Runs a Spark job if there are hot keys.
    """
    if not stats.n_floods:
        return _pair_in_shards(exports, columns)
    regular_exports, hot_records = split_hot_keys(exports, stats)
    return _pair_in_shards(regular_exports, columns).unionByName(
        _pair_in_tiles(materialize(hot_records), stats, columns)
    )
