"""Statistics needed before pairing responses: which exports are non-empty, and which ids are hot keys.

A hot key (a *flood*) is a response id with very many records, as produced by a broken form. Hot keys are
detected with heavy-hitter sketches (Misra and Gries, 1982), built per task during the scan and then merged.
Only sketches are shuffled, so an id's records are never gathered into one partition here.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    size,
)

from askloom.functions.cells import export_time, marker_literals
from askloom.operators.exports import (
    Exports,
    is_response,
    get_export_layouts,
    own_export,
    compute_shard,
)
from askloom.operators.scaling import lookup_join
from askloom.session import materialize_with_metrics

# An id with more records than this in either export is a hot key.
FLOOD_TAKES = 64
MOST_BROADCAST_FLOODS = 100_000

# This many counters per possible hot key keeps the sketch error below half of `FLOOD_TAKES`.
_COUNTERS_PER_HOT_KEY = 8
_MAX_COUNTERS = 1_000_000


@dataclass(frozen=True)
class ExportStats:
    """`filled` has at least one row per export with an eligible response; `floods` lists a subset of its hot keys."""

    filled: DataFrame
    keys: tuple[str, ...]
    n_floods: int

    def floods(self) -> DataFrame:
        """Return `keys` and `ResponseID` for each hot key, once or twice. May include ids just below the threshold."""
        return self.filled.select(*self.keys, explode("floods").alias("ResponseID"))

    def join_per_flood(
        self, df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join a lookup with no more rows than there are hot keys, broadcasting it when small to avoid a shuffle."""
        if self.n_floods <= MOST_BROADCAST_FLOODS:
            return df.join(broadcast(lookup), on, how)
        return lookup_join(df, lookup, on, how)


def _summarise_exports(exports: Exports) -> DataFrame:
    """Compute `frequent` values and `earliest` timestamps per export and candidate id column position (`at`).

    Checking each of the few candidate positions avoids joining records to their headers. Large surveys use
    one sketch per shard, so no sketch covers more than `exports.large_above` records, excluding hot keys.
    """
    export_keys = [*exports.keys, "use_labels"]
    id_positions = explode(lit(sorted(exports.id_positions)).cast("array<int>"))
    time_columns = {
        f"time_{position}": export_time(get("cells", position))
        for position in exports.time_positions
    }
    candidates = exports.records.filter(is_response()).withColumns(
        time_columns | {"at": id_positions}
    )
    group_keys = [*export_keys, "at"]
    # Spark falls back to sort-based aggregation when a task builds many sketches, so drop unused cells first.
    cells = candidates.select(
        *group_keys, *time_columns, get("cells", "at").alias("cell")
    )
    if exports.has_large_surveys:
        large_surveys = exports.headers.filter("shards > 1").select(
            *exports.keys, "shards"
        )
        cells = cells.join(broadcast(large_surveys), list(exports.keys), "left")
        group_keys.append(compute_shard(col("cell"), col("shards")).alias("shard"))
    top_k = min(
        math.ceil(exports.large_above / FLOOD_TAKES),
        _MAX_COUNTERS // _COUNTERS_PER_HOT_KEY,
    )
    top_k_expr = f"approx_top_k(cell, {top_k}, {top_k * _COUNTERS_PER_HOT_KEY})"
    agg_exprs = [
        f"filter({top_k_expr}, entry -> entry.count > {FLOOD_TAKES}).item AS frequent"
    ]
    if time_columns:
        min_time_entries = ", ".join(
            f"{position}, min(time_{position})" for position in exports.time_positions
        )
        agg_exprs.append(f"map({min_time_entries}) AS earliest")
    return cells.groupBy(*group_keys).agg(*map(expr, agg_exprs))


def collect_export_stats(exports: Exports) -> ExportStats:
    """Summarise the responses of all usable exports in one scan. This triggers a Spark job.

    The check for non-empty exports is exact. The hot key list only affects how work is partitioned.
    """
    summaries = lookup_join(
        _summarise_exports(exports), get_export_layouts(exports), exports.keys
    )
    is_eligible = col("at") == own_export("label_id_at", "code_id_at")
    if "cutoff" in summaries.columns:
        earliest = (
            col("earliest")[own_export("label_time_at", "code_time_at")]
            if exports.time_positions
            else None
        )
        is_eligible &= col("cutoff") >= earliest
    missing_markers = array(*marker_literals(*exports.missing_markers)).cast(
        "array<string>"
    )
    hot_keys = array_except(array_compact("frequent"), missing_markers)
    non_empty_exports = summaries.filter(is_eligible).select(
        *exports.keys, "use_labels", hot_keys.alias("floods")
    )
    non_empty_exports, metrics = materialize_with_metrics(
        non_empty_exports, floods=F.sum(size("floods"))
    )
    return ExportStats(non_empty_exports, exports.keys, metrics["floods"] or 0)
