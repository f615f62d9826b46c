"""Build long-format responses: one row per response and export column, with both the label and the code."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    struct,
)

from askloom.functions.cells import (
    MISSING_MARKERS,
    numeric_or_blank,
    plain_number,
    present,
)
from askloom.functions.headers import ID_COLUMN
from askloom.functions.keys import response_key
from askloom.operators.census import ExportStats, collect_export_stats
from askloom.operators.exports import (
    Exports,
    deduplicate_records,
    export_body,
    export_columns,
    get_latest_responses,
    header_columns,
    join_shards,
    apply_response_cutoff,
    with_column_keys,
)
from askloom.operators.takes import has_cell, pair_records

# The columns of the long response table, in order. Existing analyses depend on these names.
LONG_COLUMNS = [
    "QRecode",
    "QID",
    "ResponseID",
    "NumRespAnswer",
    "TxtRespAnswer",
    "SurveyID",
    "CQID",
]
LONG_SCHEMA = ", ".join(f"{name} string" for name in LONG_COLUMNS)
ANSWER_COLUMNS = [
    "ResponseID",
    "QRecode",
    "QID",
    "CQID",
    "NumRespAnswer",
    "TxtRespAnswer",
    "loop_no",
    "question_id",
    "item",
    "answered",
    "num_value",
]


@cache
def _answer_expressions(
    markers: tuple[str, ...],
) -> tuple[dict[str, Column], dict[str, Column], Column]:
    code = col("raw_code")
    label = col("TxtRespAnswer")
    extracted = {
        "raw_code": present(get("codes", "code_at"), markers),
        "TxtRespAnswer": present(get("labels", "label_at"), markers),
    }
    derived = {
        "NumRespAnswer": numeric_or_blank(code),
        "num_value": plain_number(code),
        "answered": code.isNotNull() | label.isNotNull(),
    }
    return (
        extracted,
        derived,
        response_key(col("column_key"), col("takes_code"), col("NumRespAnswer"), label),
    )


def with_answer(cells: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Replace the `labels` and `codes` arrays of each (response, column) row with the answer in that column.

    Adds `TxtRespAnswer`, `raw_code`, `NumRespAnswer`, `num_value`, `answered` and `CQID`.
    """
    extracted, derived, key = _answer_expressions(tuple(markers))
    return (
        cells.withColumns(extracted)
        .drop("labels", "codes")
        .withColumns(derived)
        .withColumn("CQID", key)
    )


def unpivot_answers(
    exports: Exports, responses: DataFrame, columns: DataFrame
) -> DataFrame:
    """Unpivot paired records to one row per response and row of `columns`, keeping the columns of both inputs.

    Implemented as a join so that Spark can push filters on `columns` below the unpivot.
    """
    cells = join_shards(exports, responses, columns).filter(
        has_cell(isnotnull("labels"), isnotnull("codes"))
    )
    return with_answer(cells, exports.missing_markers)


def read_answers(exports: Exports, columns: DataFrame | None = None) -> DataFrame:
    """Apply `unpivot_answers` to each response's latest submission, for the given `export_columns` (default: all)."""
    return unpivot_answers(
        exports,
        get_latest_responses(exports),
        export_columns(exports) if columns is None else columns,
    )


def final_answers(exports: Exports) -> DataFrame:
    """Return one row per response id and column from the latest submission, with the question id split into parts."""
    return read_answers(exports).select(*exports.keys, *ANSWER_COLUMNS)


def code_label_join(
    exports: Exports, stats: ExportStats, carried: Sequence[str] = ()
) -> DataFrame:
    """Join every label to every code with the same response id and column name, and add the column metadata.

    Equivalent to a full outer join of the two exports' cells, but pairs whole records to avoid shuffling cells.
    """
    return with_answer(
        pair_records(exports, stats, export_columns(exports, carried)),
        exports.missing_markers,
    )


def column_map_join(
    exports: Exports, stats: ExportStats, carried: Sequence[str] = ()
) -> DataFrame:
    """Return all cells of `code_label_join` with their `QID`, `CQID` and any `carried` header columns.

    A labels column with no cells gets a placeholder row without a response, so that an empty survey
    still lists its columns.
    """
    keys = list(exports.keys)
    cells = code_label_join(exports, stats, carried).selectExpr(
        *keys[1:], *LONG_COLUMNS, *carried
    )
    export_flags = expr("any(use_labels) AS has_labels"), expr(
        "NOT every(use_labels) AS has_codes"
    )
    headers = exports.headers.join(
        stats.filled.groupBy(*keys).agg(*export_flags), keys, "left"
    )
    unanswered = header_columns(
        headers.filter("has_labels IS NOT TRUE"), [*keys, *carried, "has_codes"]
    )
    empty_columns = unanswered.filter(
        "label_at IS NOT NULL AND (code_at IS NULL OR has_codes IS NOT TRUE)"
    )
    placeholders = empty_columns.selectExpr(
        *keys, *carried, "QRecode", "QID", "column_key AS CQID"
    )
    return cells.unionByName(placeholders, allowMissingColumns=True)


def responses_long(
    exports: Exports,
    cutoff: datetime | None = None,
    cutoff_column: str = "EndDate",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build the long response table with all submissions, unanswered cells and metadata columns. Runs a Spark job."""
    if cutoff is not None:
        exports = apply_response_cutoff(exports, cutoff, cutoff_column)
    return column_map_join(exports, collect_export_stats(exports), carried)


def _unpivot(exports: Exports, use_labels: bool, position_column: str) -> DataFrame:
    records = deduplicate_records(
        exports, export_body(exports).filter(col("use_labels") == use_labels)
    )
    columns = export_columns(exports).filter(
        isnotnull(position_column) & (col("QRecode") != ID_COLUMN)
    )
    cell = exports.cell("cells", position_column).alias("cell")
    return join_shards(exports, records, columns).select(
        *exports.keys, "ResponseID", "QRecode", cell
    )


def unpivot_labels(exports: Exports) -> DataFrame:
    """Unpivot the labels export to one row per record and column, excluding the id column."""
    return _unpivot(exports, True, "label_at").withColumnRenamed(
        "cell", "TxtRespAnswer"
    )


def unpivot_codes(exports: Exports) -> DataFrame:
    """Unpivot the codes export to one row per record and column, excluding the id column."""
    return (
        _unpivot(exports, False, "code_at")
        .withColumn("NumRespAnswer", numeric_or_blank(col("cell")))
        .drop("cell")
    )


def response_id_rows(exports: Exports) -> DataFrame:
    """Return the id rows that `unpivot_labels` excludes: one per labels record, with its id as the label."""
    records = deduplicate_records(exports, export_body(exports).filter("use_labels"))
    return records.select(
        *exports.keys,
        "ResponseID",
        lit(ID_COLUMN).alias("QRecode"),
        col("ResponseID").alias("TxtRespAnswer"),
    )


def wide_to_long(
    labels: DataFrame,
    codes: DataFrame,
    survey_id: str,
    id_column: str,
    import_ids: Mapping[str, str],
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Build a survey's long response table from wide labels and codes tables with one row per response.

    Rows that share an id are treated as duplicates. `import_ids` maps column names to question ids.
    """
    names = [
        name
        for name in dict.fromkeys([*labels.columns, *codes.columns])
        if name != id_column
    ]

    def to_records(df: DataFrame, alias: str) -> DataFrame:
        quoted = {name: "`" + name.replace("`", "``") + "`" for name in df.columns}
        cells = ", ".join(
            f"string({quoted.get(name, 'null')})" for name in (*names, id_column)
        )
        return df.selectExpr(
            f"string({quoted[id_column]}) AS ResponseID", f"array({cells}) AS {alias}"
        )

    records = to_records(labels, "labels").unionByName(
        to_records(codes, "codes"), allowMissingColumns=True
    )
    paired = records.groupBy("ResponseID").agg(
        *(first(side, True).alias(side) for side in ("labels", "codes"))
    )

    layout = [
        {
            "QRecode": name,
            "import_id": import_ids.get(name),
            "label_at": index if name in labels.columns else None,
            "code_at": index if name in codes.columns else None,
        }
        for index, name in enumerate(names)
    ]
    layout.append({"QRecode": ID_COLUMN, "label_at": len(names)})
    schema = (
        "array<struct<QRecode: string, import_id: string, label_at: int, code_at: int>>"
    )
    columns = labels.sparkSession.range(1).select(
        inline(from_json(lit(json.dumps(layout)), schema))
    )
    column_metadata = with_column_keys(columns).agg(collect_list(struct("*"))).scalar()

    cells = paired.withColumn("columns", column_metadata).select(
        "ResponseID", "labels", "codes", inline("columns")
    )
    existing_cells = cells.filter(has_cell(isnotnull("labels"), isnotnull("codes")))
    return (
        with_answer(existing_cells, missing_markers)
        .withColumn("SurveyID", lit(survey_id))
        .select(LONG_COLUMNS)
    )
