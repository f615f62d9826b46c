"""CSV output for statistics packages: one directory per survey, each with its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    replace,
    sequence,
    transform,
    when,
    xxhash64,
)

from askloom.functions.headers import ID_COLUMN
from askloom.operators.scaling import lookup_join
from askloom.session import get_shuffle_partitions

ROWS_PER_FILE = 1_000_000


def to_csv_line(cells: Column) -> Column:
    """Serialize an array of cells as a CSV record. Null becomes an empty field and '' a quoted empty string."""

    def escape_cell(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(cell)

    return array_join(transform(cells, escape_cell), ",", "")


def write_survey_files(
    wide_df: DataFrame,
    path: str,
    values_col: str = "codes",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write `values_col` of the `answers_wide` rows to `<path>/SurveyID=<id>/`, for all surveys in one job.

    Spark's CSV writer uses one header for the whole table, so records are serialized here and
    written as text. Large surveys are split across several files, each starting with the header.
    """
    num_partitions = get_shuffle_partitions(wide_df.sparkSession)
    surveys_df = wide_df.groupBy("SurveyID", "names").agg(
        least(ceil(count("*") / rows_per_file), lit(num_partitions)).alias("files")
    )

    def get_partition_id(file_no: Column) -> Column:
        return (
            pmod(F.hash("SurveyID") + file_no, lit(num_partitions))
            .cast("int")
            .alias("task")
        )

    def build_line_columns(
        first_cell: Column, cells_col: str, is_header: bool
    ) -> list[Column]:
        return [
            lit(is_header).alias("is_header"),
            to_csv_line(concat(array(first_cell), cells_col)).alias("line"),
        ]

    records_df = lookup_join(
        wide_df.select("SurveyID", "ResponseID", values_col),
        surveys_df.drop("names"),
        ["SurveyID"],
    ).select(
        "SurveyID",
        get_partition_id(pmod(xxhash64("ResponseID"), "files")),
        *build_line_columns(col("ResponseID"), values_col, False),
    )
    headers_df = surveys_df.withColumn(
        "file_no", explode(sequence(lit(0), col("files") - 1))
    ).select(
        "SurveyID",
        get_partition_id(col("file_no")),
        *build_line_columns(lit(ID_COLUMN), "names", True),
    )
    lines_df = records_df.unionByName(headers_df).repartitionById(
        num_partitions, "task"
    )
    sorted_df = lines_df.sortWithinPartitions("SurveyID", desc("is_header"), "line")
    sorted_df.select("SurveyID", "line").write.partitionBy("SurveyID").text(path)
