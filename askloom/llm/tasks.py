"""Helpers for running NumPy kernels on slices of a text column and materializing intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.llm.arrays import bounded_slices
from askloom.session import materialize_as_parquet, settings_for_now

SLICE_BYTES = 1 << 20

Kernel = Callable[..., Mapping[str, object]]


def sanitize_utf8(column: str | Column) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(
        (col(column) if isinstance(column, str) else column).cast("string")
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a text or list column by size, so that memory usage does not depend on Spark's batch size."""
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return bounded_slices(sizes.fill_null(0).to_numpy(), limit)


def slice_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices of about one megabyte of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def with_computed_columns(
    df: DataFrame,
    kernel_factory: Callable[[], Kernel],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `kernel_factory` runs once per task and returns a function that maps input slices to the output
    columns. The first input determines the slice boundaries. Columns not in `inputs` stay in the JVM.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0], slice_bytes):
                yield pa.record_batch(
                    kernel(*(column[row_slice] for column in columns)), arrow_schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic so the optimiser does not inline it into a later filter and run it twice.
    compute_udf = arrow_udf(compute, fields).asNondeterministic()
    temp_column = f"_{uuid.uuid4().hex}"
    computed = df.withColumn(temp_column, compute_udf(*inputs))
    return computed.withColumns(
        {name: col(temp_column)[name] for name in fields.names}
    ).drop(temp_column)


def low_disk_usage_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write."""
    return settings_for_now(
        spark,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.parquet.compression.codec": "zstd",
        },
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and save it as Parquet in shared storage, so it survives executor loss."""
    with low_disk_usage_conf(df.sparkSession):
        return materialize_as_parquet(df)


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return df.schema[name].dataType.simpleString()
