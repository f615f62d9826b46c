"""Utilities for inspecting files and folders on the Spark session's configured file system."""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substr

from askloom.session import empty_dataframe, get_shuffle_partitions

# Matches hidden files and folders, which Spark ignores when reading data.
_HIDDEN_PATH_PATTERN = re.compile(r"/(?:\.|_[^/=]*(?:/|$))")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from `DataFrame.inputFiles`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def count_files(spark: SparkSession, folder: str, at_most: int) -> int:
    """Recursively count the data files under a folder, stopping once the count reaches `at_most`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    files = file_system.listFiles(hadoop_path, True)
    count = 0
    while count < at_most and files.hasNext():
        count += not files.next().getPath().getName().startswith(("_", "."))
    return count


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders that contain a Spark `_SUCCESS` marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    ]


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every zero-byte file under a folder. Spark's readers silently skip these files.

    One task lists the top-level folder, and its subfolders are distributed across all tasks. Listing uses
    Arrow, so if Arrow cannot access the file system, this warns and returns an empty DataFrame.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    qualified_path = file_system.makeQualified(hadoop_path)
    prefix = qualified_path.toString()
    uri = re.sub("^s3[an]:", "s3:", qualified_path.toUri().toASCIIString())
    try:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError) as error:
        warnings.warn(
            f"Files of zero bytes under {folder} cannot be found: {error}", stacklevel=2
        )
        return empty_dataframe(spark, "path string")

    def list_entries(paths: DataFrame, recursive: bool) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, is_folder in zip(*batch.to_pydict().values()):
                    entries = arrow_fs.get_file_info(
                        fs.FileSelector(path, recursive=recursive)
                        if is_folder
                        else [path]
                    )
                    candidates = [
                        e
                        for e in entries
                        if not e.size
                        and not _HIDDEN_PATH_PATTERN.search(
                            e.path.removeprefix(base_path)
                        )
                    ]
                    yield pa.record_batch(
                        [
                            [e.path for e in candidates],
                            [not e.is_file for e in candidates],
                        ],
                        batch.schema,
                    )

        return paths.mapInArrow(scan_partition, "path string, is_folder boolean")

    root = spark.range(1, numPartitions=1).select(
        lit(base_path).alias("path"), lit(True).alias("is_folder")
    )
    descendants = list_entries(
        list_entries(root, recursive=False).repartition(
            get_shuffle_partitions(spark), "path"
        ),
        recursive=True,
    )
    return descendants.filter("NOT is_folder").select(
        concat(lit(prefix), substr("path", lit(len(base_path) + 1))).alias("path")
    )
