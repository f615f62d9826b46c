"""A Parquet table with atomic, idempotent batch appends, for restartable jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from askloom.folders import list_completed_subfolders
from askloom.session import empty_dataframe
from askloom.sinks.ranges import (
    RANGE_SCHEMA,
    file_name,
    find_files_in_range,
    compute_key_ranges,
)
from askloom.sinks.tables import select_buckets, select_survey, survey_writer

_FEW_FILES = 2_000


class _Part(NamedTuple):
    number: int
    first: int  # number of the earliest part this one supersedes, or its own number if none
    batch: str
    path: str


@dataclass(frozen=True)
class BatchedTable:
    """A table that stores each batch in a new subdirectory, committed once Spark writes its `_SUCCESS` marker.

    Batch writes are therefore atomic and idempotent. With a `merge` function, whose result must not
    depend on how its input is split, batches are merged on read, so an append only writes the new batch.
    Once there are `rewrite_every` active directories, the newest are compacted into one. An older
    directory is included only when the newer ones hold at least as many batches, which keeps write
    amplification low as the table grows. Only one job may write to a table at a time, so the directory
    listing is cached; create a new instance to see batches that another job has added since.

    If `ranged_by` names a string column, its per-file ranges from `compute_key_ranges` are stored in `<path>-ranges`.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    rewrite_every: int = 16
    by_survey: bool = False
    ranged_by: str | None = None

    def has(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(part.batch == batch for part in self._parts())

    def add(self, batch: str, df: DataFrame, merged: bool = False) -> None:
        """Append a batch unless it already exists. Its name may contain letters, digits, '_' and '-'.

        Set `merged` if the rows within `df` are already merged.
        """
        if self.has(batch):
            return
        active_parts = _active_parts(self._parts())
        df = df.select(self._columns)
        replaced_parts = (
            _parts_to_compact(active_parts)
            if self.merge and len(active_parts) >= self.rewrite_every
            else []
        )
        if replaced_parts:
            df = self.merge(self._scan(replaced_parts).unionByName(df))
        elif self.merge and not merged:
            df = self.merge(df)
        self._write(
            batch, df, first=replaced_parts[0].first if replaced_parts else None
        )

    def replace(self, batch: str, df: DataFrame) -> None:
        """Replace the table's contents with a batch, unless that batch already exists."""
        if not self.has(batch):
            self._write(batch, df, first=0)

    def compact(self) -> None:
        """Compact all active parts into one, so reads no longer need to merge."""
        active_parts = _active_parts(self._parts())
        if len(active_parts) > 1:
            self._write(f"merged-{active_parts[-1].number}", self.read(), first=0)

    def read(
        self,
        before: str | None = None,
        survey_id: str | None = None,
        merged: bool = True,
    ) -> DataFrame:
        """Read the table or one survey, `merged` or as stored. For retries, `before` reads the state prior to that batch."""
        active_parts = _active_parts(self._parts(before))
        df = self._scan(active_parts, survey_id)
        return self.merge(df) if merged and self.merge and len(active_parts) > 1 else df

    def find(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        before: str | None = None,
        surveys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the unmerged rows that match `filter_fn`, which should be highly selective.

        A first pass scans only the columns that `filter_fn` references. Full rows are then read only from
        the files with matches, or from all files if there are too many to list. For a `by_survey` table,
        partitions that cannot contain the given `surveys` are pruned. If `ranged_by` is set, `surveys`
        must also include that column, and only the files returned by `find_files_in_range` are opened.
        """
        active_parts = _active_parts(self._parts(before))
        file_path = col("_metadata.file_path")
        if not active_parts:
            return self._scan([])
        stored_df = (
            self._files(active_parts)
            if surveys is None
            else self._files_for(active_parts, surveys)
        )
        matched_files_df = (
            filter_fn(stored_df.select("*", file_path.alias("_file")))
            .select("_file")
            .distinct()
        )
        matched_paths = [row[0] for row in matched_files_df.take(_FEW_FILES + 1)]
        if not matched_paths:
            return self._scan([])
        return filter_fn(
            stored_df.filter(file_path.isin(matched_paths))
            if len(matched_paths) <= _FEW_FILES
            else stored_df
        ).select(self._columns)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written for one batch."""
        return self._scan([part for part in self._parts() if part.batch == batch])

    def not_yet_stored(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that are not in the table, using a null-safe anti join on the table's columns."""
        stored_df = self.read()
        return df.join(
            stored_df,
            [df[name].eqNullSafe(stored_df[name]) for name in stored_df.columns],
            "left_anti",
        )

    def superseded_folders(self) -> list[str]:
        """List superseded directories that are safe to delete, even if the last batch is retried."""
        parts = self._parts()
        required_parts = _active_parts(parts[:-1]) + parts[-1:]
        superseded_parts = [part for part in parts if part not in required_parts]
        return [
            part.path
            for part in superseded_parts
            + (self._ranges_of(superseded_parts) if self.ranged_by else [])
        ]

    def last_batch(self) -> str | None:
        """Return the name of the most recently added batch, if any."""
        parts = self._parts()
        return parts[-1].batch if parts else None

    def folder_of(self, batch: str) -> str:
        """Return the directory that contains a batch's files."""
        return next(part.path for part in self._parts() if part.batch == batch)

    def _write(self, batch: str, df: DataFrame, first: int | None) -> None:
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(f"not a batch name: {batch!r}")
        kind = {None: "batch", 0: "table"}.get(first, f"since{first}")
        attempt_id = uuid.uuid4().hex[:8]
        writer = survey_writer(df) if self.by_survey else df.write
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        part_number = max((part.number for part in self._parts()), default=-1) + 1
        path = f"{self.path}/part={part_number:08d}.{kind}.{batch}.{attempt_id}"
        writer_with_marker.parquet(path)
        self._listed.append(
            _Part(part_number, part_number if first is None else first, batch, path)
        )

    @cached_property
    def _listed(self) -> list[_Part]:
        parts = []
        for dir_name in list_completed_subfolders(self.spark, self.path):
            part_number, kind, batch, _attempt_id = dir_name.removeprefix(
                "part="
            ).split(".")
            first = {"batch": part_number, "table": 0}.get(
                kind, kind.removeprefix("since")
            )
            parts.append(
                _Part(int(part_number), int(first), batch, f"{self.path}/{dir_name}")
            )
        return sorted(parts)

    def _parts(self, before: str | None = None) -> list[_Part]:
        return list(takewhile(lambda part: part.batch != before, self._listed))

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _files(self, parts: list[_Part]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(part.path for part in parts))

    @cached_property
    def _ranges(self) -> BatchedTable:
        return BatchedTable(self.spark, f"{self.path}-ranges", RANGE_SCHEMA)

    def _ranges_of(self, parts: list[_Part]) -> list[_Part]:
        batches = {part.batch for part in parts}
        return [
            range_part
            for range_part in self._ranges._parts()
            if range_part.batch in batches
        ]

    def _files_for(self, parts: list[_Part], lookup_df: DataFrame) -> DataFrame:
        """Read the files that may match `lookup_df`.

        A part's key ranges are written lazily on its first lookup, so an interrupted job cannot leave them out of sync.
        """
        if self.ranged_by:
            for part in parts:
                if not self._ranges.has(part.batch):
                    self._ranges.add(
                        part.batch,
                        compute_key_ranges(self._files([part]), self.ranged_by),
                    )
            files_df = find_files_in_range(
                self._ranges._scan(self._ranges_of(parts)), lookup_df, self.ranged_by
            )
            if (
                len(file_names := [row[0] for row in files_df.take(_FEW_FILES + 1)])
                <= _FEW_FILES
            ):
                return self._files(parts).filter(file_name().isin(file_names))
        return select_buckets(self._files(parts), lookup_df)

    def _scan(self, parts: list[_Part], survey_id: str | None = None) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        df = self._files(parts)
        return (df if survey_id is None else select_survey(df, survey_id)).select(
            self._columns
        )


def _active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the parts that have not been superseded by a later part."""
    active_parts: list[_Part] = []
    for part in reversed(parts):
        if not active_parts or part.number < active_parts[-1].first:
            active_parts.append(part)
    return active_parts[::-1]


def _parts_to_compact(active_parts: list[_Part]) -> list[_Part]:
    """Select the last part, then earlier ones while each holds no more batches than follow it, counting the new batch."""
    start = len(active_parts) - 1
    next_number = active_parts[-1].number + 1
    while (
        start
        and (prev_part := active_parts[start - 1]).number - prev_part.first
        < next_number - prev_part.number
    ):
        start -= 1
    return active_parts[start:]
