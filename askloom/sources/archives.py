"""Read zipped CSV exports, for which Spark has no built-in reader.

Each task streams the first member of its archives and yields the records in bounded Arrow
batches, so an export is never fully decompressed in memory. All further cell processing happens in Spark.
"""

from __future__ import annotations

import codecs
import csv
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from askloom.functions.headers import FIRST_RESPONSE, ID_COLUMN, OTHER_ID_COLUMN
from askloom.operators.scaling import spread, deduplicate_by_key
from askloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

ARCHIVE_KEYS = ["SurveyID", "pull_id", "use_labels"]
ARCHIVE_KEY_SCHEMA = "SurveyID string, pull_id bigint, use_labels boolean"

_KEY_FIELDS = [
    ("SurveyID", pa.string()),
    ("pull_id", pa.int64()),
    ("use_labels", pa.bool_()),
]
_RECORD_SCHEMA = pa.schema(
    [*_KEY_FIELDS, ("record_no", pa.int64()), ("cells", pa.list_(pa.string()))]
)
_INSPECTION_SCHEMA = pa.schema(
    [
        ("status", pa.string()),
        ("column_count", pa.int32()),
        ("responses", pa.int64()),
        ("ragged", pa.int64()),
        ("rejected_bytes", pa.binary()),
    ]
)

_CHUNK_BYTES = 1 << 20
_BATCH_CHARACTERS = 4 << 20
_MAX_CELL_LENGTH = 2**31 - 1
# Valid UTF-8 never decodes to a lone surrogate, so it is a safe placeholder for a bare carriage return.
_BARE_CR_PLACEHOLDER = "\ud800"
# Exceptions raised for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _find_unpack_error(content: bytes | None) -> str | None:
    """Return an error status if the archive is not readable as text. Reads to the end to verify the checksum."""
    error = None
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            if not archive.infolist():
                return "empty"
            with archive.open(archive.infolist()[0]) as member:
                while True:
                    chunk = member.read(_CHUNK_BYTES)
                    try:
                        decoder.decode(chunk, final=not chunk)
                    except UnicodeDecodeError:
                        error = "not_utf8"
                    if not chunk:
                        return error
    except _CORRUPT_ARCHIVE_ERRORS:
        return "not_zip"


def _read_csv_records(content: bytes) -> Iterator[list[str]]:
    """Yield the CSV records of a valid archive. Only LF and CRLF terminate a record; empty lines are skipped."""
    masked = False

    def mask_bare_crs(lines: Iterable[str]) -> Iterator[str]:
        nonlocal masked
        for line in lines:
            if bare_cr_count := line.count("\r") - line.endswith("\r\n"):
                masked, line = True, line.replace(
                    "\r", _BARE_CR_PLACEHOLDER, bare_cr_count
                )
            yield line

    csv.field_size_limit(_MAX_CELL_LENGTH)
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
        archive.infolist()[0]
    ) as member:
        for cells in csv.reader(
            mask_bare_crs(io.TextIOWrapper(member, encoding="utf-8-sig", newline="\n"))
        ):
            if cells:
                yield (
                    [cell.replace(_BARE_CR_PLACEHOLDER, "\r") for cell in cells]
                    if masked
                    else cells
                )
            masked = False


def _inspect_archive(
    content: bytes | None, count: bool
) -> tuple[str, int | None, int | None, int | None]:
    if error := _find_unpack_error(content):
        return error, None, None, None
    records = _read_csv_records(content)
    header = list(islice(records, FIRST_RESPONSE))
    if len(header) < FIRST_RESPONSE:
        return "no_header", None, None, None
    column_names = header[0]
    if ID_COLUMN not in column_names and OTHER_ID_COLUMN not in column_names:
        return "no_id", None, None, None
    if not count:
        return "ok", len(column_names), None, None
    response_count = ragged_count = 0
    for cells in records:
        response_count += 1
        ragged_count += len(cells) != len(column_names)
    return "ok", len(column_names), response_count, ragged_count


def _iter_archives(batch: pa.RecordBatch) -> Iterator[tuple[tuple, bytes | None]]:
    keys = zip(*(batch.column(name).to_pylist() for name in ARCHIVE_KEYS))
    return zip(keys, (content.as_py() for content in batch.column("zip_bytes")))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _inspect_batches(
    batches: Iterator[pa.RecordBatch], count: bool
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows = []
        passthrough = batch.drop_columns("zip_bytes")
        for _, content in _iter_archives(batch):
            status, *counts = _inspect_archive(content, count)
            rows.append((status, *counts, None if status == "ok" else content))
        yield pa.record_batch(
            [*passthrough.columns, *zip(*rows)],
            pa.schema([*passthrough.schema, *_INSPECTION_SCHEMA]),
        )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], inspected: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_chars = [], 0
    for batch in batches:
        for key, content in _iter_archives(batch):
            if not inspected and _find_unpack_error(content):
                continue
            for record_no, cells in enumerate(_read_csv_records(content)):
                rows.append((*key, record_no, cells))
                buffered_chars += len(cells) + sum(map(len, cells))
                if buffered_chars >= _BATCH_CHARACTERS:
                    yield _to_record_batch(rows, _RECORD_SCHEMA)
                    rows, buffered_chars = [], 0
    if rows:
        yield _to_record_batch(rows, _RECORD_SCHEMA)


def _select_archive_columns(archives: DataFrame) -> DataFrame:
    return archives.selectExpr(
        *ARCHIVE_KEYS, *(["place"] if "place" in archives.columns else []), "zip_bytes"
    )


def inspect_archives(archives: DataFrame, count_responses: bool = False) -> DataFrame:
    """Validate archives, returning one row per input row with its keys, `place` (if present) and `status`.

    The status is 'ok' or the first applicable error of 'not_zip', 'empty', 'not_utf8', 'no_header' and 'no_id'.
    On error, the content is returned as `rejected_bytes`. The full CSV is parsed only if `count_responses`
    is set, to populate `responses` and `ragged`.
    """
    inspection_schema = "status string, column_count int, responses bigint, ragged bigint, rejected_bytes binary"
    key_schema = (
        f"{ARCHIVE_KEY_SCHEMA}, place bigint"
        if "place" in archives.columns
        else ARCHIVE_KEY_SCHEMA
    )
    return _select_archive_columns(archives).mapInArrow(
        partial(_inspect_batches, count=count_responses),
        f"{key_schema}, {inspection_schema}",
    )


def deduplicate_archives(
    archives: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Deduplicate archives with `deduplicate_by_key`, or within the shuffle if `spread` repartitions a small table."""
    projected = _select_archive_columns(archives)
    repartitioned = spread(projected, *ARCHIVE_KEYS)
    return (
        deduplicate_by_key(projected, ARCHIVE_KEYS, counted)
        if repartitioned is projected
        else repartitioned.dropDuplicates(ARCHIVE_KEYS)
    )


def unpack_archives(archives: DataFrame, inspected: bool = False) -> DataFrame:
    """Unpack each archive into one row per CSV record, numbered from 0, with cells unquoted but otherwise raw.

    Archives that cannot be read as UTF-8 text produce no rows. Detecting them takes an extra pass;
    set `inspected` to skip it if the archives have already passed validation.
    """
    unpack = partial(_unpack_batches, inspected=inspected)
    return archives.selectExpr(*ARCHIVE_KEYS, "zip_bytes").mapInArrow(
        unpack, from_arrow_schema(_RECORD_SCHEMA)
    )


def export_records(archives: DataFrame, inspected: bool = False) -> DataFrame:
    """Deduplicate archives and apply `unpack_archives` in one lazy plan, so redelivered archives are unpacked once."""
    return unpack_archives(deduplicate_archives(archives), inspected)
