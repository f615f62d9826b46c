"""Read and write WARC files.

Each record is a row with two binary columns. `head` holds the raw bytes preceding the payload:
the WARC header and, for records containing an HTTP message, the HTTP header. `payload` holds the rest.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    translate,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.llm.tasks import SLICE_BYTES, low_disk_usage_conf, with_computed_columns

RECORD_END = "\r\n\r\n"

_RECORD_SCHEMA = (
    "file string, record_no long, head binary, payload binary, fault string"
)
_GZIP_LEVEL = 4
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d{1,10})\s*\n", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
# Translation table from Spark's base-32 digits to the RFC 4648 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to uppercase base32, the encoding used for WARC digests."""
    chunks = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(concat(*chunks), _BASE32_DIGITS, _BASE32_LETTERS)


def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a WARC or HTTP header, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_END))


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = substring_index(head.cast("string"), RECORD_END, 1)
    return nullif(
        trim(regexp_extract(header, rf"(?i)\n{re.escape(name)}:([^\r\n]*)", 1)), lit("")
    )


def _gzip_members(records: pa.Array) -> dict[str, object]:
    """Compress each record into a gzip member and drop the last byte, which the writer's line separator restores.

    That byte is the most significant byte of the record length, so it is zero for records under 16 MiB.
    If it is nonzero, an empty member is appended first so that the dropped byte is always zero.
    """
    members = [
        gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in records.to_pylist()
    ]
    return {
        "member": [
            (member + _EMPTY_MEMBER if member[-1] else member)[:-1]
            for member in members
        ]
    }


def write_warc(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 10_000,
    by_record: bool = False,
) -> None:
    """Write records to a new directory as gzipped WARC files.

    Null payloads are written as empty, and rows with a null `head` are skipped.

    Whole-file compression gives the smallest output. With `by_record`, each record is compressed separately
    and can be read by offset, as replay and indexing tools require. Using Spark's text writer means any file
    system is supported and failed tasks leave no partial output, but file names end in `.txt.gz`
    (or `.txt` with `by_record`).
    """
    serialised = records.select(
        concat("head", coalesce("payload", lit(b""))).alias("record")
    ).dropna()
    if by_record:
        terminated = concat("record", lit(RECORD_END.encode()))
        serialised = with_computed_columns(
            serialised, lambda: _gzip_members, "member binary", terminated
        ).select("member")
        options = {"lineSep": "\0", "compression": "none"}
    else:
        options = {
            "lineSep": RECORD_END,
            "compression": "gzip",
            "zlib.compress.level": "FOUR",
        }
    lines = serialised.select(serialised[0].cast("string"))
    with low_disk_usage_conf(records.sparkSession):
        lines.write.options(**options, maxRecordsPerFile=records_per_file).text(
            output_dir
        )


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), SLICE_BYTES)
    terminator = RECORD_END.encode()
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/"):
            raise ValueError("no WARC header")
        lines = [version_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(terminator)) != terminator:
            raise ValueError("record cut off")
        http_header_end = (
            block.find(terminator) if _HTTP_CONTENT_TYPE.search(header) else -1
        )
        payload_start = http_header_end + len(terminator) if http_header_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]


def _iter_file_rows(path: str, content: bytes) -> Iterator[tuple]:
    record_no = 0
    try:
        for head, payload in _parse_records(content):
            yield path, record_no, head, payload, None
            record_no += 1
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield path, record_no, None, None, str(error)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all WARC files in a directory into `file`, `record_no`, `head`, `payload` and `fault` columns.

    Files may be uncompressed, or gzipped per file or per record. Each is read by a single task and must be under
    2 GB on disk. A corrupt file yields the records before the corruption, then a row with the error in `fault`.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_files(file_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in file_batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in _iter_file_rows(path.as_py(), content.as_py()):
                    buffer.append(row)
                    buffered_bytes += len(row[2] or b"") + len(row[3] or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.record_batch(list(zip(*buffer)), schema)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema)

    return (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select("path", "content")
        .mapInArrow(parse_files, _RECORD_SCHEMA)
    )
