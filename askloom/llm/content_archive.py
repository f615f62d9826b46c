"""A content-addressed web archive: payloads are deduplicated by SHA-256 and raw headers are stored separately.

Joining the two tables reconstructs every WARC record byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from askloom.llm.tasks import materialize, low_disk_usage_conf
from askloom.llm.warc import base32, get_header_field, format_header
from askloom.operators.scaling import lookup_join, with_group_aggregates
from askloom.sinks.tables import write_table

PAGE_ID_FIELD = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _content_address(payload: Column) -> Column:
    """Return a payload's SHA-256, or null for an empty payload, which is not stored."""
    return when(length(payload) > 0, unhex(sha2(payload, 256)))


@dataclass(frozen=True)
class Archive:
    """An archive of `headers` (`head` and payload `address` per record) and `payloads` (one row per address)."""

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Archive:
        """Load an archive written by `store`."""
        return cls(
            spark.read.parquet(f"{path}/headers"),
            spark.read.parquet(f"{path}/payloads"),
        )

    def store(self, path: str) -> Archive:
        """Write both tables to a new directory and return the stored archive.

        Raises ValueError if two different payloads share an address. Headers are written last, so that a
        stored header never references a missing payload.
        """
        with low_disk_usage_conf(self.headers.sparkSession):
            payloads = write_table(self.payloads, f"{path}/payloads")
            if not payloads.groupBy("address").count().filter("count > 1").isEmpty():
                raise ValueError("Different payloads share an address.")
            return Archive(write_table(self.headers, f"{path}/headers"), payloads)

    def records(self) -> DataFrame:
        """Reconstruct the original records by joining each header row to its `payload`.

        Each payload is verified against its hash, and the job fails if one is missing or corrupt. Spark can
        split the skewed join when many headers share a payload.
        """
        address = col("address")
        payload = col("payload")
        joined = self.headers.filter(address.isNotNull()).join(
            self.payloads, "address", "left"
        )
        error = raise_error(concat(lit("Payload lost or altered: "), F.hex(address)))
        verified = joined.withColumn(
            "payload",
            when(_content_address(payload) == address, payload).otherwise(error),
        )
        empty_records = self.headers.filter(address.isNull()).withColumn(
            "payload", lit(b"")
        )
        return verified.unionByName(empty_records).drop("address")


def _deduplicate_payloads(df: DataFrame, payload: Column) -> DataFrame:
    """Deduplicate non-empty payloads by content, not digest alone. Duplicates are also dropped before the shuffle."""
    unique_payloads = (
        df.select(payload.alias("payload")).filter(length("payload") > 0).distinct()
    )
    return unique_payloads.select(
        _content_address(col("payload")).alias("address"), "payload"
    )


def archive_records(records: DataFrame) -> Archive:
    """Split WARC records into an archive. All columns except `payload` go to the headers table.

    Duplicate records each keep a header row, null payloads count as empty, and any `address` column is overwritten.
    """
    headers = records.withColumn("address", _content_address(col("payload"))).drop(
        "payload"
    )
    return Archive(headers, _deduplicate_payloads(records, col("payload")))


def _record_id(*identity_cols: Column) -> Column:
    """Build a deterministic, name-based UUID (version 8), so that a retried task writes the same record."""
    digest = sha2(to_json(struct(*identity_cols)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _sanitise_header_value(value: Column) -> Column:
    """Replace spaces and control characters with `%20` to prevent header injection."""
    return regexp_replace(value.cast("string"), r"[\x00-\x20\x7F]", "%20")


def archive_pages(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> Archive:
    """Build an archive with one WARC record per page, dated `captured_at` (UTC; defaults to now).

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest key becomes
    the response record and the others become revisits of it. Null keys sort last, and ties are broken by
    record id. Null HTML is treated as empty and a null URL becomes 'about:blank'. Rows are deduplicated on
    key, URL and HTML, and other columns are ignored.
    """
    payload = coalesce(col(html).cast("binary"), lit(b""))
    identity_cols = [
        col(key).alias("key"),
        col(url).alias("url"),
        unhex(sha2(payload, 256)).alias("address"),
    ]
    metadata = pages.select(
        *identity_cols, length(payload).alias("size"), sha1(payload).alias("sha1")
    ).distinct()
    metadata = materialize(
        metadata.withColumn("record_id", _record_id("key", "url", "address"))
    )
    original = F.min(struct(col("key").isNull(), "key", "record_id", "url")).alias(
        "original"
    )
    with_original = with_group_aggregates(metadata, ["address"], original)

    def format_target_uri(url_col: str) -> Column:
        return coalesce(
            nullif(_sanitise_header_value(col(url_col)), lit("")), lit("about:blank")
        )

    is_revisit = (col("record_id") != col("original.record_id")) & (
        col("size") >= min_revisit_bytes
    )
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    warc_date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": format_target_uri("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(
            is_revisit, format_target_uri("original.url")
        ),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_FIELD: _sanitise_header_value(col("key")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + stored_bytes,
    }
    head = concat(format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    headers = with_original.select(
        head.alias("head"), when(stored_bytes > 0, col("address")).alias("address")
    )
    return Archive(headers, _deduplicate_payloads(pages, payload))


def list_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and base32 SHA-1 of its full payload.

    Columns: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the page whose
    response a revisit references), `url` and `digest_matches` (whether the header declares the same digest).
    Size and digest are computed from the payload bytes, and are null for a revisit whose response is not in `records`.
    """
    header_fields = {
        "page_id": PAGE_ID_FIELD,
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
        "record_id": "WARC-Record-ID",
        "original_id": "WARC-Refers-To",
        "declared": "WARC-Payload-Digest",
    }
    header_cols = [
        get_header_field(col("head"), field).alias(name)
        for name, field in header_fields.items()
    ]
    parsed = materialize(
        records.select(
            *header_cols,
            length("payload").cast("long").alias("size"),
            sha1("payload").alias("sha1"),
        )
    )
    responses = parsed.filter("record_type = 'response'")
    revisits = parsed.filter("record_type = 'revisit'")
    original = F.min(struct(col("page_id").alias("refers_to"), "size", "sha1")).alias(
        "found"
    )
    originals = (
        responses.groupBy(col("record_id").alias("original_id"))
        .agg(original)
        .select("original_id", "found.*")
    )
    resolved = lookup_join(
        revisits.drop("size", "sha1"), originals, ["original_id"], "left"
    )
    digest = base32(col("sha1"))
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        col("size").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        (col("declared") == concat(lit("sha1:"), digest)).alias("digest_matches"),
    )
