"""A content-addressed web archive.

The ``payloads`` table stores each distinct payload once, keyed by SHA-256. The ``headers`` table stores
each record's exact header bytes and its payload digest. Joining the two reconstructs the records byte
for byte. Payloads are shuffled once, after map-side deduplication.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.warc import (
    RECORD_END,
    SAME_PAYLOAD_PROFILE,
    escape_uri_whitespace,
    header_field,
    html_header,
)
from spendlens.operators.grouping import salted_join
from spendlens.sources.storage import Folder, materialize

# WARC extension fields that link a record, and the response it revisits, to the pages table.
PAGE_ID_FIELD = "Page-ID"
REFERRED_PAGE_ID_FIELD = "Refers-To-Page-ID"

_DATASET_NAME = "archive"


def archive_pages(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write an archive to ``folder`` with one record per (``page_id``, ``url``, ``html``) row.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id becomes the response
    record and the rest become revisit records. Smaller payloads always produce response records, but are
    still deduplicated in storage. Records are timestamped with ``captured_at``, which defaults to now.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort last.
    Duplicate rows each get a record, and only one of them can be the response that revisits refer to.
    Other columns are ignored, and empty input produces an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), _digest(payload))
    record_id = F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    uri = escape_uri_whitespace(F.coalesce("url", F.lit("about:blank")))
    captures = materialize(
        pages.select(
            "page_id",
            "digest",
            uri.alias("uri"),
            F.length("payload").alias("size"),
            record_id.alias("id"),
        )
    )
    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "uri", "id")).alias(
        "first"
    )
    duplicate_groups = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.coalesce(F.col("id") != F.col("first.id"), F.lit(False))
    warc_date = F.lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    revisit_fields = {
        "WARC-Profile": F.lit(SAME_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("first.id"),
        "WARC-Refers-To-Target-URI": F.col("first.uri"),
        "WARC-Refers-To-Date": warc_date,
        REFERRED_PAGE_ID_FIELD: F.col("first.page_id"),
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        PAGE_ID_FIELD: F.col("page_id"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
    }
    headers = salted_join(captures, duplicate_groups, ["digest"], "id", "left").select(
        html_header(fields, F.col("size"), ~is_revisit).alias("header"),
        "digest",
        (~is_revisit).alias("has_payload"),
    )
    _write_archive_version(folder, headers, pages)


def archive_records(records: DataFrame, folder: Folder) -> None:
    """Write the output of ``warc.read_warc_files`` as an archive in ``folder``.

    A revisit record that declares a hex-encoded SHA-256 payload digest is linked to that payload.
    """
    header = F.col("header")
    is_revisit = header_field(header, "WARC-Type").eqNullSafe("revisit") & (
        F.length("payload") == 0
    )
    declared_digest = F.regexp_substr(
        F.lower(header_field(header, "WARC-Payload-Digest")),
        F.lit("(?<=^sha256:)[0-9a-f]{64}"),
    )
    digest = F.when(is_revisit, declared_digest).otherwise(_digest(F.col("payload")))
    records = records.withColumns({"digest": digest, "has_payload": ~is_revisit})
    _write_archive_version(
        folder,
        records.select("file", "position", "header", "digest", "has_payload"),
        records.filter("has_payload"),
    )


def read_archive(folder: Folder) -> DataFrame:
    """Reconstruct every record of the archive in ``folder``.

    ``record`` holds the original bytes and ``header`` the part before the payload. ``payload``,
    ``payload_bytes`` and ``payload_digest`` describe the full payload; for a revisit, that of the referenced
    response. Stored payloads are verified against their checksums, and a corrupt or missing one raises an
    error. If neither ``record`` nor ``payload`` is selected, the check runs without shuffling the payloads.
    """
    version = folder.current_version(_DATASET_NAME, "headers/_SUCCESS")
    if not version:
        raise FileNotFoundError(f"{folder.path} holds no complete archive")
    headers, payloads = (
        folder.spark.read.parquet((version / name).path)
        for name in ("headers", "payloads")
    )
    hashed_payloads = payloads.withColumns(
        {
            "payload_bytes": F.length("payload").cast("bigint"),
            "payload_digest": _digest(F.col("payload")),
        }
    )
    joined = salted_join(headers, hashed_payloads, ["digest"], "header", "left")
    is_valid = F.coalesce(
        F.col("payload_digest") == F.col("digest"), ~F.col("has_payload")
    )
    error_message = F.concat(
        F.lit("the archive's payload is damaged or missing: "), "digest"
    )
    body = F.when(F.col("has_payload"), F.col("payload")).otherwise(F.lit(b""))
    return (
        joined.filter(F.assert_true(is_valid, error_message).isNull())
        .withColumn("record", F.concat("header", body, F.lit(RECORD_END)))
        .drop("digest", "has_payload")
    )


def _digest(payload: Column) -> Column:
    return F.sha2(payload, 256).alias("digest")


def _write_archive_version(
    folder: Folder, headers: DataFrame, payloads: DataFrame
) -> None:
    """Write a new archive version. Headers are written last, and completing them commits the version."""
    version = folder.next_version(_DATASET_NAME)
    unique_payloads = payloads.select("digest", "payload").dropDuplicates(["digest"])
    unique_payloads.write.parquet((version / "payloads").path, compression="zstd")
    headers.write.parquet((version / "headers").path, compression="zstd")
