"""Round-trip tests for the web archive and WARC files. All pages, URLs and corrupt data are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.llm import jobs, warc, web_archive
from spendlens.sources.storage import Folder
from tests.llm.support import documents, sort_rows

SCHEMA = "page_id bigint, url string, html string"
LARGE = "é" * 50
SMALL = "x" * 99
TRICKY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\0" * 50_000
PAGES = [
    *[
        (page_id, f"https://example.org/{page_id}", LARGE)
        for page_id in (7, 3, 3, None)
    ],
    (10, "https://example.org/a b\r\nWARC-Type: revisit", SMALL),
    (11, None, SMALL),
    (12, "https://example.org/", None),
    (13, "https://example.org/", ""),
    (14, "https://example.org/", TRICKY),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = Folder(spark, tmp_path_factory.mktemp("archive"))
    web_archive.archive_pages(documents(spark, PAGES, SCHEMA), folder)
    return folder


def test_deduplicates_payloads_and_marks_only_large_duplicates_as_revisits(
    spark, folder
):
    fields = [
        warc.header_field(F.col("header"), name)
        for name in ("Page-ID", "WARC-Type", "Refers-To-Page-ID")
    ]
    records = (
        web_archive.read_archive(folder)
        .select(*fields, "payload", "payload_bytes", "payload_digest")
        .collect()
    )
    expected_headers = [
        ("revisit", "3"),
        ("response", None),
        ("revisit", "3"),
        ("revisit", "3"),
        *[("response", None)] * 5,
    ]
    payloads = [(html or "").encode() for _, _, html in PAGES]
    assert sort_rows(records) == sort_rows(
        (
            page[0] and str(page[0]),
            *headers,
            payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        for page, headers, payload in zip(PAGES, expected_headers, payloads)
    )
    assert spark.read.parquet(f"{folder.path}/archive/v1/payloads").count() == 4


def test_warc_export_and_import_round_trip(spark, folder, tmp_path):
    records_df = web_archive.read_archive(folder)
    warc.write_warc_files(records_df, str(tmp_path / "files"), records_per_file=2)
    exported = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "files").glob("*.gz")
    )
    original = records_df.select("record", "payload").collect()
    assert len(exported) == sum(len(row.record) for row in original) and all(
        row.record in exported for row in original
    )
    web_archive.archive_records(
        warc.read_warc_files(spark, str(tmp_path / "files")), Folder(spark, tmp_path)
    )
    reimported_df = web_archive.read_archive(Folder(spark, tmp_path)).select(
        "record", "payload"
    )
    assert sort_rows(reimported_df.collect()) == sort_rows(original)


def test_external_warc_round_trips_exactly_and_truncated_warc_is_rejected(
    spark, tmp_path
):
    blocks = {
        b"text/plain": b"note",
        b"application/http": b"HTTP/1.0 200 OK\r\nX:  y\r\n\r\n\xff\x00\r\n\r\n",
    }
    record_template = b"WARC/1.0\r\ncontent-type:%s\r\nOdd:\t\xfe\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n"
    content = 2 * b"".join(
        record_template % (content_type, len(block), block)
        for content_type, block in blocks.items()
    )
    (tmp_path / "whole.warc").write_bytes(content)
    web_archive.archive_records(
        warc.read_warc_files(spark, str(tmp_path / "whole.warc")),
        Folder(spark, tmp_path),
    )
    rebuilt = (
        web_archive.read_archive(Folder(spark, tmp_path)).orderBy("position").collect()
    )
    assert b"".join(row.record for row in rebuilt) == content
    (tmp_path / "cut.warc").write_bytes(content[:-6])
    with pytest.raises(Exception, match="damaged record"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize("column", ["payload", "digest"])
def test_corrupt_or_missing_payload_raises(spark, tmp_path, column):
    web_archive.archive_pages(
        documents(spark, PAGES[:1], SCHEMA), Folder(spark, tmp_path)
    )
    for path in (tmp_path / "archive" / "v1" / "payloads").glob("*.parquet"):
        table = pq.read_table(path)
        corrupted_rows = [row | {column: "changed"} for row in table.to_pylist()]
        pq.write_table(pa.Table.from_pylist(corrupted_rows, table.schema), path)
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="damaged or missing"):
        web_archive.read_archive(Folder(spark, tmp_path)).select(
            "payload_bytes"
        ).collect()


def test_archive_job_rebuilds_records_and_rejects_length_mismatch(
    spark, tmp_path, monkeypatch
):
    documents(spark, PAGES, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    metadata_df = jobs.content_addressed_archive(spark, str(tmp_path)).select(
        "payload_bytes", "payload_digest"
    )
    payloads = [(html or "").encode() for _, _, html in PAGES]
    assert sort_rows(metadata_df.collect()) == sort_rows(
        (len(data), hashlib.sha256(data).hexdigest()) for data in payloads
    )
    monkeypatch.setattr(
        web_archive,
        "html_header",
        lambda fields, size, stored: warc.html_header(fields, size + 1, stored),
    )
    with pytest.raises(Exception, match="not as long as it states"):
        jobs.content_addressed_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        web_archive.read_archive(Folder(spark, tmp_path))
    web_archive.archive_pages(documents(spark, [], SCHEMA), Folder(spark, tmp_path))
    assert web_archive.read_archive(Folder(spark, tmp_path)).isEmpty()
