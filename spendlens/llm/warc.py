"""WARC format utilities: build and parse record headers, and read and write WARC files.

Each record is split into two parts. The ``header`` is every byte before the payload: the WARC fields
plus any HTTP status line and headers. The ``payload`` is the rest of the content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = b"\r\n\r\n"
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 1 << 23


def html_header(
    fields: Mapping[str, Column], payload_bytes: Column, has_payload: Column
) -> Column:
    """Build the record header for an HTML page, omitting any WARC ``fields`` that are null."""
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_bytes,
        },
    )
    content_fields = {
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(has_payload, payload_bytes).otherwise(0),
    }
    return F.concat(
        _format_header("WARC/1.1", {**fields, **content_fields}), http_header
    ).cast("binary")


def escape_uri_whitespace(uri: Column) -> Column:
    """Percent-encode whitespace in a URI to prevent header injection."""
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC field, or null if absent. HTTP headers with the same name are ignored."""
    warc_header = F.substring_index(header.cast("string"), RECORD_END.decode(), 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def record_payload(record: Column, header: Column) -> Column:
    """Extract the bytes between ``header`` and the record terminator. Fails on a Content-Length mismatch."""
    warc_header = F.substring_index(header.cast("string"), RECORD_END.decode(), 1)
    expected_length = (
        F.octet_length(warc_header)
        + header_field(header, "Content-Length").cast("bigint")
        + 2 * len(RECORD_END)
    )
    payload = F.substring(
        record,
        F.length(header) + 1,
        F.length(record) - F.length(header) - len(RECORD_END),
    )
    error_message = F.concat(
        F.lit("a record is not as long as it states: "), warc_header
    )
    return F.when(F.length(record) == expected_length, payload).otherwise(
        F.raise_error(error_message)
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write the ``record`` column as gzipped WARC files to ``path``, which must not already exist."""
    unterminated = F.expr(
        f"substring(record, 1, length(record) - {len(RECORD_END)})"
    ).cast("string")
    writer = records.select(unterminated).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="gzip", lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: ``file``, ``position``, ``header``, ``payload``.

    Each task holds a raw file in memory and decompresses it as a stream. A corrupt record raises an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                stream = (
                    gzip.open(io.BytesIO(content))
                    if content[:2] == b"\x1f\x8b"
                    else io.BytesIO(content)
                )
                for position, (header, payload) in enumerate(
                    _split_records(stream, file_path)
                ):
                    buffer.append(
                        {
                            "file": file_path,
                            "position": position,
                            "header": header,
                            "payload": payload,
                        }
                    )
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_files, "file string, position bigint, header binary, payload binary"
    )


def _format_header(start_line: str, fields: Mapping[str, Column]) -> Column:
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _split_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not header.startswith(b"WARC/")
            or not length_match
            or stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise ValueError(
                f"{file_path} has a damaged record that begins with {header[:80]!r}"
            )
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        http_header, separator, payload = (
            block.partition(RECORD_END) if is_http else (b"", b"", block)
        )
        yield header + http_header + separator, payload
