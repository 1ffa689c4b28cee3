"""Parse uploaded CSV files, each according to its own header.

An upload is a row with a ``file_id`` and the file's ``csv_text``. Its other columns are passed through
to its records. Only validation and record splitting need the full text. The records are then
repartitioned in chunks, so that one very large file does not create a straggler task.
Multipart files are never fully reassembled: only records that span parts are concatenated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.functions import csv_text
from spendlens.functions.barriers import with_optimizer_barrier
from spendlens.operators import cleaning
from spendlens.sources.csv_files import REQUIRED_HEADERS
from spendlens.sources.storage import materialize
from spendlens.vocabulary import EXPORT_FIELDS

ACCEPTED = "accepted"

_RECORDS_PER_CHUNK = 5_000
_PART_KEYS = ["file_id", "part_no"]


def parse_files(
    uploads: DataFrame, required_headers: Sequence[str] = REQUIRED_HEADERS
) -> DataFrame:
    """Add each file's ``status`` and ``header``. Accepted files get ``records`` and a null ``csv_text``.

    The status is the first match among empty, bad_quoting, missing_column, too_many_fields and
    accepted.
    """
    text = csv_text.strip_byte_order_mark(F.coalesce("csv_text", F.lit("")))
    split_lines = with_optimizer_barrier(
        F.when(csv_text.has_valid_quoting(text), csv_text.split_records(text))
    )
    lines = F.col("lines")
    status = _file_status(lines.isNull(), _max_field_count(lines), required_headers)
    is_accepted = F.col("status") == ACCEPTED
    content_cols = {
        "csv_text": F.when(~is_accepted, F.col("csv_text")),
        "records": F.when(is_accepted, F.slice(lines, 2, F.size(lines))),
    }
    return (
        uploads.withColumn("lines", split_lines)
        .withColumn("header", csv_text.split_fields(F.get(lines, 0)))
        .withColumn("status", status)
        .withColumns(content_cols)
        .drop("lines")
    )


def parse_parts(
    parts: DataFrame, required_headers: Sequence[str] = REQUIRED_HEADERS
) -> DataFrame:
    """Multipart variant of ``parse_files`` for files split at line boundaries, with a zero-based ``part_no``.

    Each part gets the ``status`` and ``header`` of its file, and its record offset as ``records_before``.
    """
    parts = materialize(parts)
    lines, line_count = F.col("lines"), F.col("count")
    split_lines = F.when(
        ~F.col("is_damaged"), csv_text.split_records(_part_text_without_bom())
    )
    part_stats = {
        "count": F.array_size(lines),
        "first": F.get(lines, 0),
        "most_fields": _max_field_count(lines),
    }
    aligned_parts = materialize(
        _align_to_record_boundaries(parts)
        .withColumn("lines", with_optimizer_barrier(split_lines))
        .withColumns(part_stats)
    )
    file_statuses = (
        aligned_parts.groupBy("file_id")
        .agg(
            F.max("is_damaged").alias("is_damaged"),
            F.min_by("first", F.when(line_count > 0, F.col("part_no"))).alias("first"),
            F.max("most_fields").alias("most_fields"),
        )
        .withColumn("header", csv_text.split_fields(F.col("first")))
        .select(
            "file_id",
            "header",
            _file_status(
                F.col("is_damaged"), F.col("most_fields"), required_headers
            ).alias("status"),
        )
    )
    offsets = aligned_parts.select(
        *_PART_KEYS,
        (F.sum(line_count).over(_file_order_window()) - line_count).alias(
            "lines_before"
        ),
    )
    is_accepted = F.col("status") == ACCEPTED
    lines_before = F.col("lines_before")
    return aligned_parts.join(
        offsets.join(file_statuses, "file_id"), _PART_KEYS
    ).select(
        *_passthrough_columns(parts),
        "part_no",
        F.when(~is_accepted, F.col("csv_text")).alias("csv_text"),
        "header",
        "status",
        F.when(
            is_accepted,
            F.slice(lines, F.when(lines_before == 0, 2).otherwise(1), line_count),
        ).alias("records"),
        F.greatest(lines_before - 1, F.lit(0)).alias("records_before"),
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the rejected uploads with their ``reason``, including every part of a rejected multipart file."""
    rejected = files.filter(F.col("status") != ACCEPTED)
    return rejected.drop("header", "records", "records_before").withColumnRenamed(
        "status", "reason"
    )


def extract_raw_records(files: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, numbered from 1, with the export fields as strings."""
    passthrough_cols = _passthrough_columns(files)
    headers = F.lit(["date" if name == "txn_date" else name for name in EXPORT_FIELDS])
    field_indexes = F.transform(
        headers, lambda name: F.array_position("header", name).cast("int") - 1
    )
    chunk_starts = F.sequence(
        F.lit(0), F.array_size("records"), F.lit(_RECORDS_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("records", start + 1, _RECORDS_PER_CHUNK)
    )
    offset_cols = ["records_before"] if "records_before" in files.columns else []
    record_no = sum(
        map(F.col, offset_cols),
        F.col("chunk_no") * _RECORDS_PER_CHUNK + F.col("index") + 1,
    )
    field_cols = [
        F.get("fields", F.get("places", i)).alias(name)
        for i, name in enumerate(EXPORT_FIELDS)
    ]
    return (
        files.select(
            *passthrough_cols,
            *offset_cols,
            field_indexes.alias("places"),
            F.posexplode(chunks).alias("chunk_no", "chunk"),
        )
        .repartition("file_id", *offset_cols, "chunk_no")
        .select("*", F.posexplode("chunk").alias("index", "record"))
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .select(*passthrough_cols, record_no.alias("record_no"), *field_cols)
    )


def extract_clean_records(files: DataFrame) -> DataFrame:
    """Return the valid, typed records of the accepted files, deduplicated within each file."""
    return cleaning.clean(extract_raw_records(files), "record_no")


def group_duplicate_records(files: DataFrame) -> DataFrame:
    """Apply ``cleaning.group_duplicates`` to the records of each accepted file."""
    return cleaning.group_duplicates(extract_raw_records(files), "record_no")


def build_validation_report(
    files: DataFrame, duplicate_groups: DataFrame | None = None
) -> DataFrame:
    """Return one row per file with its status and, if accepted, its raw, invalid, duplicate and clean row counts.

    Pass the result of ``group_duplicate_records``, if available, to avoid parsing the records twice.
    """
    duplicate_groups = (
        group_duplicate_records(files) if duplicate_groups is None else duplicate_groups
    )
    counts = duplicate_groups.groupBy("file_id").agg(*cleaning.row_counts("record_no"))
    count_cols = [
        F.when(F.col("status") == ACCEPTED, F.coalesce(name, F.lit(0))).alias(name)
        for name in counts.drop("file_id").columns
    ]
    return files.join(counts, "file_id", "left").select(
        *_passthrough_columns(files), "status", *count_cols
    )


def _passthrough_columns(files: DataFrame) -> list[str]:
    return files.drop(
        "csv_text", "status", "header", "records", "part_no", "records_before"
    ).columns


def _file_status(
    has_bad_quoting: Column, max_fields: Column, required_headers: Sequence[str]
) -> Column:
    header = F.col("header")
    return (
        F.when(has_bad_quoting, "bad_quoting")
        .when(header.isNull(), "empty")
        .when(
            F.size(F.array_except(F.lit(list(required_headers)), header)) > 0,
            "missing_column",
        )
        .when(max_fields > F.size(header), "too_many_fields")
        .otherwise(ACCEPTED)
    )


def _max_field_count(lines: Column) -> Column:
    return F.array_max(F.transform(lines, csv_text.field_count))


def _file_order_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("part_no")


def _part_text_without_bom() -> Column:
    text = F.col("csv_text")
    return F.when(
        F.col("part_no") == 0, csv_text.strip_byte_order_mark(text)
    ).otherwise(text)


def _align_to_record_boundaries(parts: DataFrame) -> DataFrame:
    """Move the remainder of each record that spans parts into the part where the record begins.

    Files with invalid quoting are flagged ``is_damaged`` and not realigned. A part begins inside a quoted
    field if an odd number of quotes precede it. Only per-part metadata, never the text, is partitioned by file.
    """
    text = F.col("csv_text")
    file_window = Window.partitionBy("file_id")
    cumulative_quotes = F.sum("quotes").over(_file_order_window())
    quote_states = parts.withColumn("quotes", F.regexp_count(text, F.lit('"'))).select(
        *_PART_KEYS,
        ((cumulative_quotes - F.col("quotes")) % 2 == 1).alias("begins_inside"),
        (cumulative_quotes % 2 == 1).alias("ends_inside"),
        (F.sum("quotes").over(file_window) % 2 == 1).alias("left_open"),
    )
    opening_quote, closing_quote = (
        F.when(F.col(flag), '"') for flag in ("begins_inside", "ends_inside")
    )
    is_well_formed = csv_text.has_valid_quoting(
        F.concat_ws("", opening_quote, _part_text_without_bom(), closing_quote)
    ) & ~F.col("left_open")
    continuation_length = F.when(
        F.col("begins_inside"),
        F.length(F.coalesce(csv_text.extract_record_continuation(text), text)),
    ).otherwise(0)
    part_metadata = parts.join(quote_states, _PART_KEYS).select(
        *_PART_KEYS,
        is_well_formed.alias("is_sound"),
        continuation_length.alias("carried"),
        F.length(text).alias("length"),
    )
    record_start_part = F.when(F.col("carried") < F.col("length"), F.col("part_no"))
    split_points = part_metadata.select(
        *_PART_KEYS,
        "carried",
        (~F.min("is_sound").over(file_window)).alias("is_damaged"),
        F.max(record_start_part)
        .over(_file_order_window().rowsBetween(Window.unboundedPreceding, -1))
        .alias("begun_in"),
    )
    split_offset = F.when(F.col("is_damaged"), 0).otherwise(F.col("carried"))
    segments = F.array(
        F.struct(
            F.when(split_offset > 0, F.col("begun_in")).alias("target"),
            F.left(text, split_offset).alias("text"),
        ),
        F.struct(
            F.col("part_no").alias("target"),
            F.substr(text, split_offset + 1).alias("text"),
        ),
    )
    return (
        parts.join(split_points, _PART_KEYS)
        .select(
            *_passthrough_columns(parts), "is_damaged", "part_no", F.inline(segments)
        )
        .filter(F.col("target").isNotNull())
        .groupBy(*_passthrough_columns(parts), "is_damaged", "target")
        .agg(csv_text.concat_ordered("text", "part_no").alias("csv_text"))
        .withColumnRenamed("target", "part_no")
    )
