"""Read and write directories of CSV files with headers, compatible with bank exports and spreadsheets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.functions.csv_text import concat_ordered
from spendlens.sources.storage import Folder, materialize

# Required header columns for card statements and transaction files, respectively.
STATEMENT_HEADERS = ("date", "description", "amount")
REQUIRED_HEADERS = (*STATEMENT_HEADERS, "category")

_PART_BYTES = 1 << 20

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Write ``df`` as the CSV export ``name``, replacing any previous version, and read it back.

    Commas, quotes, line breaks, whitespace and the distinction between null and empty strings are preserved.
    """
    path = folder.next_version(name).path
    df.write.options(**_CSV_OPTIONS).csv(path, lineSep="\n")
    return read_csv(df.sparkSession, path, df.schema, line_end="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files that share a header. All columns are strings unless a schema is given.

    A mismatched header fails the job, whereas Spark's default would silently misalign the columns; use
    ``operators.uploads`` for files with differing headers. ``line_end`` is auto-detected if omitted.
    ``line_breaks`` allows multiline fields, which makes files unsplittable, so each is read by one task.
    """
    # Use a null sentinel that matches no field, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=line_breaks,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path, schema, lineSep=line_end)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read transaction exports headed date, description, amount, category as a raw ledger.

    Further columns pass through. Without a ``ledger_id`` all rows belong to ledger 0. Without a
    ``txn_id`` the rows are numbered in file order, and stored so that the numbers hold. A large
    export is read in parallel, unless a line with an odd number of quotes shows that a field spans lines.
    """
    unbalanced_quote_lines = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    df = read_csv(spark, path, line_breaks=not unbalanced_quote_lines.isEmpty())
    if missing_columns := [name for name in REQUIRED_HEADERS if name not in df.columns]:
        raise ValueError(
            f"{path} lacks the required columns: {', '.join(missing_columns)}"
        )
    defaults = {"txn_id": F.monotonically_increasing_id(), "ledger_id": F.lit(0)}
    id_columns = {
        name: (F.col(name) if name in df.columns else default).cast("bigint")
        for name, default in defaults.items()
    }
    return materialize(df.withColumnRenamed("date", "txn_date").withColumns(id_columns))


def read_in_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``*.csv`` file in a directory in parallel, with its ``path`` and the path's hash as ``file_id``.

    Files are split into chunks of whole lines; concatenating ``csv_text`` by zero-based ``part_no`` restores the text.
    ``ledger_id`` comes from partition directories such as ``ledger_id=7``, or is 0 if there are none.
    """
    csv_glob_options = {"pathGlobFilter": "*.[cC][sS][vV]"}
    source = F.col("_metadata.file_path").alias("source")
    files = spark.read.load(path, "binaryFile", **csv_glob_options)
    ledger_id = (
        (F.col("ledger_id") if "ledger_id" in files.columns else F.lit(0))
        .cast("bigint")
        .alias("ledger_id")
    )
    lines = spark.read.text(path, lineSep="\n", **csv_glob_options).select(
        source,
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"),
        F.concat("value", F.lit("\n")).alias("line"),
    )
    cumulative_bytes = F.sum(F.octet_length("line")).over(
        Window.partitionBy("source", "block").orderBy("order")
    )
    chunk_keys = ["source", "block", "run"]
    chunks = materialize(
        lines.withColumn("run", F.floor(cumulative_bytes / _PART_BYTES))
        .groupBy(chunk_keys)
        .agg(concat_ordered("line", "order").alias("text"))
        .withColumn("bytes", F.octet_length("text"))
    )
    file_window = Window.partitionBy("source")
    chunk_metadata = chunks.select(
        *chunk_keys,
        (F.row_number().over(file_window.orderBy("block", "run")) - 1).alias("part_no"),
        F.count("*").over(file_window).alias("parts"),
        F.sum("bytes").over(file_window).alias("read"),
    )
    parts = (
        files.select(source, ledger_id, "path", "length")
        .join(chunk_metadata, "source", "left")
        .join(chunks, chunk_keys, "left")
    )
    # The text reader drops the byte-order mark (BOM) and any trailing newline. Infer both from the file length.
    length_diff = F.col("length") - F.col("read")
    part_no = F.col("part_no")
    bom = F.when((part_no == 0) & (length_diff >= 2), "\ufeff")
    extra_newline_bytes = (
        (part_no == F.col("parts") - 1) & length_diff.isin(-1, 2)
    ).cast("int")
    text = F.substring(
        F.col("text").cast("binary"), F.lit(1), F.col("bytes") - extra_newline_bytes
    ).cast("string")
    return parts.fillna(0, ["part_no", "read"]).select(
        F.xxhash64("path").alias("file_id"),
        "ledger_id",
        "path",
        "part_no",
        F.make_valid_utf8(F.concat_ws("", bom, text)).alias("csv_text"),
    )
