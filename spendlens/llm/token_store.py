"""Write a corpus as token files in ``doc_id`` order, and read it back.

The texts are range-partitioned and sorted once, and each task encodes its partition directly into one
``token_format`` file. A document index records the location of each document's token IDs. Every task
attempt writes to a unique file name, and only the attempt that Spark commits appears in the index, so
a failed or retried task leaves at worst an orphaned file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from spendlens.llm.arrays import to_list_array, sizes_to_offsets
from spendlens.llm.frames import iter_chunks
from spendlens.llm.token_format import Layout, TokenReader, TokenWriter
from spendlens.llm.tokenizing import WORD_CACHE_SIZE, Encoder
from spendlens.sources.storage import Folder

_DATASET_NAME = "tokens"

# The encoder looks up each distinct word once per chunk, so larger chunks are more efficient.
_CHUNK_BYTES = 4 << 20
_IDS_PER_READ = 1 << 22


def write_tokens(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    layout: Layout = Layout(),
    remembered_words: int = WORD_CACHE_SIZE,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write all token IDs to ``folder``.

    IDs are stored in two bytes if the vocabulary fits. Null text is treated as empty and yields only
    ``end_id``. Every row is written, including duplicates; rows with the same ``doc_id`` are ordered by
    text hash, and a null ``doc_id`` sorts last. Other columns are ignored, and empty input gives an empty
    store. ``remembered_words`` is the word cache size, which trades memory for speed without affecting the IDs.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16:
        layout = replace(layout, id_bytes=min(layout.id_bytes, 2))
    version = folder.next_version(_DATASET_NAME)
    files_uri = (version / "files").uri()
    # Workers cache broadcast values while the job runs, so tasks can reuse the encoder and its word cache.
    worker_state = folder.spark.sparkContext.broadcast({"definition": definition})

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches, _CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        if "encoder" not in (state := worker_state.value):
            state["encoder"] = Encoder(state["definition"], remembered_words)
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.ids"
        with TokenWriter(f"{files_uri}/{file_name}", layout) as writer:
            for chunk in chain([first_chunk], chunks):
                encoded = state["encoder"].encode(chunk["text"])
                ends = encoded.offsets.to_numpy()[1:]
                sizes = np.diff(ends, prepend=0).astype(np.int64) + 1
                range_cols = {
                    "offset": writer.count + sizes_to_offsets(sizes)[:-1],
                    "n_tokens": sizes,
                }
                writer.append(np.insert(encoded.values.to_numpy(), ends, end_id))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "file": pa.repeat(file_name, len(chunk)),
                        **range_cols,
                    }
                )

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = StructType(
        [
            texts.schema["doc_id"],
            *StructType.fromDDL("file string, offset bigint, n_tokens bigint"),
        ]
    )
    index = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, schema)
    )
    index.write.parquet((version / "documents").path)


def document_index(folder: Folder) -> DataFrame:
    """Return each document's global ``start`` offset, ``n_tokens``, ``file`` and ``offset`` within that file."""
    version = folder.current_version(_DATASET_NAME, "documents/_SUCCESS")
    if not version:
        raise FileNotFoundError(f"{folder.path} holds no complete token store")
    index = folder.spark.read.parquet((version / "documents").path)
    # One row per write task, so this stays small regardless of corpus size.
    file_totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_starts = file_totals.select(
        "file",
        (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("first"),
    )
    return index.join(file_starts, "file").select(
        "doc_id",
        (F.col("first") + F.col("offset")).alias("start"),
        "n_tokens",
        F.concat(F.lit(f"{(version / 'files').uri()}/"), "file").alias("file"),
        "offset",
    )


def read_tokens(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for any subset of ``document_index`` rows."""

    def build_ids_column(ids_per_doc: list[np.ndarray]) -> pa.Array:
        return to_list_array(
            np.concatenate(ids_per_doc).astype(np.int64),
            sizes_to_offsets([len(ids) for ids in ids_per_doc]),
        )

    return _read_token_ranges(index, build_ids_column, "ids array<bigint>")


def read_checksums(index: DataFrame) -> DataFrame:
    """Like ``read_tokens``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
    return _read_token_ranges(
        index,
        lambda ids_per_doc: pa.array(map(zlib.crc32, ids_per_doc), pa.int64()),
        "ids_crc32 bigint",
    )


def _read_token_ranges(
    index: DataFrame,
    build_column: Callable[[list[np.ndarray]], pa.Array],
    column_ddl: str,
) -> DataFrame:
    base_schema = index.select("doc_id", "start", "n_tokens").schema
    schema = StructType([*base_schema, *StructType.fromDDL(column_ddl)])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, sizes = (
                batch[name].to_pylist() for name in ("file", "offset", "n_tokens")
            )
            for file, file_rows in groupby(range(len(batch)), files.__getitem__):
                with TokenReader(file) as reader:
                    for _, bucket_rows in groupby(
                        file_rows, lambda row: offsets[row] // _IDS_PER_READ
                    ):
                        bucket_rows = list(bucket_rows)
                        column = build_column(
                            [
                                reader.read(offsets[row], sizes[row])
                                for row in bucket_rows
                            ]
                        )
                        yield batch.select(base_schema.names).take(
                            bucket_rows
                        ).append_column(schema.names[-1], column)

    # The index is tiny compared with the token data, so set the partition count to stop AQE coalescing by size.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = F.floor(F.col("offset") / _IDS_PER_READ)
    return (
        index.repartition(num_partitions, "file", offset_bucket)
        .sortWithinPartitions("start")
        .mapInArrow(read_partition, schema)
    )
