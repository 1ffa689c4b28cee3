"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.llm.arrays import sizes_to_offsets
from spendlens.operators.grouping import estimate_size_bytes

# Bytes of text that a task processes at a time. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 256

# Number of keys that a task pre-aggregates in memory before flushing them to the shuffle.
_HELD_KEYS = 1_250_000

# Below this many bytes per core, a table tends to be a single Parquet row group.
_REPARTITION_MAX_BYTES = 2 << 20
_REPARTITION_MIN_BYTES = 1 << 18


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key from a row's ``doc_id``, ``text`` and ``extra_cols``."""
    hashes = [F.xxhash64(name, F.isnull(name)) for name in ("text", *extra_cols)]
    return F.concat_ws(":", "doc_id", *hashes).alias("key")


def with_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``document_key`` and the original row, nested in a ``doc`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_cols), F.struct("*").alias("doc"))


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores. Others are read in parallel or too small to benefit."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _REPARTITION_MIN_BYTES
        < estimate_size_bytes(docs)
        < cores * _REPARTITION_MAX_BYTES
    )
    return (
        docs.repartition(cores, "doc_id")
        if is_small and len(docs.inputFiles()) < cores
        else docs
    )


def bounded_sample(rows: DataFrame, by: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows, taking those with the lowest hashes of column ``by``."""
    uniform_hash = F.xxhash64(by, F.lit("sample")) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.where(uniform_hash < fraction)
        .orderBy(uniform_hash, *rows.columns)
        .limit(size)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``text``."""
    for batch in batches:
        # Arrow's memory pool retains freed memory, which NumPy and Python cannot reuse until it is released.
        pa.default_memory_pool().release_unused()
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )[:-1]
        chunk_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows`` and return the column dicts it yields as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for columns in func(chunk):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], added_schema: str
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes from it, as described by ``added_schema``."""
    passthrough_schema = docs.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_schema)])

    def transform_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
        yield dict(
            zip(
                schema.names,
                [*chunk.select(passthrough_schema.names).columns, *func(chunk["text"])],
            )
        )

    return map_chunks(spread(docs), transform_chunk, schema.toNullable().toDDL())


def sum_by_key(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], *sum_cols: str
) -> DataFrame:
    """Sum, by ``key``, the integer columns ``sum_cols`` that ``func`` yields for each chunk of ``rows``.

    Each task pre-aggregates its chunks (a map-side combine), so a key is shuffled about once per task.
    """

    def combine(parts: list[dict]) -> dict:
        key_indices, keys = pd.factorize(
            np.concatenate([part["key"] for part in parts])
        )
        totals = {name: np.zeros(len(keys), np.int64) for name in sum_cols}
        for name, total in totals.items():
            np.add.at(
                total, key_indices, np.concatenate([part[name] for part in parts])
            )
        return {"key": keys, **totals}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches):
            buffer += func(chunk)
            if sum(len(part["key"]) for part in buffer[1:]) > _HELD_KEYS // 2:
                buffer = [combine(buffer)]
                if len(buffer[0]["key"]) > _HELD_KEYS:
                    yield from pa.table(buffer.pop()).to_batches(1 << 16)
        if buffer:
            yield from pa.table(combine(buffer)).to_batches(1 << 16)

    partial_sums = rows.mapInArrow(
        aggregate_partition, ", ".join(f"{name} bigint" for name in ("key", *sum_cols))
    )
    return partial_sums.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
