"""Exact nearest neighbor search over binary codes using incremental multi-index hashing.

Each code is split into m segments, with one hash table per segment. Two codes within distance m * r + a
differ by at most r bits in one of the first a + 1 segments, or by fewer in one of the others. Increasing
one segment's radius at a time therefore extends the search radius by one per step, and a query stops
as soon as its k-th verified distance is within that radius (Norouzi, Punjani and Fleet, 2014).

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one
shard and searches it for one block, and the per-shard results are merged. Neither input is broadcast or
collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import sizes_to_offsets, concat_ranges
from spendlens.operators.grouping import top_n_per_group
from spendlens.sources.storage import materialize

# Maximum number of candidates that a task verifies at once, in the worst case where every code is a candidate.
_CANDIDATE_BATCH_SIZE = 1 << 21


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per element, set if positive and not NaN. Null or empty vectors yield null."""

    def to_hex_digit(start: Column) -> Column:
        is_set = [
            F.nanvl(F.get(vector, start + offset), F.lit(0.0)) > 0
            for offset in range(4)
        ]
        return F.hex(
            sum(
                F.when(bit, 8 >> offset).otherwise(0)
                for offset, bit in enumerate(is_set)
            )
        )

    starts = F.sequence(
        F.lit(0), (F.ceil(F.size(vector) / 8) * 8 - 4).cast("int"), F.lit(4)
    )
    return F.when(
        F.size(vector) > 0, F.unhex(F.array_join(F.transform(starts, to_hex_digit), ""))
    )


def nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    shard_codes: int = 1 << 20,
    block_queries: int = 1 << 14,
) -> DataFrame:
    """Find the ``k`` nearest rows of ``codes`` for each query. Both inputs need an ``id`` and a binary ``code``.

    The result has ``query_id``, a 1-based ``rank``, ``neighbor_id`` and the Hamming ``distance``. Ties are
    broken by the smaller id, and self-matches are included. If there are fewer than ``k`` codes, all are
    returned. Shorter codes are zero-padded. Rows with a null id or code are dropped, rows are deduplicated
    on ``(id, code)`` so an id with two codes counts as two rows, and other columns are ignored.
    """
    queries, codes = (
        materialize(df.select("id", "code").dropna().distinct())
        for df in (queries, codes)
    )
    (n_queries, query_bytes), (n_codes, code_bytes) = (
        df.agg(F.count("*"), F.max(F.length("code"))).first() for df in (queries, codes)
    )
    width = max(query_bytes or 1, code_bytes or 1)
    n_shards = max(
        math.ceil(n_codes / shard_codes),
        codes.sparkSession.sparkContext.defaultParallelism,
    )
    n_blocks = n_queries // block_queries + 1

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("code", "ascending")])
        query_rows, code_rows, distances = MultiIndex(
            _to_byte_matrix(shard["code"], width), k
        ).search(_to_byte_matrix(block["code"], width))
        query_table = (
            block.select(["id", "code"])
            .take(query_rows)
            .rename_columns(["query_id", "code"])
        )
        return query_table.append_column(
            "neighbor_id", shard["id"].take(code_rows)
        ).append_column("distance", [distances])

    query_type, id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, codes)
    )
    shard_results = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("shard", "block")
        .cogroup(
            _partition_and_replicate(
                codes, "shard", n_shards, "block", n_blocks
            ).groupBy("shard", "block")
        )
        .applyInArrow(
            search_shard,
            f"query_id {query_type}, code binary, neighbor_id {id_type}, distance bigint",
        )
    )
    top_k = top_n_per_group(
        shard_results, ["query_id", "code"], ["distance", "neighbor_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "neighbor_id", "distance")


class MultiIndex:
    """Per-segment hash tables for ``k``-nearest-neighbor search over codes given as rows of bytes."""

    def __init__(self, codes: np.ndarray, k: int):
        self._rows = _first_k_per_code(codes, k)
        self._codes = _to_uint64_words(codes[self._rows])
        self._k = min(k, len(self._rows))
        self._bits = 8 * codes.shape[1]
        # Segments of about log2(n) bits give about one code per bucket.
        n_segments = math.ceil(self._bits / max(len(self._rows).bit_length(), 4))
        self._segments = np.array_split(np.arange(self._bits), n_segments)
        self._tables = []
        for segment, values in zip(
            self._segments, self._segment_values(codes[self._rows])
        ):
            sizes = np.bincount(values, minlength=1 << len(segment))
            popcounts = np.bitwise_count(np.arange(len(sizes)))
            flip_masks = [
                np.flatnonzero(popcounts == radius)
                for radius in range(len(segment) + 2)
            ]
            self._tables.append(
                (np.argsort(values), sizes_to_offsets(sizes), sizes, flip_masks)
            )
        self.verified = 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query row indices, neighbor row indices and distances. Ties are broken by the lower row index."""
        if not self._k or not len(queries):
            return (np.zeros(0, np.int64),) * 3
        batch_size = max(_CANDIDATE_BATCH_SIZE // len(self._rows), 1)
        top_k = np.concatenate(
            [
                self._nearest(queries[start : start + batch_size])
                for start in range(0, len(queries), batch_size)
            ]
        )
        distances, neighbors = np.divmod(top_k.ravel(), len(self._rows))
        return (
            np.repeat(np.arange(len(queries)), self._k),
            self._rows[neighbors],
            distances,
        )

    def _nearest(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's ``k`` smallest sort keys, encoded as ``distance * n_codes + row``."""
        n_codes = len(self._rows)
        query_words = _to_uint64_words(queries)
        segment_values = self._segment_values(queries)
        sentinel = (self._bits + 1) * n_codes
        top_k = np.tile(sentinel + np.arange(self._k), (len(queries), 1))
        for search_radius in range(self._bits + 1):
            active_queries = np.flatnonzero(top_k[:, -1] // n_codes >= search_radius)
            if not len(active_queries):
                break
            segment_radius, segment = divmod(search_radius, len(self._segments))
            members, starts, sizes, flip_masks = self._tables[segment]
            buckets = (
                segment_values[segment][active_queries, None]
                ^ flip_masks[segment_radius]
            )
            query_rows = np.repeat(active_queries, sizes[buckets].sum(axis=1))
            candidates = members[
                concat_ranges(starts[buckets].ravel(), sizes[buckets].ravel())
            ]
            self.verified += len(candidates)
            sort_keys = (
                np.bitwise_count(self._codes[candidates] ^ query_words[query_rows]).sum(
                    axis=1, dtype=np.int64
                )
                * n_codes
                + candidates
            )
            is_better = sort_keys < top_k[query_rows, -1]
            top_k = _merge_top_k(
                top_k, query_rows[is_better], sort_keys[is_better], sentinel + self._k
            )
        return top_k

    def _segment_values(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(position: int) -> np.ndarray:
            return (codes[:, position // 8] >> position % 8 & 1).astype(np.int64)

        return [
            sum(
                get_bit(int(position)) << shift
                for shift, position in enumerate(segment)
            )
            for segment in self._segments
        ]


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row to a hash partition and replicate it for every partition of the other input."""
    partition_id = F.pmod(F.xxhash64("id", "code"), F.lit(n_partitions)).cast("int")
    return df.withColumn(partition_col, partition_id).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _to_byte_matrix(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.array(codes.to_pylist(), f"S{width}").view(np.uint8).reshape(-1, width)


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(
        np.uint64
    )


def _first_k_per_code(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` rows per distinct code. Later duplicates can never be in a top ``k``."""
    values = np.ascontiguousarray(codes).view(f"S{codes.shape[1]}").ravel()
    order = np.argsort(values, kind="stable")
    return np.sort(
        order[np.arange(len(order)) - np.searchsorted(values[order], values[order]) < k]
    )


def _merge_top_k(
    top_k: np.ndarray, rows: np.ndarray, values: np.ndarray, upper_bound: int
) -> np.ndarray:
    """Merge ``values``, all below ``upper_bound``, into their ``rows`` of ``top_k``, keeping the smallest distinct ones."""
    row_offsets = np.arange(len(top_k))[:, None] * upper_bound
    merged = np.unique(
        np.concatenate([(top_k + row_offsets).ravel(), rows * upper_bound + values])
    )
    return (
        merged[np.searchsorted(merged, row_offsets) + np.arange(top_k.shape[1])]
        - row_offsets
    )
