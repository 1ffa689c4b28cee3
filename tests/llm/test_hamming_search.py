"""Test multi-index hashing against brute-force Hamming search."""

import random

import numpy as np
import pytest

from spendlens.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from tests.llm.support import documents, sort_rows
from tests.support import apply_column_function

SCHEMA = "id bigint, code binary"


@pytest.mark.parametrize(
    ("count", "width", "k"),
    [(1, 1, 3), (7, 2, 10), (500, 1, 5), (3000, 8, 10), (400, 17, 1)],
)
def test_index_finds_nearest_codes_and_breaks_ties_by_row_order(count, width, k):
    rng = np.random.default_rng(count)
    codes = rng.integers(0, 256, (count, width), np.uint8)
    codes[::3] = codes[0]
    queries = np.vstack(
        [codes[:20], ~codes[:1], rng.integers(0, 256, (20, width), np.uint8)]
    )
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    query_indices, neighbor_indices, neighbor_distances = MultiIndex(codes, k).search(
        queries
    )
    assert neighbor_indices.tolist() == nearest.ravel().tolist()
    assert (
        neighbor_distances.tolist()
        == distances[query_indices, neighbor_indices].tolist()
    )


def test_search_verifies_few_candidates_when_neighbors_are_close():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (2000, 8), np.uint8).repeat(10, axis=0)
    codes ^= np.packbits(rng.random((20_000, 64)) < 0.03, axis=1)
    index = MultiIndex(codes, 5)
    index.search(codes[:100])
    assert index.verified < 0.01 * 100 * len(codes)


def test_sharded_search_matches_brute_force(spark):
    rng = random.Random(7)
    valid_rows = [
        (n, rng.choice([b"\xff\x00\x00", b"\xff", rng.randbytes(3), rng.randbytes(3)]))
        for n in range(400)
    ]
    codes_df = documents(
        spark, [*valid_rows, *valid_rows[:30], (None, b"\xff"), (500, None)], SCHEMA
    )
    neighbors_df = nearest_codes(
        codes_df.filter("id % 10 = 0"), codes_df, k=4, shard_codes=30, block_queries=15
    )
    int_codes = {row_id: int.from_bytes(code, "little") for row_id, code in valid_rows}
    expected = [
        (query, rank, row_id, distance)
        for query in range(0, 400, 10)
        for rank, (distance, row_id) in enumerate(
            sorted(
                ((int_codes[query] ^ code).bit_count(), row_id)
                for row_id, code in int_codes.items()
            )[:4],
            start=1,
        )
    ]
    assert sort_rows(neighbors_df.collect()) == sort_rows(expected)


def test_empty_queries_or_codes_return_no_rows(spark):
    codes_df = documents(spark, [(1, b"a")], SCHEMA)
    empty_df = documents(spark, [], SCHEMA)
    assert (
        nearest_codes(codes_df, empty_df).isEmpty()
        and nearest_codes(empty_df, codes_df).isEmpty()
    )


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -3.0, 5.0],
        [1.0] * 4096,
        [],
        None,
    ]
    assert apply_column_function(spark, sign_code, vectors, "array<float>") == [
        b"\x86\x80",
        b"\xff" * 512,
        None,
        None,
    ]
