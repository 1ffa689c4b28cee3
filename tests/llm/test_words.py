"""Tests for vectorised tokenization, using a regular expression as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import frames
from spendlens.llm.words import LETTER_OR_DIGIT, NOT_SPACE, split_words
from tests.llm.support import documents, words_of

TEXTS = st.lists(
    st.none() | st.text("aAZ0_.é🎁\0\xa0 \t\n\x0b", max_size=40), max_size=6
)


@pytest.mark.parametrize("character", [NOT_SPACE, LETTER_OR_DIGIT])
@given(texts=TEXTS)
@settings(deadline=None)
def test_split_words_on_sliced_array_matches_regex_without_hash_collisions(
    character, texts
):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:], character)
    expected = [words_of(text, f"{character}+") for text in texts]
    decoded = [word.decode() for word in words.strings().to_pylist()]
    assert words.counts.tolist() == list(map(len, expected))
    assert decoded == sum(expected, [])
    assert (
        len(set(decoded))
        == len(set(words.hashes()))
        == len(set(zip(decoded, words.hashes())))
    )


def test_iter_chunks_preserves_rows_and_approximates_target_size():
    texts = ["a" * (97 * i % 3000) for i in range(200)] + [None] * 100
    chunks = [
        chunk["text"].to_pylist()
        for chunk in frames.iter_chunks([pa.record_batch({"text": texts})], 10_000)
    ]
    assert sum(chunks, []) == texts
    assert (
        max(len("".join(filter(None, chunk))) for chunk in chunks) < 13_000
        and max(map(len, chunks)) <= 40
    )


def test_sum_by_key_is_correct_when_task_exceeds_key_buffer_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "_HELD_KEYS", 4)
    df = documents(spark, [(i % 10, "x" * 300_000) for i in range(40)]).coalesce(1)
    sums_df = frames.sum_by_key(
        df, lambda chunk: [{"key": chunk["doc_id"], "rows": [1] * len(chunk)}], "rows"
    )
    assert dict(sums_df.collect()) == dict.fromkeys(range(10), 4)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        frames.bounded_sample(
            spark.range(0, 5000, 1, num_partitions), "id", 50
        ).collect()
        for num_partitions in (1, 7)
    )
    assert len(first) == 50 and first == second
