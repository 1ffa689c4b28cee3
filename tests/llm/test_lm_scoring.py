"""Test the context-mixing model's normalization, its training data isolation and the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import context_mixing
from spendlens.llm.context_mixing import ORDER, SHARED_SLOTS, Mixer
from spendlens.llm.lm_scoring import score_documents
from spendlens.llm.words import split_words
from tests.llm.support import documents, edge_case_rows, generate_text, words_of
from tests.support import assert_same_rows, collect_as_dicts

FLUENT_TEXT = generate_text(400, "fluent")
SHUFFLED_TEXT = "".join(random.Random(1).sample(FLUENT_TEXT, len(FLUENT_TEXT)))
ROWS = [
    (-1, FLUENT_TEXT),
    (-2, SHUFFLED_TEXT),
    *[(doc_id, generate_text(200, doc_id)) for doc_id in range(30)],
    *edge_case_rows(),
]


def collect_scores(spark, rows, **options):
    return collect_as_dicts(
        score_documents(
            documents(spark, rows), F.col("doc_id") < 0, shard_events=4000, **options
        )
    )


@pytest.fixture(scope="module")
def scored(spark):
    return collect_scores(spark, ROWS)


def test_baseline_is_add_one_smoothed_unigram_model_of_training_rows(scored):
    tokenized = [
        (doc_id, (doc_id or 0) < 0, [*words_of(text), None]) for doc_id, text in ROWS
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        }
        for doc_id, held_out, tokens in tokenized
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )


def test_held_out_loss_is_near_entropy_for_fluent_text_and_much_higher_for_shuffled_text(
    scored,
):
    by_id = {row["doc_id"]: row for row in scored}
    entropy = sum(
        math.log10(4) + len(word) / 2 * math.log10(12) for word in FLUENT_TEXT.split()
    )
    assert entropy < -by_id[-1]["score"] < 1.06 * entropy
    assert by_id[-2]["bits_per_byte"] > 3 * by_id[-1]["bits_per_byte"]


def test_scores_are_independent_of_held_out_texts_and_broadcast_limit(spark, scored):
    noise = "".join(random.Random(2).choices("abcdefghij ", k=60_000))
    rescored = collect_scores(
        spark, [(-3, noise), *reversed(ROWS)], broadcast_keys=9000
    )
    assert_same_rows([row for row in rescored if row["doc_id"] != -3], scored)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    assert [
        row["bits_per_byte"] for row in collect_scores(spark, [(-1, "any text")])
    ] == [pytest.approx(8)]
    assert collect_scores(spark, []) == []


def test_byte_events_do_not_cross_document_boundaries():
    texts = ["Ab  c", None, "d", "a longer\ttext"]
    events, offsets = context_mixing.byte_events(split_words(pa.array(texts)))
    for text, doc_events in zip(texts, np.split(events, offsets[1:])):
        padded = (
            "\n" * ORDER + "".join(f"{word} " for word in words_of(text)) + "\n"
        ).encode()
        windows = [
            padded[start : start + ORDER + 1] for start in range(len(padded) - ORDER)
        ]
        assert [
            int(event).to_bytes(ORDER + 1, "little") for event in doc_events
        ] == windows


def test_next_byte_probabilities_sum_to_one():
    event_counts = Counter(
        context_mixing.byte_events(split_words(pa.array([FLUENT_TEXT])))[0].tolist()
    )
    context = event_counts.most_common(1)[0][0] % 256**ORDER
    query_events = [context + byte * 256**ORDER for byte in range(256)]
    events = np.array([*query_events, *(event_counts.keys() - set(query_events))])
    counts = np.array([event_counts[event] for event in events])
    shared = np.full((2, SHARED_SLOTS), [[4], [2]])
    bits = context_mixing.code_lengths(events, counts, shared)
    assert (2 ** -bits[:256]).sum() == pytest.approx(1)


def test_byte_positions_are_relative_to_word_start():
    events, _ = context_mixing.byte_events(split_words(pa.array(["ab lengthy", "c"])))
    assert context_mixing.byte_positions_in_word(events).tolist() == [
        0,
        1,
        2,
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "right_orders", [(1, 1), (1, 3)], ids=["everywhere", "by_place"]
)
def test_mixer_learns_to_weight_the_correct_predictor(right_orders):
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (16_000, 8))
    positions = rng.integers(0, 2, 16_000)
    ones = 9.0 * rng.integers(0, 2, (*bits.shape, ORDER + 1))
    ones[np.arange(len(bits)), :, np.take(right_orders, positions)] = 9.0 * bits
    totals, mixer = np.full(ones.shape, 9.0), Mixer()
    assert ((mixer.predict(totals, ones, positions) > 0) == bits).mean() < 0.6
    for batch in np.split(np.arange(len(bits)), 500):
        mixer.learn(
            totals[batch],
            ones[batch],
            positions[batch],
            bits[batch],
            times=np.ones((len(batch), 1)),
        )
    assert ((mixer.predict(totals, ones, positions) > 0) == bits).all()
