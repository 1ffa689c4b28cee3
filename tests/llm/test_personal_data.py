"""Test the PII patterns and semi-Markov CRF. All names, numbers, addresses and credentials are fake test data."""

import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import personal_data, semi_crf
from spendlens.llm.pii_examples import generate_synthetic_examples
from spendlens.llm.pii_patterns import Span, find_pattern_spans
from spendlens.llm.span_features import FEATURES, Tokens
from tests.llm.support import documents, edge_case_rows, sort_rows, generate_text
from tests.support import apply_column_function


def sentences(seed):
    return " ".join(
        f"{generate_text(6, f'{seed} {i}').capitalize()}." for i in range(6)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.fit_tagger(
        documents(spark, [*enumerate(map(sentences, range(300))), *edge_case_rows()])
    )


def reference_matches(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19
            and passes_luhn(get_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, check) in rules.items()
        for m in re.finditer(regex, text)
        if check(m[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(9), set()
    fragments = [
        "a",
        "@",
        "@b.c",
        "_",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "é",
        "٣",
        "0",
        "1.",
        "2.3",
        "256",
        "0255",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices([*fragments, "4242", "4242"], k=rng.randrange(14)))
        assert find_pattern_spans(text) == reference_matches(text), text
        seen_kinds |= {span.kind for span in find_pattern_spans(text)}
    assert len(seen_kinds) == 4
    assert find_pattern_spans("7" * 500_000 + ".1.1.1 " + "a" * 500_000 + " @") == []


def enumerate_segmentations(model, text):
    """Return a (score, entity spans) pair for every possible segmentation of the text."""
    tokens = Tokens(pa.array([text]))
    edge_scores = model.edge_scores(tokens.token_features(model.vocabulary))

    def segment_from(first):
        if first == len(tokens):
            return [(0.0, [])]
        segmentations = segment_from(first + 1)
        for last in range(first, min(first + model.max_tokens, len(tokens))):
            span = np.array([first]), np.array([last])
            offsets = [int(boundary[0]) for boundary in tokens.code_points(*span)]
            for kind, score in zip(
                model.kinds, model.span_scores(tokens, edge_scores, *span)[0]
            ):
                segmentations += [
                    (score + rest, [Span(kind, *offsets), *spans])
                    for rest, spans in segment_from(last + 1)
                ]
        return segmentations

    return segment_from(0)


@pytest.mark.parametrize("seed", range(5))
def test_best_segmentation_and_gradient_match_exhaustive_enumeration(seed, monkeypatch):
    monkeypatch.setattr(semi_crf, "_WINDOW_TOKENS", 1 + 2 * seed)
    rng = np.random.default_rng(seed)
    texts = ["Né 12-x 7", "", "a@b"]
    model = semi_crf.SemiCRF(
        ("p", "q"),
        Tokens(pa.array(["x a"])).hashes,
        rng.normal(0, 0.4, (FEATURES, 2)),
        3,
    )
    assert model.tag(pa.array(texts)) == [
        max(enumerate_segmentations(model, text))[1] for text in texts
    ]

    examples = list(zip(texts, [[Span("q", 3, 7)], [], [Span("p", 0, 1)]]))

    def compute_loss(weights):
        enumerated = [
            (enumerate_segmentations(replace(model, weights=weights), text), gold)
            for text, gold in examples
        ]
        return sum(
            np.logaddexp.reduce([score for score, _ in candidates])
            - next(score for score, spans in candidates if spans == gold)
            for candidates, gold in enumerated
        )

    delta = 1e-6 * rng.normal(size=model.weights.shape)
    slope = (semi_crf.loss_gradient(model, examples) * delta).sum()
    assert (
        compute_loss(model.weights + delta) - compute_loss(model.weights - delta)
    ) / 2 == pytest.approx(slope, rel=1e-4)


def test_held_out_entities_are_tagged_with_correct_boundaries_and_kinds(tagger):
    examples = generate_synthetic_examples(
        [sentences(-seed) for seed in range(1, 200)], 600, seed=99
    )
    tagged = tagger.tag(pa.array([text for text, _ in examples]))
    predicted = {(i, span) for i, spans in enumerate(tagged) for span in spans}
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("kind", "cue", "value"),
    [
        ("name", "Dr. ", "Ana Maria Lopes"),
        ("name", "my name is ", "Jean-Luc de Varnier"),
        ("secret", "api_key=", "sk-demo-4fQ9zLm2Xc7Rt1Vb8Nw3Ka"),
        ("secret", "token: ", "aB3dE9xQ1mZp.Kq7Lw2Rt5Y_u8Hn4Vc6/Zx9Pm2W"),
        ("address", "", "1200 North Old Mill Pond Road, Suite 310"),
    ],
)
def test_multi_token_entities_are_tagged_as_one_span(tagger, kind, cue, value):
    text = f"{generate_text(5, 1)} {cue}{value} {generate_text(5, 2)}"
    assert tagger.tag(pa.array([text])) == [
        [Span(kind, text.index(value), text.index(value) + len(value))]
    ]


def test_span_can_be_longer_than_training_examples_of_its_kind():
    model = semi_crf.fit_semi_crf([("key x1 here", [Span("secret", 4, 6)])] * 8)
    text = pa.array([" ".join(["x1"] * model.max_tokens)])
    *_, length_feature = Tokens(text).span_features(0, model.max_tokens - 1)
    model.weights[length_feature] += 200
    assert model.tag(text) == [[Span("secret", 0, 3 * model.max_tokens - 1)]]


def test_tagger_supplements_pattern_matches_in_every_chunk_and_ignores_clean_text(
    spark, tagger
):
    text = "🎁 write to ana@example.org or Dr. Ana Lopes on 415-555-0134 from 10.0.0.1 today"
    expected = [
        ("email", 11, 26, True),
        ("name", 34, 43, False),
        ("phone", 47, 59, False),
        ("ip", 65, 73, True),
    ]
    filler = generate_text(200_000, 3) + " "
    rows = [
        (1, filler + text),
        (1, text),
        (1, text),
        (2, "Version 3.2.1 of 2019. The End"),
        *edge_case_rows(),
    ]
    actual = personal_data.find_personal_data(
        documents(spark, rows).coalesce(1), tagger
    ).collect()
    shifted = [
        (kind, start + len(filler), end + len(filler), by_pattern)
        for kind, start, end, by_pattern in expected
    ]
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sort_rows(
        [
            (1, shifted),
            (1, expected),
            (1, expected),
            *[(doc_id, []) for doc_id, _ in rows[3:]],
        ]
    )


def test_masking_replaces_overlapping_spans_once(spark, tagger):
    texts = [
        "to 10.0.0.1@example.org and password=3fa9c2d47be1058a6c now",
        "clean",
        "",
        None,
    ]
    masked = apply_column_function(
        spark, lambda text: personal_data.mask_personal_data(text, tagger), texts
    )
    assert masked == ["to [EMAIL] and password=[SECRET] now", *texts[1:]]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert personal_data.find_personal_data(
        empty_df, personal_data.fit_tagger(empty_df, examples=50)
    ).isEmpty()
