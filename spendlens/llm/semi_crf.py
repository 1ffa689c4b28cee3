"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A text is segmented into single non-entity tokens, which score 0, and entity spans of bounded length.
Each span is scored per entity kind from its boundary, token and span-level features. Training sums
over all segmentations with dynamic programming, and tagging finds the best one with Viterbi decoding.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from spendlens.llm.arrays import (
    distinct,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from spendlens.llm.pii_patterns import Span
from spendlens.llm.span_features import FEATURES, MAX_WORDS, SPAN_TEMPLATES, Tokens

Example = tuple[str, Sequence[Span]]
Edges = tuple[np.ndarray, np.ndarray]

# Spans are scored in windows of this many start tokens, regardless of text length.
_WINDOW_TOKENS = 8192

_BATCH_SIZE = 24
_LEARNING_RATE = 1.0
_MIN_WORD_COUNT = 4

# Initial log odds of a span. Applied again if no training example of its kind has the same whitespace and
# punctuation counts, and again if the span is longer than every such example.
_RARE = -12.0


@dataclass(frozen=True)
class SemiCRF:
    """A model with one weight per feature and entity kind. Out-of-vocabulary words share a single ID."""

    kinds: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    max_tokens: int

    def tag(self, texts: pa.Array, margin: float = 0.0) -> list[list[Span]]:
        """Return the entities in each text's best segmentation, with a penalty of ``margin`` per entity."""
        tokens = Tokens(texts)
        features = tokens.token_features(self.vocabulary)
        candidates = [
            self._gaining(tokens, features, start, margin)
            for start in range(0, len(tokens) + 1, _WINDOW_TOKENS)
        ]
        first, last, scores = map(np.concatenate, zip(*candidates))
        selected = _viterbi_decode(first, last, scores.max(axis=1, initial=0))
        first, last = first[selected], last[selected]
        entities = [[] for _ in texts]
        for text_idx, kind_scores, start, end in zip(
            tokens.text_of(first), scores[selected], *tokens.code_points(first, last)
        ):
            entities[text_idx].append(
                Span(self.kinds[kind_scores.argmax()], int(start), int(end))
            )
        return entities

    def span_scores(
        self,
        tokens: Tokens,
        edges: Edges,
        first: np.ndarray,
        last: np.ndarray,
        origin: int = 0,
    ) -> np.ndarray:
        """Score the spans from token ``first`` to ``last`` for each kind. ``edges`` start at token ``origin``."""
        start_scores, end_scores = edges
        return (
            start_scores[first - origin]
            + end_scores[last - origin]
            + self._summed(tokens.span_features(first, last))
        )

    def edge_scores(self, features: list[np.ndarray]) -> Edges:
        """Return start and end scores per token and kind, which add up to a span's total token-level score."""
        start_scores, end_scores, inside_scores = map(self._summed, features)
        start_scores += inside_scores
        prefix_sums = np.cumsum(inside_scores, axis=0, out=inside_scores)
        start_scores -= prefix_sums
        end_scores += prefix_sums
        return start_scores, end_scores

    def _summed(self, features: np.ndarray) -> np.ndarray:
        total = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            total += self.weights.take(template, axis=0)
        return total

    def _gaining(
        self, tokens: Tokens, features: list[np.ndarray], start: int, margin: float
    ) -> tuple:
        """Return the first token, last token and scores minus ``margin`` of a window's spans that exceed it."""
        edges = self.edge_scores(
            [
                role[:, start : start + _WINDOW_TOKENS + self.max_tokens]
                for role in features
            ]
        )
        first, last = self._promising(edges, margin)
        is_valid = (first < _WINDOW_TOKENS) & (
            tokens.text_of(start + first) == tokens.text_of(start + last)
        )
        first = start + first[is_valid]
        last = start + last[is_valid]
        scores = self.span_scores(tokens, edges, first, last, start) - margin
        is_positive = (scores > 0).any(axis=1)
        return first[is_positive], last[is_positive], scores[is_positive]

    def _promising(self, edges: Edges, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans that could score above ``margin`` given the best span-level features for their length.

        No other span can be in the best segmentation, so pruning saves most of the work without changing the result.
        """
        length_weights, *other_weights = (
            self.weights[template] for template in SPAN_TEMPLATES
        )
        num_tokens = len(edges[0])
        candidates = [np.zeros(0, np.int64)]
        thresholds = (
            margin
            - length_weights[: min(self.max_tokens, num_tokens)]
            - sum(w.max(axis=0) for w in other_weights)
        )
        for kind in range(len(self.kinds)):
            start_scores, end_scores = (edge[:, kind].copy() for edge in edges)
            for end_offset in range(len(thresholds)):
                is_candidate = (
                    start_scores[: num_tokens - end_offset] + end_scores[end_offset:]
                    > thresholds[end_offset, kind]
                )
                candidates.append(
                    np.flatnonzero(is_candidate) * self.max_tokens + end_offset
                )
        first, end_offset = np.divmod(
            distinct(np.concatenate(candidates)), self.max_tokens
        )
        return first, first + end_offset


def fit_semi_crf(
    examples: Sequence[Example], max_tokens: int = 14, epochs: int = 4, seed: int = 0
) -> SemiCRF:
    """Fit a model to short annotated texts by maximising the likelihood with AdaGrad.

    Entities within a text must not overlap. An entity that is longer than ``max_tokens`` tokens, or is
    not aligned to token boundaries, cannot be learned and is treated as plain text. Every kind can span
    up to ``max_tokens`` tokens, but a span longer than all examples of its kind needs more evidence.
    """
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
    word_counts = pd.Series(tokens.hashes).value_counts()
    vocabulary = (
        word_counts[word_counts >= _MIN_WORD_COUNT].index[:MAX_WORDS].to_numpy()
    )
    model = SemiCRF(kinds, vocabulary, np.zeros((FEATURES, len(kinds))), max_tokens)
    model.weights[SPAN_TEMPLATES[0]], model.weights[SPAN_TEMPLATES[1]] = (
        2 * _RARE,
        _RARE,
    )
    for kind, first, last in _iter_gold_spans(tokens, examples, max_tokens):
        length_feature, layout_feature, *_ = tokens.span_features(first, last)
        model.weights[
            SPAN_TEMPLATES[0].start : length_feature + 1, kinds.index(kind)
        ] = _RARE
        model.weights[layout_feature, kinds.index(kind)] = 0
    squared_grad_sums = np.full_like(model.weights, 0.1)
    rng = np.random.default_rng(seed)
    for _ in range(epochs if kinds else 0):
        for batch in np.array_split(
            rng.permutation(len(examples)), len(examples) // _BATCH_SIZE + 1
        ):
            gradient = loss_gradient(model, [examples[i] for i in batch])
            rows = np.flatnonzero(gradient.any(axis=1))
            squared_grad_sums[rows] += gradient[rows] ** 2
            model.weights[rows] -= (
                _LEARNING_RATE * gradient[rows] / np.sqrt(squared_grad_sums[rows])
            )
    return model


def loss_gradient(model: SemiCRF, examples: Sequence[Example]) -> np.ndarray:
    """Return the gradient of the negative log likelihood: expected minus observed feature counts."""
    tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
    features = tokens.token_features(model.vocabulary)
    token_indices = np.arange(len(tokens))
    text_indices = offsets_to_parent_indices(tokens.offsets)
    max_lengths = np.minimum(
        tokens.offsets[text_indices + 1] - token_indices, model.max_tokens
    )
    first = np.repeat(token_indices, max_lengths)
    last = concat_ranges(token_indices, max_lengths)
    start_positions = first - tokens.offsets[text_indices[first]]
    scores = model.span_scores(tokens, model.edge_scores(features), first, last)
    span_grad = _marginals(
        scores, text_indices[first], start_positions, last - first + 1
    )

    span_offsets = sizes_to_offsets(max_lengths)
    for kind, gold_first, gold_last in _iter_gold_spans(
        tokens, examples, model.max_tokens
    ):
        span_grad[
            span_offsets[gold_first] + gold_last - gold_first, model.kinds.index(kind)
        ] -= 1

    start_grad, end_grad = (
        _scatter_add_rows(edge[None], span_grad, len(tokens)) for edge in (first, last)
    )
    inside_grad = np.cumsum(start_grad - end_grad, axis=0) + end_grad
    token_grad = np.concatenate(
        [
            np.tile(grad, (len(role), 1))
            for role, grad in zip(features, (start_grad, end_grad, inside_grad))
        ]
    )
    gradient = _scatter_add_rows(
        np.concatenate(features).reshape(1, -1), token_grad, FEATURES
    )
    gradient[: SPAN_TEMPLATES[-1].stop] += _scatter_add_rows(
        tokens.span_features(first, last), span_grad, SPAN_TEMPLATES[-1].stop
    )
    return gradient


def _iter_gold_spans(
    tokens: Tokens, examples: Sequence[Example], max_tokens: int
) -> Iterator[tuple[str, int, int]]:
    """Yield the kind, first token and last token of each annotated entity that can be learned."""
    token_indices = np.arange(len(tokens))
    text_indices = tokens.text_of(token_indices).tolist()
    token_by_start, token_by_end = (
        {
            position: token
            for token, position in enumerate(zip(text_indices, boundaries.tolist()))
        }
        for boundaries in tokens.code_points(token_indices, token_indices)
    )
    for text_idx, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            first = token_by_start.get((text_idx, start))
            last = token_by_end.get((text_idx, end))
            if (
                first is not None
                and last is not None
                and 0 <= last - first < max_tokens
            ):
                yield kind, first, last


def _marginals(
    scores: np.ndarray, text: np.ndarray, place: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each span and entity kind, using the forward-backward algorithm."""
    seq_len = (place + length).max(initial=0)
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    log_potentials = np.log(exp_scores.sum(axis=1)) + max_scores[:, 0]

    def compute_log_partitions(ends: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp over all segmentations of each prefix of each text."""
        max_length = length.max(initial=0)
        num_texts = text.max(initial=0) + 1
        potentials_by_end = np.full((num_texts, seq_len + 1, max_length), -np.inf)
        potentials_by_end[text, ends, max_length - length] = log_potentials
        log_sums = np.zeros((num_texts, max_length + seq_len + 1))
        for end in range(1, seq_len + 1):
            entity_log_sum = np.logaddexp.reduce(
                log_sums[:, end : end + max_length] + potentials_by_end[:, end], axis=1
            )
            log_sums[:, max_length + end] = np.logaddexp(
                log_sums[:, max_length + end - 1], entity_log_sum
            )
        return log_sums[:, max_length:]

    forward = compute_log_partitions(place + length)
    backward = compute_log_partitions(seq_len - place)
    context_scores = (
        forward[text, place]
        + backward[text, seq_len - place - length]
        - forward[text, seq_len]
    )
    return exp_scores * np.exp(max_scores + context_scores[:, None])


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add ``rows`` into a matrix of ``size`` rows, adding row ``i`` at every index in ``indices[:, i]``."""
    return np.stack(
        [
            sum(np.bincount(idx, column, size) for idx in indices)
            for column in rows.T.copy()
        ],
        axis=1,
    )


def _viterbi_decode(
    first: np.ndarray, last: np.ndarray, scores: np.ndarray
) -> list[int]:
    """Return the indices of the non-overlapping spans with the highest total score, from left to right."""
    candidates = np.flatnonzero(scores > 0)
    order = candidates[np.argsort(last[candidates], kind="stable")].tolist()
    sorted_ends = last[order].tolist()
    predecessors = [bisect_left(sorted_ends, first[span]) for span in order]
    best_scores = [0.0]
    for span, predecessor in zip(order, predecessors):
        best_scores.append(
            max(best_scores[-1], best_scores[predecessor] + scores[span])
        )
    selected, i = [], len(order)
    while i:
        if best_scores[i] == best_scores[i - 1]:
            i -= 1
        else:
            selected.append(order[i - 1])
            i = predecessors[i - 1]
    return selected[::-1]
