"""Logistic context mixing over byte event counts.

An event is a byte and the ``ORDER`` bytes preceding it, packed into one integer with the oldest byte
in the least significant position. Its eight bits are predicted sequentially. For each context order,
a hash table of bit counts gives a prediction. The log odds are mixed using weights selected by two
gates: one on the state of the longest observed context, and one on the byte's position in its word.
An adaptive probability map refines the result. The weights and the map are trained online.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from spendlens.llm.arrays import sizes_to_offsets, concat_ranges, mix_hash64
from spendlens.llm.words import Words, eight_byte_windows

ORDER = 5
_ORDERS = np.arange(ORDER + 1)

# Contexts of at least this many bytes are counted per shard. Shorter ones share one fixed-size table.
SHARD_ORDER = 3
SHARED_SLOTS = 1 << 21

_SPACE, _END = ord(" "), ord("\n")
_INITIAL_CONTEXT = int.from_bytes(bytes([_END] * ORDER))

# Additive smoothing pseudo-count for both bit values.
_PRIOR = 0.3
# Context counts are quantized into this many levels on a base-4 log scale.
_SUPPORT_LEVELS = 6
_STATES = 2 * _SUPPORT_LEVELS
# Interpolation knots of the adaptive probability map, in log odds.
_KNOTS = np.arange(-16.0, 17.0)
_BATCH_EVENTS = 128
_WEIGHT_RATE, _MAP_RATE = 0.03, 0.02


def byte_events(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the events and per-text offsets, appending a space to each word and an end marker to each text."""
    sizes = words.ends - words.starts + 1
    word_offsets = sizes_to_offsets(sizes)
    text_bytes = words.data[concat_ranges(words.starts, sizes)]
    text_bytes[word_offsets[1:] - 1] = _SPACE
    text_offsets = word_offsets[words.offsets]
    padded = np.pad(np.insert(text_bytes, text_offsets[1:], _END), (ORDER, 7 - ORDER))
    events = (eight_byte_windows(padded) & np.uint64(256 ** (ORDER + 1) - 1)).view(
        np.int64
    )
    offsets = text_offsets + np.arange(len(text_offsets))
    for position in range(ORDER):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        prev_text_mask = 256 ** (ORDER - position) - 1
        events[indices] = (
            events[indices] & ~prev_text_mask | _INITIAL_CONTEXT & prev_text_mask
        )
    return events, offsets


def event_bits(events: np.ndarray) -> np.ndarray:
    """Return the eight bits of each event's byte, most significant first."""
    return np.unpackbits((events >> 8 * ORDER).astype(np.uint8)[:, None], axis=1)


def byte_positions_in_word(events: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each event's byte in its word, capped at ``ORDER``."""
    prev_bytes = events[:, None] >> 8 * np.arange(ORDER - 1, -1, -1) & 255
    return np.logical_and.accumulate(
        (prev_bytes != _SPACE) & (prev_bytes != _END), axis=1
    ).sum(axis=1)


def context_hashes(events: np.ndarray, order: int) -> np.ndarray:
    """Hash the context of each bit: the preceding ``order`` bytes and the earlier bits of its own byte."""
    context = (events % 256**ORDER) >> 8 * (ORDER - order)
    prefix_bits = ((events >> 8 * ORDER) + 256)[:, None] >> np.arange(8, 0, -1)
    return mix_hash64(
        (context[:, None] << 8 | prefix_bits).view(np.uint64), order
    ).view(np.int64)


def code_lengths(
    events: np.ndarray, counts: np.ndarray, shared_counts: np.ndarray
) -> np.ndarray:
    """Train on one shard's events, weighted by ``counts``, and return each event's code length in bits.

    The shard must contain all events for its high-order contexts. ``shared_counts`` holds the total
    bit count and the count of ones for each low-order context slot. Training uses leave-one-out
    counts, so the mixer's inputs match those it will get on unseen text.
    """
    bits = event_bits(events)
    positions = byte_positions_in_word(events)
    totals, ones = np.empty((2, *bits.shape, ORDER + 1))
    for order in range(ORDER + 1):
        totals[..., order], ones[..., order] = _bit_counts(
            events, counts, bits, order, shared_counts
        )
    mixer = Mixer()
    train_indices = np.flatnonzero(counts)
    shuffled_indices = train_indices[
        np.argsort(mix_hash64(events[train_indices].view(np.uint64)))
    ]
    for start in range(0, len(shuffled_indices), _BATCH_EVENTS):
        batch = shuffled_indices[start : start + _BATCH_EVENTS]
        mixer.learn(
            totals[batch] - 1,
            ones[batch] - bits[batch, :, None],
            positions[batch],
            bits[batch],
            counts[batch, None],
        )
    batches = np.array_split(np.arange(len(events)), len(events) // _BATCH_EVENTS + 1)
    log_odds = np.concatenate(
        [
            mixer.predict(totals[batch], ones[batch], positions[batch])
            for batch in batches
        ]
    )
    return np.logaddexp(0, np.where(bits, -log_odds, log_odds)).sum(axis=1) / np.log(2)


def _bit_counts(
    events: np.ndarray,
    counts: np.ndarray,
    bits: np.ndarray,
    order: int,
    shared_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    hashes = context_hashes(events, order)
    if order < SHARD_ORDER:
        slots, (totals, ones) = hashes % SHARED_SLOTS, shared_counts
    else:
        slots = pd.factorize(hashes.ravel())[0].reshape(hashes.shape)
        totals = np.bincount(slots.ravel(), np.repeat(counts, 8))
        ones = np.bincount(slots.ravel(), (counts[:, None] * bits).ravel())
    return totals[slots], ones[slots]


class Mixer:
    """Gated mixing weights and an adaptive probability map, both trained with AdaGrad on log loss.

    The inputs are the total bit counts and the counts of ones, indexed by event, bit and context order,
    and the events' ``byte_positions_in_word``. Each order's weight is the sum of the two weights
    selected by the gates.
    """

    def __init__(self):
        order_gaps = _ORDERS[:, None] - _ORDERS
        backoff_weights = np.where(
            order_gaps >= 0, 0.6 * 0.4 ** np.abs(order_gaps), 0.0
        )
        self._by_longest = _AdaGradParameters(
            np.repeat(backoff_weights, _STATES, axis=0).ravel(), _WEIGHT_RATE
        )
        self._by_place = _AdaGradParameters(
            np.zeros_like(self._by_longest.values), _WEIGHT_RATE
        )
        self._map = _AdaGradParameters(np.zeros(len(_KNOTS)), _MAP_RATE)

    def predict(
        self, totals: np.ndarray, ones: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log odds that each bit is one."""
        return self._refined(
            self._mixed(
                _log_odds(totals, ones), *_gate_indices(totals, ones, positions)
            )
        )

    def learn(
        self,
        totals: np.ndarray,
        ones: np.ndarray,
        positions: np.ndarray,
        bits: np.ndarray,
        times: np.ndarray,
    ) -> None:
        """Take one gradient step on the target ``bits``, weighted by their occurrence counts ``times``."""
        inputs = _log_odds(totals, ones)
        gates = _gate_indices(totals, ones, positions)
        mixed = self._mixed(inputs, *gates)
        error, refined_error = (
            times * (_sigmoid(x) - bits) for x in (mixed, self._refined(mixed))
        )
        gradients = error[..., None] * inputs
        for weights, indices in zip((self._by_longest, self._by_place), gates):
            weights.step(indices, gradients)
        fraction, knot = np.modf(np.clip(mixed - _KNOTS[0], 0, len(_KNOTS) - 1.001))
        self._map.step(
            np.stack([knot, knot + 1]).astype(int),
            np.stack([1 - fraction, fraction]) * refined_error,
        )

    def _mixed(
        self, inputs: np.ndarray, longest_gate: np.ndarray, position_gate: np.ndarray
    ) -> np.ndarray:
        return np.einsum(
            "...o,...o",
            self._by_longest.values[longest_gate]
            + self._by_place.values[position_gate],
            inputs,
        )

    def _refined(self, mixed: np.ndarray) -> np.ndarray:
        return mixed + np.interp(mixed, _KNOTS, self._map.values)


class _AdaGradParameters:
    """A parameter array with per-parameter AdaGrad learning rates."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values = values
        self._rate = rate
        self._squares = np.ones_like(values)

    def step(self, indices: np.ndarray, sample_gradients: np.ndarray) -> None:
        gradient = np.bincount(
            indices.ravel(), sample_gradients.ravel(), self.values.size
        ).reshape(self.values.shape)
        self._squares += gradient**2
        self.values -= self._rate * gradient / np.sqrt(self._squares)


def _gate_indices(
    totals: np.ndarray, ones: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each input's index into each of the two weight sets.

    A context's state combines its quantized count with whether both bit values were observed. The first
    gate uses the longest observed context and its state. The second uses the input's own state and the
    position in the word, which identifies the contexts that extend into the previous word.
    """
    states = np.minimum((np.frexp(totals)[1] + 1) >> 1, _SUPPORT_LEVELS - 1) * 2 + (
        (ones > 0) & (ones < totals)
    )
    longest_order = np.maximum((totals > 0).sum(axis=-1, keepdims=True) - 1, 0)
    longest_gate = longest_order * _STATES + np.take_along_axis(
        states, longest_order, axis=-1
    )
    position_gate = positions[:, None, None] * _STATES + states
    return longest_gate * len(_ORDERS) + _ORDERS, position_gate * len(_ORDERS) + _ORDERS


def _log_odds(totals: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PRIOR) / (totals - ones + _PRIOR))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
