"""Score documents by how well a context-mixing model trained on the corpus predicts their bytes.

Texts are scanned twice and never shuffled. The first pass counts every word and every event (a byte
in its context). The model then runs once per distinct event rather than once per byte, in shards whose
number grows with the corpus. The second pass sums the word and event costs for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import to_list_array, sizes_to_offsets
from spendlens.llm.context_mixing import (
    ORDER,
    SHARD_ORDER,
    SHARED_SLOTS,
    byte_events,
    code_lengths,
    context_hashes,
    event_bits,
)
from spendlens.llm.frames import map_texts, spread, sum_by_key
from spendlens.llm.words import Words, split_words
from spendlens.sources.storage import materialize

# Words and events share one key column: event keys are positive and word hashes are negative.
_IS_TOKEN = "key < 0"
_END_TOKEN = -1


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shard_events: int = 1 << 16,
    broadcast_keys: int = 1 << 21,
) -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held_out``, and score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended.
    Each output row has ``doc_id``, ``held_out`` and:

    - ``score``, the model's log10 probability of the text, with ``n_bytes`` and ``bits_per_byte``;
    - ``base_score``, the log10 probability under a unigram baseline with add-one smoothing;
    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` training tokens.

    Null text is treated as empty and so has only the end token. A null ``held_out`` is treated as false.
    Duplicate rows are each counted and returned, and other columns are ignored. With no training data,
    every byte costs eight bits. Words are identified by 63-bit hashes.

    Each model shard has about ``shard_events`` events. The costs of at most ``broadcast_keys`` frequent
    words and events are broadcast and the rest are joined; this limit does not affect the scores.
    """
    docs = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    counts = materialize(sum_by_key(spread(docs), _count_keys, "trained", "seen"))
    tokens = counts.where(_IS_TOKEN)
    train_tokens, vocab_size = tokens.agg(
        F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    train_tokens = train_tokens or 0
    token_values = tokens.select(
        "key", "seen", F.log10(F.col("trained") + 1).alias("value")
    )
    event_values = materialize(
        _compute_event_costs(counts.where(f"NOT {_IS_TOKEN}"), shard_events)
    )
    doc_totals = _sum_document_scores(
        docs, token_values.unionByName(event_values), broadcast_keys
    )
    return doc_totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _token_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    keys = (words.hashes() | np.uint64(1 << 63)).view(np.int64)
    return np.insert(keys, words.offsets[1:], _END_TOKEN), sizes_to_offsets(
        words.counts + 1
    )


def _count_keys(piece: pa.RecordBatch) -> Iterator[dict]:
    words = split_words(piece["text"])
    held_out = piece["held_out"].to_numpy(zero_copy_only=False)
    for keys, offsets in _token_keys(words), byte_events(words):
        codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 4)
        total_counts = np.bincount(codes)
        held_out_counts = np.bincount(
            codes[np.repeat(held_out, np.diff(offsets))], minlength=len(total_counts)
        )
        yield {
            "key": unique_keys,
            "trained": total_counts - held_out_counts,
            "seen": total_counts,
        }


def _compute_event_costs(events: DataFrame, shard_events: int) -> DataFrame:
    """Return each event's cost in bits as ``value``.

    Events are sharded by their last context bytes, so each shard has complete counts for its long
    contexts. The shard count depends only on training events. If the other events outnumber them, each
    shard is split into parts, and its training events are replicated so every part fits the same model.
    """
    is_trained = F.col("trained") > 0
    num_trained, num_untrained = events.agg(
        F.count_if(is_trained), F.count_if(~is_trained)
    ).first()
    num_shards = num_trained // shard_events + 1
    num_parts = num_untrained // (num_shards * shard_events) + 1
    short_contexts = events.sparkSession.sparkContext.broadcast(
        _short_context_counts(events.where(is_trained))
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        slots, *bit_counts = short_contexts.value
        shared_counts = np.zeros((2, SHARED_SLOTS))
        shared_counts[:, slots] = bit_counts
        bits = code_lengths(
            shard["key"].to_numpy(), shard["trained"].to_numpy(), shared_counts
        )
        return (
            shard.select(["key", "seen"])
            .append_column("value", pa.array(bits))
            .filter(shard["is_home"])
        )

    context = F.shiftright(F.col("key") % 256**ORDER, 8 * (ORDER - SHARD_ORDER))
    primary_part = F.pmod(F.hash("key"), F.lit(num_parts))
    target_parts = F.when(
        is_trained, F.sequence(F.lit(0), F.lit(num_parts - 1))
    ).otherwise(F.array(primary_part))
    return (
        events.withColumn("part", F.explode(target_parts))
        .withColumns(
            {
                "shard": F.pmod(F.xxhash64(context), F.lit(num_shards)),
                "is_home": F.col("part") == primary_part,
            }
        )
        .groupBy("shard", "part")
        .applyInArrow(score_shard, "key bigint, seen bigint, value double")
    )


def _short_context_counts(events: DataFrame) -> list[np.ndarray]:
    """Return the occupied slots (at most ``SHARED_SLOTS``) with their total-bit and one-bit counts."""

    def emit_slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            train_counts = batch["trained"].to_numpy()
            counts = {
                "bits": np.repeat(train_counts, 8),
                "ones": (train_counts[:, None] * event_bits(keys)).ravel(),
            }
            for order in range(SHARD_ORDER):
                yield pa.record_batch(
                    {
                        "slot": context_hashes(keys, order).ravel() % SHARED_SLOTS,
                        **counts,
                    }
                )

    truncated_key = F.col("key") - F.col("key") % 256 ** (ORDER - SHARD_ORDER + 1)
    table = (
        events.groupBy(truncated_key.alias("key"))
        .agg(F.sum("trained").alias("trained"))
        .mapInArrow(emit_slot_counts, "slot bigint, bits bigint, ones bigint")
        .groupBy("slot")
        .sum("bits", "ones")
        .toArrow()
    )
    return [column.to_numpy() for column in table.columns]


def _sum_document_scores(
    docs: DataFrame, values: DataFrame, broadcast_keys: int
) -> DataFrame:
    """Sum each row's token values as ``log_counts`` and its event values as ``bits``.

    Frequent keys are broadcast and only rare keys are joined, so the join has no hot keys.
    """
    frequent = _most_frequent_keys(values, broadcast_keys).toArrow()
    # The trailing 0.0 is the default for missing keys, which get index -1.
    table = pd.Index(frequent["key"].to_numpy()), np.append(
        frequent["value"].to_numpy(), 0.0
    )
    lookup = docs.sparkSession.sparkContext.broadcast(table)

    def look_up_values(
        keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        index, known_values = lookup.value
        positions = index.get_indexer(keys)
        misses = np.flatnonzero(positions < 0)
        return known_values[positions], to_list_array(
            keys[misses], np.searchsorted(misses, offsets)
        )

    def compute_partial_sums(texts: pa.Array) -> list:
        words = split_words(texts)
        (tokens, token_offsets), (events, event_offsets) = _token_keys(
            words
        ), byte_events(words)
        log_counts, rare_tokens = look_up_values(tokens, token_offsets)
        bits, rare_events = look_up_values(events, event_offsets)
        return [
            np.diff(token_offsets),
            np.diff(event_offsets),
            np.add.reduceat(log_counts > 0, token_offsets[:-1], dtype=np.int64),
            np.add.reduceat(log_counts, token_offsets[:-1]),
            np.add.reduceat(bits, event_offsets[:-1]),
            rare_tokens,
            rare_events,
        ]

    schema = (
        "n_tokens bigint, n_bytes bigint, n_known bigint, log_counts double, bits double, "
        "rare_tokens array<bigint>, rare_events array<bigint>"
    )
    partial_sums = materialize(
        map_texts(docs, compute_partial_sums, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    is_token = F.expr(_IS_TOKEN)
    value = F.col("value")
    aggregations = {
        "n_known": F.count_if(is_token & (value > 0)),
        "log_counts": F.sum(F.when(is_token, value)),
        "bits": F.sum(F.when(~is_token, value)),
    }
    rare_sums = (
        partial_sums.select(
            "row", F.explode(F.concat("rare_tokens", "rare_events")).alias("key")
        )
        .join(values, "key")
        .groupBy("row")
        .agg(
            *[agg_expr.alias(f"rare_{name}") for name, agg_expr in aggregations.items()]
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in aggregations
    }
    return partial_sums.join(rare_sums, "row", "left").withColumns(totals)


def _most_frequent_keys(values: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent keys, using a histogram cutoff to avoid a global sort."""
    level = F.floor(4 * F.log2("seen")).alias("level")
    histogram = sorted(values.groupBy(level).count().collect(), reverse=True)
    cumulative_counts = np.cumsum([size for _, size in histogram])
    cutoff_level = max(
        (
            row.level
            for row, total in zip(histogram, cumulative_counts)
            if total > limit
        ),
        default=-1,
    )
    return values.where(level > cutoff_level).select("key", "value")
