"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count, including the document itself, divided by the source's weight. Sorting
all documents by finish time interleaves the sources proportionally in every prefix of the mix. When a
source is exhausted, its share is redistributed to the others. The mix is truncated at the budget.

Both running totals are computed with range-partitioned sorts, so no single task holds a large source
or the whole mix, and there can be as many sources as documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.frames import document_key, with_document_key, map_texts
from spendlens.llm.words import split_words
from spendlens.operators.grouping import (
    null_safe_join,
    salted_join,
    with_rank,
    with_preceding_totals,
)
from spendlens.sources.storage import materialize

Weights = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mix:
    """A planned mix of ``docs``.

    ``sources`` holds each source's ``weight`` and its ``source_size`` in words. ``schedule`` has one row
    per sampled copy of a document, with its ``epoch`` and zero-based ``position``.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame
    budget: int
    max_epochs: int

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and the words and ``copies`` sampled."""
        copy_counts = self.schedule.groupBy("row").agg(F.count("*").alias("copies"))
        source_targets = _allocate_budget(self.sources, self.budget, self.max_epochs)
        joined = salted_join(self.sizes, source_targets, ["source"], "row").join(
            copy_counts, "row", "left"
        )
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return joined.fillna({"copies": 0}).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return one input row per sampled copy, with its position in the mix as ``position_col`` if given.

        Rows with the same ID, text and source are all represented by one of them.
        """
        scheduled = (
            with_document_key(self.docs, "source")
            .dropDuplicates(["key"])
            .join(self.schedule, "key")
        )
        doc = (
            F.col("doc").withField(position_col, F.col("position"))
            if position_col
            else F.col("doc")
        )
        return scheduled.select(doc.alias("doc")).select("doc.*")


def cycling_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted in code point order with nulls last."""
    ranked = with_rank(sources, [], [F.col("source").asc_nulls_last()], "rank")
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of at most ``budget`` words, which defaults to the total word count of ``docs``.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a function that builds one from the sources
    DataFrame. No document is sampled more than ``max_epochs`` times, and the same ``seed`` gives the same
    mix regardless of input partitioning. Ties in finish time are broken by source.

    A null source is treated like any other. Sources without a positive weight and texts that are null or
    have no words are never sampled. Duplicate rows count as separate documents, multiple weights for a
    source are summed, and other columns are ignored. Empty input gives an empty mix.
    """
    keyed_docs = docs.select("doc_id", "source", document_key("source"), "text")
    sizes = map_texts(
        keyed_docs, lambda texts: [split_words(texts).counts], "size bigint"
    )
    sizes = materialize(sizes.withColumn("row", F.monotonically_increasing_id()))
    sources = _join_source_weights(sizes, weights)
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    schedule = _build_fair_queue_schedule(sizes, sources, max_epochs, seed).filter(
        F.col("start") + F.col("size") <= budget
    )
    return Mix(docs, sizes, sources, schedule, budget, max_epochs)


def _join_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    raw_weights = weights if isinstance(weights, DataFrame) else weights(sources)
    summed_weights = raw_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = null_safe_join(sources, summed_weights, ["source"], "left")
    return materialize(
        weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate the budget in proportion to weight, redistributing whatever a source cannot supply.

    Sources are exhausted in ascending order of supply / weight. Assuming the first k are exhausted gives
    a rate of words per unit weight for the rest, and the actual rate is the maximum over all k.
    """
    sources = sources.withColumn("supply", F.col("source_size") * max_epochs)
    active = sources.filter("weight > 0")
    total_weight = active.agg(F.sum("weight")).first()[0]
    exhaustion_order = [F.col("supply") / F.col("weight"), "source"]
    exhausted_totals = with_preceding_totals(
        active, [], exhaustion_order, {"supply": "dry_supply", "weight": "dry_weight"}
    ).fillna(0)
    rate = F.try_divide(
        budget - F.col("dry_supply"), F.lit(total_weight) - F.col("dry_weight")
    )
    words_per_weight = exhausted_totals.agg(F.max(rate)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least("supply", F.col("weight") * words_per_weight)
    ).drop("supply")


def _build_fair_queue_schedule(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with its ``position`` and its word offset in the mix as ``start``."""
    weights = sources.filter("weight > 0").select("source", "weight")
    queued = (
        salted_join(sizes.filter("size > 0"), weights, ["source"], "row")
        .withColumn(
            "epoch", F.explode(F.lit(list(range(max_epochs))).cast("array<int>"))
        )
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    )
    running_totals = with_preceding_totals(
        queued, ["source"], ["epoch", "draw", "key", "row"], {"size": "sent"}
    )
    finish_time = (F.coalesce("sent", F.lit(0)) + F.col("size")) / F.col("weight")
    passthrough_cols = ["doc_id", "source", "key", "row", "size", "epoch"]
    with_finish_time = running_totals.select(
        *passthrough_cols, finish_time.alias("finish"), F.lit(1).alias("one")
    )
    interleaved = with_preceding_totals(
        with_finish_time, [], ["finish", "source"], {"size": "start", "one": "position"}
    )
    return interleaved.fillna(0, ["start", "position"]).select(
        *passthrough_cols, "finish", "start", "position"
    )
