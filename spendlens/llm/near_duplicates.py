"""Group near-duplicate documents using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets collapse into one node. Nodes whose sketches match on a band share
a bucket, and every pair in a bucket is compared on its full sets, unless it is already known to be
connected or too dissimilar. Candidate pairs are never materialized. Instead, nodes are partitioned into
cells of bounded size. Each task compares the texts of one or two cells (a tile) with a matrix product
and returns at most one edge per node.

1. Compare each cell with itself and with the leaders (smallest nodes) of its oversized buckets. This
   connects a duplicate cluster of any size in linear work.
2. In buckets larger than a cell, count the shingles exclusive to each node. This bounds its overlap
   with any other node, which prunes texts that only share a template.
3. Compare cells pairwise, including only nodes that have a candidate match in another component. No
   bucket is capped or sampled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.arrays import to_list_array
from spendlens.llm.bit_filter import BitFilter
from spendlens.llm.components import connected_components, min_component_labels
from spendlens.llm.frames import document_key, with_document_key, map_chunks, map_texts
from spendlens.llm.sketching import (
    band_keys,
    fast_sketches,
    shingle_overlaps,
    shingle_sets,
)
from spendlens.llm.words import split_words
from spendlens.operators.grouping import salted_join, top_n_per_group
from spendlens.sources.storage import materialize

# Loads (fractions of a cell) are multiples of this step, so their sums are exact in any order.
_LOAD_STEP = 2.0**-16

# A bucket's load is the number of cells that its nodes would fill.
_IS_OVERSIZED_BUCKET = "bucket_load > 1"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each band has ``band_rows`` bins. The band count is chosen so that the false negative rate at the
    threshold is at most ``miss``. A cell holds about ``cell_texts`` texts or ``cell_words`` words.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss: float = 1e-6
    cell_texts: int = 500
    cell_words: int = 250_000

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, shingle set digest, load (fraction of a cell) and bucket keys."""
        words = split_words(texts)
        sets = shingle_sets(words, self.shingle_words)
        keys = band_keys(
            fast_sketches(sets, self.bands * self.band_rows), self.band_rows
        )
        return [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            np.ceil(
                np.maximum(words.counts / self.cell_words, 1 / self.cell_texts)
                / _LOAD_STEP
            )
            * _LOAD_STEP,
            to_list_array(keys.ravel(), self.bands * np.arange(len(texts) + 1)),
        ]

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare all texts in a tile exactly, and return edges from nodes to the first node of their component."""
        overlaps = shingle_overlaps(
            split_words(tile["text"].combine_chunks()), self.shingle_words
        )
        sizes = overlaps.diagonal()
        is_similar = 100 * overlaps >= self.percent * (
            sizes[:, None] + sizes - overlaps
        )
        nodes = tile["node"].to_numpy()
        roots = nodes[
            min_component_labels(*np.nonzero(np.triu(is_similar, 1)), len(nodes))
        ]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row with the smallest ``doc_id`` in its connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which is true if the two ids match.
    Texts are split on ASCII whitespace with A-Z lowercased, and a text shorter than a shingle counts as
    one shingle. A null text or a text without words matches nothing. Duplicate rows are each returned,
    rows that share only an id are separate documents, and null ids sort last. Other columns are ignored,
    and empty input gives empty output.
    """
    sketches, nodes = _label_shingle_sets(docs, similarity)
    duplicates = nodes.filter("copies > 1 OR is_linked")
    by_digest = _join_group_stats(
        duplicates, _select_representatives(duplicates), "component"
    ).select("digest", "keeper")
    component_id = F.nvl2("keeper", "keeper.doc_id", "doc_id")
    labelled = _join_group_stats(sketches, by_digest, "digest", "left").withColumn(
        "component_id", component_id
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group that ``group_near_duplicates`` finds."""
    sketches, nodes = _label_shingle_sets(docs, similarity)
    keys_to_keep = (
        _select_representatives(nodes)
        .select("keeper.key")
        .union(sketches.filter("n_shingles = 0").select("key"))
        .distinct()
    )
    return (
        with_document_key(docs)
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key")
        .select("doc.*")
    )


def _label_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their shingle set ``digest``, and one node per set with its ``first`` row and ``component``."""
    schema = "n_shingles bigint, digest binary, load double, buckets array<bigint>"
    sketches = map_texts(
        docs.select("doc_id", document_key(), "text"), similarity.sketch, schema
    )
    sketches = materialize(sketches.withColumn("node", F.monotonically_increasing_id()))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key").alias(
        "first"
    )
    first_row = F.min(
        F.struct(sort_key, "node", "n_shingles", "load", "buckets")
    ).alias("set")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row, F.count("*").alias("copies"))
    )
    nodes = materialize(distinct_sets.select("digest", "copies", "set.*"))
    labels = {
        "is_linked": F.isnotnull("component"),
        "component": F.coalesce("component", "node"),
    }
    return sketches, nodes.join(
        _find_components(docs, nodes, similarity), "node", "left"
    ).withColumns(labels)


def _select_representatives(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("component").agg(F.min("first").alias("keeper"))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidates = materialize(_find_candidates(nodes))
    is_candidate = BitFilter(candidates.select(F.xxhash64("key"))).passing(
        F.xxhash64("key")
    )
    texts = (
        docs.select(document_key(), "text").filter(is_candidate).dropDuplicates(["key"])
    )
    texts = materialize(texts.join(candidates, "key").select("node", "text"))

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.distinct().join(texts, "node").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: similarity.link(tile), "a bigint, b bigint"
        )

    components = connected_components(
        find_edges(_build_primary_bucket_tiles(candidates, similarity.bands))
    )
    labelled = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    unresolved = materialize(_find_unresolved_nodes(labelled))
    if unresolved.isEmpty():
        return components
    pooled = _assign_pool_blocks(
        unresolved.join(
            _count_exclusive_shingles(unresolved, texts, similarity), "node", "left"
        ),
        similarity,
    )
    return connected_components(
        find_edges(_build_cross_cell_tiles(pooled, similarity)).union(components)
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with the load and leader of each shared bucket in ``buckets``."""
    members = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.sum("load").alias("bucket_load"),
        F.min("node").alias("leader"),
    )
    collisions = _join_group_stats(
        members.drop("load"), bucket_stats.filter("size > 1").drop("size"), "bucket"
    )
    node_buckets = collisions.groupBy("node").agg(
        F.collect_list(F.struct("bucket_load", "bucket", "leader")).alias("buckets")
    )
    return nodes.select("node", "first.key", "n_shingles", "load").join(
        node_buckets, "node"
    )


def _build_primary_bucket_tiles(candidates: DataFrame, max_leaders: int) -> DataFrame:
    """Build a ``tile`` for each cell of a primary bucket, with its nodes and the leaders of their largest buckets.

    A node's primary bucket is the one with the highest load, so most of its near-duplicates have the same one.
    """
    primary_bucket = F.array_max("buckets")
    cells = candidates.withColumn(
        "tile",
        F.xxhash64(
            primary_bucket["bucket"], _block(F.ceil(primary_bucket["bucket_load"]))
        ),
    )
    oversized_buckets = cells.select("tile", F.inline("buckets")).filter(
        _IS_OVERSIZED_BUCKET
    )
    leaders = oversized_buckets.groupBy("tile", "leader").agg(
        F.max("bucket_load").alias("led")
    )
    top_leaders = top_n_per_group(
        leaders, ["tile"], [F.desc("led"), "leader"], max_leaders, "place"
    )
    return (
        cells.select("node", "tile")
        .union(top_leaders.select("leader", "tile"))
        .repartition("node")
    )


def _find_unresolved_nodes(candidates: DataFrame) -> DataFrame:
    """Return the nodes in ``buckets`` that are oversized or span multiple components.

    Buckets are processed in cell-sized partitions. That is enough to assign each node a ``region`` (the
    largest primary bucket among its neighbours) and to estimate whether its component ``is_large``.
    Both only affect pool assignment.
    """
    members = candidates.select(
        "*", F.array_max("buckets").alias("home"), F.inline("buckets")
    )
    part_window = Window.partitionBy("bucket", "part")
    window_stats = {
        "is_split": F.min("component").over(part_window)
        < F.max("component").over(part_window),
        "region": F.max("home").over(part_window),
        "is_large": F.sum("load").over(
            Window.partitionBy("bucket", "part", "component")
        )
        > 0.1,
    }
    return (
        members.withColumn("part", _block(F.ceil("bucket_load")))
        .withColumns(window_stats)
        .filter(f"is_split OR {_IS_OVERSIZED_BUCKET}")
        .groupBy("node", "n_shingles", "load", "component")
        .agg(
            F.collect_list(F.struct("bucket", "bucket_load")).alias("buckets"),
            F.max("region").alias("region"),
            F.bool_or("is_large").alias("is_large"),
            F.bool_or(F.expr(_IS_OVERSIZED_BUCKET)).alias("in_crowd"),
        )
    )


def _count_exclusive_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each node in an oversized bucket, count the shingles that no other such node has."""

    def explode_shingles(batch: pa.RecordBatch) -> list[dict]:
        sets = shingle_sets(split_words(batch["text"]), similarity.shingle_words)
        node_ids = np.repeat(
            batch["node"].to_numpy(), [len(shingles) for shingles in sets]
        )
        return [{"node": node_ids, "shingle": np.concatenate(sets).view(np.int64)}]

    return (
        map_chunks(
            texts.join(nodes.filter("in_crowd"), "node", "left_semi"),
            explode_shingles,
            "node bigint, shingle bigint",
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def _assign_pool_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node to a ``block`` of a ``pool``, keyed by its component if that is large, else by its region.

    Cells of a large component then contain no other nodes and are never compared with each other. Nodes
    that can only match smaller nodes are pooled separately, and their cells also skip mutual comparison.
    """
    matches_only_smaller = _max_match_size(F.col("private"), similarity) < F.col(
        "n_shingles"
    )
    pool = F.xxhash64(
        F.expr("if(is_large, component, region.bucket)"), matches_only_smaller
    )
    nodes = materialize(nodes.withColumn("pool", pool))
    large_pools = (
        nodes.groupBy("pool")
        .agg(F.ceil(F.sum("load")).alias("blocks"))
        .filter("blocks > 1")
    )
    return (
        _join_group_stats(nodes, large_pools, "pool", "left")
        .fillna({"blocks": 1})
        .withColumn("block", _block(F.col("blocks")))
    )


def _build_cross_cell_tiles(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a ``tile`` for each pair of cells, with the nodes that share a bucket but not a component.

    For each pool, a bucket lists the cells containing its members, or just the pool if they make up at
    least half of its cells. The many buckets shared by a large cluster then deduplicate to one row per node.
    """
    members = (
        nodes.select("*", F.inline("buckets"))
        .withColumn(
            "reach",
            _max_match_size(
                F.when(F.expr(_IS_OVERSIZED_BUCKET), F.col("private")), similarity
            ),
        )
        .filter(100 * F.ceil("reach") >= similarity.percent * F.col("n_shingles"))
    )
    target_pools = members.groupBy(
        "bucket", F.col("pool").alias("host_pool"), F.col("blocks").alias("host_blocks")
    ).agg(
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("widest"),
        F.when(
            2 * F.size(F.collect_set("block")) < F.col("blocks"), F.collect_set("block")
        ).alias("only"),
        F.sequence(F.lit(0), F.ceil(F.max("bucket_load")) - 1).alias("parts"),
    )
    source_cell = F.xxhash64("pool", "block")
    target_cell = F.xxhash64("host_pool", "host_block")
    return (
        members.withColumn("part", _block(F.ceil("bucket_load")))
        .join(target_pools.withColumn("part", F.explode("parts")), ["bucket", "part"])
        .filter(
            "(lowest != component OR highest != component) AND smallest <= reach AND n_shingles <= widest"
        )
        .select("node", "pool", "block", "host_pool", "host_blocks", "only")
        .repartition("node")
        .distinct()
        .withColumn(
            "host_block",
            F.explode(
                F.coalesce("only", F.sequence(F.lit(0), F.col("host_blocks") - 1))
            ),
        )
        .select(
            "node",
            F.xxhash64(
                F.least(source_cell, target_cell), F.greatest(source_cell, target_cell)
            ).alias("tile"),
        )
    )


def _max_match_size(num_exclusive: Column, similarity: SimilarityConfig) -> Column:
    """Return the size of the largest set a node can match, given that it has ``num_exclusive`` exclusive shingles."""
    size = F.col("n_shingles")
    return (size - F.coalesce(num_exclusive, F.lit(0))) * (
        100 + similarity.percent
    ) / similarity.percent - size


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _join_group_stats(
    nodes: DataFrame, group_stats: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join per-group statistics back to their nodes, salting the key because group sizes may be heavily skewed."""
    return salted_join(nodes, materialize(group_stats), [join_key], "node", how)
