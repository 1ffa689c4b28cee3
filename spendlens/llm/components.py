"""Connected components of an edge list, computed by iterative randomized graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.grouping import salted_join
from spendlens.sources.storage import materialize


def connected_components(edges: DataFrame, task_links: int = 1 << 19) -> DataFrame:
    """Label each ``node`` in ``edges`` (columns ``a`` and ``b``) with a representative of its ``component``.

    Each round merges every node into the first of itself and its neighbors in a random order. This shrinks
    the graph by a constant factor for both chains and stars. Once at most ``task_links`` edges remain,
    a single task labels them, and the labels are propagated back through the contractions.
    """
    contractions = []
    edges = materialize(edges.filter("a != b"))
    while edges.count() > task_links:
        parents = materialize(_select_parent_nodes(edges, seed=len(contractions)))
        contractions.append(parents)
        for endpoint, other_endpoint in "ab", "ba":
            joined = salted_join(
                edges,
                parents.withColumnRenamed("node", endpoint),
                [endpoint],
                other_endpoint,
            )
            edges = joined.withColumnRenamed("parent", f"new_{endpoint}")
        canonical_edges = edges.select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        edges = materialize(canonical_edges.filter("a != b").distinct())
    labels = materialize(
        edges.repartition(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    for parents in reversed(contractions):
        propagated = salted_join(
            parents,
            labels.withColumnRenamed("node", "parent"),
            ["parent"],
            "node",
            "left",
        )
        labels = materialize(
            propagated.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return labels


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _select_parent_nodes(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(name, F.lit(seed)).alias("rank"), F.col(name).alias("node")
        )

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    parent = F.least(F.min(rank_key("b")), rank_key("a"))["node"]
    return (
        symmetric_edges.groupBy("a")
        .agg(parent.alias("parent"))
        .withColumnRenamed("a", "node")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, endpoint_indices = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        roots = min_component_labels(*endpoint_indices.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
