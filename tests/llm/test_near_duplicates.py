"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import sketching
from spendlens.llm.arrays import mix_hash64
from spendlens.llm.components import connected_components
from spendlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from spendlens.llm.words import split_words
from spendlens.sources.storage import create_small_dataframe
from tests.llm.support import (
    run_in_parallel,
    documents,
    generate_words,
    edge_case_rows,
    sort_rows,
    generate_text,
    words_of,
)


def shingles(text, size):
    words = words_of(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_duplicates(rows, config):
    shingle_sets = [shingles(text, config.shingle_words) for _, text in rows]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlaps.items()
    }
    edges = [
        pair
        for pair, count in overlaps.items()
        if count and 100 * count >= config.percent * union_sizes[pair]
    ]
    for index, component in reference_connected_components(
        range(len(rows)), edges
    ).items():
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield rows[index][0], len(shingle_sets[index]), min_id, rows[index][0] == min_id


def make_near_duplicate_corpus():
    """Build rows with a near-threshold cluster, a chain of small edits, exact duplicates and shared passages."""
    rng = random.Random(10)

    def mutate(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"x{rng.randrange(2)}" if position in positions else word
            for position, word in enumerate(words)
        ]

    texts, chain_words = [
        mutate(generate_words(60, 1), rng.randint(2, 3)) for _ in range(150)
    ], generate_words(80, 2)
    texts += [chain_words := mutate(chain_words, 1) for _ in range(40)]
    texts += [generate_words(30, 3)] * 60 + [
        generate_words(40, 4) + generate_words(15, n) for n in range(5, 35)
    ]
    texts += [
        generate_words(60, 99) + [f"y{n}-{k}" for k in range(n % 14)] for n in range(70)
    ]
    texts += [list(map(str, range(length))) for length in (22, 19, 15)] + [
        ["a", "b"],
        ["A", "\n", "b"],
        ["b", "a"],
    ]
    return [
        *zip(rng.sample(range(-400, 400), len(texts)), map(" ".join, texts)),
        *edge_case_rows(),
        (None, "a b"),
    ]


def test_groups_match_brute_force_components_for_any_cell_size(spark):
    rows = make_near_duplicate_corpus()
    configs = [
        SimilarityConfig(3, 85),
        SimilarityConfig(3, 85, cell_texts=8),
        SimilarityConfig(5, 80, cell_texts=20),
    ]
    results = run_in_parallel(
        *[
            lambda c=c: group_near_duplicates(documents(spark, rows), c).collect()
            for c in configs
        ]
    )
    for config, groups in zip(configs, results):
        assert sort_rows(groups) == sort_rows(brute_force_duplicates(rows, config))


def test_work_is_linear_for_large_near_duplicate_and_template_clusters(spark):
    num_compared = spark.sparkContext.accumulator(0)

    class CountingConfig(SimilarityConfig):
        def link(self, tile):
            num_compared.add(len(tile))
            return SimilarityConfig.link(self, tile)

    def fill_template(template_seed, doc_id, num_slots):
        return " ".join(
            [
                generate_text(100, template_seed),
                *[f"own{doc_id}-{slot}" for slot in range(num_slots)],
            ]
        )

    slots_by_template = {0: 2, 1: 12, 2: 30}
    rows = [
        (doc_id, fill_template(doc_id % 3, doc_id, slots_by_template[doc_id % 3]))
        for doc_id in range(1800)
    ]
    groups = group_near_duplicates(
        documents(spark, rows), CountingConfig(3, 85, cell_texts=30)
    ).collect()
    assert all(
        row.component_id == (row.doc_id if row.doc_id % 3 else 0) for row in groups
    )
    assert num_compared.value < 2 * len(rows)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(100, 1)
    docs = documents(
        spark,
        [
            (2, text),
            (2, text),
            (3, text + " more"),
            (None, text),
            (4, None),
            (5, ""),
            (3, "other"),
        ],
    )
    deduplicated, empty_result = (
        drop_near_duplicates(df).collect() for df in (docs, docs.limit(0))
    )
    assert sort_rows(deduplicated) == sort_rows(docs.collect()[n] for n in (0, 4, 5, 6))
    assert empty_result == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = mix_hash64(np.arange(100 * size, dtype=np.uint64)).reshape(100, size)
    first, second = (
        sketching.fast_sketches(list(elements[:, part]), 120)
        for part in (np.s_[:], np.s_[size // 4 :])
    )
    assert (
        max(first.max(), sketching.fast_sketches([elements[0, :1]], 120).max()) < 2**63
    )
    agreement = (first == second).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.015)
    assert agreement.std() < 1.2 * (0.75 * 0.25 / 120) ** 0.5


def test_shingle_overlaps_are_exact():
    texts = [
        generate_text(3000, 1),
        generate_text(5000, 1),
        "a a a a a",
        "a a a",
        "a a",
        "",
        generate_text(4000, 2),
    ]
    shingle_sets = [shingles(text, 3) for text in texts]
    overlaps = sketching.shingle_overlaps(split_words(pa.array(texts)), 3)
    assert overlaps.tolist() == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


def test_connected_components_handles_chains_stars_and_pairs(spark):
    edges = [
        *[(n, n + 1) for n in range(120)],
        *[(500, n) for n in range(501, 560)],
        (700, 701),
        (701, 700),
    ]
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint"), task_links=30
        ).collect()
    )
    expected = reference_connected_components(labels, edges)
    assert len(labels) == 183
    assert all(
        {other for other in labels if labels[other] == label} == expected[node]
        for node, label in labels.items()
    )
