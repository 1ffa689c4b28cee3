"""Test source mixing by weighted fair queuing against a plain Python reference."""

from collections import Counter, defaultdict

import pytest

from spendlens.llm.source_mixing import cycling_weights, plan_mix
from spendlens.sources.storage import create_small_dataframe
from tests.llm.support import (
    run_in_parallel,
    documents,
    edge_case_rows,
    sort_rows,
    generate_text,
    words_of,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 6 + ["Z", "é", None]
ROWS = [
    *[
        (doc_id, generate_text(5 + doc_id % 7, doc_id), SOURCES[doc_id % 9])
        for doc_id in range(270)
    ],
    (500, "a tiny source", "a"),
    *[
        (doc_id, text, "hot")
        for doc_id, text in edge_case_rows()
        if len(text or "") < 10**5
    ],
]
WEIGHTS = {"Z": 1, "a": 2, "hot": 3, "é": 1, None: 2}


@pytest.fixture(scope="module")
def mixes(spark):
    docs = documents(spark, ROWS, SCHEMA)
    weights_df = create_small_dataframe(
        spark,
        [("Z", 1.0), (None, 1.0), (None, 2.0), ("hot", 0.0)],
        "source string, weight double",
    )
    return run_in_parallel(
        lambda: plan_mix(docs, cycling_weights),
        lambda: plan_mix(
            documents(spark, ROWS[::-1], SCHEMA).repartition(3),
            cycling_weights,
            budget=10**9,
        ),
        lambda: plan_mix(docs, weights_df, budget=200, seed=1),
        lambda: plan_mix(docs.limit(0), cycling_weights),
        lambda: plan_mix(
            documents(spark, [(*row, None) for row in edge_case_rows()], SCHEMA),
            cycling_weights,
        ),
    )


def reference_weighted_targets(sizes):
    """Compute per-source targets by iteratively capping sources at three epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        rate = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if rate * weight > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: rate * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_sources_approximate_targets_and_documents_are_sampled_at_most_three_times(
    mixes,
):
    usage = mixes[0].usage().collect()
    sizes = Counter()
    sampled = Counter()
    assert sort_rows(row[:2] for row in usage) == sort_rows(
        (doc_id, len(words_of(text))) for doc_id, text, _ in ROWS
    )
    for row in usage:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    targets = reference_weighted_targets(sizes)
    assert targets["a"] == sampled["a"] == 9
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size and abs(sampled[row.source] - row.target) <= 11
    assert 0 <= sizes.total() - sampled.total() < 11


def test_mix_is_prefix_of_full_schedule_ordered_by_finish_time(mixes):
    truncated, full = (
        mix.schedule.orderBy("position").drop("row").collect() for mix in mixes[:2]
    )
    assert truncated == full[: len(truncated)] and len(full) == 3 * sum(
        bool(words_of(text)) for _, text, _ in ROWS
    )
    cumulative_sizes = Counter()
    epochs = defaultdict(list)
    for position, row in enumerate(full):
        assert (row.position, row.start) == (position, cumulative_sizes.total())
        cumulative_sizes[row.source] += row.size
        epochs[row.source, row.epoch].append(row.doc_id)
        assert row.finish == cumulative_sizes[row.source] / WEIGHTS[row.source]
    assert [row.finish for row in full] == sorted(row.finish for row in full)
    assert sorted(epochs["Z", 0]) != epochs["Z", 0] != epochs["Z", 1]


def test_mixed_documents_have_one_complete_row_per_schedule_entry(mixes):
    mixed_df = mixes[0].documents("position")
    assert mixed_df.columns == mixes[0].docs.columns
    assert sort_rows(mixed_df.select("position", "doc_id").collect()) == sort_rows(
        mixes[0].schedule.select("position", "doc_id").collect()
    )
    assert set(mixed_df.select("doc_id", "text", "source", "key").collect()) <= {
        (*row, "extra") for row in ROWS
    }


def test_explicit_weights_are_summed_per_source_and_unweighted_sources_are_excluded(
    mixes,
):
    sampled = dict(mixes[2].schedule.groupBy("source").sum("size").collect())
    assert sampled == {"Z": pytest.approx(50, abs=11), None: pytest.approx(150, abs=11)}


def test_empty_input_returns_empty_mix_and_single_source_is_sampled_once(mixes):
    assert mixes[3].usage().isEmpty() and mixes[3].documents().isEmpty()
    usage = mixes[4].usage().collect()
    assert (
        all(row.taken == row.size for row in usage)
        and max(row.size for row in usage) == 200_000
    )
