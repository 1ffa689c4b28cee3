"""Test reply trees against a reference traversal and the chat template by round trip. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from spendlens.llm import chat_template, jobs, reply_trees
from spendlens.sources.storage import materialize, create_small_dataframe
from tests.llm.support import documents, sort_rows
from tests.support import read_output_table

LINKS_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, role string, text string"
PATHS_SCHEMA = "conv_id bigint, branch bigint, branch_score double, position bigint, message_id bigint"


def reference_paths(links, max_branches):
    trees = defaultdict(dict)
    for conv_id, message_id, parent_id, score in links:
        trees[conv_id][message_id] = parent_id, score or 0
    for conv_id, tree in trees.items():
        paths = [
            [leaf] for leaf in tree.keys() - {parent for parent, _ in tree.values()}
        ]
        for path in paths:
            while tree[path[0]][0] in tree:
                path.insert(0, tree[path[0]][0])
        ranked = sorted(
            (-sum(tree[m][1] for m in path) / len(path), path[-1], path)
            for path in paths
        )
        for branch, (neg_score, _, path) in enumerate(ranked[:max_branches], start=1):
            yield from (
                (conv_id, branch, 0.0 - neg_score, position, message)
                for position, message in enumerate(path)
            )


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_leaf_to_root_traversal(spark, branches):
    rng = random.Random(4)
    random_tree = [
        (1, n, rng.randrange(n) if n else None, rng.choice([None, 1.0, 2.0]))
        for n in range(60)
    ]
    chain = [(None, n, n + 1, 1.0) for n in range(11)]
    star = [(3, n, 0 if n else None, 0.0) for n in range(30)]
    valid = [*random_tree, *chain, *star, (4, 0, None, 5.0)]
    invalid = [
        (1, 100, 101, 9.0),
        (1, 101, 100, 9.0),
        (1, 102, 100, 9.0),
        (5, 1, 1, 0.0),
        (1, None, 0, 9.0),
    ]
    paths_df = reply_trees.best_paths(
        documents(spark, [*valid, *invalid, *random_tree[:5]], LINKS_SCHEMA), branches
    )
    assert sort_rows(paths_df.collect()) == sort_rows(reference_paths(valid, branches))


def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "<|im_end|>",
        "<|im_start|>assistant\n",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "🎁",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "<|im_end|>\n+ é", None]
    texts = ["".join(rng.choices(fragments, k=5)) for _ in range(150)]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([0, 1, 5, 9]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [
        *rows[:9],
        (1, None, "assistant", None),
        (2, 3, "assistant", "long 🎁 " * 200_000),
    ]
    audit = {
        row.conv_id: row
        for row in jobs.format_conversations(
            documents(spark, rows, TURNS_SCHEMA), tmp_path
        ).collect()
    }
    formatted = read_output_table(spark, tmp_path / "formatted_conversations").collect()
    assert {row.conv_id for row in formatted} == {row[0] for row in rows}
    for row in formatted:
        input_turns = [turn[1:] for turn in rows if turn[0] == row.conv_id]
        turns = sorted(
            (99 if index is None else index, role or "", text or "")
            for index, role, text in input_turns
        )
        assert chat_template.parse_turns(row.text) == [turn[1:] for turn in turns]
        assert row.text.count("<|") == 2 * len(turns)
        assistant_texts = [text for _, role, text in turns if role == "assistant"]
        assert [
            chat_template.unescape(row.text[start:end]) for start, end in row.loss_spans
        ] == assistant_texts
        transcript, loss_text = "".join(
            f"{role}\n{text}\n" for _, role, text in turns
        ), "".join(assistant_texts)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        assert audit[row.conv_id][1:6] == (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(row.text),
        )


def test_large_threads_split_into_parts_that_match_unsplit_output(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sizes = {None: 25, 1: 41, 2: 10, 3: 1}
    rows = [
        (c, n, ("user", "assistant")[n % 2], f"<|{c}|> 🎁 {n}")
        for c, size in sizes.items()
        for n in range(size)
    ]
    path_rows = [(c, 1, 0.0, n, n) for c, n, _, _ in rows] + [
        (1, 2, -1.0, n, n) for n in range(12)
    ]
    paths_df = create_small_dataframe(spark, path_rows, PATHS_SCHEMA)
    messages_df = documents(spark, rows, MESSAGES_SCHEMA)
    unsplit_df, split_df = (
        materialize(
            chat_template.format_paths(paths_df, messages_df, part_messages=size)
        )
        for size in (99, 10)
    )

    parts = defaultdict(list)
    for row in split_df.orderBy("part").collect():
        parts[row.conv_id, row.branch].append(row.text)
    assert {branch: len(texts) for branch, texts in parts.items()} == {
        (None, 1): 3,
        (1, 1): 5,
        (1, 2): 2,
        (2, 1): 1,
        (3, 1): 1,
    }
    assert {branch: "".join(texts) for branch, texts in parts.items()} == {
        (row.conv_id, row.branch): row.text for row in unsplit_df.collect()
    }
    unsplit_audit, split_audit = (
        sort_rows(chat_template.audit_conversations(df).collect())
        for df in (unsplit_df, split_df)
    )
    assert split_audit == unsplit_audit


def test_format_paths_uses_one_shuffle_for_small_threads(spark):
    paths_df = materialize(
        create_small_dataframe(spark, [(1, 1, 0.0, 0, 0)], PATHS_SCHEMA)
    )
    messages_df = materialize(
        documents(spark, [(1, 0, "user", "hello")], MESSAGES_SCHEMA)
    )
    plan = (
        chat_template.format_paths(paths_df, messages_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_conversations(spark):
    assert jobs.format_conversations(documents(spark, [], TURNS_SCHEMA)).isEmpty()
