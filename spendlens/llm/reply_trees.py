"""Extract conversations from reply trees by selecting the best root-to-leaf paths of each tree.

Paths are found by pointer jumping, so a thread of depth d takes O(log d) self-joins. The joins shuffle
only ids and scores. No tree is ever collected into a single task, however many replies it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.grouping import (
    null_safe_join,
    salted_join,
    top_n_per_group,
    with_previous_value,
)
from spendlens.sources.storage import materialize

MESSAGE_KEYS = ["conv_id", "message_id"]

_ANCESTOR_KEYS = ["conv_id", "above"]
_LAST_TURN = 2**63 - 1


def best_paths(links: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on the top ``branches`` root-to-leaf paths of each tree, or on all paths if ``None``.

    ``links`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``. Paths are ranked by mean
    message score, with ties broken by leaf id. The result has ``conv_id``, ``branch`` (1-based),
    ``branch_score``, ``position`` (0 at the root) and ``message_id``.

    A message with a null or missing parent is a root, and a null score counts as 0. A null ``conv_id`` is
    treated as a regular key. Messages with a null id, in a cycle or descended from one are dropped.
    Duplicate messages are merged using the minimum parent id and maximum score. Other columns are ignored.
    """
    score = F.coalesce(
        F.max(F.nanvl(F.col("score").cast("double"), F.lit(0.0))), F.lit(0.0)
    )
    messages = links.filter("message_id IS NOT NULL").groupBy(*MESSAGE_KEYS)
    messages = materialize(
        messages.agg(F.min("parent_id").alias("above"), score.alias("total"))
    )
    path_scores, jump_tables = _accumulate_path_scores(
        messages.withColumn("length", F.lit(1).cast("bigint"))
    )

    parents = messages.select("conv_id", F.col("above").alias("message_id")).distinct()
    leaves = null_safe_join(path_scores, parents, MESSAGE_KEYS, "left_anti").select(
        *MESSAGE_KEYS,
        (F.col("total") / F.col("length")).alias("branch_score"),
        (F.col("length") - 1).alias("position"),
    )
    order_by = [F.desc("branch_score"), "message_id"]
    paths = top_n_per_group(
        leaves,
        ["conv_id"],
        order_by,
        _LAST_TURN if branches is None else branches,
        "branch",
    )
    paths = materialize(
        paths.select("conv_id", "branch", "branch_score", "position", "message_id")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        descendants = paths.filter(F.col("position") >= 2**level)
        ancestors = null_safe_join(
            descendants, jump_table.select(*MESSAGE_KEYS, "above"), MESSAGE_KEYS
        ).withColumns(
            {"message_id": F.col("above"), "position": F.col("position") - 2**level}
        )
        paths = paths.union(materialize(ancestors.select(*paths.columns)))
    return paths


def turns_to_tree(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert rows with ``conv_id``, ``turn``, ``role`` and ``text`` into parent links and messages.

    Each turn is a reply to the previous one. Turn numbers may have gaps, null turns sort last, and
    rows with the same turn number are parts of one message.
    """
    message_id = F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST_TURN)).alias(
        "message_id"
    )
    messages = turns.select("conv_id", message_id, "role", "text")
    links = with_previous_value(
        messages.select(*MESSAGE_KEYS).distinct(),
        ["conv_id"],
        "message_id",
        "parent_id",
    )
    return links.withColumn("score", F.lit(0.0)), messages


def _accumulate_path_scores(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of each message's path from its root, and the jump tables.

    Each row represents a path segment ending at its message, and ``above`` points to the message just
    before that segment. Joining it to that message's segment doubles its length, so jump table i maps
    a message to its ancestor 2**i levels up. Each iteration joins only the segments that are still
    referenced, so one deep thread does not cause all the others to be reshuffled.
    """
    jump_tables, previous_count = [], None
    resolved = messages.filter("above IS NULL")
    pending = messages.filter("above IS NOT NULL")
    # If an iteration resolves no messages, only cycles and their descendants remain.
    while (pending_count := pending.count()) not in (0, previous_count):
        previous_count = pending_count
        jump_tables.append(pending)
        segments = resolved.union(pending).select(
            "conv_id",
            F.col("message_id").alias("above"),
            F.struct("above", "total", "length").alias("next"),
        )
        running_totals = {
            name: F.col(name) + F.coalesce(f"next.{name}", F.lit(0))
            for name in ("total", "length")
        }
        referenced = materialize(
            null_safe_join(
                segments,
                pending.select(*_ANCESTOR_KEYS).distinct(),
                _ANCESTOR_KEYS,
                "left_semi",
            )
        )
        joined = salted_join(pending, referenced, _ANCESTOR_KEYS, "message_id", "left")
        extended = materialize(
            joined.withColumns({"above": F.col("next.above"), **running_totals}).drop(
                "next"
            )
        )
        resolved = resolved.union(extended.filter("above IS NULL"))
        pending = extended.filter("above IS NOT NULL")
    return resolved, jump_tables
