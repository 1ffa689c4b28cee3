"""Chat template formatting and parsing for training conversations.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Text is
escaped by inserting a backslash between every ``<`` and a following ``|``, even if backslashes already
separate them. This keeps special tokens out of the text, leaves all other characters unchanged and is
reversible. Roles are percent-encoded.

The text of a small thread is shuffled once, to the task that formats it. A large thread is partitioned
by message and formatted in parts, so no single task or row has to hold the entire thread.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.llm.frames import iter_chunks
from spendlens.llm.reply_trees import MESSAGE_KEYS
from spendlens.operators.grouping import salted_join
from spendlens.sources.storage import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BRANCH_KEYS = ["conv_id", "branch"]
_AUDIT_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_AUDIT_BATCH_SIZE = 4096


def format_paths(
    paths: DataFrame,
    messages: DataFrame,
    loss_role: str = "assistant",
    part_messages: int = 1024,
) -> DataFrame:
    """Format each ``reply_trees.best_paths`` path as a conversation, using ``role`` and ``text`` from ``messages``.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``part``, the formatted ``text`` and its
    ``loss_spans``: the ``start`` and exclusive ``end`` offsets, in code points, of each ``loss_role`` text.

    Each conversation is one row with a null ``part``, unless its thread has more than ``part_messages``
    rows. In that case it is split into one row per ``part_messages`` messages, each with its own spans and
    a 0-based ``part``. Concatenating the parts in order gives the full conversation.

    A null role or text is treated as empty. Rows with a duplicate message id each become a turn, ordered
    by role and text, and stay in the same part. Missing messages are skipped. Other columns are ignored.
    """
    messages = messages.select(
        *MESSAGE_KEYS,
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    large_threads = materialize(
        messages.groupBy("conv_id").count().where(F.col("count") > part_messages)
    )

    def filter_small(df: DataFrame) -> DataFrame:
        return (
            salted_join(df, large_threads, ["conv_id"], "message_id", "left")
            .where("count IS NULL")
            .drop("count")
        )

    def filter_large(df: DataFrame) -> DataFrame:
        return salted_join(df, large_threads, ["conv_id"], "message_id").drop("count")

    small_df = _join_by_thread(filter_small(paths), filter_small(messages)).withColumn(
        "part", F.lit(None).cast("bigint")
    )
    formatted_df = _format_turns(small_df, loss_role)
    if large_threads.isEmpty():
        return formatted_df
    large_df = salted_join(
        filter_large(paths), filter_large(messages), MESSAGE_KEYS, "branch"
    )
    multipart_df = large_df.withColumn(
        "part", F.floor(F.col("position") / part_messages)
    )
    return formatted_df.union(_format_turns(multipart_df, loss_role))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, original text)`` pairs."""
    turns = (
        turn.removesuffix(TURN_END).partition("\n")
        for turn in formatted.split(TURN_START)[1:]
    )
    return [(unquote_plus(role), unescape(body)) for role, _, body in turns]


def unescape(body: str) -> str:
    """Reverse the escaping applied to a turn's text during formatting."""
    return re.sub(r"<\\(\\*\|)", r"<\1", body)


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse each formatted conversation and compute counts and digests for round-trip validation.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` code points in the loss spans, unescaped and concatenated.

    Digests must be computed sequentially, so all parts of a conversation are streamed through one task,
    one part at a time. Single-row conversations are audited without a shuffle.
    """
    schema = StructType(
        [
            formatted_df.schema["conv_id"],
            *StructType.fromDDL(f"{_AUDIT_SCHEMA}, branch bigint"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        audits = (
            dict(
                zip(
                    arrow_schema.names,
                    (conv_id, *_compute_audit_metrics(parts), branch),
                )
            )
            for (conv_id, branch), parts in groupby(rows, itemgetter(*_BRANCH_KEYS))
        )
        while audit_batch := list(islice(audits, _AUDIT_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(audit_batch, arrow_schema)

    df = formatted_df.select(*_BRANCH_KEYS, "part", "text", "loss_spans")
    parts_df = (
        df.where("part IS NOT NULL")
        .repartition(*_BRANCH_KEYS)
        .sortWithinPartitions(*_BRANCH_KEYS, "part")
    )
    return (
        df.where("part IS NULL")
        .mapInArrow(audit_partition, schema)
        .union(parts_df.mapInArrow(audit_partition, schema))
    )


def _join_by_thread(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Join on the message keys but partition by thread, so aggregating a path needs no extra shuffle."""
    content_df = messages.select(*MESSAGE_KEYS, F.struct("role", "text").alias("said"))
    return (
        paths.unionByName(content_df, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn(
            "said", F.collect_list("said").over(Window.partitionBy(*MESSAGE_KEYS))
        )
        .where("branch IS NOT NULL")
        .select(*paths.columns, F.inline("said"))
    )


def _format_turns(turns: DataFrame, loss_role: str) -> DataFrame:
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = F.regexp_replace("text", r"<(\\*\|)", r"<\\$1")
    turn_window = Window.partitionBy(*_BRANCH_KEYS, "part").orderBy(
        "position", "role", "text"
    )
    turn_length = F.length(header) + F.length(body) + len(TURN_END)
    end_offset = F.sum(turn_length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(TURN_END)
    formatted_turn = F.struct(
        "end", F.concat(header, "body", F.lit(TURN_END)).alias("turn")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        turns.withColumn("end", end_offset)
        .withColumn("body", body)
        .groupBy(*_BRANCH_KEYS, "branch_score", "part")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(formatted_turn))["turn"], ""
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == loss_role, span))
            ).alias("loss_spans"),
        )
    )


def _compute_audit_metrics(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    """Compute the ``_AUDIT_SCHEMA`` fields for one conversation from its ordered parts."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text = part["text"]
        turns = parse_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
