"""Helpers for starting a job's streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spendlens.session import is_local
from spendlens.sources.storage import Folder, scratch_scope

# Duplicates can arrive at any time, so state never expires. RocksDB keeps it off the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files in bounded micro-batches and then stops, which
    suits scheduled runs. With an ``interval`` such as ``"1 minute"`` it runs until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def build_append_writer(stream_df: DataFrame, destination: Folder) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The sink's commit log guarantees exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", destination.path)


def build_update_writer(
    stream_df: DataFrame, process_batch: Callable[[int, DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's ID and new or updated rows to ``process_batch``.

    After a restart the last batch can be replayed with the same ID, so ``process_batch`` must key its
    writes by batch ID to be idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_id, batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)


def run(
    output: Folder,
    trigger_options: TriggerOptions,
    writers: Mapping[str, DataStreamWriter],
) -> None:
    """Run the named queries concurrently with checkpoints under ``output``. Stop all of them if one fails."""
    trigger = (
        {"processingTime": trigger_options.interval}
        if trigger_options.interval
        else {"availableNow": True}
    )
    queries = []
    try:
        with _use_state_store_defaults(output.spark):
            for name, writer in writers.items():
                checkpoint_path = (output / "checkpoints" / name).path
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
                )
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. Queries copy the session config on start, so it is safe to restore."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Streaming shuffle partitions are never coalesced, and the default of 200 state stores overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
