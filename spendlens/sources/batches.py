"""Incrementally updated tables, stored as one Parquet table per batch ID.

This is the standard way to make ``foreachBatch`` and incremental jobs idempotent on plain files: a
batch is visible only once its write has committed, and rewriting a batch ID overwrites only that
batch. The cost of a change scales with the rows it affects rather than the table size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.sources.storage import Folder, materialize
from spendlens.vocabulary import IS_DELETED_COLUMN, Keys

# Streaming batch IDs start at 0, so the initial load uses the ID before that.
_INITIAL_BATCH = -1

_BATCH_DIR_PREFIX = "batch="


class AppendTable:
    """An append-only table written in batches. The schema is optional only when reading a non-empty table."""

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def start_with(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the initial batch unless one exists, and return the stored initial rows."""
        if _INITIAL_BATCH in self.batches():
            return self.read(before=_INITIAL_BATCH + 1)
        return self.append(_INITIAL_BATCH, df)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, write it as the given batch and read it back."""
        return self.folder.write(
            f"{_BATCH_DIR_PREFIX}{batch_id}", df.to(self.schema.toNullable())
        )

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches between ``after`` and ``before``, exclusive."""
        return [
            batch_id
            for batch_id in self.folder.numbered(_BATCH_DIR_PREFIX)
            if (after is None or batch_id > after)
            and (before is None or batch_id < before)
            and self._location(batch_id)
        ]

    def next_batch(self) -> int:
        """Return the next batch ID. The ID of an uncommitted batch is reused on retry."""
        return max(self.batches(), default=_INITIAL_BATCH) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        return self.read_batches(self.batches(before=before)).drop("batch")

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the given committed batches, with the ``batch`` partition column unless ``batch_ids`` is empty."""
        options = {"basePath": self.folder.path} if batch_ids else {}
        paths = [self._location(batch_id).path for batch_id in batch_ids]
        return self.folder.spark.read.load(paths, "parquet", self.schema, **options)

    def _location(self, batch_id: int) -> Folder | None:
        return self.folder.current_version(f"{_BATCH_DIR_PREFIX}{batch_id}")


class KeyedTable:
    """A table that supports upserts and deletes by a non-null key.

    Reads merge the latest snapshot with subsequent change batches. A new snapshot is written every
    ``snapshot_every`` batches to keep reads cheap.
    """

    def __init__(
        self,
        folder: Folder,
        key: Keys,
        schema: StructType | str | None = None,
        snapshot_every: int = 50,
    ):
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.snapshots = AppendTable(folder / "snapshots", schema)
        change_schema = schema and StructType(list(self.snapshots.schema)).add(
            IS_DELETED_COLUMN, "boolean"
        )
        self.changes = AppendTable(folder / "changes", change_schema)

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and delete rows whose ``is_deleted`` is true.

        Returns the rows as stored.
        """
        if batch_id and batch_id % self.snapshot_every == 0:
            # Snapshot only the earlier batches, since a retry may still overwrite this one.
            self.snapshots.append(batch_id - 1, self.read(before=batch_id))
        changes = (
            df
            if IS_DELETED_COLUMN in df.columns
            else df.withColumn(IS_DELETED_COLUMN, F.lit(False))
        )
        return self.changes.append(batch_id, changes).drop(IS_DELETED_COLUMN)

    def accumulate(
        self,
        batch_id: int,
        updates: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Combine ``updates`` (one row per key) with matching existing rows using ``aggregate_fn``, then upsert."""
        if batch_id or self.snapshots.batches():
            updates = materialize(updates)
            updates = aggregate_fn(
                updates.unionByName(
                    self.read(before=batch_id, among=updates.select(*self.key))
                )
            )
        return self.upsert(batch_id, updates)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a snapshot of ``df`` as of the latest batch. Later batches apply on top."""
        self.snapshots.append(self.changes.next_batch() - 1, df)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state prior to batch ``before``.

        ``among`` holds distinct values of one or more key columns and filters the result to matching rows.
        """

        def read_filtered(table: AppendTable, batch_ids: list[int]) -> DataFrame:
            df = table.read_batches(batch_ids)
            if among is None:
                return df
            return df.join(among, among.columns, "left_semi").select(*df.columns)

        snapshot_ids = self.snapshots.batches(before=before)[-1:]
        change_ids = self.changes.batches(
            after=max(snapshot_ids, default=None), before=before
        )
        if not change_ids:
            return read_filtered(self.snapshots, snapshot_ids).drop("batch")
        changes = read_filtered(self.changes, change_ids)
        if len(change_ids) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("batch"))
            )
            changes = (
                changes.withColumn("age", recency_rank).filter("age = 1").drop("age")
            )
        upserted_rows = changes.filter(~F.col(IS_DELETED_COLUMN)).drop(
            "batch", IS_DELETED_COLUMN
        )
        if not snapshot_ids:
            return upserted_rows
        unchanged_rows = read_filtered(self.snapshots, snapshot_ids).join(
            changes, self.key, "left_anti"
        )
        return upserted_rows.unionByName(unchanged_rows.drop("batch"))
