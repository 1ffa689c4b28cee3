"""Track which rows of an append-only table an incremental job has processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.sources.batches import AppendTable
from spendlens.sources.storage import Folder, create_small_dataframe


class LoadLog:
    """Track the ``loaded_at`` dates on which ``raw_df`` has more rows than a job has recorded as processed.

    A timestamp high-water mark would miss late-arriving rows from the latest load or a delayed earlier
    one. Counting scans a single narrow column, and the result has only one row per calendar day.
    """

    def __init__(self, folder: Folder, raw_df: DataFrame):
        self._table = AppendTable(folder, "load_day date, rows bigint")
        self._raw = raw_df
        self.batch = self._table.next_batch()
        processed_counts = (
            dict(self._table.read().groupBy("load_day").max("rows").collect())
            if self.batch
            else {}
        )
        current_counts = (
            raw_df.groupBy(F.col("loaded_at").cast("date")).count().collect()
        )
        self.grown_days: dict[date, int] = {
            day: count
            for day, count in current_counts
            if count > processed_counts.get(day, 0)
        }

    def unread(self) -> DataFrame:
        """Return all rows for load dates with new data, which may include already processed rows."""
        loaded_at = F.col("loaded_at")
        days = list(self.grown_days)
        lower_bound = F.lit(min(days, default=date.max)).cast("timestamp_ntz")
        return self._raw.filter(
            (loaded_at >= lower_bound) & loaded_at.cast("date").isin(days)
        )

    def record(self) -> None:
        """Checkpoint the counts in ``grown_days``. Call this last, so an interrupted run is safe to retry."""
        counts = create_small_dataframe(
            self._raw.sparkSession, self.grown_days.items(), self._table.schema
        )
        self._table.append(self.batch, counts)
