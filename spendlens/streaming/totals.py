"""Exact running totals, persisted in a table and updated with each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.operators.enrichment import fill_spend_type
from spendlens.sources.batches import KeyedTable
from spendlens.sources.storage import Folder
from spendlens.streaming.dedup import SeenTransactions
from spendlens.streaming.runner import TriggerOptions, build_update_writer, run
from spendlens.vocabulary import Keys


@dataclass(frozen=True)
class RunningTotals:
    """Incremental aggregate table ``name``: ``total`` aggregates new rows by ``key``, and ``add_up`` merges the results."""

    name: str
    key: Keys
    total: Callable[[DataFrame], DataFrame]
    add_up: Callable[[DataFrame], DataFrame]

    def keep_current(
        self, raw_df: DataFrame, output: Folder, trigger_options: TriggerOptions
    ) -> DataFrame:
        """Aggregate the ledger stream ``raw_df`` into the table under ``output`` and return the updated table."""
        seen_table = SeenTransactions(output / f"{self.name}_rows", raw_df)
        totals_table = KeyedTable(
            output / self.name, self.key, self.total(seen_table.read()).schema
        )

        def process_batch(batch_id: int, batch_df: DataFrame) -> None:
            totals_table.accumulate(
                batch_id,
                self.total(fill_spend_type(seen_table.add(batch_id, batch_df))),
                self.add_up,
            )

        run(
            output,
            trigger_options,
            {self.name: build_update_writer(raw_df, process_batch)},
        )
        return cast_sums_to_double(totals_table.read())
