"""Streaming alerts for transactions that are unusually high compared with earlier loads.

The history of each ledger and category consists of two sets of moments: one for the latest load and
one for all prior loads. The latest load is tracked separately because it may continue in the next
micro-batch, and rows from the same load must not count toward each other's baseline. If rows older
than that load arrive late, their ledger and category is rescored from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.functions.moments import (
    MOMENT_COLUMNS,
    moment_aggregates,
    spread,
    z_score,
)
from spendlens.operators.anomalies import DEFAULT_THRESHOLD
from spendlens.operators.grouping import (
    apply_per_ledger,
    salted_join,
    top_n_per_group,
    with_preceding_totals,
)
from spendlens.sources.batches import AppendTable, KeyedTable
from spendlens.sources.storage import materialize, resolve_output_folder
from spendlens.sources.tables import stream_table
from spendlens.streaming.dedup import get_first_arrivals, dedup_keep_earliest
from spendlens.streaming.runner import TriggerOptions, build_update_writer, run
from spendlens.vocabulary import IS_DELETED_COLUMN

_GROUP_KEY = ("ledger_id", "category")
_LOAD_KEY = (*_GROUP_KEY, "loaded_at")
_PRIOR_MOMENT_COLUMNS = {name: f"earlier_{name}" for name in MOMENT_COLUMNS}

_MOMENT_TYPES = dict.fromkeys(MOMENT_COLUMNS, "decimal(38,0)") | {
    "n": "bigint",
    "total": "decimal(38,2)",
}
_HISTORY_SCHEMA = (
    "ledger_id bigint, category string, loaded_at timestamp_ntz, "
    + ", ".join(
        f"{name} {data_type}, {_PRIOR_MOMENT_COLUMNS[name]} {data_type}"
        for name, data_type in _MOMENT_TYPES.items()
    )
)
_ARRIVAL_SCHEMA = """
    loaded_at timestamp_ntz, txn_id bigint, ledger_id bigint, txn_date date, description string,
    amount decimal(18,2), category string, spend_type string, account string, bank_ref string, replaces boolean
"""
_ALERT_SCHEMA = """
    txn_id bigint, ledger_id bigint, txn_date date, description string, amount decimal(18,2),
    category string, loaded_at timestamp_ntz, history_rows bigint, z_score double
"""


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Alert on rows whose z-score against earlier loads of their ledger and category exceeds ``threshold``.

    The final alerts are independent of file arrival order and micro-batch boundaries.
    """
    output = resolve_output_folder(spark, output_dir, "stream_anomaly_alerts")
    raw_df = stream_table(spark, data_dir, "ledger_txns", pace.files_per_batch)
    arrivals_table = AppendTable(output / "arrived_rows", _ARRIVAL_SCHEMA)
    history_table = KeyedTable(output / "histories", _GROUP_KEY, _HISTORY_SCHEMA)
    alerts_table = KeyedTable(output / "alerts", ["txn_id"], _ALERT_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        txns_df = arrivals_table.append(
            batch_id,
            get_first_arrivals(
                batch_df, arrivals_table.read(before=batch_id) if batch_id else None
            ),
        )
        history_df = history_table.read(
            before=batch_id, among=txns_df.select(*_GROUP_KEY).distinct()
        )
        stale_alerts_df = None
        if (
            batch_id
            and not (
                late_groups_df := materialize(
                    _find_groups_with_late_data(txns_df, history_df)
                )
            ).isEmpty()
        ):
            prior_txns_df = arrivals_table.read(before=batch_id).join(
                late_groups_df, list(_GROUP_KEY), "left_semi"
            )
            txns_df = materialize(
                dedup_keep_earliest(txns_df.unionByName(prior_txns_df))
            )
            history_df = history_df.join(late_groups_df, list(_GROUP_KEY), "left_anti")
            stale_alerts_df = alerts_table.read(before=batch_id).join(
                late_groups_df, list(_GROUP_KEY), "left_semi"
            )
        load_moments_df = _compute_load_moments(txns_df, history_df)
        new_alerts_df = _detect_alerts(txns_df, load_moments_df, threshold)
        alerts_table.upsert(
            batch_id,
            (
                new_alerts_df
                if stale_alerts_df is None
                else _build_alert_changes(new_alerts_df, stale_alerts_df)
            ),
        )
        history_table.upsert(
            batch_id,
            top_n_per_group(
                load_moments_df, _GROUP_KEY, [F.desc("loaded_at")], 1, "age"
            ).drop("age"),
        )

    run(output, pace, {"alerts": build_update_writer(raw_df, process_batch)})
    return alerts_table.read()


def _find_groups_with_late_data(txns_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the groups in which a new row predates or replaces a row that was already scored."""
    batch_summary_df = txns_df.groupBy(*_GROUP_KEY).agg(
        F.min("loaded_at").alias("oldest"), F.bool_or("replaces").alias("replaces")
    )
    return (
        batch_summary_df.join(history_df, list(_GROUP_KEY))
        .filter("oldest < loaded_at OR replaces")
        .select(*_GROUP_KEY)
    )


def _build_alert_changes(
    new_alerts_df: DataFrame, stale_alerts_df: DataFrame
) -> DataFrame:
    tombstones_df = stale_alerts_df.join(
        new_alerts_df, "txn_id", "left_anti"
    ).withColumn(IS_DELETED_COLUMN, F.lit(True))
    return new_alerts_df.select(
        *stale_alerts_df.columns, F.lit(False).alias(IS_DELETED_COLUMN)
    ).unionByName(tombstones_df)


def _compute_load_moments(txns_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute each load's moments and the cumulative moments of prior loads per group, including stored history."""
    parts = (
        txns_df.groupBy(*_LOAD_KEY)
        .agg(*moment_aggregates(F.col("amount")))
        .unionByName(history_df.select(*_LOAD_KEY, *MOMENT_COLUMNS))
        # Moments from before a group's latest load get a null loaded_at, so they sort first.
        .unionByName(
            _select_prior_moments(history_df).drop("loaded_at"),
            allowMissingColumns=True,
        )
    )
    ledger_ids_df = txns_df.select("ledger_id").unionByName(
        history_df.select("ledger_id")
    )
    return materialize(
        apply_per_ledger(
            parts,
            _running_moments_via_window,
            _running_moments_via_range_partition,
            sized_by=ledger_ids_df,
        )
    )


def _sum_moments(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_LOAD_KEY).agg(
        *[F.sum(name).alias(name) for name in MOMENT_COLUMNS]
    )


def _running_moments_via_window(parts: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*_GROUP_KEY)
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _sum_moments(parts).withColumns(
        {
            prior_name: F.try_sum(name).over(preceding_window)
            for name, prior_name in _PRIOR_MOMENT_COLUMNS.items()
        }
    )


def _running_moments_via_range_partition(parts: DataFrame) -> DataFrame:
    return with_preceding_totals(
        _sum_moments(parts), _GROUP_KEY, ["loaded_at"], _PRIOR_MOMENT_COLUMNS
    )


def _detect_alerts(
    txns_df: DataFrame, load_moments_df: DataFrame, threshold: float
) -> DataFrame:
    baselines_df = _select_prior_moments(load_moments_df).select(
        *_LOAD_KEY, spread().alias("history")
    )
    history = F.col("history")
    return (
        salted_join(txns_df, baselines_df, _LOAD_KEY, "txn_id")
        .withColumns(
            {"history_rows": history["n"], "z_score": z_score(F.col("amount"), history)}
        )
        .filter(F.col("z_score") > threshold)
    )


def _select_prior_moments(load_moments_df: DataFrame) -> DataFrame:
    return load_moments_df.select(
        *_LOAD_KEY,
        *[
            F.col(prior_name).alias(name)
            for name, prior_name in _PRIOR_MOMENT_COLUMNS.items()
        ],
    )
