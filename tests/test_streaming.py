"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import random
from datetime import datetime
from operator import itemgetter

import pytest

from spendlens.functions.numeric import cast_sums_to_double
from spendlens.models.evaluation import predict_next_month
from spendlens.models.forest import ModelStore
from spendlens.operators import grouping
from spendlens.plans.inputs import load_monthly_history
from spendlens.sources.storage import Folder
from spendlens.streaming import alerts, intake, metrics
from spendlens.streaming.dedup import SeenTransactions
from spendlens.streaming.runner import TriggerOptions
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    column,
    append_input_file,
    create_input_df,
    raw_rows,
    read_output_table,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerOptions(files_per_batch=1)


def run_stream_with_restart(spark, base_dir, job, streamed_tables, sort_key=None):
    """Write each streamed table as three files, running the job after the second and third.

    The first run's last checkpoint commit is deleted to simulate a crash between writing a batch
    and committing it, which forces the second run to replay that batch.
    """
    tables = generate_edge_case_tables()
    input_dir = base_dir / "in"
    output_dir = base_dir / "out"
    chunks = {}
    for name, rows in tables.items():
        if name in streamed_tables:
            rows = (
                sorted(rows, key=sort_key)
                if sort_key
                else random.Random(2).sample(rows, len(rows))
            )
            chunks[name] = [
                rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)
            ]
        else:
            append_input_file(input_dir, name, rows)
    for chunk_indices in ([0, 1], [2]):
        for commit_file in output_dir.glob("checkpoints/*/commits/*1*"):
            commit_file.unlink()
        for name in streamed_tables:
            for chunk_index in chunk_indices:
                append_input_file(input_dir, name, chunks[name][chunk_index])
        result_df = job(spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH)
    return result_df


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (metrics.stream_monthly_features, "ledger_txns", "monthly_features"),
        (metrics.stream_inefficiency_score, "ledger_txns", "inefficiency_score"),
        (intake.stream_review_decisions, "review_decisions", "apply_review_decisions"),
    ],
)
def test_stream_output_matches_batch_result(
    spark, odd_book, tmp_path, job, table, statement
):
    assert_same_rows(
        run_stream_with_restart(spark, tmp_path, job, [table]),
        odd_book.expected(statement),
    )


def test_clean_and_invalid_rows_are_written_exactly_once(spark, odd_book, tmp_path):
    clean_df = run_stream_with_restart(
        spark, tmp_path, intake.stream_clean_transactions, ["ledger_txns"]
    )
    assert_same_rows(clean_df, odd_book.expected("stream_clean_transactions"))
    invalid_df = spark.read.parquet(str(tmp_path / "out" / "invalid_rows")).select(
        "txn_id", "reason"
    )
    expected_invalid = [
        row
        for row in odd_book.expected("rejected_rows")
        if row["reason"] != "duplicate"
    ]
    assert sorted(map(tuple, invalid_df.collect())) == sorted(
        map(itemgetter("txn_id", "reason"), expected_invalid)
    )


def test_deduplicates_large_and_small_ledgers_across_empty_batch(
    spark, tmp_path, monkeypatch
):
    def make_batch(*rows):
        overrides = [
            {"ledger_id": ledger_id, "amount": amount, "description": None}
            for ledger_id, amount in rows
        ]
        return create_input_df(spark, "ledger_txns", raw_rows(*overrides))

    monkeypatch.setattr(grouping, "MAX_GATHERED_ROWS", 2)
    first_batch_df = make_batch((1, "1"), (1, "1.00"), (1, "2"), (2, "3"), (2, "3"))
    later_batch_df = make_batch((1, "2"), (1, "4"), (1, "4"), (2, "3"), (2, "1"))
    seen = SeenTransactions(Folder(spark, tmp_path), first_batch_df)
    assert sorted(column(seen.add(0, first_batch_df), "amount", by="ledger_id")) == [
        1,
        2,
        3,
    ]
    with pytest.raises(ValueError, match="lacks rows of earlier batches"):
        seen.add(2, later_batch_df)
    assert seen.add(1, make_batch((1, None))).isEmpty()
    assert column(seen.add(2, later_batch_df), "amount", by="ledger_id") == [4, 1]


def test_classifies_lines_from_both_issuers_and_queues_uncategorized(
    spark, odd_book, tmp_path
):
    lines_df = run_stream_with_restart(
        spark,
        tmp_path,
        intake.stream_categorize_statements,
        ["card_a_lines", "card_b_lines"],
    )
    expected = odd_book.expected("stream_categorize_statements")
    assert_same_rows(lines_df, expected)
    review_queue_df = read_output_table(spark, tmp_path / "out" / "lines_to_review")
    assert_same_rows(
        review_queue_df,
        [line for line in expected if line["spend_type"] == "Uncategorized"],
    )


def test_alerts_do_not_depend_on_batch_boundaries(spark, odd_book, tmp_path):
    load_order_key = itemgetter("loaded_at", "txn_id")
    alerts_df = run_stream_with_restart(
        spark, tmp_path, alerts.stream_anomaly_alerts, ["ledger_txns"], load_order_key
    )
    assert_same_rows(alerts_df, odd_book.expected("stream_anomaly_alerts"))


def test_alerts_do_not_depend_on_file_arrival_order(spark, odd_book, tmp_path):
    alerts_df = run_stream_with_restart(
        spark, tmp_path, alerts.stream_anomaly_alerts, ["ledger_txns"]
    )
    assert_same_rows(alerts_df, odd_book.expected("stream_anomaly_alerts"))


def test_alert_history_excludes_rows_from_same_load_across_batches(spark, tmp_path):
    later_load = [
        {"amount": amount, "loaded_at": datetime(2025, 3, 1)}
        for amount in ("900", "20", "900")
    ]
    rows = raw_rows({"amount": "9"}, {"amount": "11"}, *later_load)
    input_dir = write_tables(tmp_path, ledger_txns=rows[:3])
    append_input_file(input_dir, "ledger_txns", rows[3:])
    alerts_df = alerts.stream_anomaly_alerts(spark, input_dir, pace=ONE_FILE_PER_BATCH)
    assert column(alerts_df, "txn_id") == [3, 4]
    assert column(alerts_df, "history_rows") == [2, 2]


def test_streaming_forecasts_match_batch_predictions_from_saved_model(
    spark, odd_book, tmp_path
):
    streamed_df = run_stream_with_restart(
        spark, tmp_path, metrics.stream_forecast_refresh, ["ledger_txns"]
    )
    assert len(list((tmp_path / "out" / "model").glob("forest/v*"))) == 1
    model = ModelStore(Folder(spark, tmp_path / "out" / "model")).load()
    batch_df = predict_next_month(model, load_monthly_history(spark, odd_book.path))
    assert_same_rows(
        streamed_df, cast_sums_to_double(batch_df.select(streamed_df.columns))
    )


def test_stream_leaves_session_config_unchanged(spark, odd_book):
    conf_before = spark.conf.getAll
    metrics.stream_inefficiency_score(spark, odd_book.path)
    assert spark.conf.getAll == conf_before
