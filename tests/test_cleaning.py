"""Tests for cleaning, enrichment and their output tables. Malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spendlens.operators import cleaning, enrichment
from spendlens.plans import inputs, ledger
from spendlens.sources.storage import create_small_dataframe
from spendlens.streaming import metrics
from tests.support import (
    assert_same_rows,
    column,
    create_input_df,
    raw_rows,
    read_latest_metrics,
    collect_as_dicts,
    read_output_table,
    transactions,
    write_tables,
)

DIRTY_ROWS = raw_rows(
    {},
    {
        "txn_date": "2025-1-6 ",
        "description": "\tSHOP",
        "amount": "1e1",
        "category": "FOOD",
    },
    {"description": "shop"},
    {"bank_ref": "R1"},
    {"description": "NA", "category": " "},
    {"txn_date": "2025-02-30", "amount": "x"},
    {"amount": "$10"},
    {"category": "None"},
    {"category": "None"},
)


def test_deduplicates_after_parsing_and_keeps_lowest_id(spark):
    clean_df = cleaning.clean(create_input_df(spark, "ledger_txns", DIRTY_ROWS))
    assert column(clean_df, "txn_id") == [1, 3, 4, 5]
    assert column(clean_df, "category") == ["Food", "Food", "Food", ""]
    assert column(clean_df, "description") == ["SHOP", "shop", "SHOP", None]


def test_rejected_rows_report_first_failed_check(spark):
    rejected_df = cleaning.rejected_rows(
        create_input_df(spark, "ledger_txns", DIRTY_ROWS)
    )
    assert sorted(
        (r["txn_id"], r["reason"], r["kept_txn_id"])
        for r in collect_as_dicts(rejected_df)
    ) == [
        (2, "duplicate", 1),
        (6, "bad_date", None),
        (7, "bad_amount", None),
        (8, "no_category", None),
        (9, "no_category", None),
    ]


def test_cleaning_overwrites_output_and_reports_counts(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", ledger_txns=DIRTY_ROWS)
    output_dir = tmp_path / "out"
    for _ in range(2):
        ledger.clean_transactions(spark, input_dir, output_dir)
    assert read_output_table(spark, output_dir / "clean_ledger").count() == 4
    counts = read_latest_metrics(output_dir / "row_counts")
    assert counts == {
        "raw_rows": 9,
        "invalid_rows": 4,
        "duplicate_rows": 1,
        "clean_rows": 4,
    }


def test_empty_ledger_reports_zero_counts(spark, tmp_path):
    assert ledger.clean_transactions(
        spark, write_tables(tmp_path), tmp_path / "out"
    ).isEmpty()
    counts = read_latest_metrics(tmp_path / "out" / "row_counts")
    assert counts == {
        "raw_rows": 0,
        "invalid_rows": 0,
        "duplicate_rows": 0,
        "clean_rows": 0,
    }


def test_missing_required_column_fails_job(spark, tmp_path):
    missing_amount_df = create_input_df(spark, "ledger_txns", DIRTY_ROWS).drop("amount")
    missing_amount_df.write.parquet(str(tmp_path / "ledger_txns.parquet"))
    with pytest.raises(ValueError, match="required columns: amount"):
        ledger.clean_transactions(spark, str(tmp_path))


def test_rows_reloaded_with_higher_ids_are_deduplicated(spark, odd_book):
    raw_df = inputs.load_raw_ledger(spark, odd_book.path)
    reloaded_df = raw_df.union(
        raw_df.withColumn("txn_id", F.col("txn_id") + 10**6)
    ).repartition(7)
    assert_same_rows(
        cleaning.clean(reloaded_df), odd_book.expected("clean_transactions")
    )


def test_typed_fields_and_extra_columns_pass_through(spark):
    rows = [
        (txn_id, date(2025, 1, 6), "A", 1.5, "food", note)
        for txn_id, note in enumerate("xyx")
    ]
    schema = (
        "txn_id long, txn_date date, description string, amount double, category string"
    )
    clean_df = cleaning.clean(
        create_small_dataframe(spark, rows, f"{schema}, `no. on slip` string")
    )
    assert column(clean_df, "no. on slip") == ["x", "y"]
    assert column(clean_df, "amount") == [Decimal("1.50")] * 2
    assert column(enrichment.enrich(clean_df), "spend_type") == ["Necessary"] * 2


def test_parses_custom_date_formats_and_includes_time_in_dedup_key(spark):
    date_strings = ["1/6/2025", "2025-1-6 00:00:00", "2025-1-6 09:30:00", "2025-1-6"]
    raw_df = create_input_df(
        spark, "ledger_txns", raw_rows(*[{"txn_date": text} for text in date_strings])
    )
    clean_df = cleaning.clean(
        cleaning.parse_dates_with_formats(raw_df, ["M/d/yyyy", "yyyy-M-d HH:mm:ss"])
    )
    assert column(clean_df, "txn_id") == [1, 3]
    assert column(clean_df, "txn_date") == [date(2025, 1, 6)] * 2


def test_spend_types_are_filled_but_never_overwritten(spark):
    df = transactions(
        spark,
        {"category": "Shopping", "spend_type": "Necessary"},
        {"category": "Shopping", "spend_type": " necessary"},
        {"category": "Shopping", "spend_type": "\u3000"},
        {"category": "Groceries", "spend_type": None},
    )
    filled_df = enrichment.fill_spend_type(df)
    assert column(filled_df, "spend_type") == [
        "Necessary",
        " necessary",
        "Avoidable",
        "Uncategorized",
    ]
    assert_same_rows(enrichment.fill_spend_type(filled_df), filled_df)


def test_one_hot_writes_one_column_per_category(spark, tmp_path):
    rows = raw_rows(
        {"category": "a.b `c`"}, {"category": " "}, {"txn_date": "2025-01-05"}
    )
    ledger.one_hot(spark, write_tables(tmp_path, ledger_txns=rows), tmp_path / "out")
    output_df = read_output_table(spark, tmp_path / "out" / "encoded_ledger")
    assert [c for c in output_df.columns if c.startswith("cat_")] == [
        "cat_",
        "cat_A.B `C`",
        "cat_Food",
    ]
    assert column(output_df, "cat_A.B `C`") == [1, 0, 0]
    assert column(output_df, "dow_6") == [0, 0, 1]


def test_one_hot_splits_overflow_categories_across_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(enrichment, "TABLE_WIDTH", 3)
    labels = ["A", "B", "C", "Kids", "\N{KELVIN SIGN}ids"]
    input_dir = write_tables(
        tmp_path, ledger_txns=raw_rows(*[{"category": label} for label in labels])
    )
    encoded_df = ledger.one_hot(spark, input_dir, tmp_path / "out")
    assert column(encoded_df, "cat_flags") == [
        [int(i == j) for j in range(5)] for i in range(5)
    ]
    assert read_latest_metrics(tmp_path / "out" / "encoded_tables") == {"tables": 3}
    assert column(
        read_output_table(spark, tmp_path / "out" / "encoded_ledger_2"), "cat_Kids"
    ) == [0, 0, 0, 1, 0]
    assert column(
        read_output_table(spark, tmp_path / "out" / "encoded_ledger_3"),
        f"cat_{labels[4]}",
    ) == [0, 0, 0, 0, 1]


def test_encoding_supports_high_cardinality_categories(spark):
    df = spark.range(10_001).select(
        F.col("id").alias("txn_id"), F.format_string("C%05d", "id").alias("category")
    )
    vocabulary = enrichment.build_category_vocabulary(df)
    assert [len(group) for group in enrichment.split_category_groups(vocabulary)] == [
        1000
    ] * 10 + [1]
    encoded_df = enrichment.with_category_flags(df, vocabulary)
    assert (
        encoded_df.filter(
            "size(cat_flags) = 10001 AND array_position(cat_flags, 1) = txn_id + 1"
        ).count()
        == 10_001
    )


@pytest.mark.parametrize("absent", ["amount", "ledger_id", "loaded_at"])
def test_column_missing_from_later_file_fails_batch_and_streaming_jobs(
    spark, tmp_path, absent
):
    input_dir = write_tables(tmp_path, ledger_txns=DIRTY_ROWS)
    table_dir = tmp_path / "ledger_txns.parquet"
    pq.write_table(
        pq.read_table(table_dir).drop_columns(absent), table_dir / "part-1.parquet"
    )
    with pytest.raises(
        ValueError, match=f"part-1.parquet lacks the required columns: {absent}"
    ):
        ledger.clean_transactions(spark, input_dir)
    with pytest.raises(
        StreamingQueryException, match=f"lacks the required columns: {absent}"
    ):
        metrics.stream_monthly_features(spark, input_dir)
