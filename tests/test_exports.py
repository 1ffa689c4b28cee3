"""Tests for jobs that read CSV files. All merchants and malformed files here are synthetic."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from spendlens import cli
from spendlens.operators.features import FEATURES
from spendlens.plans import cards, exports, reports
from spendlens.sources.csv_files import read_csv
from tests.support import (
    ReferenceDataset,
    assert_same_rows,
    read_latest_metrics,
    collect_as_dicts,
    read_output_table,
    write_tables,
)


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_classifies_statement_folder_with_starter_rules(spark, tmp_path):
    files = {
        "one.csv": 'date,description,amount\n2025-01-06,"CORNER GROCER, EAST",12.50\n',
        "two.csv": "amount,category,description,date\r\n3,Mine,NOWHERE,soon\r\n",
        "cut.csv": 'date,description,amount\n2025-01-06,"CUT',
    }
    cli.main(
        [
            "--job=classify_statement_files",
            "--csv",
            write_files(tmp_path / "in", files),
            f"--output={tmp_path}",
        ]
    )
    output_df = read_csv(spark, str(tmp_path / "categorized_csv" / "v1"))
    assert sorted(
        output_df.select(
            "description", "amount", "given_category", "category"
        ).collect()
    ) == [
        ("CORNER GROCER, EAST", "12.50", None, "Groceries"),
        ("NOWHERE", "3", "Mine", "Unclassified"),
    ]
    assert read_latest_metrics(tmp_path / "line_counts") == {
        "total_rows": 2,
        "unclassified_rows": 1,
        "review_queue": 1,
    }
    (rejected_file,) = read_output_table(spark, tmp_path / "rejected_files").collect()
    assert (
        rejected_file.path.endswith("cut.csv") and rejected_file.reason == "bad_quoting"
    )


@pytest.mark.parametrize(("options", "months"), [([], 1), (["--keep-last-month"], 2)])
def test_summarizes_exports_with_insufficient_training_data(
    spark, tmp_path, options, months
):
    days = ["2025-01-04", "2025-01-06", "2025-01-07", "2025-02-03", "never"]
    text = "\n".join(
        ["date,description,amount,category", *[f"{day},SHOP,10,food" for day in days]]
    )
    files = {
        "ledger_id=7/a.csv": text,
        "ledger_id=7/b.csv": text,
        "ledger_id=8/c.csv": "x",
    }
    folder = write_files(tmp_path / "in", files)
    cli.main(
        ["--job=analyze_csv_exports", "--csv", folder, f"--output={tmp_path}", *options]
    )
    result = read_output_table(
        spark, tmp_path / "results" / "analyze_csv_exports"
    ).drop("last_month", "rolling_3m_spend")
    assert sorted(result.collect()) == [
        (7, 2, 4, 4, months, 0, 10, 0, None, None),
        (8, *[0] * 7, None, None),
    ]
    assert read_latest_metrics(tmp_path / "model_comparison") == {"best": None}


def test_upload_analysis_matches_equivalent_ledger_analysis(
    spark, sample_book, tmp_path
):
    records = enumerate(sample_book.expected("csv_scan"))
    rows = [
        record | {"txn_id": txn_id, "loaded_at": datetime(2025, 1, 1)}
        for txn_id, record in records
    ]
    reference = ReferenceDataset(write_tables(tmp_path / "in", ledger_txns=rows))
    result = exports.analyze_complete_exports(spark, sample_book.path, tmp_path)
    result = {row["ledger_id"]: row for row in collect_as_dicts(result)}
    assert result.keys() == {
        file["ledger_id"] for file in sample_book.expected("upload_files")
    }
    for audit in reference.expected("cleaning_audit"):
        assert audit.items() - result[audit["ledger_id"]].items() == {
            ("raw_rows", audit["raw_rows"])
        }
    assert_same_rows(
        read_output_table(spark, tmp_path / "weekend_summary"),
        reference.expected("weekend_summary"),
    )
    expected_months = reference.expected("monthly_features")
    monthly_df = read_output_table(spark, tmp_path / "monthly_table")
    assert_same_rows(monthly_df.select(*expected_months[0]), expected_months)
    month_counts = Counter(month["ledger_id"] for month in expected_months)
    assert all(
        row["month_count"] == month_counts[ledger_id]
        for ledger_id, row in result.items()
    )

    monthly_pdf = monthly_df.toPandas().sort_values("year_month").assign(one=1)
    monthly_pdf = monthly_pdf.assign(
        label=monthly_pdf.groupby("ledger_id").total_spend.shift(-1)
    ).dropna()
    labels_by_ledger = monthly_pdf.groupby("ledger_id").label
    is_test = 5 * labels_by_ledger.cumcount(
        ascending=False
    ) < labels_by_ledger.transform("size")
    design_matrix = monthly_pdf[[*FEATURES, "one"]]
    abs_errors = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[~is_test], monthly_pdf.label[~is_test])[0]
        - monthly_pdf.label
    ).abs()
    forest_pdf = (
        read_output_table(spark, tmp_path / "predictions")
        .where("model = 'Random Forest'")
        .toPandas()
    )
    assert is_test.any()
    for ledger_id, linear_errors in abs_errors[is_test].groupby(monthly_pdf.ledger_id):
        row, forest_errors = (
            result[ledger_id],
            forest_pdf.error[forest_pdf.ledger_id == ledger_id],
        )
        assert (row["test_rows"], row["linear_mae"]) == (
            len(linear_errors),
            pytest.approx(linear_errors.mean()),
        )
        assert row["forest_mae"] == pytest.approx(forest_errors.abs().mean(), abs=0.006)


@pytest.mark.parametrize(
    "job",
    [
        cards.classify_statement_files,
        exports.analyze_csv_exports,
        reports.analytics_report,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
