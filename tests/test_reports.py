"""Tests for the spending report, insight briefs and CLI."""

import statistics

import pytest

from spendlens import cli
from spendlens.models.forest import ModelStore
from spendlens.operators import features
from spendlens.plans import inputs, months, reports
from spendlens.sources.storage import Folder
from tests.support import (
    assert_same_rows,
    column,
    histories,
    get_expected_training_data,
    read_latest_metrics,
    collect_as_dicts,
    read_output_table,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    """Return a shared output directory, so the first job trains the model and later jobs load it."""
    return tmp_path_factory.mktemp("reports")


def index_by_ledger_id(rows):
    return {row["ledger_id"]: row for row in rows}


def test_spending_report_matches_section_tables(spark, odd_book, output):
    report = index_by_ledger_id(
        collect_as_dicts(reports.spending_report(spark, odd_book.path, output))
    )
    section_names = [
        "category_summary",
        "inefficiency_score",
        "monthly_trends",
        "anomalies",
    ]
    sections = {name: odd_book.expected(name) for name in section_names}
    top_avoidable = [
        row
        for row in odd_book.expected("avoidable_transactions")
        if row["spend_rank"] <= 10
    ]
    for name, rows in (sections | {"avoidable_transactions": top_avoidable}).items():
        assert_same_rows(read_output_table(spark, output / name), rows)

    forecasts_df = read_output_table(spark, output / "forecast_next_month").drop(
        "base_month", "test_rows"
    )
    per_ledger_sections = [
        sections["inefficiency_score"],
        sections["monthly_trends"],
        collect_as_dicts(forecasts_df),
    ]
    top_categories = index_by_ledger_id(
        row for row in sections["category_summary"] if row["spend_rank"] == 1
    )
    assert report.keys() == top_categories.keys()
    for ledger_id, row in report.items():
        assert row == {
            **{
                name: value
                for section in per_ledger_sections
                for name, value in index_by_ledger_id(section)[ledger_id].items()
            },
            "top_category": top_categories[ledger_id]["category"],
            "anomaly_count": sum(
                r["ledger_id"] == ledger_id for r in sections["anomalies"]
            ),
            "top_avoidable_spend": float(
                sum(r["amount"] for r in top_avoidable if r["ledger_id"] == ledger_id)
            ),
        }


def test_ledgers_with_at_least_two_months_get_forecast_and_interval(
    spark, odd_book, output
):
    forecasts = index_by_ledger_id(
        collect_as_dicts(reports.forecast_next_month(spark, odd_book.path, output))
    )
    analysis_summary = reports.prepare_analysis(spark, odd_book.path, output).first()
    assert analysis_summary.model_state == "loaded"
    assert analysis_summary.transactions == len(odd_book.expected("clean_transactions"))
    assert forecasts.keys() == histories(odd_book).keys()
    test_ledger_ids = [
        row["ledger_id"]
        for row in get_expected_training_data(odd_book)
        if row["split"] == "test"
    ]
    for ledger_id, history in histories(odd_book).items():
        row, latest = forecasts[ledger_id], history[-1]
        assert (row["base_month"], row["forecast_month"]) == (
            latest["year_month"],
            latest["following_month"],
        )
        assert row["test_rows"] == test_ledger_ids.count(ledger_id)
        assert row["test_rows"] or row["mae"] == analysis_summary.mae
        if len(history) == 1:
            assert row["predicted"] is row["low"] is row["high"] is None
        else:
            margins = (row["predicted"] - row["low"], row["high"] - row["predicted"])
            assert margins == pytest.approx((row["mae"], row["mae"]))


def test_forecast_interval_uses_per_ledger_mae(spark, odd_book, output):
    forecasts = index_by_ledger_id(
        collect_as_dicts(reports.forecast_next_month(spark, odd_book.path, output))
    )
    test_df = features.filter_test_rows(
        features.forecast_dataset(inputs.load_monthly_history(spark, odd_book.path))
    )
    predictions = collect_as_dicts(
        ModelStore(Folder(spark, output / "model")).load().predict(test_df)
    )
    abs_errors = [
        (row["ledger_id"], abs(float(row[features.LABEL]) - row["prediction"]))
        for row in predictions
    ]
    for ledger_id in dict(abs_errors):
        ledger_mae = statistics.mean(
            error
            for error_ledger_id, error in abs_errors
            if error_ledger_id == ledger_id
        )
        assert forecasts[ledger_id]["mae"] == pytest.approx(ledger_mae, abs=0.006)
    assert forecasts[12]["mae"] == pytest.approx(
        statistics.mean(error for _, error in abs_errors), abs=0.006
    )
    assert read_latest_metrics(output / "row_counts")["clean_rows"] == len(
        odd_book.expected("clean_transactions")
    )


def test_brief_lists_categories_by_rank_and_marks_unavailable_values(
    spark, odd_book, output
):
    briefs = index_by_ledger_id(
        collect_as_dicts(reports.insight_brief(spark, odd_book.path, output))
    )
    assert (
        briefs.keys()
        == index_by_ledger_id(odd_book.expected("inefficiency_score")).keys()
    )
    for row in odd_book.expected("category_summary"):
        line = briefs[row["ledger_id"]]["brief"].splitlines()[row["spend_rank"]]
        assert line.startswith(
            f"- {row['category']} ({row['spend_type']}): ${row['total_spend']:,.2f}, "
        )
    refund_only = briefs[12]
    assert (refund_only["total_text"], refund_only["avoidable_text"]) == (
        "$-50.00",
        "$0.00",
    )
    assert (
        "Verdict: unavailable.\nForecast for next month: unavailable."
        in refund_only["brief"]
    )


def test_commands_run_in_fixed_order_and_write_to_separate_directories(
    spark, odd_book, tmp_path
):
    steps = sorted(reports.retrain_and_report(spark, odd_book.path, tmp_path).collect())
    assert [step.command for step in steps] == ["predict", "anomalies", *["report"] * 6]
    outputs = [
        collect_as_dicts(read_output_table(spark, tmp_path / s.command / s.output_name))
        for s in steps
    ]
    assert [step.row_count for step in steps] == [len(rows) for rows in outputs]
    assert_same_rows(outputs[0], outputs[7], tolerance=0)
    assert_same_rows(
        outputs[1],
        [row for row in odd_book.expected("anomalies") if row["z_score"] > 3],
    )
    assert_same_rows(outputs[5], odd_book.expected("anomalies"))


def test_build_monthly_table_reports_dropped_months(spark, odd_book, tmp_path):
    months.build_monthly_table(spark, odd_book.path, tmp_path)
    partial_months = [
        row for row in odd_book.expected("partial_month_check") if row["is_partial"]
    ]
    assert_same_rows(
        read_output_table(spark, tmp_path / "dropped_months"), partial_months
    )


def test_cli_without_command_prints_usage_and_reads_no_input(capsys):
    assert cli.main(["--data", "/no/such/folder"]) == 0
    assert "usage: spendlens" in capsys.readouterr().out


def test_list_jobs_prints_description_for_each_job(capsys):
    cli.main(["--list-jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100 and all(line.endswith(".") for line in lines)


def test_retrain_flag_alone_only_saves_model(spark, odd_book, tmp_path):
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "out"
    cli.main(
        [
            "--data",
            odd_book.path,
            "--model",
            str(model_dir),
            "--output",
            str(output_dir),
            "--retrain",
        ]
    )
    assert (model_dir / "forest" / "v1").exists()
    assert not list(output_dir.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("dates", "options"),
    [("2025-01-%d", []), ("1/%d/2025", ["--date-format=M/d/yyyy"])],
)
def test_anomaly_detection_on_single_csv_does_not_require_model(
    spark, tmp_path, capsys, dates, options
):
    rows = [f"{dates % day},SHOP,{100 if day == 6 else 10},food" for day in range(1, 7)]
    csv_path = tmp_path / "transactions.csv"
    csv_path.write_text("\n".join(["date,description,amount,category", *rows]))
    cli.main(
        [
            "--data",
            str(csv_path),
            "--output",
            str(tmp_path),
            "--anomalies",
            "--show=5",
            *options,
        ]
    )
    assert " 2.04|" in capsys.readouterr().out
    assert column(
        read_output_table(spark, tmp_path / "anomalies" / "anomalies"), "z_score"
    ) == [2.04]
    assert not (tmp_path / "model").exists()


def test_cli_runs_job_by_name(spark, odd_book, tmp_path):
    cli.main(
        ["--data", odd_book.path, "--output", str(tmp_path), "--job", "cleaning_audit"]
    )
    audit_df = read_output_table(spark, tmp_path / "results" / "cleaning_audit")
    assert_same_rows(audit_df, odd_book.expected("cleaning_audit"))


def test_run_commands_without_command_logs_usage_and_reads_no_input(spark, caplog):
    assert reports.run_commands(spark, "/no/such/folder").isEmpty()
    assert "usage" in caplog.text and "predict" in caplog.text


def test_csv_with_unparseable_dates_logs_dropped_row_count(spark, tmp_path, caplog):
    csv_path = tmp_path / "transactions.csv"
    csv_path.write_text(
        "date,description,amount,category\n1/6/2025,SHOP,10,food\n1/7/2025,SHOP,10,food"
    )
    cli.main(["--data", str(csv_path), "--output", str(tmp_path), "--anomalies"])
    with pytest.raises(ValueError, match="no train rows"):
        cli.main(["--data", str(csv_path), "--output", str(tmp_path), "--predict"])
    assert caplog.text.count("of 2 rows, 2 were dropped") == 2


def test_job_accepts_supported_options_and_rejects_others(
    spark, odd_book, tmp_path, capsys
):
    arguments = [
        "--data",
        odd_book.path,
        "--output",
        str(tmp_path),
        "--job",
        "anomalies",
        "--threshold",
        "3",
    ]
    cli.main(arguments)
    above_threshold = [
        row for row in odd_book.expected("anomalies") if row["z_score"] > 3
    ]
    assert_same_rows(
        read_output_table(spark, tmp_path / "results" / "anomalies"), above_threshold
    )
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--model", "somewhere", "--date-format", "M/d/yyyy"])
    assert "--date-format, --model would have no effect" in capsys.readouterr().err


def test_keep_last_month_forecasts_from_partial_month(spark, odd_book, tmp_path):
    cli.main(
        [
            "--data",
            odd_book.path,
            "--output",
            str(tmp_path),
            "--predict",
            "--keep-last-month",
            "--max-depth=2",
        ]
    )
    forecasts = index_by_ledger_id(
        collect_as_dicts(
            read_output_table(spark, tmp_path / "predict" / "forecast_next_month")
        )
    )
    checks = odd_book.expected("partial_month_check")
    assert any(row["is_partial"] for row in checks)
    assert all(
        forecasts[row["ledger_id"]]["base_month"] == row["last_month"] for row in checks
    )
    assert ModelStore(Folder(spark, tmp_path / "model")).load().trees.getMaxDepth() == 2
