"""Edge case tests for summaries, monthly features, anomaly detection and refund matching."""

import math
from collections import defaultdict
from datetime import date

import pytest

from spendlens.operators import (
    anomalies,
    features,
    monthly,
    profiling,
    refunds,
    selection,
    summaries,
)
from spendlens.plans import exploration, inputs, outliers, spending
from spendlens.vocabulary import ALL_LEDGERS
from tests.support import (
    assert_same_rows,
    column,
    get_executed_plan,
    raw_rows,
    collect_as_dicts,
    transactions,
    write_tables,
)


def ledgers(spark, *amount_lists):
    """Build transactions with one ledger per list of amounts, all in the same category and month."""
    rows = [
        {"ledger_id": n, "amount": a}
        for n, amounts in enumerate(amount_lists)
        for a in amounts
    ]
    return transactions(spark, *rows)


def months(spark, *histories):
    """Build monthly features with one ledger per history; each month is an amount or a list of amounts."""
    rows = [
        {
            "ledger_id": n,
            "txn_date": f"{2025 + m // 12}-{m % 12 + 1:02}-06",
            "amount": amount,
        }
        for n, history in enumerate(histories)
        for m, amounts in enumerate(history)
        for amount in (amounts if isinstance(amounts, list) else [amounts])
    ]
    return monthly.monthly_features(transactions(spark, *rows))


def test_verdict_uses_rounded_score(spark):
    amount_pairs = [
        (2000, 8000),
        (2001, 7999),
        (4000.4, 5999.6),
        (4001, 5999),
        (5, -5),
        (-5, 1),
        (9, -3),
    ]
    rows = [
        {"ledger_id": n, "amount": amount, "spend_type": spend_type}
        for n, pair in enumerate(amount_pairs)
        for amount, spend_type in zip(pair, ["Avoidable", "Uncategorized"])
    ]
    scores_df = summaries.inefficiency_score(transactions(spark, *rows))
    assert column(scores_df, "inefficiency_pct", "ledger_id") == [
        20,
        20.01,
        40,
        40.01,
        None,
        None,
        150,
    ]
    expected_verdicts = ["LOW", "MODERATE", "MODERATE", "HIGH", None, None, "HIGH"]
    assert column(scores_df, "verdict", "ledger_id") == expected_verdicts


@pytest.mark.parametrize(
    ("rows", "total"), [([], "0.00"), (raw_rows({"amount": "-5"}), "-5.00")]
)
def test_overall_score_raises_on_non_positive_total(spark, tmp_path, rows, total):
    with pytest.raises(ValueError, match=total):
        spending.overall_inefficiency_score(
            spark, write_tables(tmp_path, ledger_txns=rows)
        )


@pytest.mark.parametrize(
    "operator",
    [
        summaries.category_summary,
        summaries.weekend_summary,
        selection.top_transactions,
        selection.savings_opportunities,
        profiling.describe_amounts,
        monthly.explain_outlier_months,
        refunds.match_refunds,
    ],
)
def test_single_ledger_result_matches_grouped_result(spark, odd_book, operator):
    txns_df = inputs.load_filled_ledger(spark, odd_book.path)
    single_ledger_df = operator(
        txns_df.filter("ledger_id = 0").drop("ledger_id"), keys=ALL_LEDGERS
    )
    assert_same_rows(
        single_ledger_df, operator(txns_df).filter("ledger_id = 0").drop("ledger_id")
    )


def test_quartiles_are_interpolated(spark):
    stats_df = profiling.describe_amounts(ledgers(spark, [1, 2, 4, 10], [7], [3, 3]))
    assert sorted(tuple(row) for row in stats_df.collect()) == [
        (0, 4, 4.25, pytest.approx(math.sqrt(16.25)), 1, 1.75, 3, 5.5, 10),
        (1, 1, 7, None, 7, 7, 7, 7, 7),
        (2, 2, 3, 0, 3, 3, 3, 3, 3),
    ]


def test_approx_quantiles_are_within_rank_error_tolerance(spark, sample_book):
    amounts_by_category = defaultdict(list)
    for row in sample_book.expected("clean_transactions"):
        amounts_by_category[row["category"]].append(float(row["amount"]))
    estimates = collect_as_dicts(
        exploration.approx_amount_quantiles(spark, sample_book.path)
    )
    assert len(estimates) == len(amounts_by_category)
    for row in estimates:
        values = sorted(amounts_by_category[row["category"]])
        n = len(values)
        assert (row["amount_count"], row["minimum"], row["maximum"]) == (
            n,
            values[0],
            values[-1],
        )
        for percentile in (25, 50, 75, 99):
            min_rank = max(1, math.floor((percentile / 100 - 0.001) * n))
            max_rank = min(n, math.ceil((percentile / 100 + 0.001) * n) + 1)
            assert values[min_rank - 1] <= row[f"p{percentile}"] <= values[max_rank - 1]


def test_last_month_is_partial_when_strictly_below_half_median_count(spark):
    full_month = [1] * 10
    checks_df = monthly.partial_month_check(
        months(
            spark,
            [full_month, full_month, [1] * 4],
            [full_month, full_month, [1] * 5],
            [1],
        )
    )
    assert column(checks_df, "is_partial", "ledger_id") == [True, False, False]
    assert column(checks_df, "median_count", "ledger_id") == [10, 10, None]


def test_lags_and_rolling_mean_skip_missing_months(spark):
    history_df = monthly.build_monthly_history(months(spark, [100, 200.01, [], 600]))
    assert column(history_df, "lag_avg_transaction", "year_month") == [
        None,
        100,
        200.01,
    ]
    assert column(history_df, "rolling_3m_spend", "year_month") == [100, 150, 300]


def test_outlier_month_thresholds_are_exclusive(spark):
    flagged_df = monthly.get_latest_month(
        monthly.with_outlier_flags(
            months(
                spark,
                [10, 10, 15],
                [10, 10, 15.01],
                [10] * 5 + [11],
                [10] * 7 + [9.9, 10.1],
                [5],
            )
        )
    )
    assert column(flagged_df, "is_outlier_month", "ledger_id") == [
        False,
        True,
        False,
        False,
        False,
    ]
    assert column(flagged_df, "is_outlier_month_std", "ledger_id") == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_trend_compares_first_and_last_of_latest_three_months(spark):
    histories = [
        [100, 500, 105],
        [1, 100, 100, 111],
        [100, 100, 89],
        [100, 110],
        [0, 5],
        [-5],
    ]
    trends_df = monthly.monthly_trends(months(spark, *histories))
    expected_trends = [
        "STABLE",
        "INCREASING",
        "DECREASING",
        "STABLE",
        "INCREASING",
        "STABLE",
    ]
    assert column(trends_df, "recent_trend", "ledger_id") == expected_trends
    assert column(trends_df, "mom_change_pct", "ledger_id") == [
        -79,
        11,
        -11,
        10,
        None,
        None,
    ]
    assert column(trends_df, "highest_month", "ledger_id")[2] == "2025-01"


def test_holds_out_latest_20_percent_of_labelled_months(spark):
    full_month = [1, 2, 3]
    history_df = monthly.build_monthly_history(
        months(spark, [full_month] * 17 + [1], [full_month] * 18, [1] * 3, [1] * 2)
    )
    dataset = sorted(
        collect_as_dicts(features.forecast_dataset(history_df)),
        key=lambda row: row["year_month"],
    )
    splits = [
        [row["split"] for row in dataset if row["ledger_id"] == n] for n in range(4)
    ]
    assert splits == [
        ["train"] * 12 + ["test"] * 3,
        ["train"] * 12 + ["test"] * 4,
        ["test"],
        [],
    ]


@pytest.mark.parametrize(("month_count", "own_correlation"), [(8, 1.0), (2, None)])
def test_constant_feature_has_null_correlation(spark, month_count, own_correlation):
    constant_amounts = [[10.1] * count for count in range(3, 3 + month_count)]
    dataset_df = features.forecast_dataset(
        monthly.build_monthly_history(months(spark, constant_amounts))
    )
    matrix = {
        (a, b): value
        for a, b, value in features.correlation_matrix(dataset_df).collect()
    }
    assert len(matrix) == 81
    assert (
        matrix["month", "month"]
        == matrix["month", "num_transactions"]
        == own_correlation
    )
    assert matrix["avg_transaction", "month"] is None


def test_z_scores_of_small_and_constant_groups(spark):
    txns_df = ledgers(
        spark, [10] * 5 + [100], [100] * 5 + [10], [7], [0.1] * 3, [9.99] * 63 + [20]
    )
    expected = (
        [-0.41] * 5
        + [2.04]
        + [0.41] * 5
        + [-2.04]
        + [0]
        + [None] * 3
        + [-0.12] * 63
        + [7.88]
    )
    assert column(anomalies.category_zscores(txns_df), "z_score") == expected
    assert column(anomalies.find_anomalies(txns_df), "z_score") == [2.04, 7.88]
    assert column(anomalies.find_anomalies(txns_df, threshold=2.04), "z_score") == [
        7.88
    ]


@pytest.mark.parametrize("in_task_limit", [0, 100], ids=["large group", "small group"])
def test_iterative_outlier_removal_detects_masked_anomalies(
    spark, monkeypatch, in_task_limit
):
    monkeypatch.setattr(anomalies, "MAX_AMOUNTS_IN_TASK", in_task_limit)
    txns_df = ledgers(
        spark, [1] * 30 + [10**power for power in range(2, 11, 2)] + [100]
    )
    anomalies_df = anomalies.peel_anomalies(txns_df)
    assert column(anomalies_df, "round_no") == [5, 4, 3, 2, 1, 5]
    assert column(anomalies_df, "group_rows") == [32, 33, 34, 35, 36, 32]


def test_iterative_outlier_removal_is_consistent_for_large_and_small_groups(
    spark, odd_book, monkeypatch
):
    monkeypatch.setattr(anomalies, "MAX_AMOUNTS_IN_TASK", 15)
    assert_same_rows(
        outliers.peel_anomalies(spark, odd_book.path),
        odd_book.expected("peel_anomalies"),
    )


def test_refund_matches_latest_prior_purchase_with_lowest_id_as_tiebreaker(spark):
    purchase_dates = ["2025-01-01", "2025-01-04", "2025-01-04", "2025-01-09"]
    txns_df = transactions(
        spark,
        *[{"txn_date": day} for day in purchase_dates],
        {"description": None},
        *[
            {"txn_date": day, "amount": -10}
            for day in ["2024-12-31", "2025-01-06", "2025-01-09"]
        ],
        {"description": None, "amount": -10},
    )
    matched_df = refunds.match_refunds(txns_df)
    assert column(matched_df, "purchase_txn_id") == [None, 2, 4, None]
    assert column(matched_df, "purchase_date") == [
        None,
        date(2025, 1, 4),
        date(2025, 1, 9),
        None,
    ]


def test_overall_category_summary_avoids_window_over_total_spend(spark):
    txns_df = transactions(
        spark, *[{"category": f"C{number}", "amount": number} for number in range(1, 5)]
    )
    summary_df = summaries.overall_category_summary(txns_df)
    assert column(summary_df, "pct_of_total", by="spend_rank") == [40, 30, 20, 10]
    assert not [
        line
        for line in get_executed_plan(summary_df).splitlines()
        if "Window" in line and "total_spend" in line
    ]
