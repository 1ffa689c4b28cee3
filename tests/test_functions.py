"""Tests comparing column expressions with plain Python results. All malformed values are synthetic."""

import math
import random
import statistics
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.functions import moments, numeric, parsing, text
from spendlens.sources.storage import create_small_dataframe
from tests.support import apply_column_function, collect_as_dicts


def assert_column_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def to_title_case(label):
    """Lowercase letters that follow another letter (even an uncased one) and uppercase the rest."""
    return "".join(
        char.lower() if prev.isalpha() else char.upper()
        for prev, char in zip(f" {label}", label)
    )


def test_only_exact_null_markers_become_null(spark):
    unchanged_cases = {value: value for value in ["na", " NA", " ", "none"]}
    assert_column_function_results(
        spark,
        text.null_if_missing,
        unchanged_cases | dict.fromkeys([*text.NULL_MARKERS, None]),
    )


def test_labels_are_stripped_and_title_cased(spark):
    cases = {
        "gAS/fuel": "Gas/Fuel",
        "kid's": "Kid'S",
        "4x4  CARE": "4X4  Care",
        "\u3000e-scooter\n": "E-Scooter",
        "CAFÉ & CRÊPES": "Café & Crêpes",
        "$1 \\a": "$1 \\A",
        "Food\n": "Food",
        "\xa0\t": "",
        None: None,
    }
    assert_column_function_results(spark, text.tidy_label, cases)


@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.text("aZ9 '/~!éЖ旅🎁" + text.WHITE_SPACE, max_size=6),
        min_size=100,
        max_size=200,
    )
)
def test_text_normalization_matches_python(spark, values):
    assert apply_column_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]
    assert apply_column_function(spark, text.tidy_label, values) == [
        to_title_case(value.strip()) for value in values
    ]


def test_merchant_name_ignores_case_padding_and_store_number(spark):
    assert_column_function_results(
        spark,
        text.merchant_name,
        {" Café\xa0\tørn #12 #3": "CAFÉ ØRN", "#1": "", None: None},
    )


def test_parse_amount(spark):
    valid = {
        "1e3": "1000",
        "-4.50": "-4.5",
        "+.5": "0.5",
        "7.": "7",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "\xa01234E-0000002\n": "12.34",
        "9999999999999999.994": "9999999999999999.99",
        "0e99": "0",
        "1e-999999999999": "0",
    }
    invalid = [
        "12d",
        "NaN",
        "inf",
        "$1",
        "1,200",
        "(4)",
        "1e30",
        "9999999999999999.995",
        ".",
    ]
    invalid += ["1e2147483647", "0..0e1", "0e", "1 2", "١٢", "\x001", "", None]
    cases = {raw: Decimal(value) for raw, value in valid.items()}
    assert_column_function_results(
        spark, parsing.parse_amount, cases | dict.fromkeys(invalid)
    )


def test_parse_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "\u30002025-3-4 ": date(2025, 3, 4),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2025-02-29",
        "2025-13-01",
        "2025-03",
        "25-03-04",
        "12025-03-04",
        "0000-01-01",
    ]
    invalid += [
        "2025-03-04 10:00:00",
        "2025-03-04*",
        "2025/03/04",
        "+2025-03-04",
        "today",
        None,
    ]
    assert_column_function_results(
        spark, parsing.parse_date, valid | dict.fromkeys(invalid)
    )


def test_parse_timestamp_uses_first_matching_format_and_ignores_dst(spark):
    formats = ["yyyy-M-d HH:mm:ss", "M/d/yyyy", "d/M/yyyy"]
    valid = {
        "2025-3-9 02:30:00": (datetime(2025, 3, 9, 2, 30), 1),
        " 2/1/2025\n": (datetime(2025, 2, 1), 2),
        "10/10/1582": (datetime(1582, 10, 10), 2),
        "31/01/2025": (datetime(2025, 1, 31), 3),
    }
    cases = {k: dict(zip(["parsed_at", "format_no"], v)) for k, v in valid.items()}
    cases |= dict.fromkeys(
        ["2025-3-9 24:00:00", "2025-3-9 2:30:00", "2/30/2025", "2/1/2025 x", None]
    )
    assert_column_function_results(
        spark, lambda col: parsing.parse_timestamp(col, formats), cases
    )
    with pytest.raises(ValueError, match="MMM"):
        parsing.parse_timestamp(F.lit(""), ["d MMM yyyy"])


def test_doubles_round_half_even_without_negative_zero(spark):
    cases = {
        0.125: 0.12,
        0.375: 0.38,
        math.nextafter(7.875, 0): 7.88,
        0.12500001: 0.13,
        1e20: 1e20,
    }
    assert_column_function_results(spark, numeric.round_half_even, cases, "double")
    assert (
        str(apply_column_function(spark, numeric.round_half_even, [-0.001], "double"))
        == "[0.0]"
    )


def test_percentage_matches_exact_value_rounded_half_even(spark):
    rng = random.Random(1)
    denominators = [0, 3, -800, 800, 4000, 40000, 8 * 10**22]
    pairs = [(rng.randint(-999, 999), rng.choice(denominators)) for _ in range(500)]
    pairs += [(10**20 + offset, 8 * 10**22) for offset in (-1, 0, 1)]
    rows = [(Decimal(part) / 100, Decimal(whole) / 100) for part, whole in pairs]
    percentages_df = create_small_dataframe(
        spark, rows, "part decimal(28,2), whole decimal(38,2)"
    ).select(numeric.percentage(F.col("part"), F.col("whole")).alias("share"))
    expected = [
        float(round(Fraction(100 * part, whole), 2)) if whole else None
        for part, whole in pairs
    ]
    assert str([row["share"] for row in collect_as_dicts(percentages_df)]) == str(
        expected
    )


def test_currency_formatting(spark):
    cases = {
        Decimal("1234.5"): "$1,234.50",
        Decimal(-12): "$-12.00",
        Decimal(0): "$0.00",
        None: None,
    }
    assert_column_function_results(spark, numeric.money_text, cases, "decimal(28,2)")


@pytest.mark.parametrize(
    "amounts",
    [
        ["0.10"] * 7,
        ["2000000000.00", "2000000000.01"],
        ["9999999999999999.99", "9999999999999999.98"],
        ["9999999999999999.99"] * 200,
        ["9999999999999999.99"] * 200 + ["-9999999999999999.99", "1.00"],
        ["9999999999999999.99"] * 2000 + ["9999999999999999.98"],
        ["9999999.99", "10000000.00", "10000000.00"],
        ["-0.01", "0.02", "-10000000.00"],
    ],
    ids=[
        "equal",
        "nearly equal",
        "largest",
        "largest and equal",
        "widest",
        "one cent off",
        "carry",
        "signs",
    ],
)
def test_sample_std_is_accurate_for_edge_case_amounts(spark, amounts):
    values = [Decimal(amount) for amount in amounts]
    df = create_small_dataframe(spark, zip(values), "amount decimal(18,2)")
    std = (
        df.agg(*moments.moment_aggregates(F.col("amount")))
        .select(moments.sample_std())
        .first()[0]
    )
    assert std == pytest.approx(float(statistics.stdev(values)), rel=1e-9, abs=0)
