"""Test column functions against examples and exact arithmetic. Malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftally.functions import amounts, codes, months, text
from shelftally.schemas import TOTAL_TYPE
from tests.support import apply_column_function

EXAMPLES = {
    text.clean_text: {
        "\xa0\t crème  x\n": "CRÈME  X",
        "\u3000": None,
        "": None,
        None: None,
    },
    codes.remove_dot_zero: {"12.0": "12", "10.05": "105", "007 .0": "007", ".0": None},
    codes.strip_float_suffix: {
        "12.0 ": "12",
        "10.05": "10.05",
        "1.0.0": "1.0",
        ".0": None,
    },
    codes.clean_pincode: {
        "011001.0": "011001",
        "nan": None,
        " #N/A": None,
        "NAN": "NAN",
    },
    codes.store_code_key: {
        "005": "5",
        "0050.0": "50",
        "000": "0",
        ".0": "0",
        " ": None,
    },
    codes.branch_code_key: {
        "X1:005": "5",
        "A:B:5.0": "5",
        "5": "5",
        "ZONE:": "0",
        None: None,
    },
    codes.store_name_key: {" new \t\xa0port\n": "NEW PORT", "\t": None},
    amounts.parse_number: {
        " 12\xa0": 12,
        "+7": 7,
        ".5": Decimal("0.5"),
        "12.": 12,
        "2.5E+1": 25,
        "0000000000000003": 3,
        "-999999999999.99": Decimal("-999999999999.99"),
        "0e999999999": 0,
        "-1e-30": Decimal("-1e-20"),
        **dict.fromkeys(
            ("1e12", "1e999999999", "1,250", "NaN", "1d", "１２", "1 2", "", None)
        ),
    },
    amounts.to_number: {"1e3": 1000, "1,000": 0, "Infinity": 0, None: 0},
    months.parse_report_month: {
        "June 2026": date(2026, 6, 1),
        "\xa0jUN 2026\t": date(2026, 6, 1),
        "Sep 1999": date(1999, 9, 1),
        **dict.fromkeys(
            ("Sept 2025", "June  2026", "June 26", "May 0000", "2026-06", "", None)
        ),
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_matches_examples(spark, function):
    inputs = list(EXAMPLES[function])
    assert (
        dict(zip(inputs, apply_column_function(spark, function, inputs)))
        == EXAMPLES[function]
    )


def test_amounts_round_half_to_even(spark):
    inputs = ["0.125", "0.135", "1.015", "-0.004", "-2.675"]
    rounded = apply_column_function(
        spark, lambda col: amounts.round_amount(amounts.to_number(col)), inputs
    )
    assert list(map(str, rounded)) == ["0.12", "0.14", "1.02", "0.00", "-2.68"]


def compute_unit_costs(spark, pairs: list[tuple]) -> list:
    def unit_cost(cost_col: str, qty_col: str):
        return amounts.line_unit_cost(
            amounts.to_number(cost_col), amounts.to_number(qty_col)
        )

    return apply_column_function(
        spark, unit_cost, *([str(value) for value in values] for values in zip(*pairs))
    )


def test_line_unit_cost_handles_rounding_and_edge_cases(spark):
    expected = {
        (100, 3): Decimal("33.3333"),
        (100, 0): 0,
        (100, -2): 0,
        (1, "0.004"): 250,
        (1, 20000): 0,
        (3, 20000): Decimal("0.0002"),
        ("1.00005004", 1): Decimal("1.0001"),
        ("-1.00014996", 1): Decimal("-1.0001"),
        ("1e11", "1e-7"): None,
    }
    assert compute_unit_costs(spark, list(expected)) == list(expected.values())


_QUANTITIES = st.decimals("0.001", "1e6", places=3)
_NEAR_ROUNDING_TIES = st.builds(
    lambda qty, steps, offset: ((steps + Decimal("0.5")) * qty / 10_000 + offset, qty),
    _QUANTITIES,
    st.integers(-(10**8), 10**8),
    st.sampled_from([Decimal(0), Decimal("1e-12"), Decimal("-1e-12")]),
)
_COST_QUANTITY_PAIRS = st.tuples(st.decimals("-1e9", "1e9", places=4), _QUANTITIES)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(_NEAR_ROUNDING_TIES | _COST_QUANTITY_PAIRS, min_size=40, max_size=60))
def test_unit_cost_equals_exact_division(spark, pairs):
    expected = [round(Fraction(cost) / Fraction(qty), 4) for cost, qty in pairs]
    assert compute_unit_costs(spark, pairs) == expected


def test_safe_divide_returns_null_for_zero_divisor_or_null_input(spark):
    quotients = apply_column_function(
        spark, amounts.safe_divide, ["1", "1", "1", None], ["4", "0", None, "4"]
    )
    assert quotients == [0.25, None, None, None]


def test_formats_amounts_in_crores(spark):
    inputs = ["12345000000", "700000", "250000", "350000", "-15000000", None]
    labels = apply_column_function(
        spark, lambda col: amounts.format_crore(F.col(col).cast(TOTAL_TYPE)), inputs
    )
    assert labels == ["1,234.50 Cr", "0.07 Cr", "0.02 Cr", "0.04 Cr", "-1.50 Cr", None]


def test_substrings_returns_all_distinct_ngrams(spark):
    inputs = ["ABAB", "A" * 1200 + "Z", "𝔚\n𝔚", "A", None]
    ngrams = apply_column_function(spark, lambda col: text.substrings(col, 2), inputs)
    assert ngrams == [["AB", "BA"], ["AA", "AZ"], ["𝔚\n", "\n𝔚"], [], []]


def test_lookback_crosses_year_boundary_and_skips_missing_months():
    known_months = [
        date(2025, 9, 1),
        date(2025, 10, 1),
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]
    assert (
        months.include_lookback_months(known_months[-1:], 3, known_months)
        == known_months[1:]
    )
