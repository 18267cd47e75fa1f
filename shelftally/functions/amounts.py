"""Parse, round and divide quantities and monetary amounts.

Amounts are decimals throughout, so a total never depends on how the rows were partitioned.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    format_number,
    lit,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from shelftally.functions.text import trim
from shelftally.schemas import AMOUNT_TYPE, TOTAL_TYPE, UNIT_COST_TYPE

CRORE = 10_000_000

# 12 integer digits bound the magnitude; a scale of 20 leaves room for exact division.
_UNROUNDED_TYPE = DecimalType(32, 20)
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Fast path: nearly all cells match this pattern and need no trimming or range check.
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,20})?\z"


def parse_number(cell: Column | str) -> Column:
    """Parse a cell to 20 decimal places; return null if invalid or at least 1e12 in magnitude.

    Valid input is ASCII digits with an optional sign, decimal point and exponent, so ``1,250``,
    ``NaN`` and ``1d`` are rejected. Nonzero values too small for 20 places are clamped to
    +/-1e-20 to preserve their sign.
    """
    raw, trimmed = _to_column(cell), trim(cell)
    # Check the range as a double to avoid expanding values like 1e999999999 digit by digit.
    as_double = trimmed.try_cast("double")
    return (
        when(raw.rlike(_PLAIN_NUMBER_PATTERN), raw.try_cast(_UNROUNDED_TYPE))
        .when(~trimmed.rlike(_NUMBER_PATTERN), None)
        .when(
            F.abs(as_double) < 1e-20, (signum(as_double) * 1e-20).cast(_UNROUNDED_TYPE)
        )
        .when(F.abs(as_double) <= 1e12, trimmed.try_cast(_UNROUNDED_TYPE))
    )


def to_number(cell: Column | str) -> Column:
    """Parse a cell as an unrounded decimal, treating invalid and blank values as 0."""
    return coalesce(parse_number(cell), lit(0).cast(_UNROUNDED_TYPE))


def round_amount(value: Column | str) -> Column:
    """Round to two decimal places, half to even."""
    return bround(value, 2).cast(AMOUNT_TYPE)


def line_unit_cost(cost: Column, qty: Column) -> Column:
    """Return ``cost / qty`` rounded half to even to four places, or 0 unless ``qty`` is positive.

    Decimal division in Spark rounds to six places first, which can turn a near tie into a tie.
    The expensive remainder is computed only for apparent ties, to determine the correct rounding
    direction. The result is null on overflow.
    """
    quotient = try_divide(cost.cast(_UNROUNDED_TYPE), qty.cast(_UNROUNDED_TYPE))
    is_apparent_tie = F.abs(quotient - F.round(quotient, 4)) == lit(Decimal("0.00005"))
    direction = signum(cost) * signum(F.abs(cost) * 10_000 % qty * 2 - qty)
    adjusted = when(
        is_apparent_tie, quotient + (direction * 1e-6).cast("decimal(7,6)")
    ).otherwise(quotient)
    rounded = bround(adjusted, 4).try_cast(UNIT_COST_TYPE)
    return when(qty > 0, rounded).otherwise(lit(0).cast(UNIT_COST_TYPE))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero or null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_amount(value: Column | str) -> Column:
    """Sum an amount, returning null if there are no values. Re-aggregating preserves the type."""
    return F.sum(value).cast(TOTAL_TYPE)


def sum_amount_or_zero(value: Column | str) -> Column:
    """Sum an amount, returning 0 if there are no values."""
    return or_zero(sum_amount(value))


def difference(value: Column | str, other: Column | str) -> Column:
    """Subtract ``other`` from ``value``, treating nulls as 0."""
    return (or_zero(value) - or_zero(other)).cast(TOTAL_TYPE)


def in_crore(value: Column | str) -> Column:
    """Convert an amount to crores (units of ten million) without rounding."""
    return _to_column(value).cast("double") / CRORE


def format_crore(value: Column | str) -> Column:
    """Format an amount in crores for a dashboard card, such as ``1,234.50 Cr``."""
    crores = bround(_to_column(value) * lit(1 / Decimal(CRORE)), 2)
    return concat(format_number(crores, 2), lit(" Cr"))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
