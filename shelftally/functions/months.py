"""Month label parsing and month arithmetic. A month is represented by its first day."""

from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    expr,
    find_in_set,
    lit,
    lower,
    make_date,
    octet_length,
    substring,
    substring_index,
    when,
)

from shelftally.functions.text import trim

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Matches a month's full name or its three-letter abbreviation.
MONTH_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTH_NAMES)
_MONTH_LABEL_PATTERN = rf"(?i)\A(?:{MONTH_PATTERN}) (?!0000)[0-9]{{4}}\z"
_ABBREVIATIONS = ",".join(name[:3].lower() for name in MONTH_NAMES)

# Maps each date attribute column to the function that derives it from the month's date.
DATE_ATTRIBUTES: dict[str, Callable[[Column | str], Column]] = {
    "month_name": lambda month: date_format(month, "MMMM"),
    "month_number": F.month,
    "year_number": F.year,
    "month_year": lambda month: date_format(month, "MMM yyyy"),
    "month_year_sort": lambda month: F.year(month) * 100 + F.month(month),
}


def parse_report_month(label: Column | str) -> Column:
    """Parse a label such as ``June 2026`` or ``jun 2026`` into a date, or null if it is invalid.

    Labels with a canonical full month name take a fast path that skips trimming and regex matching.
    """
    month_name = substring_index(label, " ", 1)
    canonical_month = find_in_set(month_name, lit(",".join(MONTH_NAMES)))
    canonical_year = substring(label, -4, 4).try_cast("int")
    is_canonical = (canonical_month > 0) & (canonical_year >= 1000)
    is_canonical &= octet_length(label) == octet_length(month_name) + 5
    fast_path = when(is_canonical, make_date(canonical_year, canonical_month, lit(1)))

    trimmed = trim(label)
    month = find_in_set(lower(substring(trimmed, 1, 3)), lit(_ABBREVIATIONS))
    year = substring(trimmed, -4, 4).try_cast("int")
    return fast_path.when(
        trimmed.rlike(_MONTH_LABEL_PATTERN), make_date(year, month, lit(1))
    )


def month_index(month: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(month) * 12 + F.month(month)


def include_lookback_months(
    selected: Iterable[date], lookback: int, available: Iterable[date]
) -> list[date]:
    """Filter ``available`` to the ``selected`` months and the ``lookback`` months before each."""
    indices = {
        month.year * 12 + month.month - lag
        for month in selected
        for lag in range(lookback + 1)
    }
    return [month for month in available if month.year * 12 + month.month in indices]


def month_array(months: Iterable[date]) -> Column:
    """Return the given months as an ``array<date>`` literal."""
    return expr(f"CAST(array({_format_date_literals(months)}) AS array<date>)")


def in_months(months: Collection[date]) -> Column:
    """Build a ``month_date IN (...)`` predicate that supports partition pruning."""
    return (
        expr(f"month_date IN ({_format_date_literals(months)})")
        if months
        else lit(False)
    )


def _format_date_literals(months: Iterable[date]) -> str:
    return ", ".join(f"DATE '{month.isoformat()}'" for month in months)
