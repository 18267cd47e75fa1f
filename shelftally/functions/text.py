"""Text cleaning functions. Blank values are always represented as null, never as empty strings."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
    upper,
    when,
)

# Every character with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def trim(cell: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs, line breaks and no-break spaces."""
    return btrim(cell, lit(WHITE_SPACE))


def empty_to_null(cell: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(cell, lit(""))


def trim_to_null(cell: Column | str) -> Column:
    """Trim the value, returning null if it is blank."""
    return empty_to_null(trim(cell))


def clean_text(cell: Column | str) -> Column:
    """Trim and uppercase the value, returning null if it is blank."""
    return upper(trim_to_null(cell))


def fill_default(value: Column, default: str | None) -> Column:
    """Replace nulls with ``default``, if one is given."""
    return value if default is None else coalesce(value, lit(default))


def sentinels_to_null(value: Column, sentinels: Collection[str]) -> Column:
    """Replace values that exactly match a missing-value sentinel with null."""
    return when(~value.isin(*sentinels), value)


def substrings(text: Column | str, length: int) -> Column:
    """Return the distinct character n-grams of size ``length``; empty for null or shorter text."""
    ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return coalesce(array_distinct(ngrams), array())
