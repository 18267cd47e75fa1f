"""Clean spreadsheet artifacts from codes and build normalized join keys for lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    ltrim,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from shelftally.functions.text import (
    clean_text,
    empty_to_null,
    sentinels_to_null,
    trim_to_null,
)

# Sentinel values produced when a missing pincode is converted to a string.
MISSING_PINCODES = ("nan", "None", "#N/A")


def _strip_float_suffix(code: Column) -> Column:
    return regexp_replace(code, r"\.0\z", "")


def remove_dot_zero(cell: Column | str) -> Column:
    """Remove every ``.0``, then trim: ``12.0`` becomes ``12``, but ``10.05`` becomes ``105``.

    Two chains' stored codes were normalized this way, so their new rows must be too. For any other
    feed, :func:`strip_float_suffix` is the safer choice.
    """
    return trim_to_null(replace(cell, lit(".0")))


def strip_float_suffix(cell: Column | str) -> Column:
    """Trim, then remove one trailing ``.0``. Return null if the result is empty."""
    return empty_to_null(_strip_float_suffix(trim_to_null(cell)))


def clean_pincode(cell: Column | str) -> Column:
    """Strip the float suffix from a manually entered pincode and convert sentinels to null."""
    return sentinels_to_null(strip_float_suffix(cell), MISSING_PINCODES)


def _normalize_code_key(code: Column) -> Column:
    digits = ltrim(_strip_float_suffix(code), lit("0"))
    return when(digits == "", "0").otherwise(digits)


def store_code_key(cell: Column | str) -> Column:
    """Build a store code join key: ``005``, ``5`` and ``5.0`` all become ``5``."""
    return _normalize_code_key(trim_to_null(cell))


def branch_code_key(cell: Column | str) -> Column:
    """Build a store code join key, stripping any zone prefixes: ``X1:005`` becomes ``5``."""
    return _normalize_code_key(substring_index(trim_to_null(cell), ":", -1))


def store_name_key(cell: Column | str) -> Column:
    """Build a store name join key by upper-casing and collapsing whitespace to single spaces."""
    return regexp_replace(clean_text(cell), r"\p{IsWhite_Space}+", " ")
