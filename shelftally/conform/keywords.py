"""Infer a store's location from town keywords in its name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, substring

from shelftally.functions.text import substrings
from shelftally.operators.lookups import first_row_per_key

# Default location for store names that match no keyword.
DEFAULT_CITY = "OTHER"
DEFAULT_STATE = "MAHARASHTRA"

_ANCHOR_LENGTH = 4


def geocode_by_keyword(
    names: DataFrame,
    rules: DataFrame,
    default_city: str = DEFAULT_CITY,
    default_state: str = DEFAULT_STATE,
) -> DataFrame:
    """Add ``keyword``, ``city`` and ``state`` to distinct, upper-cased ``store_name`` values.

    Keywords match as substrings, even inside a word, and the match with the lowest ``priority``
    value is kept. Candidates come from an equi-join of name n-grams to keyword prefixes, which
    avoids a cross join of names and rules.
    """
    store_name = col("store_name")
    ngrams = concat(
        *(substrings(store_name, length) for length in range(_ANCHOR_LENGTH + 1))
    )
    matches_df = (
        names.select("store_name", explode(ngrams).alias("_anchor"))
        .join(
            rules.withColumn("_anchor", substring("keyword", 1, _ANCHOR_LENGTH)),
            "_anchor",
        )
        .filter(store_name.contains(col("keyword")))
    )
    best_matches_df = first_row_per_key(
        matches_df, ["store_name"], "priority", ["keyword", "city", "state"]
    )
    return names.join(best_matches_df, "store_name", "left").fillna(
        {"city": default_city, "state": default_state}
    )
