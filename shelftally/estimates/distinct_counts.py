"""Approximate product, store and position counts for any roll-up, using HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    xxhash64,
)

SUMMARY_KEYS = ("report_month", "account_name", "state")

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_PRECISION = 14
_DISTINCT_COUNT_COLUMNS = {
    "approx_skus": ("product_code",),
    "approx_stores": ("store_code",),
    "approx_positions": ("store_code", "product_code"),
}


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash columns with null as a distinct value, since sketches and plain hashes skip nulls."""
    return xxhash64(*(expr for name in columns for expr in (isnull(name), col(name))))


def build_distinct_count_sketches(clean_df: DataFrame) -> DataFrame:
    """Compute an exact row count and three mergeable sketches per month label, chain and state."""
    sketches = [
        hll_sketch_agg(_null_safe_hash(columns), _PRECISION).alias(f"{name}_sketch")
        for name, columns in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return clean_df.groupBy(*SUMMARY_KEYS).agg(count("*").alias("row_count"), *sketches)


def roll_up(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts for every subset of the summary keys.

    ``rolled_up`` is the grouping ID, with one bit set for each rolled-up key.
    """
    estimates = [
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    cube_df = sketches_df.cube(*SUMMARY_KEYS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("row_count").alias("row_count"),
        *estimates,
    )
    return cube_df.select(
        "rolled_up", *SUMMARY_KEYS, "row_count", *_DISTINCT_COUNT_COLUMNS
    )
