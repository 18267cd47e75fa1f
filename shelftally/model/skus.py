"""Map chain-specific product codes to the SKUs shared by all chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelftally.operators.lookups import (
    Lookup,
    join_lookups,
    deduplicate_lookup,
    first_row_per_key,
)
from shelftally.operators.stacking import create_single_row_df, union_by_name

UNKNOWN_SKU = "SKU Not Found"
CHAIN_PRODUCT_KEY = ("account_name", "product_code")
SKU_ATTRIBUTES = ("product_name", "manufacturer_name")


def has_sku() -> Column:
    """Match rows whose ``sku_no`` is neither null nor ``UNKNOWN_SKU``."""
    return col("sku_no") != UNKNOWN_SKU


def build_sku_lookup(sku_reference: DataFrame) -> DataFrame:
    """Return ``sku_no`` from the first entry per chain and product code, even if it has no SKU."""
    entries = sku_reference.select("src_row", *CHAIN_PRODUCT_KEY, "sku_no")
    return deduplicate_lookup(entries, CHAIN_PRODUCT_KEY).drop("src_row")


def assign_sku(lines: DataFrame, sku_lookup: Lookup) -> DataFrame:
    """Add ``sku_no``. Unmatched lines get ``UNKNOWN_SKU`` and still count towards totals."""
    return join_lookups(lines, sku_lookup).fillna({"sku_no": UNKNOWN_SKU})


def build_sku_dimension(sku_reference: DataFrame) -> DataFrame:
    """Build one row per SKU from its first entry, plus one unknown member with null attributes."""
    known_skus = first_row_per_key(
        sku_reference.filter(has_sku()), ["sku_no"], "src_row", SKU_ATTRIBUTES
    )
    return union_by_name(
        [
            known_skus,
            create_single_row_df(sku_reference.sparkSession, sku_no=UNKNOWN_SKU),
        ]
    )
