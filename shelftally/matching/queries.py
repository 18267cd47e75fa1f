"""Product matching queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.conform.feeds import Feed
from shelftally.conform.geography import prepare_store_map, with_store_keys
from shelftally.matching.products import (
    build_code_families,
    suggest_skus,
    find_unmatched_codes,
)
from shelftally.model.lines import filter_clean_rows
from shelftally.sources.layouts import CHAIN_C
from shelftally.sources.tables import read_table


def sku_not_found_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain product codes without a SKU, with the reason and affected stock value."""
    clean_stock = filter_clean_rows(read_table(spark, data_dir, "stock_history"))
    return find_unmatched_codes(
        clean_stock, read_table(spark, data_dir, "sku_reference")
    )


def suggest_sku_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, exact: bool = False
) -> DataFrame:
    """Suggest a SKU for each unmatched code whose name fuzzy-matches a reference product."""
    unmatched_codes = sku_not_found_worklist(spark, data_dir)
    return suggest_skus(
        unmatched_codes, read_table(spark, data_dir, "sku_reference"), threshold, exact
    )


def link_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group chain codes into families by shared and reissued SKUs, with stock value per family."""
    clean_stock = filter_clean_rows(read_table(spark, data_dir, "stock_history"))
    return build_code_families(
        clean_stock, read_table(spark, data_dir, "sku_reference")
    )
