"""Referential integrity checks for a built model's many-to-one fact-to-dimension relationships."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from shelftally.errors import DataCheckError
from shelftally.functions.amounts import sum_amount_or_zero
from shelftally.model.skus import UNKNOWN_SKU
from shelftally.model.star import StarModel
from shelftally.operators.lookups import null_safe_join, require_unique
from shelftally.operators.stacking import union_by_name
from shelftally.workspace import run_concurrently

DUPLICATE, ORPHAN = "DUPLICATE", "ORPHAN"
# Dimension table and join key for each fact relationship.
RELATIONSHIPS = {
    "store": ("dim_store", "store_code"),
    "product": ("dim_product", "product_code"),
    "date": ("dim_date", "month_date"),
}


def profile_key_usage(
    tables: Mapping[str, DataFrame], *extra_aggs: Column
) -> DataFrame:
    """Return dimension and fact row counts, cost and any extra aggregates per relationship and key.

    A key is DUPLICATE with multiple dimension rows, ORPHAN with none, UNUSED with no fact rows,
    and OK otherwise.
    """
    key_dfs = []
    for name, (dimension, key) in RELATIONSHIPS.items():
        key_cols = lit(name).alias("relationship"), col(key).cast("string").alias(
            "key_value"
        )
        key_dfs.append(
            tables[dimension].select(*key_cols, lit(True).alias("is_member"))
        )
        key_dfs.append(tables["fact_inventory"].select(*key_cols, "stock_cost_value"))
    dim_count = count("is_member")
    fact_count = count_if(isnull("is_member"))
    status = (
        when(dim_count > 1, DUPLICATE)
        .when(dim_count == 0, ORPHAN)
        .when(fact_count == 0, "UNUSED")
    )
    by_key = union_by_name(key_dfs).groupBy("relationship", "key_value")
    return by_key.agg(
        dim_count.alias("dimension_rows"),
        fact_count.alias("fact_rows"),
        sum_amount_or_zero("stock_cost_value").alias("total_cost"),
        status.otherwise("OK").alias("status"),
        *extra_aggs,
    )


def validate_dimension_keys(model: StarModel) -> None:
    """Raise if a dimension has duplicate keys, or if a fact SKU is missing from its dimension."""
    months_df = model.table("dim_date").drop("report_month").distinct()
    checks = [partial(require_unique, months_df, ["month_date"], "The date dimension")]
    for key in model.attributes:
        dimension_df = model.dimension(key, [])
        checks.append(
            partial(require_unique, dimension_df, [key], f"The {key} dimension")
        )
    if model.product_key == "sku_no":
        checks.append(partial(_validate_sku_references, model))
    run_concurrently(model.spark, *checks)


def _validate_sku_references(model: StarModel) -> None:
    dim_skus_df = model.dimension("sku_no", [])
    if dim_skus_df.filter(col("sku_no") == UNKNOWN_SKU).count() != 1:
        raise DataCheckError(f"The SKU dimension needs exactly one {UNKNOWN_SKU!r} row")
    fact_skus_df = model.fact().select("sku_no").distinct()
    if orphans := null_safe_join(
        fact_skus_df, dim_skus_df, ["sku_no"], "left_anti"
    ).take(3):
        raise DataCheckError(
            f"The SKU dimension lacks {[row.sku_no for row in orphans]}"
        )


def find_invalid_month_labels(model: StarModel) -> list[str]:
    """Return a sample of labels that are unparseable or map to the same month as another label."""
    months_df = (
        model.table("dim_date")
        .groupBy("month_date")
        .agg(count("*").alias("labels"), F.min("report_month"), F.max("report_month"))
    )
    invalid_df = months_df.filter(col("month_date").isNull() | (col("labels") > 1))
    examples = invalid_df.drop("month_date", "labels").take(3)
    return list(dict.fromkeys(label for row in examples for label in row))
