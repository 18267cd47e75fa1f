"""Queries that build each of the model's tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.model.dimensions import (
    PRODUCT_ATTRIBUTES,
    STORE_ATTRIBUTES,
    build_store_history,
    summarise_stores,
)
from shelftally.model.lines import filter_quarantined_rows
from shelftally.model.month_labels import with_month
from shelftally.model.selection import Selection
from shelftally.model.skus import build_sku_dimension
from shelftally.model.star import DerivedModel
from shelftally.schemas import AMOUNT_COLUMNS
from shelftally.sources.tables import read_table, write_table
from shelftally.workspace import new_scratch_path


def quarantine_negative_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write lines with a negative quantity to the quarantine table and return it."""
    quarantined = filter_quarantined_rows(read_table(spark, data_dir, "stock_history"))
    out_dir = out_dir or new_scratch_path(spark, "quarantine")
    return write_table(quarantined, f"{out_dir}/quarantine_negative_stock")


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table: clean lines aggregated by month, account, store and product."""
    return DerivedModel.read(spark, data_dir).table("fact_inventory")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month label with stock. Missing months are not filled in."""
    return DerivedModel.read(spark, data_dir).table("dim_date")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per store code, with its first line's attributes and most frequent pincode."""
    return DerivedModel.read(spark, data_dir).table("dim_store")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product code, with its first line's attributes and mapped therapy area."""
    return DerivedModel.read(spark, data_dir).table("dim_product")


def dim_product_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per SKU in the reference table, plus an unknown member for unmatched stock."""
    return build_sku_dimension(read_table(spark, data_dir, "sku_reference"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, product count, cost and therapy area for each raw category with stock."""
    return DerivedModel.read(spark, data_dir).table("category_counts")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalised reporting table: every fact row with its dimension attributes.

    ``fact_account`` is the chain that sent the row. It differs from the store's ``account_name``
    where two chains use the same store code.
    """
    model = DerivedModel.read(spark, data_dir)
    attributes = [*STORE_ATTRIBUTES, *PRODUCT_ATTRIBUTES]
    model.prepare(attributes)
    lines = model.clean.withColumnRenamed("account_name", "fact_account")
    grain = ["report_month", "fact_account", "store_code", "product_code"]
    enriched = Selection(model, attributes).describe_merged(lines, grain)
    return with_month(enriched).select(
        *grain, "month_date", *attributes, *AMOUNT_COLUMNS
    )


def store_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's name and location history, which the store dimension does not track."""
    model = DerivedModel.read(spark, data_dir)
    summary = summarise_stores(model.clean, STORE_ATTRIBUTES)
    return build_store_history(model.labels.dated(summary, model.months))
