"""Chain page reports: stock holdings and store coverage by chain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelftally.functions.amounts import safe_divide
from shelftally.measures.catalog import COVERAGE_MEASURES, SIZE_MEASURES
from shelftally.measures.evaluate import evaluate
from shelftally.measures.hierarchies import rollup
from shelftally.model.selection import NO_SLICERS, Slicers
from shelftally.model.star import StarModel
from shelftally.workspace import materialize


def chain_therapy_matrix(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return stock value and share of the grand total per chain and therapy area, with subtotals."""
    levels = ["account_name", "clean_therapy_area"]
    matrix_df = materialize(rollup(model, ["total_cost"], levels, slicers))
    grand_total = matrix_df.filter(col("level_no") == 0).select("total_cost").scalar()
    return matrix_df.withColumn(
        "value_pct_of_total", safe_divide("total_cost", grand_total)
    )


def therapy_product_rollup(
    model: StarModel, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Roll up stock by therapy area and product name, with subtotals and a grand total."""
    return rollup(model, SIZE_MEASURES, ["clean_therapy_area", "product_name"], slicers)


def store_value_by_chain(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return stock value and the number of distinct store codes per chain and store name."""
    measures = ["total_cost", "distinct_stores"]
    return evaluate(model, measures, ["account_name", "store_name"], slicers)


def store_coverage(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the share of known stores that hold any stock, per month, chain and state."""
    return evaluate(
        model, COVERAGE_MEASURES, ["month_date", "account_name", "state"], slicers
    )


def product_store_coverage(
    model: StarModel, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Count each chain's stores where a product is in stock, or listed but out of stock, by month."""
    group_cols = ["month_date", "account_name", model.product_key]
    out_of_stock_count = col("distinct_stores") - col("stores_with_inventory")
    return evaluate(
        model, ["distinct_stores", *COVERAGE_MEASURES], group_cols, slicers
    ).select(
        *group_cols,
        "stores_with_inventory",
        out_of_stock_count.alias("stores_at_zero"),
        "store_universe",
        "store_coverage_pct",
    )
