"""Entry points that run each report on an input directory's stock history, without slicers."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.model.star import DerivedModel, DerivedSkuModel
from shelftally.reports import (
    chains,
    data_quality,
    dead_stock,
    executive,
    geography,
    movement,
    pareto,
)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs: stock value in crore, quantity, product count and store count."""
    return executive.executive_kpis(DerivedModel.read(spark, data_dir))


def value_by_account_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock value per chain for the bar chart and per state for the map."""
    return executive.value_by_account_and_state(DerivedModel.read(spark, data_dir))


def movement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in total stock value for the waterfall chart."""
    return executive.movement_by_month(DerivedModel.read(spark, data_dir))


def account_monthly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's monthly stock value and its month-over-month change."""
    return executive.account_monthly_movement(DerivedModel.read(spark, data_dir))


def l3m_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chain's monthly stock value with its prior three-month average."""
    return executive.l3m_by_account(DerivedModel.read(spark, data_dir))


def account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chain and month with value, share, movement, coverage and dead stock."""
    return executive.account_scorecard(DerivedModel.read(spark, data_dir))


def chain_therapy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's stock value and share of the total by therapy area, with subtotals."""
    return chains.chain_therapy_matrix(DerivedModel.read(spark, data_dir))


def therapy_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stock to every level of the therapy area and product hierarchy."""
    return chains.therapy_product_rollup(DerivedModel.read(spark, data_dir))


def store_value_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock value by chain and store name for the treemap."""
    return chains.store_value_by_chain(DerivedModel.read(spark, data_dir))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of stores holding stock, by chain, state and month."""
    return chains.store_coverage(DerivedModel.read(spark, data_dir))


def product_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's store coverage by chain and month."""
    return chains.product_store_coverage(DerivedModel.read(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stock to every level of the state, city and store hierarchy."""
    return geography.geography_rollup(DerivedModel.read(spark, data_dir))


def value_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock value by state and city for the bubble map."""
    return geography.value_by_geography(DerivedModel.read(spark, data_dir))


def store_drill_through(
    spark: SparkSession, data_dir: str, place: tuple[str, str] | None = None
) -> DataFrame:
    """Return per-store measures for a ``(state, city)``, defaulting to the highest-value one."""
    return geography.store_drill_through(
        DerivedModel.read(spark, data_dir), place=place
    )


def movement_by_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's change in stock value by therapy area."""
    return movement.movement_by_therapy(DerivedModel.read(spark, data_dir))


def store_product_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movement and the dead-stock flag for each store, product and month."""
    return movement.store_product_movement(DerivedModel.read(spark, data_dir))


def l3m_by_store_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store-product pair's monthly value with its prior three-month average."""
    return movement.l3m_by_store_product(DerivedModel.read(spark, data_dir))


def hierarchy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly movement, trend and coverage at every geography and therapy area level."""
    return movement.hierarchy_scorecard(DerivedModel.read(spark, data_dir))


def gainers_decliners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's top 20 store-product gainers and top 20 decliners by value."""
    return movement.gainers_decliners(DerivedModel.read(spark, data_dir))


def movement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each chain's monthly change into new, vanished, increased and decreased positions."""
    return movement.movement_bridge(DerivedModel.read(spark, data_dir))


def dead_stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-product pairs whose quantity did not change in the latest month."""
    return dead_stock.dead_stock_list(DerivedModel.read(spark, data_dir))


def dead_stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months without movement for each dead-stock position still on hand."""
    return dead_stock.dead_stock_ageing(DerivedModel.read(spark, data_dir))


def dead_stock_by_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's dead-stock value by product ABC class."""
    return dead_stock.dead_stock_by_abc(DerivedModel.read(spark, data_dir))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products ranked by stock value, with their ABC class."""
    return pareto.abc_classes(DerivedModel.read(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's top 20 products by stock value in the latest month."""
    return pareto.top_products(DerivedModel.read(spark, data_dir))


def abc_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product's ABC class within each store and month."""
    return pareto.abc_by_store(DerivedModel.read(spark, data_dir))


def abc_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month product transitions between ABC classes."""
    return pareto.abc_migration(DerivedModel.read(spark, data_dir))


def sku_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest-month value, store count, change and class across all chains."""
    return pareto.sku_scorecard(DerivedSkuModel.read(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fact rows missing a pincode or therapy area, and the quarantine size and value."""
    return data_quality.data_quality_summary(DerivedModel.read(spark, data_dir))


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw categories not mapped to a therapy area, with the affected stock."""
    return data_quality.unmapped_categories(DerivedModel.read(spark, data_dir))


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down negative stock lines and their value by store and by product."""
    return data_quality.quarantine_breakdown(DerivedModel.read(spark, data_dir))


def quarantined_value_if_filtered(
    spark: SparkSession, data_dir: str, sliced_account: str = "CHAIN_B"
) -> DataFrame:
    """Return both quarantined value measures: unconditional, and only when directly filtered."""
    model = DerivedModel.read(spark, data_dir)
    return data_quality.quarantined_value_if_filtered(model, sliced_account)
