"""Measure queries over an input directory."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelftally.measures.evaluate import evaluate
from shelftally.measures.hierarchies import cube
from shelftally.model.selection import NO_SLICERS, Slicers
from shelftally.model.star import DerivedModel

_DISTINCT_COUNT_MEASURES = ("distinct_skus", "distinct_stores")
_OVERVIEW_MEASURES = (
    "total_cost",
    *_DISTINCT_COUNT_MEASURES,
    "value_pct_of_total",
    "mom_delta_pct",
    "current_vs_l3m_pct",
    "store_coverage_pct",
)


def evaluate_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = _OVERVIEW_MEASURES,
    by: Sequence[str] = ("month_date", "account_name", "clean_therapy_area"),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Run an ad hoc measure query. Defaults to an overview by month, chain and therapy area."""
    return evaluate(DerivedModel.read(spark, data_dir), measures, by, slicers)


def core_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven core stock measures per chain and month."""
    sum_measures = ["total_cost", "total_mrp", "total_qty", "total_cost_crore"]
    measures = [*sum_measures, *_DISTINCT_COUNT_MEASURES, "avg_value_per_store"]
    return evaluate_measures(spark, data_dir, measures, ["month_date", "account_name"])


def sliced_kpis(
    spark: SparkSession,
    data_dir: str,
    accounts: Collection[str] = ("CHAIN_B", "CHAIN_C"),
    states: Collection[str] = ("VELMORA", "OSKAVIA", "NORTH TARQUEL"),
    therapy_areas: Collection[str] = ("CARDIAC", "DIABETES", "GASTRO"),
    month_names: Collection[str] = ("February", "April", "August"),
) -> DataFrame:
    """Compute monthly KPIs with all four slicers. The prior-month value ignores the month slicer."""
    slicers = {
        "account_name": accounts,
        "state": states,
        "clean_therapy_area": therapy_areas,
        "month_name": month_names,
    }
    measures = [
        "total_cost",
        "total_qty",
        *_DISTINCT_COUNT_MEASURES,
        "prior_month_value",
    ]
    return evaluate_measures(spark, data_dir, measures, ["month_date"], slicers)


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core measures for every combination of the four slicers, including subtotals."""
    measures = ["total_cost", "total_mrp", "total_qty", *_DISTINCT_COUNT_MEASURES]
    by = ["month_date", "account_name", "state", "clean_therapy_area"]
    return cube(DerivedModel.read(spark, data_dir), measures, by)


def value_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store-product pair's share of the month's total stock value."""
    by = ["month_date", "store_code", "product_code"]
    return evaluate_measures(spark, data_dir, ["total_cost", "value_pct_of_total"], by)
