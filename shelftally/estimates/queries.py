"""Approximate queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.estimates.distinct_counts import roll_up, build_distinct_count_sketches
from shelftally.estimates.distributions import abc_cutoffs, unit_cost_quantiles
from shelftally.model.lines import filter_clean_rows
from shelftally.model.star import DerivedModel
from shelftally.sources.tables import read_table, write_table
from shelftally.workspace import new_scratch_path


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per month, chain and state, then estimate every roll-up from them."""
    clean_df = filter_clean_rows(read_table(spark, data_dir, "stock_history"))
    out_dir = out_dir or new_scratch_path(spark, "sketches")
    return roll_up(
        write_table(
            build_distinct_count_sketches(clean_df), f"{out_dir}/distinct_sketches"
        )
    )


def approx_unit_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit cost quantiles per chain and category, as a baseline for price outliers."""
    return unit_cost_quantiles(read_table(spark, data_dir, "stock_history"))


def approx_abc_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly value thresholds for ABC classification of store-product positions."""
    return abc_cutoffs(DerivedModel.read(spark, data_dir))
