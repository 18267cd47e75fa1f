"""Data quality queries over an input directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelftally.conform.feeds import Feed
from shelftally.model.lines import (
    filter_clean_rows,
    count_lines,
    aggregate_lines,
    filter_quarantined_rows,
)
from shelftally.quality import anomalies
from shelftally.schemas import build_schema
from shelftally.sources.layouts import FEED_LAYOUTS
from shelftally.sources.tables import read_drop, read_table


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock rows per month and chain, and overall."""
    return count_lines(read_table(spark, data_dir, "stock_history"))


def unit_cost_outliers(
    spark: SparkSession, data_dir: str, factor: float = 5.0
) -> DataFrame:
    """Return rows with a unit cost far above the product's other rows, and their excess value."""
    return anomalies.find_unit_cost_outliers(
        read_table(spark, data_dir, "stock_history"), factor
    )


def missing_store_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's missing months, which movement reports misclassify as vanished stock."""
    return anomalies.find_missing_store_months(
        read_table(spark, data_dir, "stock_history")
    )


def duplicate_workbooks(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Return the duplicate files in a drop, which would double-count stock if loaded."""
    return anomalies.find_duplicate_workbooks(read_drop(spark, data_dir, drop_dir))


def _read_feeds_without_lookups(spark: SparkSession, data_dir: str) -> list[Feed]:
    return [
        Feed(read_table(spark, data_dir, name), FEED_LAYOUTS[name])
        for name in FEED_LAYOUTS
    ]
