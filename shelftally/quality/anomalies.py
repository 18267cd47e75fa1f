"""Detect anomalies that pass reconciliation but still distort the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    sha2,
    when,
)

from shelftally.functions.amounts import safe_divide, sum_amount, sum_amount_or_zero
from shelftally.functions.months import parse_report_month
from shelftally.model.lines import is_clean
from shelftally.model.skus import CHAIN_PRODUCT_KEY
from shelftally.operators.lookups import Lookup, join_lookups, find_duplicate_keys
from shelftally.operators.periods import month_window
from shelftally.workspace import materialize


def find_unit_cost_outliers(stock_df: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return rows whose unit cost exceeds ``factor`` times that of the product's other rows.

    A misplaced decimal point, or a pack/unit price mix-up, inflates stock value by ``excess_value``.
    Each row is excluded from its own baseline, so a large outlier cannot mask itself by skewing it.
    ``other_lines`` is the number of rows in that baseline.
    """
    qty = col("stock_qty")
    cost = col("stock_cost_value")
    columns = ["src_row", "report_month", "account_name", "store_code", "product_code"]
    priced_df = stock_df.filter(
        (qty > 0) & (cost > 0) & col("product_code").isNotNull()
    )
    product_totals_df = (
        priced_df.groupBy(*CHAIN_PRODUCT_KEY)
        .agg(
            count("*").alias("_lines"),
            sum_amount(qty).alias("_qty"),
            sum_amount(cost).alias("_cost"),
        )
        .filter(col("_lines") > 1)
    )
    unit_cost = safe_divide(cost, qty)
    baseline_unit_cost = safe_divide(col("_cost") - cost, col("_qty") - qty)
    return (
        join_lookups(
            priced_df, Lookup.measure(product_totals_df, CHAIN_PRODUCT_KEY, "inner")
        )
        .filter(unit_cost > baseline_unit_cost * factor)
        .select(
            *columns,
            qty,
            cost,
            unit_cost.alias("unit_cost"),
            baseline_unit_cost.alias("usual_unit_cost"),
            (cost - qty * baseline_unit_cost).alias("excess_value"),
            (col("_lines") - 1).alias("other_lines"),
        )
    )


def find_missing_store_months(stock_df: DataFrame) -> DataFrame:
    """Return months in which a previously reporting store has no rows but its chain does.

    Movement reports show the store's ``last_value`` as vanished, and its next report as new stock.
    While ``next_reported`` is null, a reporting gap is indistinguishable from a store closure.
    """
    store_keys = ["account_name", "store_code"]
    delivery_keys = ["account_name", "month_date"]
    value = sum_amount(when(is_clean(), col("stock_cost_value"))).alias("value")
    store_months_df = materialize(
        stock_df.groupBy(*store_keys, "report_month")
        .agg(value)
        .groupBy(*store_keys, parse_report_month("report_month").alias("month_date"))
        .agg(sum_amount_or_zero("value").alias("last_value"))
    ).dropna(subset="month_date")
    delivery_lookup = Lookup.measure(
        store_months_df.select(*delivery_keys).distinct(), delivery_keys, "left_semi"
    )
    latest_month = lit(delivery_lookup.table.agg(F.max("month_date")).first()[0]).cast(
        "date"
    )

    gap_start = add_months("last_reported", 1)
    gap_end = coalesce(add_months("next_reported", -1), latest_month)
    missing_months = sequence(gap_start, gap_end, expr("INTERVAL 1 MONTH"))
    gaps_df = (
        store_months_df.filter(col("store_code").isNotNull())
        .withColumn("next_reported", lead("month_date").over(month_window(store_keys)))
        .withColumnRenamed("month_date", "last_reported")
        .withColumn("month_date", explode(when(gap_start <= gap_end, missing_months)))
    )
    return join_lookups(gaps_df, delivery_lookup).select(
        *store_keys, "month_date", "last_reported", "next_reported", "last_value"
    )


def find_duplicate_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Return byte-identical duplicates of earlier workbooks, which would double-count stock."""
    metadata_cols = ["workbook_id", "file_name", "file_kind", "report_month"]
    digests_df = materialize(
        workbooks_df.select(*metadata_cols, sha2("file_bytes", 256).alias("digest"))
    )
    duplicate_digests_df = find_duplicate_keys(
        digests_df, ["digest"], F.min("workbook_id").alias("original_id")
    )
    matched_df = join_lookups(
        digests_df, Lookup.measure(duplicate_digests_df, ["digest"], "inner")
    )
    return matched_df.filter(col("workbook_id") != col("original_id")).select(
        *metadata_cols, "original_id"
    )
