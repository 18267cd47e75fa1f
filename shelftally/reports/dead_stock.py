"""Dead stock reports: non-moving stock, its age and its value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

from shelftally.functions.amounts import sum_amount, sum_amount_or_zero
from shelftally.functions.months import in_months, month_index
from shelftally.measures.catalog import with_formulas
from shelftally.measures.evaluate import evaluate
from shelftally.model.selection import (
    NO_SLICERS,
    Slicers,
    describe,
    get_latest_month,
    drop_date_slicers,
)
from shelftally.model.star import StarModel
from shelftally.operators.lookups import null_safe_join
from shelftally.operators.periods import month_window
from shelftally.operators.ranking import with_ranking
from shelftally.workspace import materialize


def dead_stock_list(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return store-product pairs whose quantity did not change in the latest month.

    Zero stock followed by zero stock, or by a missing row, counts as unchanged.
    """
    group_cols = ["store_code", model.product_key, "month_date"]
    attributes = ["store_name", "product_name"]
    measures = ["total_qty", "total_cost", "prior_month_qty", "prior_month_value"]
    model.prepare([*group_cols, *attributes, *slicers])
    positions_df = evaluate(
        model, [*measures, "dead_stock_flag"], group_cols, slicers, latest_only=True
    )
    dead_stock_df = positions_df.filter(col("dead_stock_flag") == "Dead")
    return describe(model, dead_stock_df, attributes).select(
        *group_cols, *attributes, *measures
    )


def dead_stock_ageing(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the dead stock age of each in-stock store-product pair unchanged in the latest month.

    A month with no row for the pair resets the streak, even if that month is missing for all pairs.
    """
    position_keys = ["store_code", model.product_key]
    measures = ["total_qty", "total_cost"]
    monthly_df = evaluate(
        model,
        measures,
        [*position_keys, "month_date"],
        drop_date_slicers(slicers),
        null_amounts_as_zero=True,
    )
    window = month_window(position_keys)
    month_idx = month_index("month_date")
    is_unchanged = (lag(month_idx).over(window) == month_idx - 1) & (
        lag("total_qty").over(window) == col("total_qty")
    )
    run_start = when(~is_unchanged.eqNullSafe(True), col("month_date"))
    ageing_df = (
        monthly_df.withColumn("_run_start", run_start)
        .withColumn("unchanged_since", F.max("_run_start").over(window))
        .withColumn("months_dead", month_idx - month_index("unchanged_since"))
    )
    is_latest_month = in_months(get_latest_month(model, slicers))
    return ageing_df.filter(
        is_latest_month & (col("months_dead") > 0) & (col("total_qty") > 0)
    ).select(*position_keys, "month_date", "unchanged_since", "months_dead", *measures)


def dead_stock_by_abc(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the latest total and dead stock per chain and ABC class, ranked across all chains."""
    attributes = ["account_name", "product_name"]
    model.prepare([*attributes, *slicers])
    positions_df = evaluate(
        model,
        ["total_cost", "total_qty", "dead_stock_flag"],
        ["store_code", model.product_key, "month_date"],
        slicers,
        latest_only=True,
        null_amounts_as_zero=True,
    ).filter(col("total_qty").isNotNull())
    is_dead = col("dead_stock_flag") == "Dead"
    holdings_df = materialize(
        describe(model, positions_df, attributes)
        .groupBy(*attributes, "month_date")
        .agg(
            count("*").alias("pair_count"),
            sum_amount("total_cost").alias("total_cost"),
            count_if(is_dead).alias("dead_pairs"),
            sum_amount_or_zero(when(is_dead, col("total_cost"))).alias("dead_cost"),
        )
    )
    product_totals_df = holdings_df.groupBy("product_name").agg(
        sum_amount("total_cost").alias("value")
    )
    abc_classes_df = with_formulas(
        with_ranking(product_totals_df, [], "value"), ["abc_class"]
    )
    return (
        null_safe_join(holdings_df, abc_classes_df, ["product_name"])
        .groupBy("account_name", "abc_class", "month_date")
        .agg(
            F.sum("pair_count").alias("pair_count"),
            sum_amount("total_cost").alias("total_cost"),
            F.sum("dead_pairs").alias("dead_pairs"),
            sum_amount("dead_cost").alias("dead_cost"),
        )
    )
