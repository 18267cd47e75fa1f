"""Distributions of unit costs and position values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from shelftally.functions.amounts import safe_divide
from shelftally.measures.catalog import ABC_LIMITS
from shelftally.measures.evaluate import evaluate
from shelftally.model.star import StarModel
from shelftally.operators.ranking import rank_distinct_values
from shelftally.schemas import TOTAL_TYPE

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def unit_cost_quantiles(lines_df: DataFrame) -> DataFrame:
    """Compute approximate unit cost quantiles per chain and category."""
    priced_df = lines_df.filter(
        (col("stock_qty") > 0) & col("stock_cost_value").isNotNull()
    )
    unit_cost = safe_divide("stock_cost_value", "stock_qty")
    quantiles_df = priced_df.groupBy("account_name", "category").agg(
        count("*").alias("row_count"),
        percentile_approx(unit_cost, list(_QUANTILES.values()), _RANK_ACCURACY).alias(
            "_at"
        ),
    )
    quantile_cols = {name: col("_at")[index] for index, name in enumerate(_QUANTILES)}
    return quantiles_df.withColumns(quantile_cols).drop("_at")


def abc_cutoffs(model: StarModel) -> DataFrame:
    """Compute the monthly value cutoffs at which top positions reach 80% and 95% of total value.

    A position is a store-product pair with a positive value. Positions are aggregated into a
    histogram of their values, which avoids sorting them and is valid for any distribution.
    """
    positions_df = evaluate(
        model, ["total_cost"], ["month_date", "store_code", model.product_key]
    )
    value = col("total_cost")
    cutoffs = [
        F.max(
            when(col("cumulative_value") >= col("ranked_value") * limit, value)
        ).alias(f"cutoff_{label.lower()}")
        for label, limit in ABC_LIMITS.items()
    ]
    return (
        rank_distinct_values(
            positions_df.filter(value > 0), ["month_date"], "total_cost"
        )
        .groupBy("month_date")
        .agg(
            F.sum("tied_rows").alias("position_count"),
            F.max("ranked_value").cast(TOTAL_TYPE).alias("total_cost"),
            *cutoffs,
        )
    )
