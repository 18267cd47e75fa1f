"""Executive page reports: stock totals, distribution and movement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from shelftally.functions.amounts import or_zero, sum_amount
from shelftally.measures.aggregates import compute_subtotals
from shelftally.measures.catalog import MOVEMENT_MEASURES, TRAILING_MEASURES
from shelftally.measures.evaluate import evaluate
from shelftally.model.selection import NO_SLICERS, Slicers
from shelftally.model.star import StarModel
from shelftally.operators.lookups import null_safe_join

_ACCOUNT_MONTH_GRAIN = ("month_date", "account_name")


def executive_kpis(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return one row of KPIs. Amounts are summed across the selected monthly snapshots."""
    value_measures = ["total_cost", "total_cost_crore", "crore_label"]
    return evaluate(
        model,
        [*value_measures, "total_qty", "distinct_skus", "distinct_stores"],
        (),
        slicers,
    )


def value_by_account_and_state(
    model: StarModel, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return stock value per chain and, separately, per state."""
    group_cols = ["account_name", "state"]
    state_is_rolled_up = col("rolled_up") == 1
    return compute_subtotals(
        model, ["total_cost"], group_cols, [["account_name"], ["state"]], slicers
    ).select(
        when(state_is_rolled_up, "account").otherwise("state").alias("breakdown"),
        coalesce(*group_cols).alias("member_name"),
        "total_cost",
    )


def movement_by_month(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the monthly change in total value. After a missing month, the delta is the full value."""
    return evaluate(model, MOVEMENT_MEASURES, ["month_date"], slicers)


def account_monthly_movement(
    model: StarModel, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each chain's monthly value and change, including a month in which it drops out."""
    return evaluate(model, MOVEMENT_MEASURES, _ACCOUNT_MONTH_GRAIN, slicers)


def l3m_by_account(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Compare each chain's monthly value with its average over the prior three calendar months."""
    return evaluate(model, TRAILING_MEASURES, _ACCOUNT_MONTH_GRAIN, slicers)


def account_scorecard(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return value, share, movement, trend, coverage and dead stock per chain and reported month."""
    ratios = [
        "value_pct_of_total",
        "mom_delta_pct",
        "current_vs_l3m_pct",
        "store_coverage_pct",
    ]
    kpis_df = evaluate(
        model, ["total_cost", "total_qty", *ratios], _ACCOUNT_MONTH_GRAIN, slicers
    )
    positions_df = evaluate(
        model,
        ["total_cost", "dead_stock_flag"],
        ["store_code", model.product_key],
        slicers,
    )
    store_dead_stock_df = (
        positions_df.filter(col("dead_stock_flag") == "Dead")
        .groupBy("month_date", "store_code")
        .agg(sum_amount("total_cost").alias("dead_cost"))
    )
    dead_stock_df = (
        null_safe_join(
            store_dead_stock_df,
            model.dimension("store_code", ["account_name"]),
            ["store_code"],
        )
        .groupBy(*_ACCOUNT_MONTH_GRAIN)
        .agg(sum_amount("dead_cost").alias("dead_cost"))
    )
    return null_safe_join(
        kpis_df.filter(col("total_qty").isNotNull()),
        dead_stock_df,
        _ACCOUNT_MONTH_GRAIN,
    ).select(
        *_ACCOUNT_MONTH_GRAIN,
        "total_cost",
        *ratios,
        or_zero("dead_cost").alias("dead_cost")
    )
