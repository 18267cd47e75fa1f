"""Movement page reports: month-over-month changes in stock value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from shelftally.functions.amounts import sum_amount_or_zero
from shelftally.functions.months import in_months
from shelftally.measures.catalog import MOVEMENT_MEASURES, TRAILING_MEASURES
from shelftally.measures.evaluate import evaluate
from shelftally.measures.hierarchies import rollup
from shelftally.model.selection import NO_SLICERS, Slicers
from shelftally.model.star import DerivedModel, StarModel
from shelftally.operators.ordering import asc_nulls_last_keys, top_n_per_group
from shelftally.operators.periods import lag_column, with_lag_columns
from shelftally.operators.stacking import union_by_name

HIERARCHIES = {
    "geography": ("state", "city", "store_name"),
    "therapy": ("clean_therapy_area", "product_name"),
}


def movement_by_therapy(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the latest month's change per therapy area. Unmapped products form their own group."""
    group_cols = ["clean_therapy_area", "month_date"]
    return evaluate(model, MOVEMENT_MEASURES, group_cols, slicers, latest_only=True)


def store_product_movement(
    model: StarModel, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return monthly change and dead stock flag per store-product pair, including new and vanished ones."""
    measures = [*MOVEMENT_MEASURES, "total_qty", "prior_month_qty", "dead_stock_flag"]
    return evaluate(
        model, measures, ["month_date", "store_code", model.product_key], slicers
    )


def l3m_by_store_product(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Compare each store-product pair's value with its average over the prior three calendar months."""
    return evaluate(
        model,
        TRAILING_MEASURES,
        ["month_date", "store_code", model.product_key],
        slicers,
    )


def hierarchy_scorecard(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return movement, trend and store coverage per month, at every level of both hierarchies.

    ``member_1`` to ``member_3`` hold a node's path from the root, and are null below its level.
    """
    measures = [
        *(
            "total_cost",
            "total_qty",
            "prior_month_value",
            "prior_month_qty",
            "mom_delta_value",
        ),
        *("mom_delta_pct", "dead_stock_flag", "l3m_avg_value", "current_vs_l3m_pct"),
        *("stores_with_inventory", "store_universe", "store_coverage_pct"),
    ]
    return union_by_name(
        rollup(model, measures, levels, slicers)
        .withColumnsRenamed(
            {level: f"member_{depth}" for depth, level in enumerate(levels, 1)}
        )
        .select(lit(name).alias("hierarchy"), "*")
        for name, levels in HIERARCHIES.items()
    )


def gainers_decliners(
    model: StarModel, slicers: Slicers = NO_SLICERS, count: int = 20
) -> DataFrame:
    """Return the latest month's top gainers and decliners in value, by product and store name."""
    attributes = ["product_name", "store_name"]
    changes_df = evaluate(
        model, MOVEMENT_MEASURES, ["month_date", *attributes], slicers, latest_only=True
    )
    exploded_df = changes_df.withColumn(
        "direction", explode(lit(["gainer", "decliner"]))
    )
    delta = col("mom_delta_value")
    sort_keys = [
        when(col("direction") == "gainer", -delta).otherwise(delta),
        *asc_nulls_last_keys(attributes),
    ]
    ranked_df = top_n_per_group(
        exploded_df, ["direction"], sort_keys, count, "list_position"
    )
    return ranked_df.select("direction", "list_position", *changes_df.columns)


def movement_bridge(model: DerivedModel) -> DataFrame:
    """Bridge each chain's opening to closing value by new, vanished, increased and decreased positions.

    Positions are attributed to the chain that sent their rows, which a stored fact table doesn't retain.
    """
    position_keys = ["account_name", "store_code", model.product_key]
    monthly_df = (
        model.stock([*position_keys, "month_date", "stock_cost_value"], model.months)
        .groupBy(*position_keys, "month_date")
        .agg(sum_amount_or_zero("stock_cost_value").alias("now"))
    )
    lagged_df = with_lag_columns(monthly_df, position_keys, ["now"])
    current, prior = col("now"), lag_column("now")
    components = {
        "opening_value": prior,
        "new_value": when(prior.isNull(), current),
        "vanished_value": when(current.isNull(), -prior),
        "increased_value": when(current > prior, current - prior),
        "decreased_value": when(current < prior, current - prior),
        "closing_value": current,
    }
    return (
        lagged_df.filter(in_months(model.months))
        .groupBy("month_date", "account_name")
        .agg(
            *(sum_amount_or_zero(expr).alias(name) for name, expr in components.items())
        )
    )
