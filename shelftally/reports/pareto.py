"""Product rankings by stock value and ABC (Pareto) classification.

Tied products share the same rank, cumulative share and class. The cumulative share includes the
product's own value, so a product that alone exceeds 80% of the total is not in class A.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array_contains, col

from shelftally.functions.amounts import sum_amount_or_zero
from shelftally.functions.months import in_months, month_array
from shelftally.measures.catalog import PARETO_MEASURES
from shelftally.measures.evaluate import evaluate
from shelftally.model.selection import (
    NO_SLICERS,
    Slicers,
    get_selected_months,
    drop_date_slicers,
)
from shelftally.model.star import StarModel
from shelftally.operators.periods import lag_column, with_lag_columns


def abc_classes(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Rank and classify each product name across the whole selection."""
    return evaluate(
        model, PARETO_MEASURES, ["product_name"], slicers, null_amounts_as_zero=True
    )


def top_products(
    model: StarModel, slicers: Slicers = NO_SLICERS, count: int = 20
) -> DataFrame:
    """Return each chain's top ``count`` product names by latest-month value, including ties."""
    group_by = ["account_name", "product_name", "month_date"]
    ranked_df = evaluate(
        model,
        PARETO_MEASURES,
        group_by,
        slicers,
        latest_only=True,
        null_amounts_as_zero=True,
    )
    return ranked_df.filter(col("rank_by_value") <= count)


def abc_by_store(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Rank and classify product names within each store and month."""
    group_by = ["month_date", "store_code", "product_name"]
    return evaluate(
        model, PARETO_MEASURES, group_by, slicers, null_amounts_as_zero=True
    )


def abc_migration(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Count product names for each ABC class transition between consecutive months.

    A product name with no stock lines in one of the two months gets the class NONE for that month.
    """
    product_keys = ["product_name"]
    classes_df = evaluate(
        model,
        ["total_cost", "abc_class"],
        [*product_keys, "month_date"],
        drop_date_slicers(slicers),
        null_amounts_as_zero=True,
    )
    transitions_df = with_lag_columns(
        classes_df, product_keys, ["abc_class", "total_cost"]
    ).withColumns(
        {
            "prior_class": lag_column("abc_class"),
            "prior_month_value": lag_column("total_cost"),
        }
    )
    selected_months = get_selected_months(model, slicers)
    has_prior_month = array_contains(
        month_array(model.months), add_months("month_date", -1)
    )
    return (
        transitions_df.filter(
            in_months(model.months if selected_months is None else selected_months)
            & has_prior_month
        )
        .fillna("NONE", ["prior_class", "abc_class"])
        .groupBy("month_date", "prior_class", "abc_class")
        .agg(
            F.count("*").alias("product_count"),
            sum_amount_or_zero("total_cost").alias("total_cost"),
            sum_amount_or_zero("prior_month_value").alias("prior_month_value"),
        )
    )


def sku_scorecard(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return latest-month value, rank, class, store count and change per stocked product key."""
    measures = [
        *PARETO_MEASURES,
        "distinct_stores",
        "prior_month_value",
        "mom_delta_pct",
    ]
    group_by = [model.product_key, "month_date"]
    scorecard_df = evaluate(
        model, measures, group_by, slicers, latest_only=True, null_amounts_as_zero=True
    )
    return scorecard_df.filter(col("total_cost").isNotNull())
