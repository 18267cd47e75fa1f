"""Data quality page reports: missing dimension attributes and quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from shelftally.functions.amounts import sum_amount
from shelftally.measures.evaluate import evaluate, compute_quarantine_measures
from shelftally.model.lines import unpivot_codes
from shelftally.model.star import StarModel
from shelftally.operators.stacking import union_by_name


def data_quality_summary(model: StarModel) -> DataFrame:
    """Return one row of data quality KPIs over all months. Slicers from other pages don't apply."""
    completeness_measures = ["fact_rows", "rows_null_pincode", "rows_unmapped_category"]
    return evaluate(
        model, [*completeness_measures, "quarantined_rows", "quarantined_value"]
    )


def unmapped_categories(model: StarModel) -> DataFrame:
    """Return raw categories with no therapy area mapping, and the stock affected by each."""
    unmapped_df = model.table("category_counts").filter(
        col("clean_therapy_area").isNull()
    )
    cost = col("total_stock_cost_value").alias("total_cost")
    return unmapped_df.select("category", "row_count", "distinct_skus", cost)


def quarantine_breakdown(model: StarModel) -> DataFrame:
    """Aggregate negative-stock rows by chain and store, and separately by chain and product."""
    group_cols = ["code_kind", "account_name", "member_code"]
    unpivoted_df = unpivot_codes(
        model.table("quarantine_negative_stock"), "member_code"
    )
    return unpivoted_df.groupBy(*group_cols).agg(
        count("*").alias("quarantined_rows"),
        sum_amount("stock_qty").alias("quarantined_qty"),
        sum_amount("stock_cost_value").alias("quarantined_value"),
        count_distinct("report_month").alias("months_affected"),
    )


def quarantined_value_if_filtered(model: StarModel, sliced_account: str) -> DataFrame:
    """Return quarantine KPIs unfiltered, under a store slicer, and filtered directly per chain.

    The slicer on ``sliced_account`` doesn't propagate to the quarantine table, so it has no effect.
    """
    kpis_by_filter = {
        "none": compute_quarantine_measures(model),
        "dimension": compute_quarantine_measures(
            model, {"account_name": [sliced_account]}
        ).withColumn("account_name", lit(sliced_account)),
        "direct": compute_quarantine_measures(model, by=["account_name"]),
    }
    kpis_df = union_by_name(
        df.withColumn("filter_kind", lit(kind)) for kind, df in kpis_by_filter.items()
    )
    return kpis_df.select("filter_kind", *kpis_by_filter["direct"].columns)
