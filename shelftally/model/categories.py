"""Category profiling and the manually maintained category-to-therapy-area mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelftally.functions.amounts import or_zero, sum_amount
from shelftally.operators.lookups import deduplicate_lookup


def build_therapy_area_lookup(category_map: DataFrame) -> DataFrame:
    """Return the therapy area from each category's first mapping entry, even if it is null."""
    return deduplicate_lookup(category_map, ["category"]).select(
        "category", "clean_therapy_area"
    )


def with_therapy_area(df: DataFrame, category_map: DataFrame | None) -> DataFrame:
    """Add ``clean_therapy_area`` by exact ``category``; null where unmapped."""
    if category_map is None:
        return df.withColumn("clean_therapy_area", lit(None).cast("string"))
    joined = df.join(build_therapy_area_lookup(category_map), "category", "left")
    return joined.select(*df.columns, "clean_therapy_area")


def profile_categories(clean: DataFrame) -> DataFrame:
    """Return the line count, distinct product count and total cost for each raw category.

    Accepts either unaggregated lines or their product summary.
    """
    line_count = F.sum("_lines") if "_lines" in clean.columns else count("*")
    product_totals = clean.groupBy("category", "product_code").agg(
        line_count.alias("row_count"), sum_amount("stock_cost_value").alias("cost")
    )
    return product_totals.groupBy("category").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("distinct_skus"),
        sum_amount("cost").alias("total_stock_cost_value"),
    )


def merge_template(profile: DataFrame, category_map: DataFrame) -> DataFrame:
    """Add the profile's new categories to the mapping, as a template for manual completion.

    ``status`` is UNUSED for an entry without stock, NEW for a category missing from the mapping,
    BLANK for an entry without a therapy area, and otherwise MAPPED. Existing areas are preserved.
    """
    lookup = build_therapy_area_lookup(category_map).withColumn("_listed", lit(True))
    status = (
        when(col("row_count").isNull(), "UNUSED")
        .when(col("_listed").isNull(), "NEW")
        .when(col("clean_therapy_area").isNull(), "BLANK")
        .otherwise("MAPPED")
    )
    return profile.join(lookup, "category", "full").select(
        "category",
        or_zero("row_count").alias("row_count"),
        "total_stock_cost_value",
        "clean_therapy_area",
        status.alias("status"),
    )
