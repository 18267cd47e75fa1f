"""Update the therapy-area mapping template and apply the edited mapping to the model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from shelftally.functions.amounts import sum_amount
from shelftally.measures.aggregates import aggregate
from shelftally.model.categories import (
    merge_template,
    profile_categories,
    with_therapy_area,
)
from shelftally.model.lines import filter_clean_rows
from shelftally.model.stored import StoredModel, load_published_model
from shelftally.operators.lookups import null_safe_join, require_unique
from shelftally.quality.keys import key_violations
from shelftally.sources.csv_files import write_csv
from shelftally.sources.tables import read_category_file, read_category_map, read_lines
from shelftally.workspace import materialize, new_scratch_path, run_concurrently

_THERAPY_AREA_COLUMN = "clean_therapy_area"


def update_category_template(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    template: str | None = None,
) -> DataFrame:
    """Add new categories to the map and write it to ``category_template.csv`` for completion.

    The map is the input folder's, or an earlier ``template``, which may be the file being replaced.
    Rows that need an area come first, the most valuable on top. Categories that the map lists more
    than once are written to ``repeated_categories.csv``.
    """
    out_dir = out_dir or new_scratch_path(spark, "template")
    if template:
        category_map = read_category_file(spark, template)
    else:
        category_map = read_category_map(spark, data_dir)
    profile = profile_categories(filter_clean_rows(read_lines(spark, data_dir, source)))
    duplicates = key_violations({"category_map": category_map}).select(
        col("key_1").alias("category"), "row_count", "kept_src_row"
    )
    merged, _ = run_concurrently(
        spark,
        partial(materialize, merge_template(profile, category_map)),
        partial(write_csv, duplicates, f"{out_dir}/repeated_categories.csv"),
    )
    unmapped_first = [
        isnotnull("clean_therapy_area"),
        desc("total_stock_cost_value"),
        "category",
    ]
    write_csv(merged.orderBy(*unmapped_first), f"{out_dir}/category_template.csv")
    return merged


def remap_model(spark: SparkSession, model_dir: str, mapping: str) -> DataFrame:
    """Publish a new model version that uses the therapy areas in the ``mapping`` file.

    The new version reuses the existing fact table. Categories missing from the file are left
    unmapped, and a category mapped to multiple areas raises an error. Returns stock totals by
    month, old area and new area.
    """
    model = load_published_model(spark, model_dir)
    category_map = read_category_file(spark, mapping).dropna()
    require_unique(
        category_map.select("category", _THERAPY_AREA_COLUMN).distinct(),
        ["category"],
        mapping,
    )
    revised_model = model.revised(
        {
            name: with_therapy_area(
                model.table(name).drop(_THERAPY_AREA_COLUMN), category_map
            )
            for name in ("dim_product", "category_counts")
        }
    )
    revised_model.publish()

    def join_area(df: DataFrame, version: StoredModel, output_col: str) -> DataFrame:
        areas = version.dimension(
            "product_code", [_THERAPY_AREA_COLUMN]
        ).withColumnRenamed(_THERAPY_AREA_COLUMN, output_col)
        return null_safe_join(df, areas, ["product_code"])

    stock = aggregate(
        model, ["fact_rows", "total_cost"], ["month_date", "product_code"]
    )
    stock_with_areas = join_area(
        join_area(stock, model, "old_area"), revised_model, "new_area"
    )
    return stock_with_areas.groupBy("month_date", "old_area", "new_area").agg(
        F.sum("fact_rows").alias("fact_rows"),
        count("*").alias("distinct_skus"),
        sum_amount("total_cost").alias("total_cost"),
    )
