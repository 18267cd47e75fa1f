"""The monthly refresh: merge a drop of deliveries into the stored table and update the model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from shelftally.conform.feeds import combine_latest, read_feeds
from shelftally.functions.amounts import or_zero, sum_amount, sum_amount_or_zero
from shelftally.model.lines import is_clean, is_quarantined, filter_quarantined_rows
from shelftally.model.star import DerivedModel
from shelftally.model.stored import Manifest, ModelVersion, get_published_version
from shelftally.model.summaries import Summaries
from shelftally.operators.stacking import union_by_name
from shelftally.plans.build_model import check_and_publish
from shelftally.schemas import MODEL_SCHEMAS
from shelftally.sources import files
from shelftally.sources.combined import (
    FEED,
    to_stored_schema,
    open_combined_table,
    start_from_history,
)
from shelftally.sources.partitioned import PartitionedTable, partition_name
from shelftally.sources.tables import read_category_map
from shelftally.workspace import new_scratch_path, run_concurrently


def refresh_monthly_drop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the drop in ``data_dir`` into the stored table, and summarise that table by store.

    Each chain's latest delivery for a month overwrites that (month, chain) partition. Other
    partitions are untouched, and the merge is idempotent. The table is stored at ``table_dir``
    (default ``<out_dir>/combined``) and is initialised from the drop's ``stock_history``. The model
    under ``<out_dir>/model`` is then updated, and published only if it reconciles.
    """
    out_dir = out_dir or new_scratch_path(spark, "refresh")
    table = open_combined_table(spark, table_dir or f"{out_dir}/combined")
    latest_deliveries_df, _ = run_concurrently(
        spark,
        lambda: combine_latest(read_feeds(spark, data_dir)),
        partial(start_from_history, table, data_dir),
    )
    table.replace_partitions(to_stored_schema(latest_deliveries_df, FEED))
    summaries = update_model(
        table, read_category_map(spark, data_dir), f"{out_dir}/model", strict
    )
    return _aggregate_by_store(summaries.stores)


def update_model(
    table: PartitionedTable,
    category_map: DataFrame,
    model_dir: str,
    strict: bool = False,
) -> Summaries:
    """Build a new model version incrementally and return its summaries.

    Only (month, chain) partitions whose source files changed since the published version are read.
    Their fact rows, quarantined rows, summaries and control totals are written as new partitions,
    and the manifest references unchanged ones in place. Dimensions are derived from the summaries.
    """
    version = ModelVersion(table.spark, model_dir)
    stamps = table.stamps()
    reusable_partitions = _find_reusable_partitions(table.spark, model_dir, stamps)
    version.refer_to(
        Manifest(
            parts=dict.fromkeys(stamps, version.name) | reusable_partitions,
            stamps=stamps,
        )
    )
    changed_partitions = list(stamps.keys() - reusable_partitions.keys())

    changed_df = table.read(changed_partitions)
    partition_col = partition_name(table.keys)
    new_summaries = Summaries.of(changed_df, [*table.keys, "origin"])._asdict()
    new_stock_tables = {
        "fact_inventory": DerivedModel(changed_df).fact(),
        "quarantine_negative_stock": filter_quarantined_rows(changed_df),
    }
    new_tables = new_summaries | new_stock_tables
    version.write(
        {name: df.withColumn("part", partition_col) for name, df in new_tables.items()}
    )

    stock_df = union_by_name(
        version.read_parts(name, MODEL_SCHEMAS[name]) for name in new_stock_tables
    )
    total_cost = sum_amount("stock_cost_value").alias("stock_cost_value")
    new_controls_df = (
        stock_df.filter(col("part").isin(changed_partitions))
        .groupBy("part")
        .agg(total_cost)
    )
    all_summaries = (
        version.read_parts(name, df.schema) for name, df in new_summaries.items()
    )
    model = DerivedModel(changed_df, category_map, Summaries(*all_summaries))
    dimensions = {
        name: model.table(name)
        for name in model.table_names
        if name not in new_stock_tables
    }
    version.write(dimensions | {"controls": new_controls_df})

    all_controls_df = version.read_parts(
        "controls", new_controls_df.drop("part").schema
    )
    check_and_publish(version.open(), model.summaries.stores, all_controls_df, strict)
    return model.summaries


def _find_reusable_partitions(
    spark: SparkSession, model_dir: str, stamps: dict[str, str]
) -> dict[str, str]:
    """Map each published partition with unchanged source files to its version, if that still exists."""
    published = get_published_version(spark, model_dir)
    manifest = published.contents if published else Manifest()
    unchanged = {
        partition: manifest.parts[partition]
        for partition, _ in stamps.items() & manifest.stamps.items()
    }
    existing_versions = files.list_names(spark, model_dir)
    return {
        partition: version
        for partition, version in unchanged.items()
        if version in existing_versions
    }


def _aggregate_by_store(stores: DataFrame) -> DataFrame:
    line_count = col("_lines")
    return stores.groupBy("report_month", "account_name", "store_code", "origin").agg(
        F.sum(line_count).alias("row_count"),
        or_zero(F.sum(when(is_quarantined(), line_count))).alias("quarantined_rows"),
        or_zero(F.sum(when(isnull("pincode"), line_count))).alias(
            "rows_without_pincode"
        ),
        sum_amount_or_zero(when(is_clean(), col("stock_qty"))).alias("total_qty"),
        sum_amount_or_zero(when(is_clean(), col("stock_cost_value"))).alias(
            "total_cost"
        ),
    )
