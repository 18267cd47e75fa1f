"""Backfill missing locations in stored lines after the store lookups have been extended."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from shelftally.conform.geography import StoreLookups
from shelftally.errors import ReconciliationError
from shelftally.functions.amounts import sum_amount_or_zero
from shelftally.plans.refresh import update_model
from shelftally.sources.combined import open_combined_table, start_from_history
from shelftally.sources.layouts import CHAIN_C, UNASSIGNED, SheetLayout
from shelftally.sources.partitioned import get_partition_names
from shelftally.sources.tables import read_category_map
from shelftally.workspace import new_scratch_path, stage

_STORE_COLUMNS = ("store_code", "store_name")
_PLACE = ("pincode", "state", "city")
_OLD_LOCATION_COLUMNS = tuple(f"old_{name}" for name in _PLACE)


def backfill_store_geography(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Backfill chain C's missing locations in all stored months and return the changed lines.

    Uses the lookups in the input directory to update the table maintained by the refresh job. Known
    values are never overwritten. Only affected partitions are rewritten, after checking that the
    row count and total cost are unchanged. The model under ``<out_dir>/model`` is then updated with
    the new store attributes.
    """
    out_dir = out_dir or new_scratch_path(spark, "repair")
    table = open_combined_table(spark, table_dir or f"{out_dir}/combined")
    start_from_history(table, data_dir)
    store_lookups = StoreLookups.read(spark, data_dir, CHAIN_C.kind)
    has_changed = ~struct(*_PLACE).eqNullSafe(struct(*_OLD_LOCATION_COLUMNS))

    chain_lines = table.read(
        [name for name in table.stamps() if name.endswith(f"/{CHAIN_C.kind}")]
    )
    affected_partitions = get_partition_names(
        fill_places(chain_lines, CHAIN_C, store_lookups).filter(has_changed), table.keys
    )
    backfilled = stage(
        fill_places(table.read(affected_partitions), CHAIN_C, store_lookups), "repaired"
    )
    control_totals = (
        count("*").alias("rows"),
        sum_amount_or_zero("stock_cost_value").alias("cost"),
    )
    before, after = (
        lines.agg(*control_totals).first()
        for lines in (table.read(affected_partitions), backfilled)
    )
    if before != after:
        raise ReconciliationError(f"The repair would turn {before} into {after}")
    table.replace_partitions(backfilled)
    update_model(table, read_category_map(spark, data_dir), f"{out_dir}/model", strict)
    return backfilled.filter(has_changed).select(
        "src_row",
        "report_month",
        "store_code",
        "stock_cost_value",
        *_OLD_LOCATION_COLUMNS,
        *_PLACE,
    )


def fill_places(
    lines: DataFrame, layout: SheetLayout, store_lookups: StoreLookups
) -> DataFrame:
    """Fill missing location fields from the store lookups, keeping the originals as ``old_*``."""
    store_columns = [
        layout.fields[name].clean(col(name)).alias(name) for name in _STORE_COLUMNS
    ]
    enriched = store_lookups.locate(
        lines.select(struct("*").alias("line"), *store_columns)
    )

    def is_known(name: str, value: Column) -> Column:
        return value.isNotNull() if name == "pincode" else value != UNASSIGNED

    def fill_missing(name: str) -> Column:
        old, new = col("line")[name], col(name)
        return (
            when(is_known(name, old), old).when(is_known(name, new), new).otherwise(old)
        )

    return enriched.select(
        *(col(f"line.{name}") for name in lines.columns if name not in _PLACE),
        *(fill_missing(name).alias(name) for name in _PLACE),
        *(
            col("line")[name].alias(old_name)
            for name, old_name in zip(_PLACE, _OLD_LOCATION_COLUMNS)
        ),
    )
