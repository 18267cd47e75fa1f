"""The persisted combined table shared by workbook loads, refreshes and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelftally.operators.stacking import align_to_schema
from shelftally.schemas import COMBINED_COLUMNS, build_schema
from shelftally.sources import files
from shelftally.sources.partitioned import (
    PartitionedTable,
    partition_name,
    get_partition_names,
)
from shelftally.sources.tables import has_table, read_table

FEED, HISTORY = "feed", "history"
# ``src_row`` is unique per month and chain. Only workbook lines populate the last three columns.
STORED_LINES_SCHEMA = build_schema(
    "src_row", *COMBINED_COLUMNS, "origin", "file_path", "workbook_id", "sheet_row"
)
_STARTED_MARKER = "_STARTED"


def open_combined_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the combined table at ``path``, partitioned by month and chain."""
    return PartitionedTable(spark, path, STORED_LINES_SCHEMA)


def to_stored_schema(lines_df: DataFrame, origin: str) -> DataFrame:
    """Tag stock lines with their ``origin`` and align them to the table schema."""
    return align_to_schema(
        lines_df.withColumn("origin", lit(origin)), STORED_LINES_SCHEMA
    )


def start_from_history(table: PartitionedTable, data_dir: str) -> None:
    """Backfill the table from the stock history in ``data_dir``.

    Does nothing if an earlier run completed the backfill. Partitions from newer loads are kept.
    """
    marker_path = f"{table.path}/{_STARTED_MARKER}"
    if files.exists(table.spark, marker_path):
        return
    if has_table(table.spark, data_dir, "stock_history"):
        loaded_df = table.read().filter(col("origin") != HISTORY)
        is_superseded = partition_name(table.keys).isin(
            get_partition_names(loaded_df, table.keys)
        )
        history_df = read_table(table.spark, data_dir, "stock_history").filter(
            ~is_superseded
        )
        table.replace_partitions(to_stored_schema(history_df, HISTORY))
    files.create_marker(table.spark, marker_path)
