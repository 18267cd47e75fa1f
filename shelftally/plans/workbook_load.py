"""Ingest a drop of stock workbooks into the stored combined table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_add,
    try_multiply,
    when,
)

from shelftally.conform.feeds import Feed, directory_for
from shelftally.conform.geography import StoreLookups
from shelftally.functions.amounts import or_zero, sum_amount
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.operators.stacking import union_by_name
from shelftally.schemas import COMBINED_COLUMNS
from shelftally.sources import workbooks
from shelftally.sources.combined import FEED, to_stored_schema, open_combined_table
from shelftally.sources.csv_files import write_csv
from shelftally.sources.layouts import FEED_LAYOUTS, STORE_MAP_LAYOUT, SheetLayout
from shelftally.sources.partitioned import MONTH_AND_ACCOUNT, get_partition_names
from shelftally.sources.tables import read_drop
from shelftally.workspace import new_scratch_path, run_concurrently, stage

_LAYOUTS = list(FEED_LAYOUTS.values())
_PLACE = ("workbook_id", "sheet_row")
_FILE_KEY_COLUMNS = (*MONTH_AND_ACCOUNT, "file_path")
_METADATA_COLUMNS = (
    "workbook_id",
    "file_name",
    "file_path",
    "file_kind",
    "report_month",
)


def load_drop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
    report_month: str | None = None,
    rules: Sequence[workbooks.FileNameRule] | None = None,
    replace_months: bool = False,
) -> DataFrame:
    """Load a drop of stock workbooks into the ``combined`` table and return a per-file report.

    Workbooks are read from ``drop_dir``, with ``rules`` mapping file names to chains, or otherwise
    from the ``workbooks`` table in ``data_dir``. A file that cannot be loaded doesn't fail the job:
    it is listed with the reason in ``rejected_workbooks.csv``.

    A valid file replaces the stored rows with the same month, chain and path within the drop. All
    other rows are retained, unless ``replace_months`` is set, which fully overwrites the
    (month, chain) partitions covered by the valid files.
    """
    drop = read_drop(spark, data_dir, drop_dir, report_month, rules)
    file_status_df, loaded_df = _ingest_drop(drop, data_dir, out_dir, replace_months)
    metrics = {
        "stored_rows": count("*"),
        "rows_without_pincode": count_if(isnull("pincode")),
        "stored_qty": sum_amount("stock_qty"),
        "stored_cost": sum_amount("stock_cost_value"),
    }
    metrics_df = loaded_df.groupBy("workbook_id").agg(
        *(metrics[name].alias(name) for name in metrics)
    )
    return file_status_df.join(metrics_df, "workbook_id", "left").select(
        *("file_name", "account_name", "report_month", "status"),
        *(or_zero(name).alias(name) for name in metrics),
    )


def workbooks_to_combined(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
    report_month: str | None = None,
    rules: Sequence[workbooks.FileNameRule] | None = None,
    replace_months: bool = False,
) -> DataFrame:
    """Load a drop as :func:`load_drop` does, and return only the rows stored from that drop."""
    drop = read_drop(spark, data_dir, drop_dir, report_month, rules)
    _, loaded_df = _ingest_drop(drop, data_dir, out_dir, replace_months)
    return loaded_df.select(*_PLACE, *COMBINED_COLUMNS)


def _ingest_drop(
    drop: DataFrame, data_dir: str, out_dir: str | None, replace_months: bool
) -> tuple[DataFrame, DataFrame]:
    """Ingest the drop and return each file's ``status`` and the rows loaded from valid files."""
    spark = drop.sparkSession
    out_dir = out_dir or new_scratch_path(spark, "workbooks")
    table = open_combined_table(spark, f"{out_dir}/combined")
    store_lookups = [directory_for(spark, data_dir, layout) for layout in _LAYOUTS]
    lookup_tasks = [lookups.prepare for lookups in store_lookups if lookups]
    decoded_df, *_ = run_concurrently(spark, partial(_decode_drop, drop), *lookup_tasks)
    conform_tasks = [
        partial(_conform_sheets, decoded_df, *args)
        for args in zip(_LAYOUTS, store_lookups)
    ]
    file_statuses, *conformed_dfs = run_concurrently(
        spark, partial(_validate_files, drop, decoded_df), *conform_tasks
    )

    is_valid = col("status") == workbooks.OK
    valid_files = replace(
        file_statuses,
        table=file_statuses.table.filter(is_valid).select(*_FILE_KEY_COLUMNS),
    )
    partitions = get_partition_names(valid_files.table, table.keys)
    retained_df = join_lookups(
        table.read([] if replace_months else partitions),
        replace(valid_files, how="left_anti"),
    )
    rejected_df = file_statuses.table.filter(~is_valid).select(
        "workbook_id",
        "file_name",
        "file_kind",
        col("status").alias("reason"),
        "missing_headings",
    )
    run_concurrently(
        spark,
        lambda: table.replace_partitions(
            _append_lines(retained_df, union_by_name(conformed_dfs))
        ),
        partial(write_csv, rejected_df, f"{out_dir}/rejected_workbooks.csv"),
    )
    return file_statuses.table, join_lookups(table.read(partitions), valid_files)


def _is_stock_sheet() -> Column:
    return col("file_kind").isin([layout.kind for layout in _LAYOUTS])


def _decode_drop(drop: DataFrame) -> DataFrame:
    decoded_df = workbooks.open_workbooks(drop.filter(_is_stock_sheet()), _LAYOUTS)
    return stage(decoded_df, "sheets", "file_kind")


def _conform_sheets(
    opened: DataFrame, layout: SheetLayout, directory: StoreLookups | None
) -> DataFrame:
    feed = Feed(workbooks.get_valid_rows(opened, layout), layout, directory)
    return feed.conform([*_PLACE, "file_path"])


def _validate_files(drop: DataFrame, opened: DataFrame) -> Lookup:
    """Return a lookup of each file's validation ``status``, excluding store map files."""
    is_known = coalesce(
        _is_stock_sheet() | (col("file_kind") == STORE_MAP_LAYOUT.kind), lit(False)
    )
    reject_reason = (
        when(isnull("file_kind"), "UNMATCHED").otherwise("UNKNOWN_KIND").alias("status")
    )
    decoded_df = opened.select(
        *_METADATA_COLUMNS, "status", "missing_headings"
    ).distinct()
    file_status_df = union_by_name(
        [decoded_df, drop.filter(~is_known).select(*_METADATA_COLUMNS, reject_reason)]
    )
    with_accounts_df = file_status_df.withColumn("account_name", col("file_kind"))
    # Without a shuffle, the few tasks that write the statuses would each run many scans and joins.
    return Lookup.measure(
        with_accounts_df.repartition("workbook_id"), _FILE_KEY_COLUMNS, "left_semi"
    )


def _append_lines(kept: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Append incoming rows, assigning ``src_row`` in file order after the retained rows."""
    max_src_row = coalesce(kept.agg(F.max("src_row")).scalar(), lit(0))
    file_offset = try_add(try_multiply("workbook_id", lit(2**31)), max_src_row)
    numbered_df = incoming_df.withColumn("src_row", try_add(file_offset, "sheet_row"))
    return kept.unionByName(to_stored_schema(numbered_df, FEED))
