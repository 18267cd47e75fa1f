"""Read input tables from Parquet, falling back to manually maintained CSV or XLSX files."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelftally.errors import LayoutError
from shelftally.operators.stacking import create_empty_df
from shelftally.schemas import INPUT_SCHEMAS, LINE_COLUMNS, build_schema
from shelftally.sources import files, workbooks
from shelftally.sources.csv_files import read_combined_csv, read_text_csv
from shelftally.sources.deliveries import DeliveryTable
from shelftally.sources.layouts import (
    CATEGORY_MAP_LAYOUT,
    STORE_MAP_LAYOUT,
    SheetLayout,
)
from shelftally.workspace import materialize, new_scratch_path


def read_pincode_master_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the pincode master, which is published as a Latin-1 CSV."""
    column_mapping = {"Pin.Code": "pin_code", "State": "state", "District": "district"}
    return read_text_csv(spark, path, column_mapping, encoding="ISO-8859-1")


def read_list_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a UTF-8 lookup CSV, matching headers to the columns of ``table`` case-insensitively."""
    columns = [name for name in INPUT_SCHEMAS[table].names if name != "src_row"]
    return read_text_csv(spark, path, dict(zip(columns, columns)))


def read_list_workbook(
    spark: SparkSession, path: str, layout: SheetLayout
) -> DataFrame:
    """Read a lookup table from a workbook's first sheet. Raise ``LayoutError`` if it is invalid."""
    workbook_df = workbooks.read_workbook_folder(spark, path).withColumn(
        "file_kind", lit(layout.kind)
    )
    decoded_df = materialize(workbooks.open_workbooks(workbook_df, [layout]))
    failure = (
        decoded_df.filter(~col("status").isin(workbooks.OK, workbooks.EMPTY))
        .drop("rows")
        .first()
    )
    if failure:
        raise LayoutError(
            f"{path}: {failure.status} {failure.missing_headings or ''}".rstrip()
        )
    entries_df = workbooks.extract_lookup_entries(decoded_df, layout)
    return entries_df.select(
        col("sheet_row").cast("long").alias("src_row"), *layout.fields
    )


def import_combined_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stage CSV stock lines as Parquet to avoid reparsing, since a model scans them repeatedly."""
    return write_table(
        read_combined_csv(spark, path), new_scratch_path(spark, "imported")
    )


_FALLBACK_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "stock_history.csv": import_combined_csv,
    "pincode_master.csv": read_pincode_master_file,
    "store_fallback.csv": partial(read_list_csv, table="store_fallback"),
    "sku_reference.csv": partial(read_list_csv, table="sku_reference"),
    "category_map.csv": partial(read_list_csv, table="category_map"),
    "category_map.xlsx": partial(read_list_workbook, layout=CATEGORY_MAP_LAYOUT),
    "store_map.xlsx": partial(read_list_workbook, layout=STORE_MAP_LAYOUT),
}


def _find_table_file(spark: SparkSession, data_dir: str, name: str) -> str | None:
    candidates = [
        f"{name}.parquet",
        *(file for file in _FALLBACK_READERS if file.startswith(f"{name}.")),
    ]
    return next(
        (file for file in candidates if files.exists(spark, f"{data_dir}/{file}")), None
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir`` in any supported format."""
    return _find_table_file(spark, data_dir, name) is not None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    If it is missing, lookup tables and the combined table fall back to a manually maintained
    ``<name>.csv`` or ``<name>.xlsx``.
    """
    file_name = _find_table_file(spark, data_dir, name)
    if file_name is None:
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    if file_name in _FALLBACK_READERS:
        return _FALLBACK_READERS[file_name](spark, f"{data_dir}/{file_name}")
    return files.scan_parquet(spark, f"{data_dir}/{file_name}", INPUT_SCHEMAS[name])


def read_lines(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read the combined table at ``source``, defaulting to ``stock_history`` in ``data_dir``.

    A ``source`` ending in ``.csv`` is read as CSV, and any other as a delivery table or Parquet.
    """
    if source is None:
        return read_table(spark, data_dir, "stock_history")
    if source.rstrip("/").lower().endswith(".csv"):
        return import_combined_csv(spark, source)
    if (delivery_table := DeliveryTable(spark, source)).exists():
        return delivery_table.read().select(*LINE_COLUMNS)
    return files.scan_parquet(spark, source, build_schema(*LINE_COLUMNS)).select(
        *LINE_COLUMNS
    )


def read_drop(
    spark: SparkSession,
    data_dir: str,
    drop_dir: str | None = None,
    report_month: str | None = None,
    rules: Sequence[workbooks.FileNameRule] | None = None,
) -> DataFrame:
    """Read the spreadsheets under ``drop_dir``, defaulting to the ``workbooks`` input table."""
    if drop_dir is None:
        return read_table(spark, data_dir, "workbooks").withColumn(
            "file_path", col("file_name")
        )
    return workbooks.read_workbook_folder(spark, drop_dir, report_month, rules)


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a category map from an XLSX or CSV file."""
    if path.lower().endswith(".xlsx"):
        return read_list_workbook(spark, path, CATEGORY_MAP_LAYOUT)
    return read_list_csv(spark, path, "category_map")


def read_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained category map, or return an empty DataFrame if none exists."""
    if has_table(spark, data_dir, "category_map"):
        return read_table(spark, data_dir, "category_map")
    return create_empty_df(spark, INPUT_SCHEMAS["category_map"])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
