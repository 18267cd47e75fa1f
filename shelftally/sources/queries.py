"""Queries that read files from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.schemas import LINE_COLUMNS, build_schema
from shelftally.sources import files
from shelftally.sources.csv_files import read_csv, write_csv
from shelftally.sources.tables import read_drop, read_table
from shelftally.sources.workbooks import open_workbooks, explode_sheet_rows
from shelftally.workspace import new_scratch_path


def scan_workbooks(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Return the data rows of each workbook's configured sheet as string cells with their header."""
    rows_df = explode_sheet_rows(open_workbooks(read_drop(spark, data_dir, drop_dir)))
    return rows_df.select("workbook_id", "sheet_row", "sheet_header", "cells")


def audit_workbook_layouts(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Report whether each workbook is readable and has its sheet, data rows and required headers."""
    decoded_df = open_workbooks(read_drop(spark, data_dir, drop_dir), keep_rows=False)
    return decoded_df.select(
        "workbook_id", "file_kind", "status", "data_rows", "missing_headings"
    )


def combined_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write stock lines to CSV and read them back typed. Only empty strings change, becoming null."""
    path = f"{out_dir or new_scratch_path(spark, 'export')}/stock_history.csv"
    lines_df = read_table(spark, data_dir, "stock_history").select(*LINE_COLUMNS)
    write_csv(lines_df, path, count=lines_df.count())
    schema = build_schema(*LINE_COLUMNS)
    return files.scan(spark, path, lambda session: read_csv(session, path, schema))
