"""Discover workbooks, decode them into a DataFrame and validate their layouts.

A workbook is compressed and not splittable, so files are the unit of parallelism. Only decoding
runs in Python; header validation and column mapping use Spark expressions.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    date_format,
    inline,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from shelftally.functions.months import MONTH_PATTERN, parse_report_month
from shelftally.functions.text import WHITE_SPACE, trim
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.operators.stacking import union_by_name
from shelftally.sources import files, xlsx
from shelftally.sources.csv_sheets import decode_csv_sheets
from shelftally.sources.layouts import DROP_LAYOUTS, SheetLayout
from shelftally.workspace import repartition_across_cores

cloudpickle.register_pickle_by_value(xlsx)

OK = "OK"
EMPTY = "EMPTY"
MISSING_HEADINGS = "MISSING_HEADINGS"

_METADATA_COLUMNS = (
    "workbook_id",
    "file_name",
    "file_path",
    "file_kind",
    "report_month",
)
_DECODED_SCHEMA = """
    workbook_id bigint, file_name string, file_path string, file_kind string, report_month string,
    problem string, sheet_header array<string>, data_rows bigint,
    rows array<struct<sheet_row: int, cells: array<string>>>
"""
_WORKBOOKS = "*.{[xX][lL][sS],[xX][lL][sS]?}"
_CSV_FILES = "*.[cC][sS][vV]"
# Spark's default file open cost of 4 MB would create a task for every few small workbooks.
_OPEN_COST_BYTES = 64 * 1024
# Matches the last month in a path, such as "Jul'26" or "June 2026".
_MONTH_IN_PATH = (
    rf"(?is).*(?<![a-z])({MONTH_PATTERN})[' _-]?(?:20)?([0-9]{{2}})(?![0-9])"
)


class FileNameRule(NamedTuple):
    """Assigns a ``kind`` and optional month to file names containing ``text``, ignoring case."""

    text: str
    kind: str
    report_month: str | None = None


# By default, a file's name must contain its kind.
DEFAULT_FILE_NAME_RULES = tuple(
    FileNameRule(layout.kind.replace("_", sep), layout.kind)
    for layout in DROP_LAYOUTS
    for sep in "_ -"
)


def read_workbook_folder(
    spark: SparkSession,
    path: str,
    report_month: str | None = None,
    rules: Sequence[FileNameRule] | None = None,
) -> DataFrame:
    """Read the spreadsheets under ``path`` as raw bytes, with the ``workbooks`` table's columns.

    IDs are assigned in order of relative ``file_path``. The first rule matching the file name
    sets the kind, which is null if none match. The month comes from that rule, falling back to
    ``report_month`` and then to the month in the file or directory names.

    A UTF-8 CSV file is treated as a single-sheet workbook. Binary workbooks (XLS and XLSB) are
    included so that they are reported as unreadable rather than silently skipped.
    """
    excel_df, csv_df = (
        files.read_with_small_splits(
            spark,
            partial(_read_file_contents, path=path, pattern=pattern),
            _OPEN_COST_BYTES,
        )
        for pattern in (_WORKBOOKS, _CSV_FILES)
    )
    contents_df = union_by_name([excel_df, csv_df])
    listing_df = _build_file_listing(
        spark, path, excel_df.inputFiles() + csv_df.inputFiles()
    )
    metadata_lookup = Lookup.measure(
        _apply_name_rules(listing_df, report_month, rules or DEFAULT_FILE_NAME_RULES),
        ["file_key"],
    )
    # Spark lists zero-byte files but returns no rows for them.
    empty_files_df = metadata_lookup.table.join(contents_df, "file_key", "left_anti")
    empty_files_df = empty_files_df.withColumns(
        {"content": lit(b""), "is_csv": lit(False)}
    )
    return union_by_name(
        [join_lookups(contents_df, metadata_lookup), empty_files_df]
    ).withColumnRenamed("content", "file_bytes")


def _read_file_contents(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select(
        files.file_key(), "content", lit(pattern == _CSV_FILES).alias("is_csv")
    )


def _build_file_listing(
    spark: SparkSession, base_dir: str, uris: list[str]
) -> DataFrame:
    root, uris = files.absolute_path(spark, base_dir), sorted(uris, key=unquote)
    file_keys = [urlparse(uri).path for uri in uris]
    string_columns = {
        "file_key": file_keys,
        "location": [unquote(uri) for uri in uris],
        "file_path": [unquote(key).removeprefix(f"{root}/") for key in file_keys],
    }
    columns = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    columns["workbook_id"] = pa.array(range(1, len(uris) + 1), pa.int64())
    return spark.createDataFrame(pa.table(columns))


def _apply_name_rules(
    listing_df: DataFrame, report_month: str | None, rules: Sequence[FileNameRule]
) -> DataFrame:
    file_name = substring_index("file_path", "/", -1)
    month, year = (
        regexp_extract("location", _MONTH_IN_PATH, group) for group in (1, 2)
    )
    path_month = date_format(
        parse_report_month(concat(month, lit(" 20"), year)), "MMMM yyyy"
    )

    def apply_rule(rule: FileNameRule) -> Column:
        resolved_month = coalesce(lit(rule.report_month or report_month), path_month)
        metadata = struct(
            lit(rule.kind).alias("file_kind"), resolved_month.alias("report_month")
        )
        return when(lower(file_name).contains(rule.text.lower()), metadata)

    first_match = coalesce(*(apply_rule(FileNameRule(*rule)) for rule in rules))
    return listing_df.withColumns(
        {
            "file_name": file_name,
            "file_kind": first_match.file_kind,
            "report_month": first_match.report_month,
        }
    )


def open_workbooks(
    workbooks_df: DataFrame,
    layouts: Sequence[SheetLayout] = DROP_LAYOUTS,
    keep_rows: bool = True,
) -> DataFrame:
    """Decode the sheet specified by each workbook's layout into chunks of ``rows``.

    Every chunk includes its workbook's ``status``: UNREADABLE, NO_SHEET, EMPTY, MISSING_HEADINGS or
    OK. A workbook produces a single empty chunk if it has no rows or ``keep_rows`` is false.
    """
    csv_sheet_dfs = []
    if "is_csv" in workbooks_df.columns:
        csv_files_df = workbooks_df.filter("is_csv").select(
            *_METADATA_COLUMNS, "file_key", "location"
        )
        csv_sheet_dfs = decode_csv_sheets(csv_files_df, keep_rows)
        workbooks_df = workbooks_df.filter(~col("is_csv"))
    excel_df = workbooks_df.select(*_METADATA_COLUMNS, "file_bytes")
    # Decoding a file takes 100x longer than shuffling it, so repartition evenly first.
    excel_df = repartition_across_cores(
        excel_df, "workbook_id", at_least=excel_df.rdd.getNumPartitions()
    )
    sheets_by_kind = {
        layout.kind: (layout.sheet_name, WHITE_SPACE if layout.trim_sheet_name else "")
        for layout in layouts
    }
    decode = partial(xlsx.decode_workbooks, sheets=sheets_by_kind, keep_rows=keep_rows)
    missing_by_layout = [
        when(
            col("file_kind") == layout.kind,
            array_except(lit(layout.required_headings), _header_cells(layout)),
        )
        for layout in layouts
    ]
    status = (
        when(col("problem").isNotNull(), col("problem"))
        .when(col("data_rows") == 0, EMPTY)
        .when(size("_absent") > 0, MISSING_HEADINGS)
        .otherwise(OK)
    )
    missing_headings = when(status == MISSING_HEADINGS, array_join("_absent", ","))
    return (
        union_by_name([excel_df.mapInArrow(decode, _DECODED_SCHEMA), *csv_sheet_dfs])
        .withColumn("_absent", coalesce(*missing_by_layout))
        .withColumns({"status": status, "missing_headings": missing_headings})
        .drop("problem", "_absent", "file_key", "location")
    )


def _header_cells(layout: SheetLayout) -> Column:
    return (
        transform("sheet_header", trim) if layout.trim_headings else col("sheet_header")
    )


def explode_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded chunks into one row per data row, with ``cells`` aligned to ``sheet_header``."""
    return decoded_df.select(*_METADATA_COLUMNS, "sheet_header", inline("rows"))


def get_valid_rows(decoded_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the data rows from workbooks of the layout's kind that passed validation."""
    valid_df = decoded_df.filter(
        (col("file_kind") == layout.kind) & (col("status") == OK)
    )
    return explode_sheet_rows(
        valid_df.withColumn("sheet_header", _header_cells(layout))
    )


def extract_lookup_entries(decoded_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Extract raw lookup table rows, resolving columns against each sheet's own header."""
    columns = [
        field.positional_cell().alias(name) for name, field in layout.fields.items()
    ]
    return get_valid_rows(decoded_df, layout).select(
        "workbook_id", "sheet_row", *columns
    )
