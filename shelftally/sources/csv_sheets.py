"""Decode sheets saved as UTF-8 CSV using Spark's built-in reader, which handles any file size.

Headers vary by file, so all files are read as raw records and then separated into a header and
data rows. A file is split across tasks unless it contains multiline values.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    bool_or,
    coalesce,
    col,
    exists,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.operators.ordering import number_rows_by_run
from shelftally.operators.stacking import union_by_name
from shelftally.sources.csv_files import BYTE_ORDER_MARK, count_occurrences
from shelftally.sources.files import file_key
from shelftally.sources.xlsx import UNREADABLE

_UNCLOSED_QUOTE_PATTERN = r'(?:^|,)"(?:[^"]|"")*+$'


def decode_csv_sheets(sheets: DataFrame, keep_rows: bool) -> list[DataFrame]:
    """Decode CSV files into DataFrames whose union matches the ``decode_workbooks`` output format.

    ``sheets`` holds each file's ``file_key`` and ``location``; other columns are passed through. A
    file is unreadable if it is not UTF-8 or ends inside a quoted value. Empty lines are ignored.
    """
    spark = sheets.sparkSession
    locations = dict(sheets.select("file_key", "location").collect())
    if not locations:
        return []
    readable_profiles = (
        _profile_lines(spark, locations.values()).filter("is_readable").collect()
    )
    if not readable_profiles:
        return [sheets.withColumns({"problem": lit(UNREADABLE), "data_rows": lit(0)})]

    records_df = _read_records(spark, locations, readable_profiles)
    header_positions_df = records_df.groupBy("file_key").agg(
        F.min("position").alias("position")
    )
    headers = join_lookups(
        records_df,
        Lookup.measure(header_positions_df, header_positions_df.columns, "left_semi"),
    ).select(
        "file_key",
        col("position").alias("start"),
        _header_cells().alias("sheet_header"),
    )
    headers = Lookup.measure(headers, ["file_key"])
    data_df = join_lookups(records_df, headers).withColumn(
        "cells", F.slice("cells", 1, size("sheet_header"))
    )
    data_df = data_df.filter(
        (col("position") > col("start")) & exists("cells", isnotnull)
    )
    row_counts_df = headers.table.join(
        data_df.groupBy("file_key").count(), "file_key", "left"
    )
    metadata_df = sheets.join(row_counts_df, "file_key", "left").select(
        *sheets.columns,
        when(isnull("start"), UNREADABLE).alias("problem"),
        "sheet_header",
        coalesce("count", lit(0)).alias("data_rows"),
    )
    metadata_lookup = Lookup.measure(metadata_df, ["file_key"])
    if not keep_rows:
        return [metadata_lookup.table]
    sheet_row = (col("position") - col("start") + 1).cast("int").alias("sheet_row")
    rows_df = data_df.select(
        "file_key", array(struct(sheet_row, "cells")).alias("rows")
    )
    return [metadata_lookup.table, join_lookups(rows_df, metadata_lookup)]


def _escape_glob_paths(locations: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that the paths are matched literally."""
    return [re.sub(r"([][{}*?\\])", r"\\\1", location) for location in locations]


def _profile_lines(spark: SparkSession, locations: Iterable[str]) -> DataFrame:
    """Profile each file before CSV parsing: readability, multiline values and column counts."""
    quote_count = count_occurrences("value", '"')
    comma_count = count_occurrences("value", ",")
    is_first_block = col("_metadata.file_block_start") == 0
    lines_df = spark.read.text(_escape_glob_paths(locations)).select(
        file_key(),
        is_valid_utf8("value").alias("is_text"),
        quote_count.alias("quotes"),
        (comma_count + 1).alias("width"),
        ((quote_count % 2 == 1) & col("value").rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "goes_on"
        ),
        when(is_first_block, monotonically_increasing_id()).alias("line"),
    )
    is_truncated = bool_or("goes_on") & (F.sum("quotes") % 2 == 1)
    return lines_df.groupBy("file_key").agg(
        (bool_and("is_text") & ~is_truncated).alias("is_readable"),
        bool_or("goes_on").alias("spans_lines"),
        min_by(when(~col("goes_on"), col("width")), "line").alias("header_width"),
        F.max("width").alias("widest"),
    )


def _read_records(
    spark: SparkSession, locations: Mapping[str, str], profiles: list[Row]
) -> DataFrame:
    """Read each record as a ``cells`` array, with a sequential ``position`` within its file."""

    def read_group(group: list[Row]) -> DataFrame:
        paths = _escape_glob_paths(locations[profile.file_key] for profile in group)
        reader = spark.read.options(
            escape='"',
            multiLine=group[0].spans_lines,
            maxColumns=20_480 + max(profile.widest for profile in group),
        )
        num_columns = max(
            profile.header_width or len(reader.csv(path).columns)
            for profile, path in zip(group, paths)
        )
        df = reader.csv(
            paths, ", ".join(f"c{index} string" for index in range(num_columns))
        )
        block_start = col("_metadata.file_block_start").alias("block")
        return df.select(file_key(), block_start, array(*df.columns).alias("cells"))

    groups = [
        [profile for profile in profiles if profile.spans_lines == multiline]
        for multiline in (False, True)
    ]
    records_df = union_by_name(read_group(group) for group in groups if group)
    return number_rows_by_run(records_df, struct("file_key", "block"), "position")


def _header_cells() -> Column:
    """Return a record's cells with trailing nulls and leading byte-order marks removed."""
    non_null_positions = transform(
        "cells", lambda cell, index: when(cell.isNotNull(), index + 1).otherwise(0)
    )
    cells = F.slice("cells", 1, array_max(non_null_positions))
    return transform(cells, lambda cell: ltrim(cell, lit(BYTE_ORDER_MARK)))
