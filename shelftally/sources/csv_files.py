"""CSV I/O in the dialect of spreadsheets and reporting tools: header row, commas, doubled quotes.

Files with multiline values are not splittable, so exports are written as directories of part files.
"""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace, struct
from pyspark.sql.types import StringType, StructField, StructType

from shelftally.errors import LayoutError
from shelftally.functions.text import WHITE_SPACE
from shelftally.limits import PLAIN_CSV_ROWS
from shelftally.operators.ordering import number_rows_by_run
from shelftally.operators.stacking import align_to_schema
from shelftally.schemas import LINE_COLUMNS, build_schema

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Cap the rows in each exported file, since a single task may have to read the whole file.
ROWS_PER_FILE = 250_000
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Names that reporting tools use for two of the date dimension's columns.
_HEADER_ALIASES = {"date": "month_date", "month_sort": "month_year_sort"}


def write_csv(
    rows: DataFrame,
    path: str,
    encoding: str = "UTF-8",
    mode: str = "overwrite",
    count: int = 0,
) -> None:
    """Write ``rows`` as CSV to ``path``, overwriting any existing export by default.

    Sort order is preserved if the files are read in name order. If the row ``count`` is given and
    exceeds ``PLAIN_CSV_ROWS``, the files are compressed as ``.csv.gz``.
    """
    compression_options = (
        _GZIP_OPTIONS if count > PLAIN_CSV_ROWS.for_table(rows) else {}
    )
    rows.write.options(
        **_CSV_OPTIONS,
        **compression_options,
        encoding=encoding,
        lineSep="\n",
        maxRecordsPerFile=ROWS_PER_FILE,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path, mode)


def _create_reader(
    spark: SparkSession, keep_empty_text: bool = False
) -> DataFrameReader:
    # Unquoted empty cells are always null, so a null token that never matches preserves quoted "".
    null_token = uuid.uuid4().hex if keep_empty_text else ""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=null_token
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_empty_text: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header or type mismatch.

    Empty cells are read as null. With ``keep_empty_text``, quoted empty cells are read as empty
    strings. Disable ``line_breaks`` if there are no multiline values, so files can be split.
    """
    return _create_reader(spark, keep_empty_text).csv(
        path, schema, mode="FAILFAST", multiLine=line_breaks
    )


def count_occurrences(text: str, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string column."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Detect multiline values by looking for a line with an odd number of quotes."""
    return (
        not spark.read.text(path)
        .filter(count_occurrences("value", '"') % 2 == 1)
        .isEmpty()
    )


def normalize_header(header: str) -> str:
    """Lowercase a header and strip any byte-order mark, surrounding whitespace and quotes."""
    return header.removeprefix(BYTE_ORDER_MARK).strip(WHITE_SPACE + '"').lower()


def _validate_headers(
    path: str, actual_headers: list[str], needed: Iterable[str]
) -> None:
    missing = [header for header in needed if header.lower() not in actual_headers]
    if missing:
        raise LayoutError(f"{path} lacks the headings {', '.join(missing)}")


def _with_src_row(rows: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position and add ``src_row``, numbering rows across files in name order."""
    file_split = struct("_metadata.file_path", "_metadata.file_block_start")
    with_split_df = rows.select("*", file_split).toDF(*names, "_place")
    return number_rows_by_run(with_split_df, col("_place"), "src_row").drop("_place")


def read_text_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read a manually maintained CSV as strings, adding each row's position as ``src_row``.

    ``columns`` maps each required header to its output column name. Other columns are ignored.
    """
    raw_df = _create_reader(spark, keep_empty_text=True).csv(path, encoding=encoding)
    headers = [normalize_header(header) for header in raw_df.columns]
    _validate_headers(path, headers, columns)
    names_by_position = {
        headers.index(header.lower()): name for header, name in columns.items()
    }
    names = [
        names_by_position.get(position, f"_unused_{position}")
        for position in range(len(headers))
    ]
    return _with_src_row(raw_df, names).select("src_row", *columns.values())


def _read_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    needed: Iterable[str],
    keep_empty_text: bool,
) -> tuple[DataFrame, list[str]]:
    """Return a typed DataFrame with the file's original headers, and their target column names."""
    headers = _create_reader(spark).csv(path).columns
    normalized_headers = (
        normalize_header(header).replace(" ", "_") for header in headers
    )
    names = [_HEADER_ALIASES.get(header, header) for header in normalized_headers]
    _validate_headers(path, names, needed)
    names = [
        name if name in schema.names else f"_unused_{position}"
        for position, name in enumerate(names)
    ]
    types = [
        schema[name].dataType if name in schema.names else StringType()
        for name in names
    ]
    file_schema = StructType(list(map(StructField, headers, types)))
    return (
        read_csv(
            spark,
            path,
            file_schema,
            keep_empty_text,
            _has_multiline_values(spark, path),
        ),
        names,
    )


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    needed: Iterable[str],
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read the schema's columns by header, in any order.

    Missing columns are filled with null unless ``needed`` requires them. Other tools export a
    single large file, so it is split across tasks when that is safe.
    """
    df, names = _read_typed(spark, path, schema, needed, keep_empty_text)
    return align_to_schema(df.toDF(*names), schema)


def read_combined_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read stock lines by header, with string codes, decimal amounts and an optional ``SKU No``.

    If the file has no ``src_row`` column, one is generated from the row order.
    """
    schema = build_schema(*LINE_COLUMNS, "sku_no")
    df, names = _read_typed(
        spark, path, schema, LINE_COLUMNS[1:], keep_empty_text=False
    )
    lines_df = df.toDF(*names) if "src_row" in names else _with_src_row(df, names)
    return lines_df.select(*(name for name in schema.names if name in lines_df.columns))
