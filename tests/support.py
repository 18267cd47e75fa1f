"""Helpers for building small tables and for comparing results."""

import csv
import io
import math
import tomllib
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelftally.schemas import AMOUNT_COLUMNS, INPUT_SCHEMAS

_DEFAULTS = {
    "report_month": "May 2026",
    "loaded_at": datetime(2026, 6, 3),
    "received_at": datetime(2026, 6, 3),
    "sheet_header": [],
}
# Jobs write from multiple threads, and redirecting stdout affects all of them.
_STDOUT_LOCK = Lock()


def build_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table, numbering rows and filling missing columns with defaults or nulls."""
    defaults = _DEFAULTS | (
        {"account_name": "CHAIN_A"} if name == "stock_history" else {}
    )
    records = [
        {"src_row": row_number, **defaults, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    for row in records:
        row |= {
            key: Decimal(str(row[key]))
            for key in AMOUNT_COLUMNS
            if row.get(key) is not None
        }
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``build_input_table`` as a Spark DataFrame."""
    return spark.createDataFrame(build_input_table(name, rows), INPUT_SCHEMAS[name])


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            build_input_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_file(landing_dir: str, name: str, batch: pa.Table) -> None:
    """Add a Parquet file to an input table's streaming landing directory."""
    table_dir = Path(landing_dir) / name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_stock_line(
    month: str, store: str | None, product: str | None, qty, cost, **overrides
) -> dict:
    """Build a stock line whose store and product names default to their codes."""
    return {
        "report_month": month,
        "store_code": store,
        "store_name": store,
        "product_code": product,
        "product_name": product,
        "stock_qty": qty,
        "stock_cost_value": cost,
        **overrides,
    }


def apply_column_function(
    spark: SparkSession, function: Callable[..., Column], *columns: Sequence
) -> list:
    """Apply a column function to string columns and return the results in input order."""
    names = [f"argument_{i}" for i in range(len(columns))]
    arrow_table = pa.table([pa.array(column, pa.string()) for column in columns], names)
    return [
        row[0]
        for row in spark.createDataFrame(arrow_table).select(function(*names)).collect()
    ]


def read_csv_records(export_dir: Path | str) -> list[dict]:
    """Read the records of a CSV export in filename order, without Spark."""
    records = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an isolated in-memory DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _order(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=_order)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation
) -> list[tuple]:
    """Assert column names and rows match, ignoring row order. Floats use 1e-9 relative tolerance."""
    assert actual.columns == expected.columns, f"{actual.columns} != {expected.columns}"
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sorted(expected.fetchall(), key=_order)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)}"
    return actual_rows


def assert_schema_and_unique_key(
    query_name: str, result_df: DataFrame, rows: Sequence[tuple]
) -> None:
    """Assert that a query result has the schema and unique key downstream consumers rely on."""
    contract = tomllib.loads(
        Path(__file__).with_name("result_shapes.toml").read_text()
    )[query_name]
    assert [" ".join(column) for column in result_df.dtypes] == contract["columns"]
    key_indices = [result_df.columns.index(column) for column in contract["key"]]
    assert not key_indices or len(
        {tuple(row[i] for i in key_indices) for row in rows}
    ) == len(rows)
