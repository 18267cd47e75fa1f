"""Tests for the sort order, content and file size of large stock exports, using synthetic rows."""

import gzip
from pathlib import Path

import pytest

from shelftally.catalog import QUERIES
from shelftally.conform.queries import sorted_combined_export
from shelftally.limits import PLAIN_CSV_ROWS, ROWS_PER_MERGE
from shelftally.schemas import CANONICAL_ORDER
from shelftally.sources.tables import read_lines
from tests.support import (
    read_csv_records,
    make_stock_line,
    collect_sorted_tuples,
    write_inputs,
)

MONTHS = ("May 2026", "June 2026", "April 2026")
STORES = (None, "", " b", "B", 'a, "b"', "two\nlines", "\N{DEVANAGARI LETTER KA}", "NA")
ROW_COUNT = 240


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    month_store_pairs = [
        (MONTHS[i % len(MONTHS)], STORES[i % len(STORES)]) for i in range(ROW_COUNT)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("exports"),
        stock_history=[
            make_stock_line(*pair, f"P{i}", i - 5, i)
            for i, pair in enumerate(month_store_pairs)
        ],
        feed_b=[
            {"report_month": month, "storename": store, "productid": f"P{i}"}
            for i, (month, store) in enumerate(month_store_pairs)
        ],
    )


def split_headers_and_body(contents: list[bytes]) -> tuple[set[bytes], bytes]:
    headers, bodies = zip(*(content.split(b"\n", 1) for content in contents))
    return set(headers), b"".join(bodies)


@pytest.mark.parametrize(
    ("name", "export"),
    [
        ("sorted_combined_export", "stock_history.csv"),
        ("combined_csv_round_trip", "stock_history.csv"),
        ("combine_monthly_feeds", "combined.csv"),
    ],
)
def test_large_export_compresses_losslessly_to_under_half_size(
    spark, data_dir, tmp_path, lower_limit, name, export
):
    export_dir = tmp_path / export

    def run_export(max_plain_rows: int, suffix: str) -> tuple[list[bytes], tuple]:
        lower_limit(PLAIN_CSV_ROWS, max_plain_rows)
        result = collect_sorted_tuples(QUERIES[name](spark, data_dir, str(tmp_path)))
        paths = sorted(export_dir.glob("part-*"))
        assert all(path.name.endswith(suffix) for path in paths)
        reloaded_rows = collect_sorted_tuples(
            read_lines(spark, data_dir, str(export_dir))
        )
        assert len(result) == len(reloaded_rows) == ROW_COUNT
        return [path.read_bytes() for path in paths], (result, reloaded_rows)

    uncompressed, expected = run_export(ROW_COUNT, ".csv")
    compressed, actual = run_export(ROW_COUNT - 1, ".csv.gz")
    assert actual == expected
    assert split_headers_and_body(
        list(map(gzip.decompress, compressed))
    ) == split_headers_and_body(uncompressed)
    assert sum(map(len, compressed)) < sum(map(len, uncompressed)) / 2


def test_export_is_range_partitioned_in_sort_position_order(
    spark, data_dir, tmp_path, lower_limit
):
    lower_limit(ROWS_PER_MERGE, 20)
    positions_df = sorted_combined_export(spark, data_dir, str(tmp_path))
    export_dir = tmp_path / "stock_history.csv"
    exported_row_ids = [
        int(record["src_row"]) for record in read_csv_records(export_dir)
    ]
    assert len(list(export_dir.glob("*.csv"))) == ROW_COUNT / 20
    assert exported_row_ids == [
        key[-1]
        for key in collect_sorted_tuples(read_lines(spark, data_dir), *CANONICAL_ORDER)
    ]
    assert list(enumerate(exported_row_ids, 1)) == collect_sorted_tuples(
        positions_df, "sort_position", "src_row"
    )


def test_export_checkpoints_only_sort_keys(spark, data_dir, monkeypatch):
    lines_df = read_lines(spark, data_dir)
    checkpointed_columns = set()
    original_checkpoint = type(lines_df).checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(lines_df), "checkpoint", checkpoint_spy)
    assert sorted_combined_export(spark, data_dir).count() == ROW_COUNT
    assert checkpointed_columns & set(lines_df.columns) == set(CANONICAL_ORDER)
