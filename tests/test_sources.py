"""Test reading and writing CSV files and stored tables. The messy input files are synthetic."""

from datetime import datetime

import pytest

from shelftally.conform.geography import build_fallback_lookup, build_pincode_lookup
from shelftally.errors import LayoutError
from shelftally.schemas import LINE_COLUMNS, build_schema
from shelftally.sources.csv_files import read_combined_csv, read_csv, write_csv
from shelftally.sources.deliveries import DeliveryTable
from shelftally.sources.partitioned import PartitionedTable
from shelftally.sources.tables import read_category_map, read_table
from tests.support import make_stock_line, table, collect_sorted_tuples

COMBINED_HEADER = (
    "Report_Month,Account_Name,Store_Code,Store_Name,Pincode,State,City,Product_Code,Product_Name,"
    "Category,Manufacturer_Name,Stock_Qty,Stock_Cost_Value,Stock_MRP_Value,Unit_Cost\n"
)


def test_csv_round_trip_preserves_strings_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    names = [
        "007",
        " pad\t",
        'a, "b"',
        "back\\",
        "two\r\nlines\n",
        "NA",
        "#गोली",
        '""',
        "",
        None,
    ]
    df = table(spark, "stock_history", [{"store_name": name} for name in names])
    df = df.select("store_name", "src_row")
    write_csv(df, str(tmp_path))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), df.schema, keep_empty_text=True)
    ) == collect_sorted_tuples(df)


def test_type_mismatch_raises_instead_of_returning_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("store_code,stock_qty\n007,many\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), build_schema("store_code", "stock_qty")
        ).collect()


def test_combined_csv_rows_are_numbered_in_file_order(spark, tmp_path):
    for filename, stores in (("b.csv", ["03", "04", "05"]), ("a.csv", ["02", "01"])):
        records = [
            f"May 2026,X,{store},,011001,,,0P,,,,1.0,2.5,0.0,2.5\n" for store in stores
        ]
        (tmp_path / filename).write_text(COMBINED_HEADER + "".join(records))
    lines_df = read_combined_csv(spark, str(tmp_path))
    assert collect_sorted_tuples(lines_df, "src_row", "store_code") == list(
        enumerate("02 01 03 04 05".split(), 1)
    )
    assert set(collect_sorted_tuples(lines_df, "pincode", "stock_cost_value")) == {
        ("011001", 2.5)
    }


@pytest.mark.parametrize("name", ['"one ""line"""', '"two\nlines"'])
def test_large_csv_is_split_unless_it_has_multiline_values(spark, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    records = [
        f"May 2026,X,{store},{name},,,,P,,,,1,1,1,1\r\n" for store in range(1, 301)
    ]
    (tmp_path / "all.csv").write_text(
        COMBINED_HEADER.replace("\n", "\r\n") + "".join(records)
    )
    lines_df = read_combined_csv(session, str(tmp_path))
    unquoted_name = name[1:-1].replace('""', '"')
    expected = [(store, str(store), unquoted_name) for store in range(1, 301)]
    assert (
        collect_sorted_tuples(lines_df, "src_row", "store_code", "store_name")
        == expected
    )
    assert (lines_df.rdd.getNumPartitions() > 1) == ("\n" not in name)


def test_pincode_master_is_read_as_latin_1(spark, tmp_path):
    text = "Office, Pin.Code,State ,District\nx,011001.0, Velmora,Zoëtown\ny,011001,a,b\nz,,c,d\n"
    (tmp_path / "pincode_master.csv").write_bytes(text.encode("latin-1"))
    lookup = build_pincode_lookup(read_table(spark, str(tmp_path), "pincode_master"))
    assert collect_sorted_tuples(lookup) == [("011001", "Velmora", "Zoëtown")]


def test_store_fallback_handles_byte_order_mark_and_null_tokens(spark, tmp_path):
    text = "Store_Code, Pincode,State,District \n005,#N/A,Na,NA\n5.0,1,a,b\nn/a,2,c,d\n"
    (tmp_path / "store_fallback.csv").write_bytes(text.encode("utf-8-sig"))
    lookup = build_fallback_lookup(read_table(spark, str(tmp_path), "store_fallback"))
    assert collect_sorted_tuples(lookup) == [("5", None, "Na", None)]


def test_layout_error_reports_missing_column(spark, tmp_path):
    (tmp_path / "store_fallback.csv").write_text("Store_Code,Pincode,State\n5,1,a\n")
    with pytest.raises(LayoutError, match="district"):
        read_table(spark, str(tmp_path), "store_fallback")


def test_missing_category_map_reads_as_empty(spark, tmp_path):
    assert read_category_map(spark, str(tmp_path)).isEmpty()


def test_partition_overwrite_preserves_other_partitions_and_accepts_any_label(
    spark, tmp_path
):
    labels = [
        "May 2026",
        "may 2026",
        "May 2026 ",
        "",
        "a/b=%2F",
        "x" * 500,
        "007",
        "7",
        None,
    ]

    def make_lines_df(months: list, qty: int):
        return table(
            spark,
            "stock_history",
            [make_stock_line(month, "S", "P", qty, 0) for month in months],
        )

    target_table = PartitionedTable(
        spark, str(tmp_path / "table"), build_schema(*LINE_COLUMNS)
    )
    assert target_table.read().isEmpty()
    target_table.replace_partitions(make_lines_df(labels, 1))
    target_table.replace_partitions(make_lines_df(labels[::2], 2))
    quantities = collect_sorted_tuples(target_table.read(), "report_month", "stock_qty")
    assert len(quantities) == len(labels)
    assert dict(quantities) == dict.fromkeys(labels, 1) | dict.fromkeys(labels[::2], 2)
    assert collect_sorted_tuples(
        target_table.read(["007/CHAIN_A"]), "report_month"
    ) == [("007",)]


def test_only_the_latest_committed_delivery_is_visible(spark, tmp_path):
    deliveries = DeliveryTable(spark, str(tmp_path))

    def stage(load_id: int, day: int, store: str) -> None:
        lines_df = table(
            spark, "stock_history", [make_stock_line("May 2026", store, "P", 1, 1)]
        ).selectExpr(
            "*",
            f"TIMESTAMP_NTZ '{datetime(2026, 6, day)}' AS received_at",
            "1.0 AS unit_cost",
        )
        deliveries.stage(lines_df, load_id)

    def commit_and_read(load_id: int) -> list[str]:
        deliveries.commit(deliveries.staged(load_id), load_id)
        return read_store_codes()

    def read_store_codes() -> list[str]:
        return [
            store for (store,) in collect_sorted_tuples(deliveries.read(), "store_code")
        ]

    stage(0, 5, "first")
    assert read_store_codes() == [] and deliveries.ledger().isEmpty()
    assert commit_and_read(0) == ["first"]
    stage(1, 9, "half written")
    assert read_store_codes() == ["first"]
    stage(1, 9, "correction")
    assert commit_and_read(1) == ["correction"]
