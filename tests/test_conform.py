"""Tests for conforming feeds and geocoding stores. Each synthetic row exercises one rule."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from shelftally.conform.feeds import Feed, combine_latest
from shelftally.conform.geography import StoreLookups
from shelftally.conform.keywords import geocode_by_keyword
from shelftally.conform.queries import unassigned_store_worklist
from shelftally.errors import DuplicateKeyError
from shelftally.functions.amounts import to_number
from shelftally.functions.codes import strip_float_suffix
from shelftally.sources.layouts import CHAIN_A, CHAIN_B, CHAIN_C, Field, SheetLayout
from tests.support import (
    read_csv_records,
    make_records,
    table,
    collect_sorted_tuples,
    write_inputs,
)

# Store code and name, then the expected pincode, state, city and worklist reason (if any).
STORES = [
    ("005", "NEW  PORT", "011001", "VELMORA", "PORT", None),
    ("5", "OLD PORT", "999", "FALLBACK", "UNASSIGNED", "NAME_DIFFERS"),
    ("6", "HILL", "011001", "UNASSIGNED", "UNASSIGNED", "NO_PINCODE"),
    ("7", "BAY", "777", "OSKAVIA", "BAY", None),
    ("8", "FORD", "777", "UNASSIGNED", "UNASSIGNED", "PINCODE_UNLISTED"),
    ("9", "MOOR", "12", "VELMORA", "UNASSIGNED", "MASTER_INCOMPLETE"),
    ("10", "RIVAL", None, "UNASSIGNED", "UNASSIGNED", "CODE_UNKNOWN"),
    (None, None, None, "UNASSIGNED", "UNASSIGNED", "CODE_UNKNOWN"),
]


@pytest.fixture(scope="module")
def lookup_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("lookups"),
        feed_c=make_records("brcode brname", *(store[:2] for store in STORES)),
        store_map=make_records(
            "chain_name branch br_name pincode",
            (" chain_c", "Z:5.0", "new port", "011001.0"),
            ("CHAIN_C", "5", "NEW PORT", "12"),
            ("CHAIN_C", "6", "HILL", "nan"),
            ("CHAIN_C", "7", "BAY", "777"),
            ("CHAIN_C", "8", "FORD", "777"),
            ("CHAIN_C", "9", "MOOR", "12"),
            ("CHAIN_A", "10", "RIVAL", "12"),
            ("CHAIN_C", None, None, "12"),
        ),
        pincode_master=make_records(
            "pin_code state district",
            ("011001", "Velmora", "Port"),
            ("011001.0", "Later", "Later"),
            ("12", "Velmora", " "),
            (None, "Nowhere", "Nowhere"),
        ),
        store_fallback=make_records(
            "store_code pincode state district",
            ("05", "999", "Fallback", "#N/A"),
            ("6", "011001", None, None),
            ("7.0", "888", "Oskavia", "Bay"),
            ("7", "888", "Later", "Later"),
            ("NA", "1", "Nowhere", "Nowhere"),
        ),
    )


def test_duplicate_headers_resolve_by_occurrence(spark):
    rows = make_records(
        "sheet_header cells",
        (["n_bal_qty", "c_name", "n_bal_qty", "c_name"], ["3", "store", "99", "pill"]),
        (["c_name", None, "n_bal_qty"], ["store", "stray", "4"]),
        (["c_name", "c_name", "n_bal_qty"], ["store"]),
    )
    conformed_df = Feed(table(spark, "feed_a", rows), CHAIN_A).conform()
    assert collect_sorted_tuples(
        conformed_df, "src_row", "store_name", "product_name", "stock_qty"
    ) == [
        (1, "STORE", "PILL", 3),
        (2, "STORE", None, 4),
        (3, "STORE", None, 0),
    ]


def test_uses_first_matching_header_alias_even_if_cell_is_blank(spark):
    rows = make_records(
        "sheet_header category cat_class_name",
        (["Cat_Class_Name", "Category"], "first", "second"),
        (["Cat_Class_Name", "Category"], None, "second"),
        (["Cat_Class_Name"], "first", "second"),
        (["category"], "first", "second"),
    )
    lines_df = Feed(table(spark, "feed_c", rows), CHAIN_C).lines()
    expected = ["FIRST", "GENERAL", "SECOND", "GENERAL"]
    assert collect_sorted_tuples(lines_df, "src_row", "category") == list(
        enumerate(expected, 1)
    )


def test_new_chain_requires_only_a_layout(spark):
    fields = {
        "store_code": Field("Shop", strip_float_suffix),
        "state": Field("Region", default="NORTH"),
        "stock_qty": Field("Units", to_number),
        "stock_cost_value": Field("Worth", to_number),
    }
    rows = make_records(
        "sheet_header cells", (["Worth", "Units", "Shop"], ["10", "3", "10.05.0"])
    )
    conformed_df = Feed(
        table(spark, "feed_a", rows), SheetLayout("CHAIN_D", fields)
    ).conform()
    actual = collect_sorted_tuples(
        conformed_df,
        "account_name",
        "store_code",
        "state",
        "stock_mrp_value",
        "unit_cost",
    )
    assert actual == [("CHAIN_D", "10.05", "NORTH", 0, Decimal("3.3333"))]


def test_latest_delivery_replaces_entire_month(spark):
    rows = make_records(
        "report_month received_at storeid",
        ("May 2026", datetime(2026, 6, 3), "withdrawn"),
        ("June 2026", datetime(2026, 7, 3), "june"),
        ("May 2026", datetime(2026, 7, 9), "corrected"),
        ("May 2026", datetime(2026, 7, 9), "corrected"),
    )
    combined_df = combine_latest([Feed(table(spark, "feed_b", rows), CHAIN_B)])
    assert collect_sorted_tuples(combined_df, "store_code") == [
        ("corrected",),
        ("corrected",),
        ("june",),
    ]


def test_store_lookups_apply_in_precedence_order(spark, lookup_dir):
    stores = make_records("store_code store_name", *(store[:2] for store in STORES))
    geocoded_df = StoreLookups.read(spark, lookup_dir).locate(
        table(spark, "stock_history", stores)
    )
    expected = [(src_row, *store[2:5]) for src_row, store in enumerate(STORES, 1)]
    assert (
        collect_sorted_tuples(geocoded_df, "src_row", "pincode", "state", "city")
        == expected
    )


def test_worklist_reports_lookup_failure_reasons(spark, lookup_dir, tmp_path):
    worklist_df = unassigned_store_worklist(spark, lookup_dir, str(tmp_path)).drop(
        "row_count"
    )
    assert set(collect_sorted_tuples(worklist_df)) == {
        store for store in STORES if store[-1]
    }
    exported_records = read_csv_records(tmp_path / "unassigned_stores.csv")
    assert {
        "Store_Code": "9",
        "Pincode": "12",
        "State": "VELMORA",
        "District": "",
    } in exported_records


def test_duplicate_lookup_keys_fail_verification(spark, lookup_dir):
    lookups = StoreLookups.read(spark, lookup_dir)
    with pytest.raises(DuplicateKeyError, match="store_fallback"):
        replace(lookups, fallback=lookups.fallback.union(lookups.fallback)).verify()


def test_geocoding_uses_highest_priority_keyword_regardless_of_position(spark):
    rules = [
        {
            "priority": priority,
            "keyword": keyword,
            "city": keyword.title(),
            "state": "S",
        }
        for priority, keyword in enumerate(["PORT", "NEW PORT", "SION", "É"])
    ]
    expected = {
        "NEW PORT ROAD": "Port",
        "MANSION AT THE PORT": "Port",
        "X" * 1_000 + "MANSION": "Sion",
        "É": "É",
        "POR": "OTHER",
        None: "OTHER",
    }
    stores_df = table(
        spark, "stock_history", [{"store_name": name} for name in expected]
    )
    geocoded_df = geocode_by_keyword(
        stores_df.select("store_name"), table(spark, "place_keywords", rules)
    )
    assert dict(collect_sorted_tuples(geocoded_df, "store_name", "city")) == expected
