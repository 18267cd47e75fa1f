"""Test reports and checks against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime

import pytest
from pytest import approx

from shelftally.catalog import QUERIES
from tests.scenario import CATEGORY_MAP, STOCK_LINES
from tests.support import make_records, collect_sorted_tuples, write_inputs

MARCH, MAY, JUNE = (date(2026, month, 1) for month in (3, 5, 6))
A, B, C = "CHAIN_A", "CHAIN_B", "CHAIN_C"
FIRST = datetime(2026, 8, 3)
SECOND = datetime(2026, 8, 9)

SKUS = make_records(
    "account_name product_code sku_no",
    *(
        (A, "PR1", "K1"),
        (B, "PR2", "K2"),
        (B, "PR2", "K1"),
        (B, "PR4", None),
        (C, "PR9", "K3"),
    ),
)
# June restates the history, July is corrected, and August has no baseline for comparison.
FEED_B = make_records(
    "report_month received_at storeid productid availableqty cost_value_e_tax",
    ("June 2026", FIRST, "ST2", "PR2", "3", "300"),
    ("June 2026", FIRST, "ST2", "PR3", "2", "50"),
    ("June 2026", FIRST, "ST2", "PR5", "1", "10"),
    ("July 2026", FIRST, "ST2", "PR2", "1", "1"),
    ("July 2026", SECOND, "ST2", "PR2", "1", "2"),
    ("August 2026", SECOND, "ST2", "PR2", "1", "1"),
)
WORKBOOKS = make_records(
    "workbook_id file_name file_bytes", (7, "a", b"1"), (8, "a", b"2"), (9, "b", b"1")
)


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        stock_history=STOCK_LINES,
        category_map=CATEGORY_MAP,
        sku_reference=SKUS,
        feed_b=FEED_B,
        workbooks=WORKBOOKS,
    )


def test_gainers_and_decliners_break_ties_by_name_in_both_lists(spark, worked_dir):
    columns = (
        "direction",
        "list_position",
        "product_name",
        "store_name",
        "mom_delta_value",
    )
    ranked_rows = [
        row[2:]
        for row in collect_sorted_tuples(
            QUERIES["gainers_decliners"](spark, worked_dir), *columns
        )
    ]
    decreased = [("PR2", "ST2", -200), ("PR2", "ST3", -200)]
    unchanged = [("PR3", "ST3", 0)]
    added = [("PR3", "ST2", 50), ("PR4", "ST2", 50)]
    increased = [("PR1", "ST1", 400)]
    assert (ranked_rows[:6], ranked_rows[6:]) == (
        decreased + unchanged + added + increased,
        increased + added + unchanged + decreased,
    )
