"""Data quality checks detect missing or double-counted stock."""

from datetime import date

import pytest

from shelftally.errors import DataCheckError
from shelftally.model.star import DerivedSkuModel
from shelftally.model.stored import StoredModel
from shelftally.quality import queries
from shelftally.quality.relationships import validate_dimension_keys
from tests.scenario import STOCK_LINES
from tests.support import make_stock_line, table, collect_sorted_tuples, write_inputs

# Each case pairs a fact table corruption with the expected reconciliation difference.
CORRUPTION_CASES = {
    "none": (lambda fact: fact, 0),
    "rows filtered out": (lambda fact: fact.filter("store_code != 'ST3'"), 200),
    "rows doubled": (lambda fact: fact.union(fact.filter("product_code = 'PR4'")), -50),
    "values garbled": (
        lambda fact: fact.selectExpr("0.01 AS stock_cost_value"),
        4499.91,
    ),
}


def test_unit_cost_outlier_is_excluded_from_its_own_baseline(spark, tmp_path):
    baseline_lines = [
        make_stock_line("May 2026", "S", product, 2, 20)
        for product in ["P"] * 5 + ["RARE"]
    ]
    outlier_lines = [
        make_stock_line("May 2026", "HUB", product, 1_000, 100_000)
        for product in ("P", "RARE")
    ]
    data_dir = write_inputs(tmp_path, stock_history=baseline_lines + outlier_lines)
    outliers_df = queries.unit_cost_outliers(spark, data_dir)
    actual = collect_sorted_tuples(
        outliers_df, "product_code", "usual_unit_cost", "excess_value", "other_lines"
    )
    assert actual == [("P", 10, 90000, 5), ("RARE", 10, 90000, 1)]


def test_flags_stores_missing_from_their_chain_delivery(spark, tmp_path):
    months_by_store = {
        "gappy": "Jan Apr",
        "faulty": "Jan",
        "new": "Apr",
        "silent": "Jan Feb",
    }
    lines = [
        make_stock_line(f"{month} 2026", store, "P", 1, 7)
        for store, months in months_by_store.items()
        for month in months.split()
    ]
    lines += [
        make_stock_line("Feb 2026", "faulty", "P", -1, 1),
        make_stock_line("Apr 2026", "faulty", "P", None, 1),
    ]
    lines.append(
        make_stock_line("Mar 2026", "gappy", "P", 1, 1, account_name="CHAIN_B")
    )
    missing_df = queries.missing_store_reports(
        spark, write_inputs(tmp_path, stock_history=lines)
    )
    january, february, april = (date(2026, month, 1) for month in (1, 2, 4))
    assert collect_sorted_tuples(missing_df) == [
        ("CHAIN_A", "gappy", february, january, april, 7),
        ("CHAIN_A", "silent", april, february, None, 7),
    ]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda skus: skus.union(skus), "repeats keys"),
        (lambda skus: skus.filter("sku_no != 'SKU Not Found'"), "exactly one"),
        (lambda skus: skus.filter("sku_no != 'K1'"), "lacks"),
    ],
)
def test_invalid_sku_dimension_fails_key_validation(spark, damage, complaint):
    sku_records = [{"account_name": "CHAIN_A", "product_code": "PR1", "sku_no": "K1"}]
    lines_df = table(spark, "stock_history", STOCK_LINES)
    model = DerivedSkuModel(lines_df, table(spark, "sku_reference", sku_records))
    tables = {name: model.table(name) for name in model.table_names}
    tables["dim_product_sku"] = damage(tables["dim_product_sku"])
    with pytest.raises(DataCheckError, match=complaint):
        validate_dimension_keys(StoredModel(tables, "in memory"))
