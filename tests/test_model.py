"""Check the star schema's fact and dimension tables against hand-calculated results."""

from datetime import date

from shelftally.model import month_labels, queries
from shelftally.model.dimensions import build_product_dimension, build_store_dimension
from shelftally.model.star import DerivedModel, DerivedSkuModel
from tests.support import (
    make_stock_line,
    make_records,
    table,
    collect_sorted_tuples,
    write_inputs,
)

MAY = date(2026, 5, 1)


def test_fact_sums_duplicate_lines_and_keeps_zero_stock(spark, scenario_dir):
    fact_df = queries.fact_inventory(spark, scenario_dir)
    rows = collect_sorted_tuples(fact_df.drop("stock_mrp_value"))
    assert len(rows) == 9
    assert ("ST1", "PR1", MAY, 12, 1200, 100.0) in rows
    assert ("ST3", "PR3", MAY, 0, 0, None) in rows


def test_dim_store_uses_most_frequent_pincode_and_requires_a_valid_line(
    spark, scenario_dir
):
    stores = collect_sorted_tuples(
        queries.dim_store(spark, scenario_dir), "store_code", "pincode"
    )
    assert stores == [("ST1", None), ("ST2", "011001"), ("ST3", "560001")]


def test_dimension_attributes_use_first_line_with_month_labels_sorted_as_strings(spark):
    lines = [
        make_stock_line("May 2026", "S", "P", 1, 1, city="MAY", category="MAY"),
        make_stock_line(
            "June 2026",
            "S",
            "P",
            1,
            1,
            store_name=None,
            city="NAMELESS",
            category="NAMELESS",
        ),
        make_stock_line("June 2026", "S", "P", 1, 1, city=None, category=None),
        make_stock_line("June 2026", "S", "P", 1, 1, city="LATER", category="LATER"),
    ]
    clean_df = table(spark, "stock_history", lines).repartition(3)
    assert collect_sorted_tuples(
        build_store_dimension(clean_df), "store_name", "city"
    ) == [("S", None)]
    assert collect_sorted_tuples(
        build_product_dimension(clean_df), "category", "clean_therapy_area"
    ) == [(None, None)]


def test_composite_key_separates_chains_with_same_store_code(spark):
    lines = [
        make_stock_line("May 2026", "S", "P", 1, 1, account_name=name, city=name)
        for name in "BA"
    ]
    clean_df = table(spark, "stock_history", lines)
    assert collect_sorted_tuples(
        build_store_dimension(clean_df), "account_name", "city"
    ) == [("A", "A")]
    per_account_df = build_store_dimension(
        clean_df, keys=("account_name", "store_code")
    )
    assert collect_sorted_tuples(per_account_df, "account_name", "city") == [
        ("A", "A"),
        ("B", "B"),
    ]


def test_months_are_numbered_in_calendar_order(spark):
    labels = ["May 2026", "jun 2026", "June 2026", "December 2025", "Juin 2026"]
    lines_df = table(
        spark,
        "stock_history",
        [make_stock_line(label, "S", "P", 1, 1) for label in labels],
    )
    assert collect_sorted_tuples(DerivedModel(lines_df).table("dim_date")) == [
        (
            "December 2025",
            date(2025, 12, 1),
            "December",
            12,
            2025,
            "Dec 2025",
            202512,
            1,
        ),
        ("Juin 2026", *[None] * 7),
        ("June 2026", date(2026, 6, 1), "June", 6, 2026, "Jun 2026", 202606, 3),
        ("May 2026", MAY, "May", 5, 2026, "May 2026", 202605, 2),
        ("jun 2026", date(2026, 6, 1), "June", 6, 2026, "Jun 2026", 202606, 3),
    ]


def test_results_are_unchanged_when_month_label_limit_is_exceeded(
    spark, awkward_dir, monkeypatch
):
    def collect_months_and_facts() -> tuple:
        model = DerivedModel.read(spark, awkward_dir)
        return (
            model.months,
            collect_sorted_tuples(model.fact()),
            collect_sorted_tuples(model.fact(model.months[-3:])),
        )

    expected = collect_months_and_facts()
    monkeypatch.setattr(month_labels, "MAX_LISTED_LABELS", 2)
    assert collect_months_and_facts() == expected


def test_unmatched_stock_is_aggregated_under_single_unknown_sku(spark):
    codes = ["P1", "P2", "P3", "P4", None]
    lines_df = table(
        spark,
        "stock_history",
        [make_stock_line("May 2026", "S", code, 1, 10) for code in codes],
    )
    sku_records = make_records(
        "account_name product_code sku_no product_name",
        ("CHAIN_A", "P1", "K1", "PILL"),
        ("CHAIN_A", "P1", "K2", "REISSUED"),
        ("CHAIN_A", "P2", "K1", "OTHER NAME"),
        ("CHAIN_A", "P3", "SKU Not Found", "SYRUP"),
        ("CHAIN_B", "P4", "SKU Not Found", "GEL"),
        ("CHAIN_A", None, "K2", "CODELESS"),
    )
    model = DerivedSkuModel(lines_df, table(spark, "sku_reference", sku_records))
    assert collect_sorted_tuples(model.fact(), "sku_no", "stock_cost_value") == [
        ("K1", 20),
        ("SKU Not Found", 30),
    ]
    skus = collect_sorted_tuples(
        model.table("dim_product_sku"), "sku_no", "product_name"
    )
    assert skus == [("K1", "PILL"), ("K2", "REISSUED"), ("SKU Not Found", None)]


def test_store_scd2_version_spans_gaps_and_closes_on_attribute_change(spark, tmp_path):
    names_by_month = {
        "Jan 2026": "OLD",
        "Mar 2026": "OLD",
        "Apr 2026": "NEW",
        "May 2026": "OLD",
    }
    lines = [
        make_stock_line(month, "S", "P", 1, 1, store_name=name)
        for month, name in names_by_month.items()
    ]
    lines.append(make_stock_line("Mar 2026", "S", "P", 1, 1, store_name="TYPO"))
    history_df = queries.store_attribute_history(
        spark, write_inputs(tmp_path, stock_history=lines)
    )
    assert collect_sorted_tuples(
        history_df, "version_no", "store_name", "valid_to", "months_reported"
    ) == [
        (1, "OLD", date(2026, 4, 1), 2),
        (2, "NEW", MAY, 1),
        (3, "OLD", None, 1),
    ]
