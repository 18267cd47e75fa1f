"""Check measures against hand-calculated results on both the derived and stored models."""

from datetime import date

import pytest

from shelftally.errors import RequestError
from shelftally.measures.catalog import MEASURES, MOVEMENT_MEASURES, PARETO_MEASURES
from shelftally.measures.evaluate import evaluate
from shelftally.measures.hierarchies import cube, rollup
from shelftally.model.star import DerivedModel
from shelftally.model.stored import stage_model
from shelftally.reports import geography, pareto
from tests.support import collect_sorted_tuples

MARCH, MAY, JUNE = (date(2026, month, 1) for month in (3, 5, 6))
JUNE_FILTER = {"month_name": ["June"]}


@pytest.fixture(scope="module", params=["derived", "stored"])
def model(request, spark, scenario_dir, tmp_path_factory):
    derived = DerivedModel.read(spark, scenario_dir)
    if request.param == "derived":
        return derived
    return stage_model(derived, str(tmp_path_factory.mktemp("model")))


def test_missing_month_is_not_zero_filled_or_forward_filled(model):
    measures = [
        *MOVEMENT_MEASURES,
        "l3m_avg_value",
        "current_vs_l3m_pct",
        "store_coverage_pct",
    ]
    assert collect_sorted_tuples(evaluate(model, measures)) == [
        (MARCH, 600, None, 600, None, None, None, 1 / 3),
        (MAY, 1900, None, 1900, None, 600, 13 / 6, 1),
        (JUNE, 2000, 1900, 100, 1 / 19, 1250, 0.6, 2 / 3),
    ]


def test_movement_includes_added_and_removed_stock_when_prior_month_is_filtered_out(
    model,
):
    measures = ["mom_delta_value", "mom_delta_pct", "dead_stock_flag"]
    movement_df = evaluate(model, measures, ["store_code", "product_code"], JUNE_FILTER)
    assert collect_sorted_tuples(movement_df) == [
        (JUNE, "ST1", "PR1", 400, 1 / 3, "Dead"),
        (JUNE, "ST2", "PR2", -200, -0.4, "Moving"),
        (JUNE, "ST2", "PR3", 50, None, "Moving"),
        (JUNE, "ST2", "PR4", 50, None, "Moving"),
        (JUNE, "ST3", "PR2", -200, -1, "Moving"),
        (JUNE, "ST3", "PR3", 0, None, "Dead"),
    ]


def test_abc_thresholds_are_inclusive_and_ties_share_a_class(model):
    assert collect_sorted_tuples(
        evaluate(model, PARETO_MEASURES, ["product_name"], JUNE_FILTER)
    ) == [
        ("PR1", 1600, 1, 0.8, "A"),
        ("PR2", 300, 2, 0.95, "B"),
        ("PR3", 50, 3, 1, "C"),
        ("PR4", 50, 3, 1, "C"),
    ]


def test_top_products_includes_ties_at_cutoff(model):
    top_df = pareto.top_products(model, {"account_name": ["CHAIN_B"]}, count=2)
    assert collect_sorted_tuples(top_df, "product_name", "rank_by_value") == [
        ("PR2", 1),
        ("PR3", 2),
        ("PR4", 2),
    ]


def test_percent_of_total_uses_filtered_total(model):
    slicers = {**JUNE_FILTER, "state": ["WEST"]}
    shares_df = evaluate(model, ["value_pct_of_total"], ["clean_therapy_area"], slicers)
    assert collect_sorted_tuples(shares_df) == [("GUT", 0.875), (None, 0.125)]


def test_only_store_slicers_filter_store_universe(model):
    measures = ["store_universe", "distinct_stores", "stores_with_inventory"]
    unmapped_in_may = {"clean_therapy_area": [None], "month_date": [MAY]}
    assert collect_sorted_tuples(
        evaluate(model, measures, slicers=unmapped_in_may)
    ) == [(3, 1, 0)]
    assert collect_sorted_tuples(
        evaluate(model, measures, slicers={"store_code": ["ST1", "ST4"]})
    ) == [(1, 1, 1)]


def test_only_direct_slicers_filter_quarantine(model):
    measures = ["rows_null_pincode", "rows_unmapped_category", "quarantined_value"]
    measures.append("value_if_filtered")
    assert collect_sorted_tuples(
        evaluate(model, measures, slicers={"city": ["PORT"]})
    ) == [(3, 1, -200, None)]
    quarantine_slicers = {"quarantine.store_code": ["ST4"]}
    assert collect_sorted_tuples(
        evaluate(model, measures, slicers=quarantine_slicers)
    ) == [(3, 2, -200, -200)]


def test_empty_selection_returns_null_values_and_zero_counts(model):
    measures = ["total_cost", "distinct_skus", "avg_value_per_store"]
    assert collect_sorted_tuples(
        evaluate(model, measures, slicers={"year_number": [1999]})
    ) == [(None, 0, None)]
    assert collect_sorted_tuples(
        rollup(model, measures[:2], ["state"], {"state": []})
    ) == [(0, None, None, 0)]


def test_evaluates_all_measures_in_one_request(model):
    group_by = ["month_year", "account_name", "product_name"]
    result_df = evaluate(model, list(MEASURES), group_by, latest_only=True)
    (row,) = result_df.filter("product_name = 'PR2'").collect()
    assert (row.month_year, row.mom_delta_value, row.l3m_avg_value) == (
        "Jun 2026",
        -400,
        700,
    )
    assert (row.cumulative_value_pct, row.value_pct_of_total) == (0.75, 0.15)
    assert (row.store_coverage_pct, row.fact_rows, row.quarantined_rows) == (0.5, 1, 1)


def test_subtotals_use_distinct_counts(model):
    measures = ["total_cost", "distinct_skus", "distinct_stores"]
    assert collect_sorted_tuples(
        rollup(model, measures, ["state", "city"], {"month_number": [5, 6]})
    ) == [
        (0, None, None, 3900, 4, 3),
        (1, "EAST", None, 2800, 1, 1),
        (1, "WEST", None, 1100, 3, 2),
        (2, "EAST", "PORT", 2800, 1, 1),
        (2, "WEST", "HILL", 200, 2, 1),
        (2, "WEST", "PORT", 900, 3, 1),
    ]
    cube_df = cube(
        model, ["avg_value_per_store", "distinct_skus"], ["store_code", "product_code"]
    )
    assert collect_sorted_tuples(cube_df.filter("rolled_up = 3")) == [
        (3, None, None, 1500, 4)
    ]
    with pytest.raises(RequestError, match="mom_delta_pct"):
        rollup(model, ["rank_by_value"], ["product_name"])


def test_rollup_computes_movement_and_coverage_at_every_level(model):
    measures = [
        "mom_delta_value",
        "l3m_avg_value",
        "stores_with_inventory",
        "store_universe",
    ]
    assert collect_sorted_tuples(
        rollup(model, measures, ["state", "city"], JUNE_FILTER)
    ) == [
        (0, None, None, JUNE, 100, 1250, 2, 3),
        (1, "EAST", None, JUNE, 400, 900, 1, 1),
        (1, "WEST", None, JUNE, -300, 700, 1, 2),
        (2, "EAST", "PORT", JUNE, 400, 900, 1, 1),
        (2, "WEST", "HILL", JUNE, -200, 200, 0, 1),
        (2, "WEST", "PORT", JUNE, -100, 500, 1, 1),
    ]


def test_store_drill_through_filters_by_location(model):
    stores_df = geography.store_drill_through(model, place=("WEST", "PORT"))
    assert collect_sorted_tuples(
        stores_df, "store_code", "total_cost", "distinct_skus"
    ) == [("ST2", 900, 3)]


@pytest.mark.parametrize(
    ("request_parts", "complaint"),
    [
        ((["total_price"],), "Unknown measure"),
        ((["total_cost"], ["colour"]), "Unknown column"),
        ((["total_cost"], ["state", "state"]), "twice"),
        ((["total_cost"], [], {"state": "WEST"}), "list of members"),
        ((["total_cost"], [], {"month_name": [None]}), "form no month"),
        ((["abc_class"], ["state"]), "Ranking needs"),
    ],
)
def test_invalid_request_raises_descriptive_error(model, request_parts, complaint):
    with pytest.raises(RequestError, match=complaint):
        evaluate(model, *request_parts)
