"""Check behaviour that affects scalability on a cluster: scans, shuffles and fallbacks."""

import re

import pytest

from shelftally.catalog import QUERIES
from shelftally.model.star import DerivedModel
from shelftally.model.stored import stage_model
from shelftally.reports import dead_stock
from shelftally.workspace import materialize, new_scratch_path
from tests.support import get_physical_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("name", ["conform_feed_a", "conform_feed_b", "conform_feed_c"])
def test_conform_queries_avoid_python_udfs_and_shuffles(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search(r"Python|Arrow|Pandas|\bExchange", plan)


def test_movement_uses_single_scan_with_column_pruning(spark, scenario_dir):
    plan = get_physical_plan(QUERIES["store_product_movement"](spark, scenario_dir))
    keys = {"report_month", "store_code", "product_code"}
    assert get_scanned_columns(plan) == [keys | {"stock_qty", "stock_cost_value"}]
    assert "GreaterThanOrEqual(stock_qty,0.00)" in plan
    assert "Join" not in plan and len(re.findall(r"\) Window\b", plan)) == 1


@pytest.mark.parametrize("name", ["account_monthly_movement", "store_coverage"])
def test_store_level_reports_use_summary_without_scanning_files(
    spark, scenario_dir, name
):
    assert (
        get_scanned_columns(get_physical_plan(QUERIES[name](spark, scenario_dir))) == []
    )


def test_latest_month_report_scans_only_two_months(spark, scenario_dir, tmp_path):
    derived = DerivedModel.read(spark, scenario_dir)
    plan = get_physical_plan(dead_stock.dead_stock_list(derived))
    assert "In(report_month, [June 2026,May 2026])" in plan

    plan = get_physical_plan(
        dead_stock.dead_stock_list(stage_model(derived, str(tmp_path)))
    )
    assert re.search(r"PartitionFilters: .* IN \(2026-05-01,2026-06-01\)", plan)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "job").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()
