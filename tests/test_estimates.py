"""Tests that approximate aggregates match exact results within their stated error bounds."""

from collections import defaultdict

import pytest

from shelftally.estimates import queries
from tests.support import connect_duckdb


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def test_approx_distinct_counts_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    exact_counts = run_exact_query(
        data_dir,
        """
        SELECT
            grouping(report_month, account_name, state), report_month, account_name, state,
            count(*), count(DISTINCT [product_code]), count(DISTINCT [store_code]),
            count(DISTINCT [store_code, product_code])
        FROM stock_history
        WHERE stock_qty >= 0
        GROUP BY CUBE (report_month, account_name, state)
        """,
    )
    rows = queries.approx_distinct_counts(spark, data_dir).collect()
    estimates = {row[:4]: row for row in rows}
    assert len(rows) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected[:4]]
        assert estimate.row_count == expected[4]
        assert estimate[5:] == pytest.approx(expected[5:], rel=0.04, abs=1)


def test_approx_unit_cost_quantiles_are_within_rank_error(spark, data_dir):
    costs_by_group = defaultdict(list)
    unit_cost_sql = """
        SELECT account_name, category, stock_cost_value::DOUBLE / stock_qty::DOUBLE AS unit_cost
        FROM stock_history
        WHERE stock_qty > 0 AND unit_cost IS NOT NULL
    """
    for account, category, cost in run_exact_query(data_dir, unit_cost_sql):
        costs_by_group[account, category].append(cost)

    rows = queries.approx_unit_cost_quantiles(spark, data_dir).collect()
    assert len(rows) == len(costs_by_group)
    for account, category, count, *estimates in rows:
        values = costs_by_group[account, category]
        assert count == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.002) * count - 1
            )
