"""Evaluate measures, grouped by dimension columns and filtered by slicers."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, explode, lit, struct, when

from shelftally.functions.amounts import or_zero, sum_amount
from shelftally.functions.months import in_months, month_array, include_lookback_months
from shelftally.measures.aggregates import (
    AGGREGATES,
    COUNTS,
    SUMS,
    aggregate,
    get_required_columns,
)
from shelftally.measures.catalog import (
    TRAILING_MONTHS,
    with_formulas,
    resolve_dependencies,
)
from shelftally.measures.requests import QUARANTINE_PREFIX, validate_request
from shelftally.model.month_labels import with_date_attributes
from shelftally.model.selection import (
    DATE_COLUMNS,
    NO_SLICERS,
    Selection,
    Slicers,
    apply_slicers,
    get_latest_month,
    get_selected_months,
)
from shelftally.model.star import Months, StarModel
from shelftally.operators.lookups import Lookup, join_lookups, null_safe_join
from shelftally.operators.periods import lag_column, with_lag_columns
from shelftally.operators.ranking import RANKING_COLUMNS, with_ranking
from shelftally.schemas import TOTAL_TYPE

_PRIOR_MONTH_MEASURES = {
    "prior_month_value": "total_cost",
    "prior_month_qty": "total_qty",
}
_TRAILING_BASE_MEASURES = {"l3m_total_value", "months_averaged"}
_QUARANTINE_MEASURES = {"quarantined_rows", "quarantined_value", "value_if_filtered"}


def evaluate(
    model: StarModel,
    measures: Sequence[str],
    by: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
    *,
    latest_only: bool = False,
    null_amounts_as_zero: bool = False,
) -> DataFrame:
    """Return one row per ``by`` group that has stock, with a column per measure.

    * Lookback measures are computed per month, so they add ``month_date`` to ``by``. They read
      prior months even if a slicer excludes them, and stock that has disappeared still gets a row.
    * Ranks compare the products in ``by``, partitioned by all its other columns.
    * Coverage includes every store group in every month, unless ``by`` has a product column.
    * Only slicers named ``quarantine.<column>`` filter the quarantine table.

    ``latest_only`` restricts the selection to its latest month. With ``null_amounts_as_zero``,
    groups whose amounts are all null sum to 0 rather than null.
    """
    validate_request(model, measures, by, slicers)
    required_measures = resolve_dependencies(measures)
    lookback = get_lookback_months(required_measures)
    if lookback and "month_date" not in by:
        by = ["month_date", *by]
    dim_columns = [name for name in by if name not in DATE_COLUMNS]
    period_columns = (
        ["month_date"]
        if "month_date" in by
        else [name for name in by if name not in dim_columns]
    )
    base_measures = [name for name in required_measures if name in AGGREGATES] or [
        "total_qty"
    ]
    universe_columns = ["store_code"] if "store_universe" in required_measures else []
    model.prepare(
        [*by, *slicers, *get_required_columns(base_measures), *universe_columns]
    )

    output_months = (
        get_latest_month(model, slicers)
        if latest_only
        else get_selected_months(model, slicers)
    )
    if output_months is None and period_columns:
        output_months = model.months
    input_months = (
        include_lookback_months(output_months, lookback, model.months)
        if lookback
        else output_months
    )

    cells = aggregate(
        model, base_measures, [*dim_columns, *period_columns], slicers, input_months
    )
    if null_amounts_as_zero:
        cells = cells.withColumns(
            {name: or_zero(name) for name in base_measures if name in SUMS}
        )
    if {*RANKING_COLUMNS} & {*required_measures}:
        cells = _with_ranks(model, cells, [*dim_columns, *period_columns])
    if "selection_value" in required_measures:
        cells = _with_selection_value(
            model, cells, period_columns, slicers, input_months
        )
    if lookback:
        cells = with_prior_month_values(
            cells, dim_columns, lookback, required_measures
        ).filter(in_months(output_months))
    if "store_universe" in required_measures:
        cells = _with_store_universe(
            model, cells, dim_columns, period_columns, slicers, output_months
        )
    if _QUARANTINE_MEASURES & {*required_measures}:
        quarantine_totals = (
            compute_quarantine_measures(model, slicers).select(struct("*")).scalar()
        )
        cells = cells.withColumn("_cards", quarantine_totals).select("*", "_cards.*")

    cells = cells.withColumns(
        {name: or_zero(name) for name in base_measures if name in COUNTS}
    )
    if "month_date" in by:
        cells = with_date_attributes(cells, by)
    return with_formulas(cells, required_measures).select(*by, *measures)


def get_lookback_months(required_measures: Collection[str]) -> int:
    """Return the number of prior months needed to compute these measures."""
    return (
        TRAILING_MONTHS
        if _TRAILING_BASE_MEASURES & {*required_measures}
        else 1 if _PRIOR_MONTH_MEASURES.keys() & required_measures else 0
    )


def compute_quarantine_measures(
    model: StarModel, slicers: Slicers = NO_SLICERS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the quarantine measures as one row, or grouped ``by`` quarantine table columns."""
    quarantine_slicers = {
        name.removeprefix(QUARANTINE_PREFIX): members
        for name, members in slicers.items()
        if name.startswith(QUARANTINE_PREFIX)
    }
    total_cost = sum_amount("stock_cost_value")
    quarantined = apply_slicers(
        model.table("quarantine_negative_stock"), quarantine_slicers
    )
    return quarantined.groupBy(*by).agg(
        count("*").alias("quarantined_rows"),
        total_cost.alias("quarantined_value"),
        when(lit(bool(quarantine_slicers or by)), total_cost).alias(
            "value_if_filtered"
        ),
    )


def _with_ranks(model: StarModel, cells: DataFrame, grain: Sequence[str]) -> DataFrame:
    partition_columns = [
        name for name in grain if name not in (model.product_key, "product_name")
    ]
    return with_ranking(
        cells.withColumn("_value", or_zero("total_cost")), partition_columns, "_value"
    )


def _with_selection_value(
    model: StarModel,
    cells: DataFrame,
    period_columns: Sequence[str],
    slicers: Slicers,
    months: Months,
) -> DataFrame:
    """Add the selection's total value per period, without a window function over the cells."""
    totals = aggregate(model, ["total_cost"], period_columns, slicers, months)
    if not period_columns:
        return cells.withColumn("selection_value", totals.scalar())
    # Safe to broadcast: at most one row per month, regardless of the fact table's size.
    period_totals = broadcast(totals.withColumnRenamed("total_cost", "selection_value"))
    return cells.join(period_totals, list(period_columns))


def with_prior_month_values(
    cells: DataFrame,
    dim_columns: Sequence[str],
    lookback: int,
    required_measures: Collection[str],
) -> DataFrame:
    """Add lagged values from prior months, plus rows for stock that has since disappeared."""
    measure_exprs = {
        name: lag_column(source)
        for name, source in _PRIOR_MONTH_MEASURES.items()
        if name in required_measures
    }
    if lookback == TRAILING_MONTHS:
        lagged_costs = [
            lag_column("total_cost", offset) for offset in range(1, lookback + 1)
        ]
        month_count = sum(value.isNotNull().cast("int") for value in lagged_costs)
        measure_exprs["months_averaged"] = month_count
        measure_exprs["l3m_total_value"] = when(
            month_count > 0, sum(map(or_zero, lagged_costs))
        ).cast(TOTAL_TYPE)
    amount_columns = [
        name for name in _PRIOR_MONTH_MEASURES.values() if name in cells.columns
    ]
    return with_lag_columns(cells, dim_columns, amount_columns, lookback).withColumns(
        measure_exprs
    )


def _with_store_universe(
    model: StarModel,
    cells: DataFrame,
    dim_columns: Sequence[str],
    period_columns: Sequence[str],
    slicers: Slicers,
    output_months: Months,
) -> DataFrame:
    """Add the number of known stores in each cell's store group."""
    stores = Selection(model, [*dim_columns, "store_code"], slicers).members(
        "store_code"
    )
    store_columns = [name for name in dim_columns if name in stores.columns]
    universe = stores.groupBy(*store_columns).agg(count("*").alias("store_universe"))
    if len(store_columns) == len(dim_columns) and (store_columns or period_columns):
        # The grouping has no product column, so also include store groups that reported no data.
        if period_columns:
            monthly = universe.withColumn(
                "month_date", explode(month_array(output_months))
            )
            grid = with_date_attributes(monthly, period_columns).select(
                *universe.columns, *period_columns
            )
            universe = grid if "month_date" in period_columns else grid.distinct()
        return null_safe_join(universe, cells, [*store_columns, *period_columns])
    if store_columns:
        return join_lookups(cells, Lookup.measure(universe, store_columns))
    return cells.withColumn("store_universe", universe.scalar())
