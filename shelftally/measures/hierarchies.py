"""Compute measures at every level of a rollup or cube in one pass over the stock data.

Movement, trailing and coverage measures are monthly, so they add ``month_date`` to every level.
"""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, count, lit

from shelftally.errors import RequestError
from shelftally.functions.amounts import or_zero
from shelftally.functions.months import in_months, include_lookback_months
from shelftally.measures.aggregates import (
    AGGREGATES,
    COUNTS,
    SUBTOTAL_MEASURES,
    get_required_columns,
    level_mask,
    roll_up,
    compute_subtotals,
)
from shelftally.measures.catalog import (
    COVERAGE_MEASURES,
    MOVEMENT_MEASURES,
    TRAILING_MEASURES,
    with_formulas,
    resolve_dependencies,
)
from shelftally.measures.evaluate import get_lookback_months, with_prior_month_values
from shelftally.measures.requests import validate_request
from shelftally.model.selection import (
    DATE_COLUMNS,
    NO_SLICERS,
    Selection,
    Slicers,
    get_selected_months,
    drop_date_slicers,
)
from shelftally.model.star import StarModel
from shelftally.operators.lookups import Lookup, join_lookups

_SUPPORTED_MEASURES = resolve_dependencies(
    [
        *SUBTOTAL_MEASURES,
        *MOVEMENT_MEASURES,
        *TRAILING_MEASURES,
        *COVERAGE_MEASURES,
        "dead_stock_flag",
    ]
)


def rollup(
    model: StarModel,
    measures: Sequence[str],
    by: Sequence[str],
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute measures at every level of the hierarchy ``by``. ``level_no`` 0 is the grand total."""
    cells = _evaluate_at_levels(
        model, measures, by, [by[:depth] for depth in range(len(by) + 1)], slicers
    )
    return cells.select(
        (len(by) - bit_count("rolled_up")).alias("level_no"), *cells.columns[1:]
    )


def cube(
    model: StarModel,
    measures: Sequence[str],
    by: Sequence[str],
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute measures for every subset of ``by``. ``rolled_up`` is a bitmask of omitted columns."""
    levels = [level for size in range(len(by) + 1) for level in combinations(by, size)]
    return _evaluate_at_levels(
        model, measures, by, levels, slicers, keep_empty_total=False
    )


def _evaluate_at_levels(
    model: StarModel,
    measures: Sequence[str],
    by: Sequence[str],
    levels: Sequence[Collection[str]],
    slicers: Slicers,
    keep_empty_total: bool = True,
) -> DataFrame:
    if {*measures} <= {*SUBTOTAL_MEASURES}:
        return compute_subtotals(model, measures, by, levels, slicers, keep_empty_total)
    validate_request(model, measures, by, slicers, _SUPPORTED_MEASURES)
    if {*by} & {*DATE_COLUMNS}:
        raise RequestError(
            "These measures work per month, so no date column can be rolled up"
        )
    required_measures = resolve_dependencies(measures)
    base_measures = [name for name in required_measures if name in AGGREGATES] or [
        "total_qty"
    ]
    model.prepare([*by, *slicers, *get_required_columns(base_measures), "store_code"])
    output_months = get_selected_months(model, slicers)
    output_months = model.months if output_months is None else output_months
    lookback = get_lookback_months(required_measures)

    lookback_slicers = {
        **drop_date_slicers(slicers),
        "month_date": include_lookback_months(output_months, lookback, model.months),
    }
    monthly_levels = [["month_date", *level] for level in levels]
    cells = compute_subtotals(
        model, base_measures, ["month_date", *by], monthly_levels, lookback_slicers
    )
    if lookback:
        cells = with_prior_month_values(
            cells, ["rolled_up", *by], lookback, required_measures
        )
    if "store_universe" in required_measures:
        cells = _with_store_universe(model, cells, by, levels, slicers)
    counts = {name: or_zero(name) for name in base_measures if name in COUNTS}
    result = with_formulas(
        cells.filter(in_months(output_months)).withColumns(counts), required_measures
    )
    return result.select("rolled_up", *by, "month_date", *measures)


def _with_store_universe(
    model: StarModel,
    cells: DataFrame,
    by: Sequence[str],
    levels: Sequence[Collection[str]],
    slicers: Slicers,
) -> DataFrame:
    """Add the number of known stores for each cell. Only store columns affect the count."""
    stores = Selection(model, [*by, "store_code"], slicers).members("store_code")
    join_keys = ["rolled_up", *(name for name in by if name in stores.columns)]
    padded_stores = stores.withColumns(
        {name: lit(None) for name in by if name not in join_keys}
    )
    stores_by_level = roll_up(
        padded_stores, by, [level_mask(by, level) for level in levels]
    )
    universe = stores_by_level.groupBy(*join_keys).agg(
        count("*").alias("store_universe")
    )
    return join_lookups(cells, Lookup.measure(universe, join_keys))
