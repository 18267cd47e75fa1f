"""Base measures aggregated from the fact table: sums, row counts and exact distinct counts.

Stores and products are counted in separate passes, each pre-aggregated to one row per cell and
member. Multiple ``count_distinct`` calls in one aggregation would instead duplicate every input row
once per count.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    isnull,
    lit,
    make_date,
    month,
    pmod,
    when,
    year,
)

from shelftally.functions.amounts import or_zero, sum_amount
from shelftally.measures.catalog import MEASURES, with_formulas, resolve_dependencies
from shelftally.measures.requests import validate_request
from shelftally.model.month_labels import with_date_attributes
from shelftally.model.selection import (
    DATE_COLUMNS,
    NO_SLICERS,
    Selection,
    Slicers,
    get_selected_months,
)
from shelftally.model.star import Months, StarModel
from shelftally.operators.stacking import create_single_row_df, union_by_name
from shelftally.workspace import materialize

# Maps each sum measure to its source column.
SUMS = {
    "total_cost": "stock_cost_value",
    "total_mrp": "stock_mrp_value",
    "total_qty": "stock_qty",
}
# Maps each count of incomplete fact rows to the dimension column it checks for nulls.
NULL_COUNTS = {
    "rows_null_pincode": "pincode",
    "rows_unmapped_category": "clean_therapy_area",
}
STORE_COUNTS = ("distinct_stores", "stores_with_inventory")
DISTINCT_COUNTS = (*STORE_COUNTS, "distinct_skus")
COUNTS = ("fact_rows", *NULL_COUNTS, *DISTINCT_COUNTS)
AGGREGATES = (*SUMS, *COUNTS)
# Measures that support subtotals: the base aggregates and formulas derived only from them.
SUBTOTAL_MEASURES = [
    name
    for name in MEASURES
    if all(
        dependency in AGGREGATES or MEASURES[dependency].formula
        for dependency in resolve_dependencies([name])
    )
]
# Number of years whose months fit in one 64-bit bitmask.
_PACKED_YEARS = 5


class _AggregationPass(NamedTuple):
    """Measures and their input. If ``key`` is set, ``rows`` has one row per cell and ``_member``."""

    measures: list[str]
    key: str | None
    rows: DataFrame


def get_required_columns(measures: Collection[str]) -> list[str]:
    """Return the amount and dimension columns these aggregates read, for ``StarModel.prepare``."""
    source_columns = SUMS | NULL_COUNTS
    columns = [
        source_columns[name]
        for name in _get_additive_columns(measures)
        if name in source_columns
    ]
    return [*columns, "store_code"] if {*STORE_COUNTS} & {*measures} else columns


def aggregate(
    model: StarModel,
    measures: Sequence[str],
    by: Sequence[str],
    slicers: Slicers = NO_SLICERS,
    months: Months = None,
) -> DataFrame:
    """Aggregate the stock matching the store and product slicers to one row per ``by`` group.

    If ``months`` is None, all stock is included, even rows with an unparseable month label.
    """
    passes = _plan_passes(model, measures, by, slicers, months)
    pass_results = [_finalize_pass(rows, by, names) for names, _, rows in passes]
    return (
        pass_results[0]
        if len(pass_results) == 1
        else _add_up(union_by_name(pass_results), by, measures)
    )


def compute_subtotals(
    model: StarModel,
    measures: Sequence[str],
    by: Sequence[str],
    levels: Iterable[Collection[str]],
    slicers: Slicers = NO_SLICERS,
    keep_empty_total: bool = False,
) -> DataFrame:
    """Compute measures for several ``levels`` (grouping sets of ``by``) without rescanning stock.

    ``rolled_up`` is a bitmask of the columns outside the row's level, with the last column as the
    least significant bit. It distinguishes a subtotal from a null member. ``keep_empty_total``
    emits a grand total row even if the selection is empty.
    """
    validate_request(model, measures, by, slicers, SUBTOTAL_MEASURES)
    required_measures = resolve_dependencies(measures)
    base_measures = [name for name in required_measures if name in AGGREGATES]
    model.prepare([*by, *slicers, *get_required_columns(base_measures)])

    masks = [level_mask(by, level) for level in levels]
    separate_store_pass = (
        "month_date" in by and "stores_with_inventory" not in base_measures
    )
    passes = _plan_passes(
        model,
        base_measures,
        by,
        slicers,
        get_selected_months(model, slicers),
        separate_store_pass,
    )
    pass_results = [
        _finalize_pass_by_level(model, agg_pass, by, masks) for agg_pass in passes
    ]
    if keep_empty_total:
        pass_results.append(
            create_single_row_df(model.spark, rolled_up=level_mask(by, ()))
        )
    cells = _add_up(union_by_name(pass_results), ["rolled_up", *by], base_measures)
    return with_formulas(cells, required_measures).select("rolled_up", *by, *measures)


def _get_additive_columns(measures: Collection[str]) -> list[str]:
    """Return the additive columns needed to compute ``measures``."""
    required_measures = (
        {*measures, "total_qty"} if "stores_with_inventory" in measures else measures
    )
    return [
        name
        for name in AGGREGATES
        if name in required_measures and name not in DISTINCT_COUNTS
    ]


def _plan_passes(
    model: StarModel,
    measures: Sequence[str],
    by: Sequence[str],
    slicers: Slicers,
    months: Months,
    separate_store_pass: bool = False,
) -> Iterator[_AggregationPass]:
    """Yield one aggregation pass for the distinct product count and one for all other measures.

    With ``separate_store_pass``, stores are counted in a third pass to avoid per-store sums.
    """
    null_check_columns = [NULL_COUNTS[name] for name in measures if name in NULL_COUNTS]
    selection = Selection(model, [*by, *null_check_columns], slicers)
    store_key = "store_code" if {*STORE_COUNTS} & {*measures} else None
    measures_by_key: dict[str | None, list[str]] = {}
    for name in measures:
        key = model.product_key if name == "distinct_skus" else store_key
        is_unkeyed = separate_store_pass and name not in DISTINCT_COUNTS
        measures_by_key.setdefault(None if is_unkeyed else key, []).append(name)

    for key, names in measures_by_key.items():
        additive_columns = _get_additive_columns(names)
        rows = _select_stock(
            model, selection, additive_columns, [*by, key] if key else by, months
        )
        if key:
            rows = _add_up(
                rows.withColumn("_member", col(key)), [*by, "_member"], additive_columns
            )
        yield _AggregationPass(names, key, rows)


def _select_stock(
    model: StarModel,
    selection: Selection,
    additive_columns: Sequence[str],
    columns: Sequence[str],
    months: Months,
) -> DataFrame:
    """Return the selected stock with the dimension ``columns`` and a column per additive measure."""
    keys = [key for key in model.attributes if key in selection.keys or key in columns]
    grain = [*keys, "month_date"] if {*columns} & {*DATE_COLUMNS} else keys
    if {*additive_columns} <= SUMS.keys():
        source = model.stock(
            [*grain, *(SUMS[name] for name in additive_columns)], months
        )
    else:
        source = model.fact(months)
    measure_exprs = [
        (col(SUMS[name]) if name in SUMS else lit(1)).alias(name)
        for name in additive_columns
    ]
    rows = source.select(*grain, *measure_exprs)

    if len(keys) == 1 and selection.keys.get(keys[0]):
        # Pre-aggregate to avoid skew: even a hot key contributes only one row per month to the join.
        rows = selection.describe_totals(_add_up(rows, grain, additive_columns))
    else:
        rows = selection.describe(rows)
    for name in NULL_COUNTS.keys() & additive_columns:
        rows = rows.withColumn(name, when(isnull(NULL_COUNTS[name]), col(name)))
    return with_date_attributes(rows, columns)


def _sum_measure(name: str) -> Column:
    return (sum_amount(name) if name in SUMS else or_zero(F.sum(name))).alias(name)


def _aggregate_or_distinct(
    rows: DataFrame, by: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    return (
        rows.groupBy(*by).agg(*agg_exprs) if agg_exprs else rows.select(*by).distinct()
    )


def _add_up(rows: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return _aggregate_or_distinct(rows, by, [*map(_sum_measure, measures)])


def _finalize_pass(
    rows: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run a pass's final aggregation: sum its additive measures and count its distinct members."""

    def build_agg_expr(name: str) -> Column:
        if name == "stores_with_inventory":
            return count_if(col("total_qty") > 0).alias(name)
        return count("*").alias(name) if name in DISTINCT_COUNTS else _sum_measure(name)

    return rows.groupBy(*by).agg(*map(build_agg_expr, measures))


def _finalize_pass_by_level(
    model: StarModel, agg_pass: _AggregationPass, by: Sequence[str], masks: list[int]
) -> DataFrame:
    """Return a pass's partial aggregates, which sum to each level's cells, even for distinct counts.

    A distinct count is additive along its own dimension: a store belongs to one state, so per-state
    store counts sum to the total. Members are therefore only recounted along the other dimensions.
    """
    measures, key, rows = agg_pass
    other_dims_mask = level_mask(by, (key, *model.attributes[key])) if key else 0
    recount_masks = sorted({mask & other_dims_mask for mask in masks})
    group_columns = ["rolled_up", *by]
    additive_columns = _get_additive_columns(measures)
    if key and "month_date" in by and not additive_columns:
        month_mask = bit_or("_months").alias("_months")
        packed = materialize(_pack_months(rows).groupBy(*by, "_member").agg(month_mask))
        members = _unpack_months(
            _roll_up_members(packed, by, recount_masks, [month_mask])
        )
    else:
        members = _roll_up_members(
            rows, by, recount_masks, [*map(_sum_measure, additive_columns)]
        )
    partial_aggregates = _finalize_pass(
        members, group_columns, measures
    ).withColumnRenamed("rolled_up", "_counted_as")
    matches_level = col("rolled_up").bitwiseAND(other_dims_mask) == col("_counted_as")
    return roll_up(partial_aggregates, by, masks).filter(matches_level)


def _pack_months(rows: DataFrame) -> DataFrame:
    """Shift ``month_date`` to the first January of its multi-year bucket, preserving the day.

    The month offset is stored as a bit in ``_months``, so one row can represent a member across
    all months in the bucket.
    """
    year_offset = pmod(year("month_date"), lit(_PACKED_YEARS))
    bucket_start = make_date(
        year("month_date") - year_offset, lit(1), dayofmonth("month_date")
    )
    month_offset = year_offset * 12 + month("month_date") - 1
    month_bit = call_function("shiftleft", lit(1).cast("long"), month_offset)
    return rows.withColumns({"month_date": bucket_start, "_months": month_bit})


def _unpack_months(packed: DataFrame) -> DataFrame:
    """Explode ``_months`` to one row per month. A missing or rolled-up month stays a single row."""
    month_mask = when(isnull("month_date"), 1).otherwise(col("_months"))
    exploded = packed.withColumn("_place", explode(lit([*range(12 * _PACKED_YEARS)])))
    active_months = exploded.filter(bit_get(month_mask, col("_place")) == 1)
    return active_months.withColumn("month_date", add_months("month_date", "_place"))


def _roll_up_members(
    rows: DataFrame, by: Sequence[str], masks: list[int], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Roll up finest-grain rows to one row per cell and member for each of the ascending ``masks``.

    Each level is aggregated from the nearest finer one to avoid duplicating the input per level.
    """
    levels = {0: rows.withColumn("rolled_up", lit(0))}
    for mask in filter(None, masks):
        source_mask = max(
            (finer_mask for finer_mask in levels if finer_mask & mask == finer_mask),
            key=int.bit_count,
        )
        rolled_up = roll_up(levels[source_mask], by, [mask])
        levels[mask] = _aggregate_or_distinct(
            rolled_up, ["rolled_up", *by, "_member"], agg_exprs
        )
    return union_by_name(levels[mask] for mask in masks)


def level_mask(by: Sequence[str], level: Collection[str]) -> int:
    """Return a bitmask of the ``by`` columns not in ``level``, like Spark's ``grouping_id``."""
    return sum(
        2**position for position, name in enumerate(reversed(by)) if name not in level
    )


def roll_up(rows: DataFrame, by: Sequence[str], masks: list[int]) -> DataFrame:
    """Repeat each row once per mask, storing the mask in ``rolled_up`` and nulling its columns."""
    masked_columns = {
        name: when(col("rolled_up").bitwiseAND(2**position) == 0, col(name))
        for position, name in enumerate(reversed(by))
    }
    return rows.withColumn("rolled_up", explode(lit(masks))).withColumns(masked_columns)
