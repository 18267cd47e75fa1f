"""Measure catalog: each measure's description, dependencies and, if derived, its formula."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, signum, when

from shelftally.functions.amounts import (
    difference,
    format_crore,
    in_crore,
    or_zero,
    safe_divide,
)

# Inclusive upper bound on cumulative value share for each class. All other products are class C.
ABC_LIMITS = {"A": Decimal("0.80"), "B": Decimal("0.95")}
TRAILING_MONTHS = 3


@dataclass(frozen=True)
class Measure:
    """A measure definition. ``formula`` takes the columns named by ``needs``, in that order."""

    meaning: str
    needs: tuple[str, ...] = ()
    formula: Callable[..., Column] | None = None


def _dead_stock_flag_expr(
    qty: Column, prior_qty: Column, prior_value: Column
) -> Column:
    return when(
        prior_value.isNotNull() & (or_zero(qty) == prior_qty), "Dead"
    ).otherwise("Moving")


def _pct_vs_average_expr(
    value: Column, earlier_total: Column, months: Column
) -> Column:
    # Decimal subtraction makes the result exactly 0 when the value equals the mean.
    return safe_divide(
        or_zero(value) * months.cast("decimal(3,0)") - earlier_total, earlier_total
    )


def _abc_class_expr(running: Column, whole: Column) -> Column:
    # Decimal comparison keeps a product that is exactly on a boundary in the higher class.
    class_exprs = [
        when((whole != 0) & (signum(running - whole * limit) != signum(whole)), label)
        for label, limit in ABC_LIMITS.items()
    ]
    return coalesce(*class_exprs, lit("C"))


# Topologically ordered: each measure must come after its dependencies.
MEASURES = {
    "total_cost": Measure("Stock value at cost. Several months add up."),
    "total_mrp": Measure("Stock value at maximum retail price."),
    "total_qty": Measure("Stock quantity."),
    "total_cost_crore": Measure(
        "Stock value at cost, in crore.", ("total_cost",), in_crore
    ),
    "crore_label": Measure(
        "Stock value as text: 1,234.50 Cr.", ("total_cost",), format_crore
    ),
    "distinct_skus": Measure("Products listed, with or without stock."),
    "distinct_stores": Measure("Stores reporting, with or without stock."),
    "avg_value_per_store": Measure(
        "Stock value per reporting store.",
        ("total_cost", "distinct_stores"),
        safe_divide,
    ),
    "prior_month_value": Measure(
        "Stock value one calendar month earlier.", ("total_cost",)
    ),
    "prior_month_qty": Measure("Quantity one calendar month earlier.", ("total_qty",)),
    "mom_delta_value": Measure(
        "Change in value since the prior month, a missing side being 0.",
        ("total_cost", "prior_month_value"),
        difference,
    ),
    "mom_delta_pct": Measure(
        "Change in value as a fraction: null for new stock, -1 for vanished stock.",
        ("mom_delta_value", "prior_month_value"),
        safe_divide,
    ),
    "dead_stock_flag": Measure(
        "Dead if the prior month had a value and the same quantity, else Moving.",
        ("total_qty", "prior_month_qty", "prior_month_value"),
        _dead_stock_flag_expr,
    ),
    "l3m_total_value": Measure(
        "Stock value summed over the three months before.", ("total_cost",)
    ),
    "months_averaged": Measure(
        "How many of the three months before have a value.", ("total_cost",)
    ),
    "l3m_avg_value": Measure(
        "Mean stock value of the three months before. Missing months are skipped.",
        ("l3m_total_value", "months_averaged"),
        safe_divide,
    ),
    "current_vs_l3m_pct": Measure(
        "How far stock value lies above its three-month mean, as a fraction.",
        ("total_cost", "l3m_total_value", "months_averaged"),
        _pct_vs_average_expr,
    ),
    "rank_by_value": Measure(
        "The product's rank by value. Ties share it.", ("total_cost",)
    ),
    "cumulative_value": Measure(
        "Value of all products worth at least as much.", ("total_cost",)
    ),
    "ranked_value": Measure(
        "Value of all products that it is ranked among.", ("total_cost",)
    ),
    "cumulative_value_pct": Measure(
        "Cumulative value over ranked value.",
        ("cumulative_value", "ranked_value"),
        safe_divide,
    ),
    "abc_class": Measure(
        "A up to 80% of cumulative value, B up to 95%, else C.",
        ("cumulative_value", "ranked_value"),
        _abc_class_expr,
    ),
    "selection_value": Measure(
        "Value of all selected stores and products in the row's period."
    ),
    "value_pct_of_total": Measure(
        "Stock value over selection value.",
        ("total_cost", "selection_value"),
        safe_divide,
    ),
    "store_universe": Measure(
        "Stores known in any month. Only store columns narrow it."
    ),
    "stores_with_inventory": Measure("Stores holding a quantity above zero."),
    "store_coverage_pct": Measure(
        "Stores with inventory over the store universe.",
        ("stores_with_inventory", "store_universe"),
        safe_divide,
    ),
    "fact_rows": Measure("Rows of the fact table."),
    "rows_null_pincode": Measure("Fact rows whose store has no pincode."),
    "rows_unmapped_category": Measure("Fact rows whose product has no therapy area."),
    "quarantined_rows": Measure("Negative lines. Dimensions don't filter them."),
    "quarantined_value": Measure("Signed cost of the negative lines."),
    "value_if_filtered": Measure(
        "Quarantined value, if the quarantine itself is filtered."
    ),
}

# Measures that reports show together.
SIZE_MEASURES = ("total_cost", "total_qty", "distinct_skus", "distinct_stores")
MOVEMENT_MEASURES = (
    "total_cost",
    "prior_month_value",
    "mom_delta_value",
    "mom_delta_pct",
)
TRAILING_MEASURES = (
    "total_cost",
    "l3m_avg_value",
    "months_averaged",
    "current_vs_l3m_pct",
)
COVERAGE_MEASURES = ("store_universe", "stores_with_inventory", "store_coverage_pct")
PARETO_MEASURES = ("total_cost", "rank_by_value", "cumulative_value_pct", "abc_class")


def resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the named measures and their transitive dependencies in topological order."""
    required_measures = set(names)
    for name in reversed(MEASURES):
        if name in required_measures:
            required_measures.update(MEASURES[name].needs)
    return [name for name in MEASURES if name in required_measures]


def with_formulas(cells: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a column for each named measure that is derived from other columns of the same row."""
    for name in names:
        measure = MEASURES[name]
        if measure.formula:
            cells = cells.withColumn(name, measure.formula(*map(col, measure.needs)))
    return cells
