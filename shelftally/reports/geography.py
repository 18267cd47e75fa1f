"""Geography page reports: stock by location and store-level drill-through."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shelftally.measures.aggregates import get_required_columns
from shelftally.measures.catalog import SIZE_MEASURES
from shelftally.measures.evaluate import evaluate
from shelftally.measures.hierarchies import rollup
from shelftally.model.selection import NO_SLICERS, Slicers
from shelftally.model.star import StarModel


def geography_rollup(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Roll up stock by state, city and store name, with subtotals and a grand total."""
    return rollup(model, SIZE_MEASURES, ["state", "city", "store_name"], slicers)


def value_by_geography(model: StarModel, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return stock value per state and city."""
    return evaluate(model, ["total_cost"], ["state", "city"], slicers)


def store_drill_through(
    model: StarModel,
    slicers: Slicers = NO_SLICERS,
    place: tuple[str, str] | None = None,
) -> DataFrame:
    """Return the stores in a ``(state, city)``, defaulting to the one with the highest stock value."""
    attributes = ["store_name", "account_name", "state", "city"]
    measures = ["total_cost", "total_mrp", "total_qty", "distinct_skus"]
    if place is None:
        model.prepare([*attributes, *slicers, *get_required_columns(measures)])
        locations_df = (
            value_by_geography(model, slicers)
            .dropna(subset=["state", "city"])
            .fillna(0)
        )
        place = (
            locations_df.orderBy(desc("total_cost"), "state", "city")
            .drop("total_cost")
            .first()
        )
    filter_values = [[name] for name in place] if place else [[], []]
    location_slicers = {**slicers, **dict(zip(("state", "city"), filter_values))}
    return evaluate(model, measures, ["store_code", *attributes], location_slicers)
