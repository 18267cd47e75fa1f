"""Two small summaries that feed every model table except the fact and quarantine tables.

Summaries of disjoint lines can be unioned, so one month can be refreshed without reading the rest.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from shelftally.model.dimensions import (
    STORE_ATTRIBUTES,
    summarise_products,
    summarise_stores,
)
from shelftally.model.lines import filter_clean_rows, is_clean


class Summaries(NamedTuple):
    """All lines aggregated by store, and clean lines by product. ``_lines`` is the line count.

    Clean, negative and null-quantity lines are aggregated separately, so summary rows can still be
    classified by quantity.
    """

    stores: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, by: Sequence[str] = ()) -> Self:
        """Summarise lines, using ``by`` as additional grouping columns."""
        flagged = lines.withColumn("_is_clean", is_clean())
        group_columns = ["store_code", *STORE_ATTRIBUTES, *by, "_is_clean"]
        store_summary = summarise_stores(
            flagged, group_columns, ["stock_qty", "stock_cost_value"]
        )
        return cls(
            store_summary.drop("_is_clean"),
            summarise_products(filter_clean_rows(lines), by),
        )
