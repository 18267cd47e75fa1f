"""Apply slicer filters and join requested dimension columns."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from shelftally.functions.months import DATE_ATTRIBUTES, month_array
from shelftally.model.lines import sum_amounts
from shelftally.model.month_labels import get_distinct_months, with_date_attributes
from shelftally.model.star import StarModel
from shelftally.operators.lookups import (
    Lookup,
    join_lookups,
    null_safe_join,
    aggregate_and_join_lookups,
)
from shelftally.operators.stacking import create_single_row_df
from shelftally.workspace import run_concurrently

DATE_COLUMNS = ("month_date", *DATE_ATTRIBUTES)

# The selected values of each filtered column. ``None`` matches null in a store or product column.
Slicers = Mapping[str, Collection]
NO_SLICERS: Slicers = {}


def apply_slicers(df: DataFrame, slicers: Slicers) -> DataFrame:
    """Filter to rows matching every slicer, ignoring slicers on columns missing from ``df``."""
    for name, values in slicers.items():
        if name in df.columns:
            is_selected = col(name).isin(
                [value for value in values if value is not None]
            )
            df = df.filter(
                is_selected | col(name).isNull() if None in values else is_selected
            )
    return df


def get_selected_months(model: StarModel, slicers: Slicers) -> list[date] | None:
    """Return the model's months that match the slicers, or ``None`` if there is no date slicer."""
    filter_columns = [name for name in DATE_COLUMNS if name in slicers]
    if not filter_columns:
        return None
    if filter_columns == ["month_date"]:
        selected_months = {str(month) for month in slicers["month_date"]}
        return [month for month in model.months if str(month) in selected_months]
    calendar = create_single_row_df(model.spark).select(
        explode(month_array(model.months)).alias("month_date")
    )
    return get_distinct_months(
        apply_slicers(with_date_attributes(calendar, filter_columns), slicers)
    )


def drop_date_slicers(slicers: Slicers) -> Slicers:
    """Return the slicers without those on date columns."""
    return {
        name: values for name, values in slicers.items() if name not in DATE_COLUMNS
    }


def get_latest_month(model: StarModel, slicers: Slicers) -> list[date]:
    """Return the latest selected month in a list, or an empty list if no month matches."""
    months = get_selected_months(model, slicers)
    return (model.months if months is None else months)[-1:]


class Selection:
    """The stores and products that match the slicers, with the dimension ``columns`` to output."""

    def __init__(
        self, model: StarModel, columns: Collection[str], slicers: Slicers = NO_SLICERS
    ):
        self._model = model
        self._columns = columns
        self._slicers = slicers
        required_columns = {*columns, *slicers}
        # Map the join key of each referenced dimension to the attributes required from it.
        self.keys = {
            key: [name for name in attributes if name in required_columns]
            for key, attributes in model.attributes.items()
            if required_columns & {key, *attributes}
        }

    def members(self, key: str) -> DataFrame:
        """Return the rows of one dimension that match the slicers."""
        filtered = apply_slicers(
            self._model.dimension(key, self.keys[key]), self._slicers
        )
        return filtered.drop(
            *(name for name in self.keys[key] if name not in self._columns)
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Filter a DataFrame of any grain to the selection and join the dimension columns."""
        return join_lookups(self._with_chosen_keys(df), *self._lookups)

    def describe_merged(self, lines: DataFrame, grain: Sequence[str]) -> DataFrame:
        """Filter and join like :meth:`describe`, also summing amounts per ``grain``."""
        return aggregate_and_join_lookups(
            self._with_chosen_keys(lines), grain, sum_amounts, *self._lookups
        )

    def describe_totals(self, totals: DataFrame) -> DataFrame:
        """Filter and join like :meth:`describe`, for input with too few rows per key to skew."""
        totals = self._with_chosen_keys(totals)
        for key, join_type in self._join_types().items():
            totals = null_safe_join(totals, self.members(key), [key], join_type)
        return totals

    def _with_chosen_keys(self, df: DataFrame) -> DataFrame:
        key_slicers = {
            key: values for key, values in self._slicers.items() if key in self.keys
        }
        return apply_slicers(df, key_slicers)

    def _join_types(self) -> dict[str, str]:
        return {
            key: "left" if self._slicers.keys().isdisjoint(attributes) else "inner"
            for key, attributes in self.keys.items()
            if attributes
        }

    @cached_property
    def _lookups(self) -> list[Lookup]:
        jobs = [
            partial(Lookup.measure, self.members(key), [key], join_type)
            for key, join_type in self._join_types().items()
        ]
        return run_concurrently(self._model.spark, *jobs)


def describe(model: StarModel, df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Join store and product ``columns`` onto a DataFrame that has the dimension keys."""
    return Selection(model, columns).describe(df)
