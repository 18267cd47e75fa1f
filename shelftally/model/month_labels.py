"""Parse the month labels of stock lines and build the date dimension."""

import json
from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    dense_rank,
    from_json,
    lit,
    try_element_at,
    when,
)

from shelftally.functions.months import DATE_ATTRIBUTES, in_months, parse_report_month

# Maximum number of distinct labels to inline in query plans as literals.
MAX_LISTED_LABELS = 256


class MonthLabels:
    """The distinct ``report_month`` labels of a table, loaded lazily.

    Collecting them lets month filters apply to the raw label, so predicate pushdown can skip
    Parquet row groups. A table with too many labels to collect is parsed row by row instead.
    """

    def __init__(self, lines: DataFrame):
        labels = lines.select("report_month").distinct()
        self._parsed = labels.withColumn(
            "month_date", parse_report_month("report_month")
        )

    @cached_property
    def months(self) -> list[date]:
        """The distinct parsed months, sorted. Their number is bounded by the calendar."""
        if self._month_of is not None:
            return sorted(set(self._month_of.values()))
        return get_distinct_months(self._parsed)

    def dated(self, rows: DataFrame, months: Collection[date]) -> DataFrame:
        """Filter ``rows`` to the given ``months`` and add ``month_date``."""
        if self._month_of is None:
            return with_month(rows).filter(in_months(months))
        month_by_label = {
            label: month for label, month in self._month_of.items() if month in months
        }
        rows = rows.filter(col("report_month").isin(list(month_by_label)))
        lookup = from_json(
            lit(json.dumps(month_by_label, default=str)), "map<string, date>"
        )
        return rows.withColumn(
            "month_date", try_element_at(lookup, col("report_month"))
        )

    def dimension(self) -> DataFrame:
        """Build one row per label, with its date attributes and chronological rank."""
        is_valid = col("month_date").isNotNull()
        # Valid labels are few and share one window partition. Each invalid label gets its own.
        window = Window.partitionBy(when(~is_valid, col("report_month")))
        position = dense_rank().over(window.orderBy("month_date"))
        enriched = with_date_attributes(self._parsed)
        return enriched.withColumn("month_position", when(is_valid, position))

    @cached_property
    def _month_of(self) -> dict[str, date] | None:
        collected_labels = self._parsed.take(MAX_LISTED_LABELS + 1)
        if len(collected_labels) > MAX_LISTED_LABELS:
            return None
        return {label: month for label, month in collected_labels if month is not None}


def label_rank(lines: DataFrame) -> Column:
    """Return the month label's 1-based lexicographic rank.

    Nulls and labels beyond ``MAX_LISTED_LABELS`` share the last rank.
    """
    labels = lines.select("report_month").dropna().distinct().orderBy("report_month")
    collected_labels = [label for (label,) in labels.take(MAX_LISTED_LABELS)]
    position = array_position(
        lit(collected_labels).cast("array<string>"), col("report_month")
    )
    return when(position > 0, position).otherwise(len(collected_labels) + 1)


def with_month(rows: DataFrame) -> DataFrame:
    """Add ``month_date``, which is null if the label cannot be parsed."""
    return rows.withColumn("month_date", parse_report_month("report_month"))


def get_distinct_months(rows: DataFrame) -> list[date]:
    """Return the distinct non-null ``month_date`` values, sorted."""
    return sorted(
        month for (month,) in rows.select("month_date").distinct().collect() if month
    )


def with_date_attributes(
    rows: DataFrame, names: Collection[str] = DATE_ATTRIBUTES
) -> DataFrame:
    """Add any date attributes listed in ``names``. Computing them is cheaper than a join."""
    date_exprs = {
        name: build_expr("month_date")
        for name, build_expr in DATE_ATTRIBUTES.items()
        if name in names
    }
    return rows.withColumns(date_exprs) if date_exprs else rows
