"""Conform each chain's raw sheet rows to the combined schema."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelftally.conform.geography import StoreLookups
from shelftally.functions.amounts import line_unit_cost, round_amount
from shelftally.functions.text import fill_default
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.operators.stacking import union_by_name
from shelftally.schemas import AMOUNT_COLUMNS, DELIVERY_KEY, TEXT_COLUMNS
from shelftally.sources.layouts import FEED_LAYOUTS, Field, SheetLayout
from shelftally.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    """One chain's raw rows, with their sheet layout and optional store lookups.

    The rows contain ``report_month`` and either the arrays ``sheet_header`` and ``cells`` or one
    column per header. Conforming a layout without geography columns requires the store lookups
    in ``directory``.
    """

    rows: DataFrame
    layout: SheetLayout
    directory: StoreLookups | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, table: str) -> Self:
        """Read one feed and its lookups from an input directory."""
        layout = FEED_LAYOUTS[table]
        raw_df = read_table(spark, data_dir, table)
        return cls(raw_df, layout, directory_for(spark, data_dir, layout))

    def tagged(self) -> DataFrame:
        """Return the raw rows with an ``account_name`` column added."""
        return self.rows.withColumn("account_name", lit(self.layout.kind))

    def cells(self, names: Collection[str], keep_cols: Sequence[str] = ()) -> DataFrame:
        """Select ``keep_cols``, followed by the raw text of the target columns in ``names``."""
        get_cell = (
            Field.positional_cell if "cells" in self.rows.columns else Field.named_cell
        )
        fields = self.layout.fields
        return self.tagged().select(
            *keep_cols, *(get_cell(fields[name]).alias(name) for name in names)
        )

    def cleaned(
        self, names: Collection[str], keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Clean the output of :meth:`cells` and fill in defaults. Amounts are not yet rounded."""
        return self._clean(self.cells(names, keep_cols), names)

    def distinct(self, *names: str) -> DataFrame:
        """Return distinct cleaned values with their ``row_count``, cleaning each raw value once."""
        counts_df = self._clean(self.cells(names).groupBy(*names).count(), names)
        return counts_df.groupBy(*names).agg(F.sum("count").alias("row_count"))

    def _clean(self, df: DataFrame, names: Collection[str]) -> DataFrame:
        fields = self.layout.fields
        return df.withColumns(
            {
                name: fill_default(fields[name].clean(col(name)), fields[name].default)
                for name in names
            }
        )

    def lines(self, keep_cols: Sequence[str] = ("src_row",)) -> DataFrame:
        """Map each raw row to ``keep_cols`` plus the combined schema, without geography lookups.

        Text columns missing from the feed default to null, and missing amount columns to 0.
        """
        cleaned_df = self.cleaned(
            self.layout.fields, [*keep_cols, "report_month", "account_name"]
        )
        defaults = {
            **dict.fromkeys(TEXT_COLUMNS, lit(None).cast("string")),
            **dict.fromkeys(AMOUNT_COLUMNS, lit(0)),
        }
        unit_cost = line_unit_cost(col("stock_cost_value"), col("stock_qty"))
        return cleaned_df.withColumns(
            {
                name: default
                for name, default in defaults.items()
                if name not in cleaned_df.columns
            }
        ).select(
            *keep_cols,
            *TEXT_COLUMNS,
            *(round_amount(name).alias(name) for name in AMOUNT_COLUMNS),
            unit_cost.alias("unit_cost"),
        )

    def conform(self, keep_cols: Sequence[str] = ("src_row",)) -> DataFrame:
        """Conform the rows to the combined schema, looking up geography if the sheet has none."""
        if not self.layout.needs_geography:
            return self.lines(keep_cols)
        if self.directory is None:
            raise ValueError(
                f"{self.layout.kind} sends no places and needs a store directory"
            )
        return self.directory.locate(self.lines(keep_cols))


def directory_for(
    spark: SparkSession, data_dir: str, layout: SheetLayout
) -> StoreLookups | None:
    """Read a chain's store lookups, or return None if its layout doesn't need them."""
    return (
        StoreLookups.read(spark, data_dir, layout.kind)
        if layout.needs_geography
        else None
    )


def read_feeds(spark: SparkSession, data_dir: str) -> list[Feed]:
    """Read every chain's feed from an input directory."""
    return [Feed.read(spark, data_dir, table) for table in FEED_LAYOUTS]


def list_deliveries(feeds: Iterable[Feed]) -> DataFrame:
    """Return one row per delivery, with its ``row_count``."""
    keys_df = union_by_name(feed.tagged().select(*DELIVERY_KEY) for feed in feeds)
    return keys_df.groupBy(*DELIVERY_KEY).agg(count("*").alias("row_count"))


def combine_latest(feeds: Sequence[Feed]) -> DataFrame:
    """Conform and union the latest delivery for each chain and month label.

    Superseded rows are filtered out before cleaning.
    """
    latest_df = (
        list_deliveries(feeds)
        .groupBy("account_name", "report_month")
        .agg(F.max("received_at").alias("received_at"))
    )
    latest_lookup = Lookup.measure(latest_df, DELIVERY_KEY, "left_semi")
    return union_by_name(
        replace(feed, rows=join_lookups(feed.tagged(), latest_lookup)).conform()
        for feed in feeds
    )
