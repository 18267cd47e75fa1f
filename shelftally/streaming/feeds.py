"""Streaming jobs that ingest the chains' raw feeds."""

import json
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit
from pyspark.sql.types import LongType

from shelftally.conform.feeds import Feed, directory_for
from shelftally.conform.geography import StoreLookups
from shelftally.functions.amounts import sum_amount
from shelftally.operators.stacking import union_by_name
from shelftally.schemas import AMOUNT_COLUMNS, COMBINED_COLUMNS, build_schema
from shelftally.sources import files
from shelftally.sources.deliveries import DeliveryTable, new_load_id
from shelftally.sources.layouts import FEED_LAYOUTS
from shelftally.streaming.job import StreamJob
from shelftally.streaming.sinks import AppendTable, RunningTotals

_PASSTHROUGH_COLUMNS = ("src_row", "received_at")


class FeedJob(StreamJob):
    """Base class for jobs over conformed stock lines. Lookups in ``lookup_dir`` are read once."""

    def __init__(
        self, spark: SparkSession, landing_dir: str, out_dir: str, lookup_dir: str
    ):
        super().__init__(spark, landing_dir, out_dir)
        self.lookup_dir = lookup_dir

    def prepare(self, *sources: DataFrame) -> DataFrame:
        def conform_feed(df: DataFrame, name: str) -> DataFrame:
            feed = Feed(df, FEED_LAYOUTS[name], self._directories[name])
            return (
                feed.lines(_PASSTHROUGH_COLUMNS)
                if self._is_placed_by_batch(name)
                else feed.conform(_PASSTHROUGH_COLUMNS)
            )

        return union_by_name(map(conform_feed, sources, self.inputs))

    def placed(self, batch_df: DataFrame) -> DataFrame:
        """Run geography joins that need a shuffle per micro-batch, where hot keys can be salted."""
        for name in filter(self._is_placed_by_batch, self.inputs):
            is_feed_row = col("account_name") == FEED_LAYOUTS[name].kind
            enriched_df = self._directories[name].locate(batch_df.filter(is_feed_row))
            batch_df = union_by_name([batch_df.filter(~is_feed_row), enriched_df])
        return batch_df

    @cached_property
    def _directories(self) -> dict[str, StoreLookups | None]:
        load_lookups = partial(directory_for, self.spark, self.lookup_dir)
        return {name: load_lookups(FEED_LAYOUTS[name]) for name in self.inputs}

    def _is_placed_by_batch(self, name: str) -> bool:
        lookups = self._directories[name]
        return lookups is not None and not all(
            lookup.is_small for lookup in lookups.prepare()
        )


class FeedDeliveries(FeedJob):
    """Upserts deliveries into the combined table, with corrections superseding earlier versions.

    A delivery may span micro-batches. One that arrives after its own correction has no effect.
    """

    name = "feed_deliveries"
    inputs = tuple(FEED_LAYOUTS)

    @property
    def table(self) -> DeliveryTable:
        """The combined table. Its writer is the query ID, as batch IDs start at 0 per checkpoint."""
        checkpoint_metadata = files.read_text_file(
            self.spark, f"{self.progress_dir}/metadata"
        )
        writer_id = json.loads(checkpoint_metadata or "{}").get("id", self.name)
        return DeliveryTable(self.spark, f"{self.out_dir}/deliveries", writer_id)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table, load_id = self.table, new_load_id()
        if table.own_loads().filter(col("batch") == batch_id).isEmpty():
            table.stage(self.placed(batch_df), load_id)
            table.commit(table.staged(load_id), load_id, batch_id)

    def result(self) -> DataFrame:
        """Return the current row counts and amount totals per chain, month and store."""
        group_keys = ["account_name", "report_month", "store_code", "received_at"]
        amount_sums = [sum_amount(name).alias(name) for name in AMOUNT_COLUMNS]
        return (
            self.table.read()
            .groupBy(*group_keys)
            .agg(count("*").alias("row_count"), *amount_sums)
        )


class StoreGeography(FeedJob):
    """Enriches incoming chain C rows with geography, writes them and counts them by location."""

    name = "store_geography"
    inputs = ("feed_c",)
    _PLACE = ("report_month", "received_at", "state", "city")
    _COUNTS = ("row_count", "rows_without_pincode")

    @property
    def lines(self) -> AppendTable:
        """The table of stock lines enriched with geography."""
        schema = build_schema(*_PASSTHROUGH_COLUMNS, *COMBINED_COLUMNS)
        return AppendTable(self.spark, f"{self.out_dir}/lines", schema)

    @property
    def store_counts(self) -> RunningTotals:
        """Running counts at store grain, which keep distinct store counts exact across batches."""
        keys = (*self._PLACE, "store_code")
        schema = build_schema(*keys, *self._COUNTS, rows_without_pincode=LongType())
        path = f"{self.out_dir}/store_counts"
        return RunningTotals(
            self.spark, path, schema, keys, self._COUNTS, ["report_month"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        appended_df = self.lines.append(self.placed(batch_df), batch_id)
        increments = {
            "row_count": lit(1),
            "rows_without_pincode": isnull("pincode").cast("int"),
        }
        self.store_counts.add(appended_df.withColumns(increments), batch_id)

    def result(self) -> DataFrame:
        """Count rows, rows without a pincode and distinct stores per delivery, state and city."""
        sums = [F.sum(name).alias(name) for name in self._COUNTS]
        distinct_stores = count("*").alias("distinct_stores")
        return (
            self.store_counts.read().groupBy(*self._PLACE).agg(*sums, distinct_stores)
        )
