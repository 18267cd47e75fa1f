"""Streaming jobs over combined stock lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, date_add, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from shelftally.errors import ReconciliationError
from shelftally.functions.amounts import or_zero, sum_amount_or_zero
from shelftally.functions.months import parse_report_month
from shelftally.measures.catalog import with_formulas
from shelftally.model.lines import (
    FACT_GRAIN,
    filter_clean_rows,
    is_clean,
    is_quarantined,
    is_rejected,
    with_unit_cost,
)
from shelftally.model.month_labels import MonthLabels
from shelftally.operators.stacking import union_by_name
from shelftally.schemas import (
    AMOUNT_COLUMNS,
    INPUT_SCHEMAS,
    AGGREGATED_TYPES,
    TOTAL_TYPE,
    build_schema,
)
from shelftally.session import temporary_setting
from shelftally.sources import files
from shelftally.sources.partitioned import MONTH_AND_ACCOUNT, PartitionedTable
from shelftally.streaming.job import StreamJob
from shelftally.streaming.sinks import AppendTable, RunningTotals, open_bucketed_table
from shelftally.workspace import run_concurrently

# A line is late if it arrives after this day of the month following its report month.
DUE_DAY = 10


class FactUpsert(StreamJob):
    """Upserts into the monthly fact table, adding late-arriving lines to the existing totals."""

    name = "fact_upsert"
    columns = (*FACT_GRAIN, *AMOUNT_COLUMNS)

    @property
    def fact(self) -> RunningTotals:
        """The fact table, partitioned by month and chain."""
        return RunningTotals(
            self.spark,
            f"{self.out_dir}/fact",
            build_schema(*FACT_GRAIN, *AGGREGATED_TYPES, **AGGREGATED_TYPES),
            keys=FACT_GRAIN,
            sums=AMOUNT_COLUMNS,
            partition_keys=MONTH_AND_ACCOUNT,
            spread_by=["store_code"],
            derive=with_unit_cost,
        )

    def prepare(self, *sources: DataFrame) -> DataFrame:
        return filter_clean_rows(sources[0])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fact.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Read the fact table."""
        return self.fact.read()


class DeadStock(StreamJob):
    """Maintains each month's dead-stock list, removing entries invalidated by late-arriving lines.

    Each line is added twice: to its own month, and to the next month as the prior-month amount.
    The flag can then be computed from a single stored row.
    """

    name = "dead_stock"
    columns = (
        "report_month",
        "store_code",
        "product_code",
        "stock_qty",
        "stock_cost_value",
    )
    _KEYS = ("month_date", "store_code", "product_code")
    _SUMS = ("total_qty", "total_cost", "prior_month_qty", "prior_month_value")

    @property
    def positions(self) -> RunningTotals:
        """The amounts and dead-stock flag per store and product, partitioned by month."""
        columns = (*self._KEYS, *self._SUMS, "dead_stock_flag")
        return RunningTotals(
            self.spark,
            f"{self.out_dir}/positions",
            build_schema(*columns, **dict.fromkeys(self._SUMS, TOTAL_TYPE)),
            keys=self._KEYS,
            sums=self._SUMS,
            partition_keys=["month_date"],
            spread_by=["store_code"],
            derive=partial(with_formulas, names=["dead_stock_flag"]),
        )

    @property
    def dead_list(self) -> PartitionedTable:
        """The store-product pairs flagged as dead stock, for each month with reported stock."""
        schema = build_schema(
            *self._KEYS, *self._SUMS[:3], **dict.fromkeys(self._SUMS, TOTAL_TYPE)
        )
        return open_bucketed_table(
            self.spark, f"{self.out_dir}/dead_stock", schema, ["month_date"]
        )

    def prepare(self, *sources: DataFrame) -> DataFrame:
        return filter_clean_rows(sources[0])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        labels = MonthLabels(batch_df)
        dated_df = labels.dated(batch_df, labels.months)
        current_month_df = dated_df.withColumnsRenamed(
            {"stock_qty": "total_qty", "stock_cost_value": "total_cost"}
        )
        next_month_df = dated_df.withColumnsRenamed(
            {"stock_qty": "prior_month_qty", "stock_cost_value": "prior_month_value"}
        ).withColumn("month_date", add_months("month_date", 1))
        affected_buckets = self.positions.add(
            union_by_name([current_month_df, next_month_df]), batch_id
        )
        self._update_list(
            affected_buckets, {month.isoformat() for month in labels.months}
        )

    def result(self) -> DataFrame:
        """Read the dead-stock list."""
        return self.dead_list.read().drop("bucket")

    def _update_list(
        self, affected_buckets: list[str], reported_months: set[str]
    ) -> None:
        """Write a month in full when first reported; afterwards rewrite only affected buckets."""
        marker_dir = f"{self.dead_list.path}.work"
        written_months = set(files.list_names(self.spark, marker_dir))
        stale_buckets = [
            bucket
            for bucket in affected_buckets
            if bucket.partition("/")[0] in written_months
        ]
        positions_df = union_by_name(
            map(
                self.positions.read_buckets,
                (stale_buckets, reported_months - written_months),
            )
        )
        self.dead_list.replace_partitions(
            positions_df.filter(col("dead_stock_flag") == "Dead"), stale_buckets
        )
        for month in reported_months - written_months:
            files.create_marker(self.spark, f"{marker_dir}/{month}")


class QuarantineSplit(StreamJob):
    """Routes each line to exactly one of the tables ``clean``, ``quarantine`` and ``rejected``."""

    name = "quarantine_split"
    _ROUTES = (
        ("clean", is_clean),
        ("quarantine", is_quarantined),
        ("rejected", is_rejected),
    )

    def table(self, destination: str) -> AppendTable:
        """Return the output table for ``destination``."""
        schema = INPUT_SCHEMAS["stock_history"]
        return AppendTable(self.spark, f"{self.out_dir}/{destination}", schema)

    def prepare(self, *sources: DataFrame) -> DataFrame:
        return sources[0]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch, and raise if the output row count or cost differs from the input."""
        control_totals = (
            count("*").alias("rows"),
            sum_amount_or_zero("stock_cost_value").alias("cost"),
        )
        input_totals, *written_dfs = run_concurrently(
            self.spark,
            batch_df.agg(*control_totals).first,
            *(
                partial(
                    self.table(destination).append,
                    batch_df.filter(predicate()),
                    batch_id,
                )
                for destination, predicate in self._ROUTES
            ),
        )
        output_totals = union_by_name(written_dfs).agg(*control_totals).first()
        if output_totals != input_totals:
            raise ReconciliationError(
                f"Batch {batch_id} read {input_totals} but stored {output_totals}"
            )

    def result(self) -> DataFrame:
        """Return the row count and total cost per destination, month and chain."""
        lines_df = union_by_name(
            self.table(destination).read().withColumn("destination", lit(destination))
            for destination, _ in self._ROUTES
        )
        return lines_df.groupBy("destination", "report_month", "account_name").agg(
            count("*").alias("row_count"),
            sum_amount_or_zero("stock_cost_value").alias("total_cost"),
        )


class ArrivalCounts(StreamJob):
    """Counts incoming, negative and late lines per day and chain.

    The state is one row per day, chain and month label, small enough for a streaming aggregation.
    """

    name = "arrival_counts"
    columns = (
        "loaded_at",
        "account_name",
        "report_month",
        "stock_qty",
        "stock_cost_value",
    )
    output_mode = "complete"
    _DAY = ("load_date", "account_name")
    _STATE_PARTITIONS = 4

    @property
    def arrivals(self) -> PartitionedTable:
        """The arrival counts table, partitioned by chain."""
        count_types = dict.fromkeys(
            ("row_count", "negative_rows", "late_rows"), LongType()
        )
        schema = build_schema(
            *self._DAY,
            *count_types,
            "total_cost",
            **count_types,
            load_date=DateType(),
            total_cost=TOTAL_TYPE,
        )
        return PartitionedTable(
            self.spark, f"{self.out_dir}/arrivals", schema, ["account_name"]
        )

    def start(self, **trigger: object) -> StreamingQuery:
        # A stream keeps its initial shuffle partition count and writes a state file per partition
        # in every batch. The session default is sized for stock lines, not this small state.
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", self._STATE_PARTITIONS
        ):
            return super().start(**trigger)

    def prepare(self, *sources: DataFrame) -> DataFrame:
        dated_df = sources[0].withColumn("load_date", col("loaded_at").cast("date"))
        return dated_df.groupBy(*self._DAY, "report_month").agg(
            count("*").alias("row_count"),
            count_if(is_quarantined()).alias("negative_rows"),
            sum_amount_or_zero("stock_cost_value").alias("total_cost"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        due_date = date_add(
            add_months(parse_report_month("report_month"), 1), DUE_DAY - 1
        )
        late_rows = when(col("load_date") > due_date, col("row_count"))
        counts_df = batch_df.groupBy(*self._DAY).agg(
            F.sum("row_count").alias("row_count"),
            F.sum("negative_rows").alias("negative_rows"),
            or_zero(F.sum(late_rows)).alias("late_rows"),
            sum_amount_or_zero("total_cost").alias("total_cost"),
        )
        self.arrivals.replace_partitions(counts_df.repartition("account_name"))

    def result(self) -> DataFrame:
        """Read the arrival counts table."""
        return self.arrivals.read()
