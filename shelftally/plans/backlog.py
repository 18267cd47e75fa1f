"""Load a backlog of deliveries in batches, so that an interrupted run can be resumed safely."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from shelftally.conform.feeds import list_deliveries, read_feeds
from shelftally.functions.amounts import or_zero, sum_amount
from shelftally.operators.lookups import null_safe_join
from shelftally.operators.stacking import union_by_name
from shelftally.schemas import DELIVERY_KEY
from shelftally.sources.deliveries import DeliveryTable, new_load_id
from shelftally.workspace import materialize, new_scratch_path

# Commit batch size. Larger batches run fewer jobs; smaller ones redo less work after a failure.
DELIVERIES_PER_LOAD = 50


@dataclass(frozen=True)
class Load:
    """A batch of deliveries that has been staged but not yet committed."""

    load_id: int
    deliveries: DataFrame


class BacklogLoader:
    """Loads the deliveries in an input directory. All progress is tracked in the table's ledger."""

    def __init__(self, spark: SparkSession, data_dir: str, table_dir: str):
        feeds = read_feeds(spark, data_dir)
        self._deliveries = materialize(list_deliveries(feeds))
        self._lines = union_by_name(
            feed.conform(["src_row", "received_at"]) for feed in feeds
        )
        self.table = DeliveryTable(spark, table_dir)

    def pending(self) -> DataFrame:
        """Return the deliveries that have not been committed by any run."""
        return null_safe_join(
            self._deliveries, self.table.own_loads(), DELIVERY_KEY, "left_anti"
        )

    def begin(self, count: int = DELIVERIES_PER_LOAD) -> Load:
        """Conform and stage the oldest ``count`` pending deliveries, not yet visible to readers."""
        oldest_pending = (
            self.pending()
            .orderBy("received_at", "account_name", "report_month")
            .limit(count)
        )
        load = Load(new_load_id(), materialize(oldest_pending))
        # Literal timestamps allow predicate pushdown, so the scans skip all other deliveries.
        timestamp_rows = load.deliveries.select(
            col("received_at").cast("string")
        ).collect()
        timestamps = [lit(value).cast("timestamp_ntz") for (value,) in timestamp_rows]
        candidate_lines = self._lines.filter(col("received_at").isin(timestamps))
        broadcast_deliveries = broadcast(load.deliveries)
        self.table.stage(
            null_safe_join(
                candidate_lines, broadcast_deliveries, DELIVERY_KEY, "left_semi"
            ),
            load.load_id,
        )
        return load

    def load(
        self, limit: int | None = None, batch_size: int = DELIVERIES_PER_LOAD
    ) -> None:
        """Load and commit pending deliveries in the order received, up to ``limit`` if given."""
        num_pending = self.pending().count()
        num_to_load = num_pending if limit is None else min(num_pending, limit)
        for num_loaded in range(0, num_to_load, batch_size):
            load = self.begin(min(batch_size, num_to_load - num_loaded))
            self.table.commit(load.deliveries, load.load_id)

    def report(self) -> DataFrame:
        """Return the delivered row count, stored row count and stored cost for each delivery."""
        stored_totals = (
            self.table.read()
            .groupBy(*DELIVERY_KEY)
            .agg(
                F.count("*").alias("stored_rows"),
                sum_amount("stock_cost_value").alias("stored_cost"),
            )
        )
        current_load_counts = self.table.current_loads().groupBy(*DELIVERY_KEY).count()
        delivery_status = null_safe_join(
            self._deliveries, current_load_counts, DELIVERY_KEY
        )
        return null_safe_join(delivery_status, stored_totals, DELIVERY_KEY).select(
            *DELIVERY_KEY,
            col("row_count").alias("delivered_rows"),
            col("count").isNotNull().alias("is_current"),
            or_zero("stored_rows").alias("stored_rows"),
            or_zero("stored_cost").alias("stored_cost"),
        )


def load_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pending deliveries into ``<out_dir>/deliveries`` and report on every delivery."""
    loader = BacklogLoader(
        spark, data_dir, f"{out_dir or new_scratch_path(spark, 'backlog')}/deliveries"
    )
    loader.load()
    return loader.report()


def resume_interrupted_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a crash halfway through a backlog, leaving one delivery uncommitted, then resume.

    The report matches that of an uninterrupted :func:`load_backlog`.
    """
    out_dir = out_dir or new_scratch_path(spark, "backlog")
    interrupted_loader = BacklogLoader(spark, data_dir, f"{out_dir}/deliveries")
    interrupted_loader.load(limit=interrupted_loader.pending().count() // 2)
    interrupted_loader.begin(1)
    return load_backlog(spark, data_dir, out_dir)
