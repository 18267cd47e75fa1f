"""A combined table that tolerates interrupted loads by tracking commits in a ledger."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import LongType

from shelftally.operators.lookups import Lookup, join_lookups, null_safe_join
from shelftally.operators.stacking import align_to_schema
from shelftally.schemas import COMBINED_COLUMNS, DELIVERY_KEY, build_schema
from shelftally.sources import files
from shelftally.sources.partitioned import (
    MONTH_AND_ACCOUNT,
    PartitionedTable,
    get_partition_names,
)

_DELIVERY_KEY_COLUMNS = (*MONTH_AND_ACCOUNT, "received_at")
_LINES_SCHEMA = build_schema("src_row", *COMBINED_COLUMNS, "received_at", "load_id")
_LEDGER_SCHEMA = build_schema(
    *DELIVERY_KEY, "load_id", "row_count", "writer", "batch", batch=LongType()
)


def new_load_id() -> int:
    """Generate a random load ID that is unique across all writers, including incomplete loads."""
    return uuid.uuid4().int >> 65


class DeliveryTable:
    """A table that exposes the latest committed delivery for each month and account.

    Rows are written in loads. :meth:`stage` writes a load alongside the existing ones, and
    :meth:`commit` appends one small file to the ledger. Readers only see loads listed in the
    ledger, so partial writes are invisible. Stored rows are never rewritten, even when a delivery
    spans multiple loads.

    Multiple jobs can write to the table one at a time, each with a distinct ``writer`` name. Rows
    already committed by another writer are skipped.
    """

    def __init__(self, spark: SparkSession, path: str, writer: str = "backlog"):
        self._spark = spark
        self._writer = writer
        self._ledger_path = f"{path}/ledger"
        self._lines = PartitionedTable(
            spark, f"{path}/lines", _LINES_SCHEMA, (*_DELIVERY_KEY_COLUMNS, "load_id")
        )

    def exists(self) -> bool:
        """Return whether any load has been started for this table."""
        return files.exists(self._spark, self._lines.path)

    def ledger(self) -> DataFrame:
        """Return one row per committed load and delivery, with its ``row_count``."""
        return files.read_parquet(self._spark, self._ledger_path, _LEDGER_SCHEMA)

    def own_loads(self) -> DataFrame:
        """Return the ledger entries committed by this writer."""
        return self.ledger().filter(col("writer") == self._writer)

    def stage(self, lines_df: DataFrame, load_id: int) -> None:
        """Stage conformed lines as a load, skipping rows already committed by another writer."""
        other_loads_df = self.ledger().filter(col("writer") != self._writer)
        if not other_loads_df.isEmpty():
            overlapping_loads_df = null_safe_join(
                other_loads_df,
                lines_df.select(*_DELIVERY_KEY_COLUMNS).distinct(),
                _DELIVERY_KEY_COLUMNS,
                "left_semi",
            )
            join_keys = [*_DELIVERY_KEY_COLUMNS, "src_row"]
            lines_df = null_safe_join(
                lines_df,
                self._read(overlapping_loads_df).select(*join_keys),
                join_keys,
                "left_anti",
            )
        self._lines.replace_partitions(
            lines_df.withColumn("load_id", lit(load_id).cast("long"))
        )

    def staged(self, load_id: int) -> DataFrame:
        """Return the ``row_count`` of each delivery in a staged load."""
        lines_df = self._lines.read(load_id=str(load_id))
        return lines_df.groupBy(*DELIVERY_KEY).agg(count("*").alias("row_count"))

    def commit(
        self, deliveries_df: DataFrame, load_id: int, batch: int | None = None
    ) -> None:
        """Make a staged load visible. ``deliveries_df`` holds its ``row_count`` per delivery."""
        load_metadata = {"load_id": load_id, "writer": self._writer, "batch": batch}
        entries_df = deliveries_df.withColumns(
            {name: lit(value) for name, value in load_metadata.items()}
        )
        align_to_schema(entries_df, _LEDGER_SCHEMA).repartition(1).write.parquet(
            self._ledger_path, "append"
        )

    def current_loads(self) -> DataFrame:
        """Return the ledger entries of the latest delivery for each month and account."""
        latest_received_at = F.max("received_at").over(
            Window.partitionBy(*MONTH_AND_ACCOUNT)
        )
        flagged_df = self.ledger().withColumn(
            "_is_current", col("received_at") == latest_received_at
        )
        return flagged_df.filter("_is_current").drop("_is_current")

    def read(self) -> DataFrame:
        """Read the current stock lines, pruning the partitions of superseded deliveries."""
        return self._read(self.current_loads())

    def _read(self, loads_df: DataFrame) -> DataFrame:
        join_keys = [*_DELIVERY_KEY_COLUMNS, "load_id"]
        loads_lookup = Lookup.measure(
            loads_df.select(*join_keys), join_keys, "left_semi"
        )
        lines_df = self._lines.read(
            get_partition_names(loads_lookup.table, _DELIVERY_KEY_COLUMNS)
        )
        return join_lookups(lines_df, loads_lookup).drop("load_id")
