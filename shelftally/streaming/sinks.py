"""Idempotent Parquet sinks that apply each batch exactly once, even when it is replayed."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructType

from shelftally.limits import STREAM_BUCKETS
from shelftally.schemas import build_schema
from shelftally.sources import files
from shelftally.sources.partitioned import PartitionedTable, count_rows_by_partition
from shelftally.sources.tables import write_table
from shelftally.workspace import repartition_by_key_range

# Large buckets are split across tasks by key hash modulo this value, which is granular enough.
_KEY_RANGES = 256


@dataclass(frozen=True)
class AppendTable:
    """Writes each batch to its own directory, which is overwritten if the batch is replayed."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the written rows."""
        return write_table(
            batch_df.select(*self.schema.names), f"{self.path}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return files.read_parquet(self.spark, self.path, self.schema).drop("batch_id")


@dataclass(frozen=True)
class RunningTotals:
    """A table with one row per key that accumulates the ``sums`` columns across batches.

    Totals are stored in the table rather than in streaming state, because without a watermark the
    state would grow as large as the table. ``derive`` adds any columns computed from the sums.

    Each partition is bucketed by the ``spread_by`` columns, and a batch reads and rewrites only
    the affected buckets. Adding in place is not idempotent, so the new totals are first written to
    a staging directory and marked complete. Copying them into the table is safe to retry.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    sums: Sequence[str]
    partition_keys: Sequence[str]
    spread_by: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        """Read the totals. Any Parquet reader can also load them directly from ``path``."""
        return self.read_buckets().drop("bucket")

    def read_buckets(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the totals for the given partitions or buckets, including the ``bucket`` column."""
        return self._table.read(partitions)

    def add(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        """Upsert a batch exactly once, inserting new keys and adding to existing totals.

        Returns the names of the affected buckets.
        """
        staging_dir = f"{self._workspace}/pending"
        bucket = pmod(
            F.hash(lit(0), *self.spread_by), lit(self._bucket_count(batch_df))
        )
        batch_df = batch_df.withColumn("bucket", bucket)
        rows_per_bucket = count_rows_by_partition(batch_df, self._table.keys)
        affected_buckets = list(rows_per_bucket)
        if batch_id > _read_marker_number(
            self.spark, staging_dir, "_batch_", default=-1
        ):
            existing_df = self._table.read(affected_buckets)
            merged_df = self._add_up(
                existing_df,
                batch_df,
                existing_df.count() + sum(rows_per_bucket.values()),
            )
            merged_df.write.parquet(
                staging_dir, "overwrite", compression=files.HIGH_COMPRESSION_CODEC
            )
            files.create_marker(self.spark, f"{staging_dir}/_batch_{batch_id}")
        staged_df = files.read_parquet(self.spark, staging_dir, self._table.schema)
        self._table.replace_partitions(staged_df, is_grouped=True)
        return affected_buckets

    @property
    def _workspace(self) -> str:
        return f"{self.path}.work"

    @property
    def _table(self) -> PartitionedTable:
        return open_bucketed_table(
            self.spark, self.path, self.schema, self.partition_keys
        )

    def _bucket_count(self, df: DataFrame) -> int:
        default = STREAM_BUCKETS.for_table(df)
        num_buckets = _read_marker_number(
            self.spark, self._workspace, "_buckets_", default
        )
        files.create_marker(self.spark, f"{self._workspace}/_buckets_{num_buckets}")
        return num_buckets

    def _add_up(
        self, existing_df: DataFrame, batch_df: DataFrame, count: int
    ) -> DataFrame:
        """Sum all ``count`` existing and new rows by key, in one shuffle that clusters by bucket.

        Few lines share a key, so map-side aggregation before the shuffle would only waste memory.
        """
        keys = [*self.keys, "bucket"]
        combined_df = existing_df.select(*keys, *self.sums).union(
            batch_df.select(*keys, *self.sums)
        )
        sum_exprs = [
            F.sum(name).cast(self.schema[name].dataType).alias(name)
            for name in self.sums
        ]
        key_range = pmod(xxhash64(*self.keys), lit(_KEY_RANGES))
        range_columns = {"_folder": xxhash64(*self._table.keys), "_key": key_range}
        partitioned_df = repartition_by_key_range(
            combined_df.withColumns(range_columns), range_columns, count
        )
        return self.derive(
            partitioned_df.groupBy(*range_columns, *keys)
            .agg(*sum_exprs)
            .drop(*range_columns)
        )


def open_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, partition_keys: Sequence[str]
) -> PartitionedTable:
    """Return a table partitioned by ``partition_keys`` and then by an added ``bucket`` column."""
    bucketed_schema = StructType(
        [*schema, *build_schema("bucket", bucket=IntegerType())]
    )
    return PartitionedTable(spark, path, bucketed_schema, [*partition_keys, "bucket"])


def _read_marker_number(
    spark: SparkSession, marker_dir: str, prefix: str, default: int
) -> int:
    markers = [
        name for name in files.list_names(spark, marker_dir) if name.startswith(prefix)
    ]
    return int(markers[0].removeprefix(prefix)) if markers else default
