"""Size thresholds that select an operator's execution strategy. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """A size threshold that the Spark config key ``setting`` can override to suit cluster memory."""

    setting: str
    default: int

    def for_table(self, df: DataFrame) -> int:
        """Return the limit for the session that ``df`` belongs to."""
        return self.for_session(df.sparkSession)

    def for_session(self, spark: SparkSession) -> int:
        """Return the limit configured in the session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A lookup table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = Limit("spark.shelftally.broadcastBytes", 128 * 1024 * 1024)
# In a non-broadcast lookup join, a skewed key with more rows than this is split across tasks.
ROWS_PER_TASK = Limit("spark.shelftally.rowsPerTask", 1_000_000)
# Maximum group size to rank in a single task. Larger groups are partitioned by value.
ROWS_PER_WINDOW = Limit("spark.shelftally.rowsPerWindow", 100_000)
# Number of store buckets for a stream's monthly totals. Only affected buckets are rewritten.
# An existing table keeps the bucket count it was created with.
STREAM_BUCKETS = Limit("spark.shelftally.streamBuckets", 8)
# Maximum compressed bytes scanned per task. Stock rows are 20x larger in memory.
SCAN_BYTES = Limit("spark.shelftally.scanBytes", 32 * 1024 * 1024)
# Data from source files up to this total size gets an extra shuffle to write fewer output files.
REGROUP_BYTES = Limit("spark.shelftally.regroupBytes", 256 * 1024 * 1024)
# Target rows per task for large merges or sorts by key.
ROWS_PER_MERGE = Limit("spark.shelftally.rowsPerMerge", 400_000)
# CSV exports with more stock rows than this are gzipped. An uncompressed row is about 200 bytes.
PLAIN_CSV_ROWS = Limit("spark.shelftally.plainCsvRows", 2_000_000)
