"""Helpers for checkpointing, staging, repartitioning and running Spark actions concurrently.

Intermediate results are stored in the shared directory set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from shelftally.limits import ROWS_PER_MERGE
from shelftally.session import temporary_setting
from shelftally.sources.files import scan_parquet

Result = TypeVar("Result")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITIONS_PER_SUMMARY_FILE = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a local session may leave it unset. It then gets a temporary directory, removed on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelftally-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Coalesce and checkpoint an aggregated table, targeting at least one file per core.

    The shuffle partition count is sized for the unaggregated rows and would produce tiny files.
    """
    spark = rows.sparkSession
    num_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_SUMMARY_FILE
    )
    return materialize(
        rows.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))
    )


def stage(rows: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Stage ``rows`` as a Parquet table, an alternative to :func:`materialize` for large results.

    The table is compressed, and later reads benefit from column and partition pruning. Upstream
    shuffle files are cleaned up immediately, so they don't add to the next step's disk usage.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(rows.sparkSession, prefix)
    with temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
    return scan_parquet(spark, staging_dir, rows.schema).select(*rows.columns)


def repartition_across_cores(rows: DataFrame, key: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``key`` across all cores before a step that is expensive for its data size."""
    return rows.repartition(
        max(at_least, rows.sparkSession.sparkContext.defaultParallelism), key
    )


def repartition_by_key_range(
    rows: DataFrame, keys: Iterable[Column | str], count: int
) -> DataFrame:
    """Range-partition about ``count`` rows by ``keys`` so that each task can merge in memory.

    The session's shuffle partition count is fixed, so its partitions would grow with the table.
    """
    num_partitions = math.ceil(count / ROWS_PER_MERGE.for_table(rows))
    if num_partitions < 2:
        return rows.repartitionByRange(*keys)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(max(num_partitions, num_cores), *keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs use cores large ones leave idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
