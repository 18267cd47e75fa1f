"""File system utilities that work with any storage Spark can read."""

import re
from collections.abc import Callable, Collection
from contextlib import closing, suppress
from itertools import accumulate
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from shelftally.limits import REGROUP_BYTES, SCAN_BYTES
from shelftally.operators.stacking import create_empty_df

# Used for Parquet tables that are as large as the stock history.
HIGH_COMPRESSION_CODEC = "zstd"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme or authority."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def file_key() -> Column:
    """Return the path component of each row's source file URI."""
    return regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "").alias(
        "file_key"
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on every file system."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def read_with_small_splits(
    spark: SparkSession,
    read: Callable[[SparkSession], DataFrame],
    open_cost: int | None = None,
) -> DataFrame:
    """Call ``read``, capping split size at ``SCAN_BYTES`` and file open cost at ``open_cost``.

    Input splits depend on the configuration of the session that created the scan. The scan is
    therefore created in a separate session and then attached to the caller's session, whose
    configuration is left unchanged.
    """
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Spark rejects changes to application-wide settings, which all sessions share anyway.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    for name, max_bytes in (
        (_MAX_PARTITION_BYTES_CONF, SCAN_BYTES.for_session(spark)),
        (_OPEN_COST_CONF, open_cost),
    ):
        if max_bytes is not None:
            scan_session.conf.set(name, min(max_bytes, _get_conf_bytes(spark, name)))
    df = read(scan_session)
    return create_empty_df(spark, df.schema).union(df)


def input_size_exceeds(rows: DataFrame, size: int) -> bool:
    """Return whether the input files of ``rows`` total more than ``size`` bytes."""
    resolved_paths = (
        _resolve_path(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()
    )
    file_sizes = (
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    )
    return any(running_total > size for running_total in accumulate(file_sizes))


def is_large(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` exceeds the per-task scan limit."""
    return input_size_exceeds(rows, SCAN_BYTES.for_table(rows))


def repartition_for_write(
    rows: DataFrame, partition_columns: Collection[str]
) -> DataFrame:
    """Prepare ``rows`` for a write partitioned by ``partition_columns``.

    Small tables are rebalanced so that tasks do not each write a tiny file to every partition.
    Large tables skip the full shuffle, as each task has enough rows for reasonably sized files.
    """
    if not partition_columns or input_size_exceeds(rows, REGROUP_BYTES.for_table(rows)):
        return rows
    return rows.hint("rebalance", *partition_columns)


def scan(
    spark: SparkSession, path: str, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Scan ``path`` with ``read``, in splits small enough to sort or aggregate in memory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    statuses = file_system.globStatus(hadoop_path) or []
    total_bytes = sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )
    return (
        read_with_small_splits(spark, read)
        if total_bytes > SCAN_BYTES.for_session(spark)
        else read(spark)
    )


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with bounded split sizes. See :func:`scan`."""
    return scan(spark, path, lambda session: session.read.schema(schema).parquet(path))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return scan_parquet(spark, path, schema)
