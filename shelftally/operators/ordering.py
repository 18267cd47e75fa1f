"""Row numbering and top-N queries that never move a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelftally.limits import ROWS_PER_MERGE
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.workspace import repartition_by_key_range, materialize

# Part files use five-digit task numbers, so with more partitions they would not sort by name.
_MAX_RANGES = 100_000


def number_rows_by_run(df: DataFrame, run_key: Column, output_col: str) -> DataFrame:
    """Number rows from 1 by ascending ``run_key``, preserving the row order within each run.

    A run is a contiguous sequence of rows read in order by one task, such as a file or a sorted
    partition. Only per-run counts are shuffled, not the rows themselves.
    """
    indexed = materialize(
        df.withColumns({"_run": run_key, "_id": monotonically_increasing_id()})
    )
    run_stats = indexed.groupBy("_run").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    # An unpartitioned window is safe here because there is only one row per run.
    last_row_number = F.sum("_rows").over(Window.orderBy("_run"))
    offsets = run_stats.select(
        "_run", (last_row_number - col("_last_id")).alias("_shift")
    )
    with_offsets = join_lookups(indexed, Lookup.measure(offsets, ["_run"]))
    return with_offsets.withColumn(output_col, col("_id") + col("_shift")).drop(
        "_run", "_id", "_shift"
    )


def asc_nulls_last_keys(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for ``columns``, with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts like :func:`asc_nulls_last_keys`, for use in aggregations."""
    fields = [field for name in columns for field in (isnull(name), col(name))]
    return struct(*fields)


def range_sort(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Sort ascending with nulls last, using range partitions that fit in a task's memory.

    ``count`` is the approximate number of rows.
    """
    sort_keys = asc_nulls_last_keys(order_by)
    max_rows = _MAX_RANGES * ROWS_PER_MERGE.for_table(df)
    return repartition_by_key_range(
        df, sort_keys, min(count, max_rows)
    ).sortWithinPartitions(*sort_keys)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Range-sort the rows by ``order_by``, which must be a unique key, and number them from 1."""
    return number_rows_by_run(
        df.orderBy(*asc_nulls_last_keys(order_by)), spark_partition_id(), output_col
    )


def top_n_rows(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, whose last column must be a unique integer.

    A plain top-N sends ``count`` full rows from every task to a single task. Instead, a first pass
    over the sort columns counts blocks of at most ``count`` rows and finds the block containing the
    cutoff, so fewer than ``2 * count`` full rows leave the scan.
    """
    *prefix_cols, id_col = order_by
    block_id = floor(col(id_col) / max(count, 1)).alias("_block")
    blocks = df.groupBy(*prefix_cols, block_id).agg(
        F.count("*").alias("_rows"), F.max(id_col).alias(id_col)
    )
    top_blocks = blocks.orderBy(*asc_nulls_last_keys(order_by)).limit(count)
    rows_before = F.sum("_rows").over(
        Window.orderBy(*asc_nulls_last_keys(order_by))
    ) - col("_rows")
    required_blocks = top_blocks.withColumn("_before", rows_before).filter(
        col("_before") < count
    )
    cutoff_key = required_blocks.agg(F.max(sort_key(order_by))).scalar()
    return (
        df.filter(sort_key(order_by) <= cutoff_key)
        .orderBy(*asc_nulls_last_keys(order_by))
        .limit(count)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``output_col``.

    Spark limits each group to ``count`` rows per task before the shuffle, provided ``count`` does
    not exceed ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= count)
