"""Exact ranks and running totals by descending value, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log1p, rank, signum

from shelftally.limits import ROWS_PER_WINDOW
from shelftally.operators.lookups import Lookup, join_lookups, null_safe_join
from shelftally.workspace import materialize

RANKING_COLUMNS = ("rank_by_value", "cumulative_value", "ranked_value")

# Each bucket spans about 1.5% in value, so 28-digit values need fewer than 8,000 buckets.
_BUCKETS_PER_LOG_UNIT = 64


def _log_bucket(value_col: str) -> Column:
    value = col(value_col).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with ``tied_rows`` and ranking columns.

    ``rank_by_value`` is 1 plus the number of rows with a higher value, ``cumulative_value`` is the
    sum over rows with at least this value, and ``ranked_value`` is the group total.

    Equal values are aggregated first. Running totals are then computed in parallel within narrow
    value buckets, and offset by the totals of all higher buckets.
    """
    value_totals = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .withColumn("_band", _log_bucket(value_col))
    )
    bucket_keys = [*group_cols, "_band"]
    group_window = Window.partitionBy(*group_cols)
    bucket_window = group_window.orderBy(desc("_band"))
    bucket_offsets = (
        value_totals.groupBy(*bucket_keys)
        .agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"))
        .select(
            *bucket_keys,
            (F.sum("_rows").over(bucket_window) - col("_rows")).alias("_rows_above"),
            (F.sum("_sum").over(bucket_window) - col("_sum")).alias("_sum_above"),
            F.sum("_sum").over(group_window).alias("ranked_value"),
        )
    )
    value_window = Window.partitionBy(*bucket_keys).orderBy(desc(value_col))
    rows_above = col("_rows_above") + F.sum("_rows").over(value_window) - col("_rows")
    return null_safe_join(value_totals, bucket_offsets, bucket_keys, "inner").select(
        *group_cols,
        value_col,
        col("_rows").alias("tied_rows"),
        (rows_above + 1).alias("rank_by_value"),
        (col("_sum_above") + F.sum("_sum").over(value_window)).alias(
            "cumulative_value"
        ),
        "ranked_value",
    )


def with_ranking(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add the ranking columns of :func:`rank_distinct_values`. Tied rows get the same values."""
    df = materialize(df)
    if not group_cols:
        return _rank_via_lookup(df, group_cols, value_col)
    group_sizes = df.groupBy(*group_cols).agg(count("*").alias("_size"))
    oversized_groups = group_sizes.filter(col("_size") > ROWS_PER_WINDOW.for_table(df))
    if oversized_groups.isEmpty():
        return _rank_via_window(df, group_cols, value_col)
    flagged = join_lookups(df, Lookup.measure(oversized_groups, group_cols))
    small_groups_df = flagged.filter(col("_size").isNull()).drop("_size")
    large_groups_df = flagged.filter(col("_size").isNotNull()).drop("_size")
    return _rank_via_window(small_groups_df, group_cols, value_col).unionByName(
        _rank_via_lookup(large_groups_df, group_cols, value_col)
    )


def _rank_via_lookup(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    value_ranks = rank_distinct_values(df, group_cols, value_col).drop("tied_rows")
    return join_lookups(df, Lookup.measure(value_ranks, [*group_cols, value_col]))


def _rank_via_window(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    value_window = Window.partitionBy(*group_cols).orderBy(desc(value_col))
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "rank_by_value": rank().over(value_window).cast("long"),
            "cumulative_value": F.sum(value_col).over(value_window),
            "ranked_value": F.sum(value_col).over(group_window),
        }
    )
