"""Queries that backfill each streaming job from an input directory, with restarts along the way."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelftally.streaming.feeds import FeedDeliveries, StoreGeography
from shelftally.streaming.job import StreamJob
from shelftally.streaming.lines import (
    ArrivalCounts,
    DeadStock,
    FactUpsert,
    QuarantineSplit,
)
from shelftally.workspace import new_scratch_path


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[[SparkSession, str, str], StreamJob],
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "stream")
    job = make_job(spark, f"{scratch_dir}/landing", f"{scratch_dir}/tables")
    job.backfill(data_dir)
    return job.result()


def stream_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three feeds into the combined table and summarize it by store."""
    return _run_backfill(spark, data_dir, partial(FeedDeliveries, lookup_dir=data_dir))


def stream_store_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of chain C's incoming lines by location."""
    return _run_backfill(spark, data_dir, partial(StoreGeography, lookup_dir=data_dir))


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fact table, built incrementally from incoming lines."""
    return _run_backfill(spark, data_dir, FactUpsert)


def stream_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and cost of lines routed to the clean, quarantine and rejected tables."""
    return _run_backfill(spark, data_dir, QuarantineSplit)


def stream_dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's dead-stock list, built incrementally from incoming lines."""
    return _run_backfill(spark, data_dir, DeadStock)


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of incoming, negative and late lines per day and chain."""
    return _run_backfill(spark, data_dir, ArrivalCounts)
