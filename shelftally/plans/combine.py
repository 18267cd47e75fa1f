"""Combine the chains' raw feeds into one table and export it as a sorted CSV."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelftally.conform.feeds import combine_latest, read_feeds
from shelftally.model.lines import count_lines
from shelftally.operators.ordering import range_sort
from shelftally.schemas import CANONICAL_ORDER
from shelftally.sources.csv_files import write_csv
from shelftally.workspace import new_scratch_path, run_concurrently, stage

log = logging.getLogger(__name__)


def combine_monthly_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform each chain's latest delivery per month and return the combined lines.

    Writes the sorted lines to ``combined.csv`` and row counts per month and chain to
    ``load_summary.csv``. Lines are never dropped or merged, regardless of quantity.
    """
    out_dir = out_dir or new_scratch_path(spark, "combine")
    feeds = read_feeds(spark, data_dir)
    lines, *_ = run_concurrently(
        spark,
        lambda: stage(combine_latest(feeds), "combined"),
        *(feed.directory.verify for feed in feeds if feed.directory),
    )
    line_count = lines.count()
    sorted_lines = range_sort(lines, CANONICAL_ORDER, line_count).drop("src_row")
    load_summary = count_lines(lines).orderBy(
        "is_total", "report_month", "account_name"
    )
    run_concurrently(
        spark,
        partial(write_csv, sorted_lines, f"{out_dir}/combined.csv", count=line_count),
        partial(write_csv, load_summary, f"{out_dir}/load_summary.csv"),
    )
    log.info("Wrote the combined table and its row counts to %s", out_dir)
    return lines
