"""Streaming results match batch results regardless of arrival order, batch size or failures."""

import random
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelftally.limits import BROADCAST_BYTES, STREAM_BUCKETS
from shelftally.schemas import build_schema
from shelftally.session import temporary_setting
from shelftally.sources import files
from shelftally.streaming.feeds import FeedDeliveries
from shelftally.streaming.lines import ArrivalCounts, DeadStock, FactUpsert
from shelftally.streaming.sinks import RunningTotals
from tests.support import (
    build_input_table,
    write_landing_file,
    make_stock_line,
    table,
    collect_sorted_tuples,
)


def test_late_lines_set_and_clear_dead_stock_flags(spark, tmp_path):
    job = DeadStock(spark, f"{tmp_path}/landing", f"{tmp_path}/out")

    def ingest_and_get_dead_stock(*quantities: tuple[str, str, int]) -> list[tuple]:
        lines = [
            make_stock_line(month, "S", product, qty, 10)
            for month, product, qty in quantities
        ]
        write_landing_file(
            job.landing_dir, "stock_history", build_input_table("stock_history", lines)
        )
        job.catch_up()
        stored_df = spark.read.parquet(f"{tmp_path}/out/dead_stock")
        assert collect_sorted_tuples(
            stored_df, *job.result().columns
        ) == collect_sorted_tuples(job.result())
        return collect_sorted_tuples(stored_df, "month_date", "product_code")

    june = date(2026, 6, 1)
    first_batch = [
        ("May 2026", "P1", 5),
        ("June 2026", "P1", 5),
        ("June 2026", "P2", 3),
    ]
    assert ingest_and_get_dead_stock(*first_batch) == [(june, "P1")]
    assert ingest_and_get_dead_stock(("May 2026", "P1", 1), ("May 2026", "P2", 3)) == [
        (june, "P2")
    ]
    assert (
        ingest_and_get_dead_stock(("June 2026", "P2", 1), ("June 2026", "P3", 0)) == []
    )
    assert ingest_and_get_dead_stock(("July 2026", "P4", 1)) == [
        (date(2026, 7, 1), "P3")
    ]


def test_late_line_rewrites_one_bucket_and_fact_is_readable_as_parquet(spark, tmp_path):
    job = FactUpsert(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    fact_dir = tmp_path / "out/fact"

    def ingest_and_list_files(*stores: int) -> set[Path]:
        lines = [
            make_stock_line("May 2026", f"S{store}", "P", 1, 10) for store in stores
        ]
        write_landing_file(
            job.landing_dir, "stock_history", build_input_table("stock_history", lines)
        )
        job.catch_up()
        return set(fact_dir.rglob("*.parquet"))

    before = ingest_and_list_files(*range(50))
    after = ingest_and_list_files(7)
    assert len(before) == STREAM_BUCKETS.default and len(after - before) == 1
    assert collect_sorted_tuples(
        spark.read.parquet(str(fact_dir)), "stock_cost_value"
    ) == [(10,)] * 49 + [(20,)]


def test_delivery_arriving_after_its_correction_is_ignored(
    spark, awkward_dir, tmp_path, lower_limit
):
    lower_limit(BROADCAST_BYTES, 0)
    job = FeedDeliveries(spark, f"{tmp_path}/landing", f"{tmp_path}/out", awkward_dir)
    for store, day in (("corrected", 9), ("original", 3)):
        rows = [{"brcode": store, "received_at": datetime(2026, 6, day)}]
        write_landing_file(job.landing_dir, "feed_c", build_input_table("feed_c", rows))
        job.catch_up()
    assert collect_sorted_tuples(job.result(), "store_code", "row_count") == [
        ("corrected", 1)
    ]


def test_running_totals_recover_from_crash_at_any_step(spark, tmp_path, monkeypatch):
    columns = ["report_month", "stock_qty"]
    key_columns = columns[:1]
    sum_columns = columns[1:]
    totals = RunningTotals(
        spark,
        f"{tmp_path}/totals",
        build_schema(*columns),
        key_columns,
        sum_columns,
        key_columns,
    )
    create_marker = files.create_marker

    def add_batch(batch_id: int, *months: str) -> dict:
        lines = [make_stock_line(month, "S", "P", 1, 1) for month in months]
        totals.add(table(spark, "stock_history", lines), batch_id)
        return dict(collect_sorted_tuples(totals.read()))

    def fail_on_batch_marker(fail_after_write: bool, spark, path: str) -> None:
        if fail_after_write or "_batch_" not in path:
            create_marker(spark, path)
        if "_batch_" in path:
            raise RuntimeError("lost")

    assert add_batch(0, "May", "June") == {"May": 1, "June": 1}
    for fail_after_write in (False, True):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
            patch.setattr(
                files, "create_marker", partial(fail_on_batch_marker, fail_after_write)
            )
            add_batch(1, "May", "July")
        assert dict(collect_sorted_tuples(totals.read())) == {"May": 1, "June": 1}
    assert (
        add_batch(1, "May", "July")
        == add_batch(1, "May", "July")
        == {"May": 2, "June": 1, "July": 1}
    )
    assert add_batch(2) == {"May": 2, "June": 1, "July": 1}
    assert add_batch(3, "May", "June") == {"May": 3, "June": 2, "July": 1}


def test_arrival_counts_limits_state_partitions_regardless_of_shuffle_config(
    spark, tmp_path
):
    job = ArrivalCounts(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    late_lines = build_input_table(
        "stock_history", [make_stock_line("March 2026", "S", "P", -1, 5)]
    )
    write_landing_file(job.landing_dir, "stock_history", late_lines)
    with temporary_setting(spark, "spark.sql.shuffle.partitions", 40):
        job.catch_up()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    assert len(list(tmp_path.glob("out/_progress/arrival_counts/state/0/[0-9]*"))) == 4
    assert collect_sorted_tuples(job.result()) == [
        (date(2026, 6, 3), "CHAIN_A", 1, 1, 1, 5)
    ]


def test_backfill_raises_when_landing_files_exist(spark, scenario_dir, tmp_path):
    job = FactUpsert(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    write_landing_file(
        job.landing_dir, "stock_history", build_input_table("stock_history", [])
    )
    with pytest.raises(FileExistsError):
        job.backfill(scenario_dir)


def test_job_raises_when_checkpoint_is_missing(spark, tmp_path):
    files.create_marker(spark, f"{tmp_path}/out/_streams/fact_upsert")
    with pytest.raises(FileNotFoundError, match="_progress/fact_upsert"):
        FactUpsert(spark, f"{tmp_path}/landing", f"{tmp_path}/out").catch_up()
