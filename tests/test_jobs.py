"""Tests for batch job output files, failure handling and idempotency."""

from datetime import datetime
from pathlib import Path

import pytest

from shelftally.conform.queries import sorted_combined_export
from shelftally.errors import DataCheckError, ReconciliationError, DuplicateKeyError
from shelftally.limits import BROADCAST_BYTES
from shelftally.model.star import DerivedModel
from shelftally.model.stored import load_published_model
from shelftally.plans.backlog import BacklogLoader, load_backlog
from shelftally.plans.category_template import update_category_template
from shelftally.plans.combine import combine_monthly_feeds
from shelftally.plans.dashboard import publish_report_datasets, publish_report_packs
from shelftally.plans.geography_repair import backfill_store_geography
from shelftally.plans.model_folder import export_model_folder, load_model_folder
from shelftally.plans.refresh import refresh_monthly_drop
from shelftally.sources.combined import open_combined_table, start_from_history
from shelftally.sources.tables import read_lines
from tests.scenario import CATEGORY_MAP, STOCK_LINES
from tests.support import (
    read_csv_records,
    make_stock_line,
    make_records,
    collect_sorted_tuples,
    write_inputs,
)

FEED_B = make_records(
    "report_month received_at storeid storename availableqty cost_value_e_tax",
    ("June 2026", datetime(2026, 7, 3), "007", "withdrawn", "1", "1"),
    ("July 2026", datetime(2026, 8, 3), "007", None, "2", "20"),
    ("July 2026", datetime(2026, 8, 3), "008", "zed", "-3", "-30"),
    ("June 2026", datetime(2026, 8, 9), "007", 'a, "b"', "4", "400"),
)


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_export_file_name_order_matches_sort_positions(spark, awkward_dir, tmp_path):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    no_coalesce_session.conf.set(BROADCAST_BYTES.setting, 0)
    no_coalesce_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    positions_df = sorted_combined_export(
        no_coalesce_session, awkward_dir, str(tmp_path)
    )
    export_dir = tmp_path / "stock_history.csv"
    exported_row_ids = [
        int(record["src_row"]) for record in read_csv_records(export_dir)
    ]
    assert len(list(export_dir.glob("*.csv"))) > 1
    assert list(enumerate(exported_row_ids, 1)) == collect_sorted_tuples(
        positions_df, "sort_position", "src_row"
    )


def test_refresh_overwrites_only_delivered_partitions_and_is_idempotent(
    spark, tmp_path
):
    out_dir = str(tmp_path / "out")
    combined_dir = tmp_path / "out" / "combined"
    data_dir = write_inputs(tmp_path / "in", stock_history=STOCK_LINES, feed_b=FEED_B)
    first_result = collect_sorted_tuples(
        refresh_monthly_drop(spark, data_dir, out_dir, strict=True)
    )
    june_rows = [row[1:4] for row in first_result if row[0] == "June 2026"]
    assert june_rows == [
        ("CHAIN_A", "ST1", "history"),
        ("CHAIN_B", "007", "feed"),
        ("CHAIN_C", "ST4", "history"),
    ]
    may_mtimes = get_parquet_mtimes(combined_dir / "report_month_folder=May 2026")

    assert (
        collect_sorted_tuples(
            refresh_monthly_drop(spark, data_dir, out_dir, strict=True)
        )
        == first_result
    )
    assert (
        get_parquet_mtimes(combined_dir / "report_month_folder=May 2026")
        == may_mtimes
        != {}
    )
    assert len(load_published_model(spark, f"{out_dir}/model").months) == 4


def test_refresh_reads_only_changed_months_and_matches_full_rebuild(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    model_dir = f"{tmp_path}/out/model"

    def run_refresh(name: str, **tables) -> list[tuple]:
        data_dir = write_inputs(tmp_path / name, category_map=CATEGORY_MAP, **tables)
        return collect_sorted_tuples(
            refresh_monthly_drop(spark, data_dir, out_dir, strict=True)
        )

    def collect_tables(model) -> list:
        return [collect_sorted_tuples(model.table(name)) for name in model.table_names]

    run_refresh("first", stock_history=STOCK_LINES)
    may_mtimes = get_parquet_mtimes(
        tmp_path / "out/combined/report_month_folder=May 2026"
    )
    may_mtimes |= get_parquet_mtimes(
        next(Path(model_dir).glob("*/parts/fact_inventory/month_date=2026-05-01"))
    )
    original_contents = {path: path.read_bytes() for path in may_mtimes}
    for path in may_mtimes:
        path.write_bytes(b"made unreadable for the test")
    store_totals = run_refresh("second", feed_b=FEED_B)
    assert ("May 2026", "CHAIN_A", "ST1", "history", 2, 0, 2, 12, 1200) in store_totals
    for path, content in original_contents.items():
        path.write_bytes(content)
    published_model = load_published_model(spark, model_dir)
    rebuilt_model = DerivedModel.read(
        spark, f"{tmp_path}/second", f"{out_dir}/combined"
    )
    assert collect_tables(published_model) == collect_tables(rebuilt_model)

    with pytest.raises(DataCheckError, match="BAD_MONTH"):
        run_refresh("faulty", feed_b=[{"report_month": "jun 2026"}])
    assert load_published_model(spark, model_dir).folder == published_model.folder


def test_geography_backfill_fills_only_missing_values_and_is_idempotent(
    spark, tmp_path
):
    locations = [
        ("May 2026", "1", "KEPT", "KEPT"),
        ("June 2026", None, "KEPT", "UNASSIGNED"),
    ]
    lines = [
        make_stock_line(
            month,
            "05.0",
            "P",
            1,
            1,
            account_name="CHAIN_C",
            pincode=pincode,
            state=state,
            city=city,
        )
        for month, pincode, state, city in locations
    ]
    fallback = make_records(
        "store_code pincode state district", ("5", "2", "west", "port")
    )
    data_dir = write_inputs(
        tmp_path / "in", stock_history=lines, store_fallback=fallback
    )
    start_from_history(open_combined_table(spark, f"{tmp_path}/combined"), data_dir)
    may_mtimes = get_parquet_mtimes(tmp_path / "combined/report_month_folder=May 2026")

    changes_df = backfill_store_geography(spark, data_dir, str(tmp_path), strict=True)
    assert [row[4:] for row in collect_sorted_tuples(changes_df)] == [
        (*locations[1][1:], "2", "KEPT", "PORT")
    ]
    backfilled_mtimes = get_parquet_mtimes(tmp_path / "combined")
    assert may_mtimes.items() < backfilled_mtimes.items()
    stores_df = load_published_model(spark, f"{tmp_path}/model").table("dim_store")
    assert collect_sorted_tuples(stores_df, "city") == [("PORT",)]
    assert backfill_store_geography(spark, data_dir, str(tmp_path)).isEmpty()
    assert get_parquet_mtimes(tmp_path / "combined") == backfilled_mtimes


def test_report_pack_uses_latest_month_in_its_selection(spark, scenario_dir, tmp_path):
    selections = {"hill": {"city": ["HILL"]}, "none": {"month_name": ["April"]}}
    packs_df = publish_report_packs(
        spark, scenario_dir, str(tmp_path), selections=selections
    )
    dataset_stats = {row[:2]: row[3:] for row in collect_sorted_tuples(packs_df)}
    assert (
        dataset_stats["hill", "top_products"]
        == dataset_stats["hill", "movement_by_therapy"]
        == (2, 200, 0)
    )
    assert dataset_stats["hill", "movement_by_month"] == (1, 200, 0)
    assert {
        name: stats
        for (pack, name), stats in dataset_stats.items()
        if pack == "none" and stats[0]
    } == {
        "executive_kpis": (1, 0, 0),
        "data_quality_summary": (1, -200, 0),
        "unmapped_categories": (1, 50, 0),
    }
    assert spark.read.parquet(f"{tmp_path}/packs/none/dead_stock_list").isEmpty()


def test_backlog_resumes_without_reloading_committed_deliveries(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", feed_b=FEED_B)
    interrupted_loader = BacklogLoader(spark, data_dir, f"{tmp_path}/deliveries")
    interrupted_loader.load(limit=1)
    committed_mtimes = get_parquet_mtimes(tmp_path / "deliveries")
    interrupted_loader.begin(1)
    assert collect_sorted_tuples(interrupted_loader.table.read(), "store_name") == [
        ("WITHDRAWN",)
    ]

    report_df = load_backlog(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(
        report_df, "received_at", "is_current", "stored_rows", "stored_cost"
    ) == [
        (datetime(2026, 7, 3), False, 0, 0),
        (datetime(2026, 8, 3), True, 2, -10),
        (datetime(2026, 8, 9), True, 1, 400),
    ]
    reloaded_df = read_lines(spark, data_dir, f"{tmp_path}/deliveries")
    assert collect_sorted_tuples(reloaded_df, "stock_cost_value") == [
        (-30,),
        (20,),
        (400,),
    ]
    final_mtimes = get_parquet_mtimes(tmp_path / "deliveries")
    assert committed_mtimes.items() < final_mtimes.items()
    interrupted_loader.load()
    assert get_parquet_mtimes(tmp_path / "deliveries") == final_mtimes


def test_model_folder_is_validated_against_source(spark, scenario_dir, tmp_path):
    model_dir = tmp_path / "model"
    totals_df = export_model_folder(spark, scenario_dir, str(model_dir), strict=True)
    assert set(collect_sorted_tuples(totals_df, "verdict")) == {("PASS",)}

    mismatched_source_dir = write_inputs(tmp_path / "in", stock_history=STOCK_LINES[1:])
    with pytest.raises(ReconciliationError, match="-600"):
        load_model_folder(spark, mismatched_source_dir, str(model_dir), strict=True)

    stores_path = next((model_dir / "dim_store.csv").glob("*.csv"))
    stores_path.with_name("copy.csv").write_bytes(stores_path.read_bytes())
    with pytest.raises(DuplicateKeyError, match="store_code"):
        load_model_folder(spark, scenario_dir, str(model_dir))


def test_template_merge_preserves_mappings_and_adds_no_rows_on_rerun(spark, tmp_path):
    mappings = [
        *CATEGORY_MAP,
        *make_records("category clean_therapy_area", ("CARDIO", "X"), ("OLD", "Y")),
    ]
    data_dir = write_inputs(
        tmp_path / "in", stock_history=STOCK_LINES, category_map=mappings
    )
    first_result = collect_sorted_tuples(
        update_category_template(spark, data_dir, str(tmp_path))
    )
    assert first_result == [
        ("CARDIO", 4, 3400, "HEART", "MAPPED"),
        ("GASTRO", 4, 1050, "GUT", "MAPPED"),
        ("MISC", 2, 50, None, "NEW"),
        ("OLD", 0, None, "Y", "UNUSED"),
    ]
    template_path = tmp_path / "category_template.csv"
    assert read_csv_records(template_path)[0]["category"] == "MISC"
    assert (
        read_csv_records(tmp_path / "repeated_categories.csv")[0]["category"]
        == "CARDIO"
    )

    rerun_df = update_category_template(
        spark, data_dir, str(tmp_path), template=str(template_path)
    )
    expected_misc_row = ("MISC", 2, 50, None, "BLANK")
    assert collect_sorted_tuples(rerun_df) == [
        *first_result[:2],
        expected_misc_row,
        first_result[3],
    ]
