"""Tests that bound task sizes and shuffle counts on large tables. All data is synthetic."""

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.readwriter import DataFrameWriter

from shelftally.catalog import QUERIES
from shelftally.limits import (
    BROADCAST_BYTES,
    REGROUP_BYTES,
    ROWS_PER_MERGE,
    SCAN_BYTES,
)
from shelftally.measures import aggregates
from shelftally.model import dimensions, month_labels
from shelftally.model.star import DerivedModel, DerivedSkuModel
from shelftally.model.stored import stage_model
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.plans.model_folder import import_model_folder, write_model_folder
from shelftally.session import temporary_setting
from shelftally.sources import csv_files
from shelftally.sources.workbooks import read_workbook_folder
from shelftally.sql_definitions import load_definitions
from shelftally.streaming.lines import DeadStock, FactUpsert
from tests.scenario import STOCK_LINES
from tests.support import (
    build_input_table,
    assert_same_rows,
    read_csv_records,
    connect_duckdb,
    make_stock_line,
    get_physical_plan,
    table,
    collect_sorted_tuples,
    write_inputs,
)


@pytest.mark.parametrize("count", [300, 900])
def test_small_workbooks_are_packed_into_few_partitions(spark, tmp_path, count):
    for i in range(count):
        (tmp_path / f"chain_a {i}.xlsx").write_bytes(b"never opened")
    with temporary_setting(spark, "spark.sql.files.openCostInBytes", "4m"):
        workbooks_df = read_workbook_folder(spark, str(tmp_path))
        partition_ids = collect_sorted_tuples(
            workbooks_df.select(spark_partition_id().alias("task"))
        )
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"
    assert (
        len(partition_ids) == count
        and len(set(partition_ids)) <= spark.sparkContext.defaultParallelism + 1
    )


def test_single_partition_export_splits_into_ordered_files(spark, tmp_path):
    row_count = 250_001
    csv_files.write_csv(spark.range(row_count, numPartitions=1), f"{tmp_path}/ids.csv")
    assert len(list(tmp_path.glob("ids.csv/*.csv"))) == 2
    assert [int(row["id"]) for row in read_csv_records(tmp_path / "ids.csv")] == list(
        range(row_count)
    )


def test_multiline_values_round_trip_through_small_csv_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)
    names = [f'store\n"{i}"' for i in range(5)]
    lines = [make_stock_line("May 2026", name, "P", 1, 1) for name in names]
    data_dir = write_inputs(tmp_path / "in", stock_history=lines)
    reloaded_df = QUERIES["combined_csv_round_trip"](spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(reloaded_df, "store_name") == [
        (name,) for name in names
    ]
    assert len(reloaded_df.inputFiles()) == 3


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle count of each Parquet write, keyed by output directory name."""
    counts = {}
    original_write = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        count = get_physical_plan(writer._df).count(") Exchange")
        counts.setdefault(path.rpartition("/")[2], []).append(count)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return counts


def assert_matches_sql_definition(spark, data_dir: str, query_name: str) -> None:
    with connect_duckdb(data_dir) as conn:
        assert_same_rows(
            QUERIES[query_name](spark, data_dir),
            conn.sql(load_definitions()[query_name]),
        )


def test_dead_stock_shuffles_once_per_batch(spark, tmp_path, shuffles):
    job = DeadStock(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    job.apply(job.prepare(table(spark, "stock_history", STOCK_LINES)), 0)
    assert (shuffles["pending"], shuffles["positions"]) == ([1], [0])
    assert collect_sorted_tuples(job.result(), "store_code", "product_code") == [
        ("ST1", "PR1"),
        ("ST3", "PR3"),
    ]


@pytest.fixture
def as_if_large(lower_limit):
    lower_limit(SCAN_BYTES, 2_000)
    lower_limit(REGROUP_BYTES, 0)


def test_large_geography_backfill_writes_without_shuffle(
    spark, tmp_path, as_if_large, shuffles
):
    lines = [
        make_stock_line("May 2026", store, "P", 1, 5, account_name="CHAIN_C")
        for store in "78"
    ]
    fallback = [
        {"store_code": "7", "pincode": "560001", "state": "EAST", "district": "PORT"}
    ]
    data_dir = write_inputs(tmp_path, stock_history=lines, store_fallback=fallback)
    changes_df = QUERIES["backfill_store_geography"](spark, data_dir)
    assert collect_sorted_tuples(changes_df, "store_code", "pincode", "city") == [
        ("7", "560001", "PORT")
    ]
    assert shuffles["combined"] == [0, 0]


def test_fact_upsert_shuffles_once_per_batch(spark, tmp_path, shuffles):
    job = FactUpsert(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    for batch_id in range(2):
        job.apply(
            table(
                spark,
                "stock_history",
                [make_stock_line("May 2026", None, "P", 2, 5)] * 2,
            ),
            batch_id,
        )
    assert (shuffles["pending"], shuffles["fact"]) == ([1, 1], [0, 0])
    assert collect_sorted_tuples(
        job.result(), "store_code", "stock_qty", "unit_cost"
    ) == [(None, 8, 2.5)]


def test_lookup_above_broadcast_threshold_uses_sort_merge_join(spark, lower_limit):
    lower_limit(BROADCAST_BYTES, 0)
    joined_df = join_lookups(
        spark.range(9), Lookup.measure(spark.range(3), ["id"], "inner")
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df) and joined_df.count() == 3


def test_report_pack_does_not_broadcast_large_product_name_lookup(
    spark, tmp_path, lower_limit, monkeypatch
):
    lines = [
        make_stock_line("May 2026", "S", f"P{i}", 1, i, product_name=f"{i:0500}")
        for i in range(10)
    ]
    data_dir = write_inputs(tmp_path, stock_history=lines)
    broadcast_columns = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_columns.append(df.columns) or original_broadcast(df),
    )
    lower_limit(BROADCAST_BYTES, 10_000)
    packs_df = QUERIES["publish_report_packs"](spark, data_dir, selections={"all": {}})
    assert ("top_products", 10, 45) in collect_sorted_tuples(
        packs_df, "dataset", "row_count", "control_total"
    )
    assert (
        broadcast_columns and ["product_code", "product_name"] not in broadcast_columns
    )


@pytest.fixture
def long_history(tmp_path, lower_limit) -> str:
    """Return an input directory with one history file of 20 row groups, too large for one task."""
    lines = [
        make_stock_line("May 2026", f"S{i % 7}", f"P{i}", 1, 2) for i in range(400)
    ]
    data_dir = write_inputs(tmp_path / "in")
    history = build_input_table("stock_history", lines)
    parquet.write_table(history, f"{data_dir}/stock_history.parquet", row_group_size=20)
    lower_limit(SCAN_BYTES, 4_000)
    return data_dir


def assert_bounded_partition_sizes(df) -> None:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 80


def test_sku_model_reads_input_in_small_splits(spark, long_history):
    original_conf = spark.conf.getAll
    model = DerivedSkuModel.read(spark, long_history)
    assert_bounded_partition_sizes(model.stock(["sku_no", "stock_qty"]))
    assert model.spark is spark and spark.conf.getAll == original_conf


@pytest.fixture
def member_copies(monkeypatch):
    """Record how many times each rollup replicates member-level rows (once per grouping set)."""
    replication_factors = []
    original_roll_up = aggregates.roll_up

    def roll_up_spy(df, by, masks):
        if "_member" in df.columns:
            replication_factors.append(len(masks))
        return original_roll_up(df, by, masks)

    monkeypatch.setattr(aggregates, "roll_up", roll_up_spy)
    return replication_factors


def test_large_imported_fact_is_written_without_shuffle(
    spark, scenario_dir, tmp_path, lower_limit, shuffles
):
    lower_limit(REGROUP_BYTES, 0)
    write_model_folder(DerivedModel.read(spark, scenario_dir), str(tmp_path))
    assert set(
        collect_sorted_tuples(import_model_folder(spark, str(tmp_path)), "status")
    ) == {("OK",)}
    assert shuffles["fact_inventory"] == [0]


def test_large_staged_fact_shuffles_once_and_prunes_month_partitions(
    spark, scenario_dir, tmp_path, as_if_large, shuffles
):
    staged_model = stage_model(DerivedModel.read(spark, scenario_dir), str(tmp_path))
    first_month_df = staged_model.fact(staged_model.months[:1])
    assert shuffles["fact_inventory"] == [1]
    assert (
        "2026-03-01"
        in get_physical_plan(first_month_df).split("PartitionFilters")[1].split("\n")[0]
    )
    assert collect_sorted_tuples(first_month_df, "store_code", "stock_cost_value") == [
        ("ST1", 600)
    ]


def test_model_reads_custom_source_in_small_splits(spark, long_history):
    source_path = f"{long_history}/stock_history.parquet"
    assert_bounded_partition_sizes(
        DerivedModel.read(spark, long_history, source_path).clean
    )


def test_large_export_is_read_back_in_small_splits(spark, long_history):
    with temporary_setting(spark, "spark.sql.files.openCostInBytes", 0):
        assert_bounded_partition_sizes(
            QUERIES["combined_csv_round_trip"](spark, long_history)
        )


def assert_bounded_file_sizes(directory) -> None:
    sizes = [
        parquet.read_metadata(path).num_rows for path in directory.rglob("*.parquet")
    ]
    assert sum(sizes) == 400 and max(sizes) <= 80


def test_fact_upsert_merges_batch_and_existing_totals_in_small_partitions(
    spark, tmp_path, lower_limit
):
    lower_limit(ROWS_PER_MERGE, 40)
    job = FactUpsert(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    lines = [make_stock_line("May 2026", "S", f"P{i}", 1, 2) for i in range(400)]
    for batch_id, batch in enumerate([lines, lines[:1]]):
        job.apply(table(spark, "stock_history", batch), batch_id)
        assert_bounded_file_sizes(tmp_path / "out/fact.work/pending")
    assert collect_sorted_tuples(job.result(), "stock_qty") == [(1,)] * 399 + [(2,)]


def test_fact_aggregation_uses_more_partitions_than_session_default(
    spark, long_history, lower_limit
):
    lower_limit(ROWS_PER_MERGE, 40)
    assert_bounded_partition_sizes(QUERIES["fact_inventory"](spark, long_history))


def test_model_import_writes_each_table_once(spark, scenario_dir, tmp_path, shuffles):
    model = DerivedModel.read(spark, scenario_dir)
    write_model_folder(model, str(tmp_path))
    import_model_folder(spark, str(tmp_path))
    write_counts = {name: len(counts) for name, counts in shuffles.items()}
    assert write_counts == dict.fromkeys([*model.table_names, "category_template"], 1)


@pytest.fixture
def many_months(tmp_path, lower_limit) -> str:
    """Return an input directory treated as large; two of three products start at a later month label."""
    labels = ["April 2026", "June 2026", "March 2026", "May 2026"]
    lines = [
        make_stock_line(label, "S", code, 1, 2, product_name=label)
        for start, code in enumerate(["P", None, "Q"])
        for label in reversed(labels[start:])
    ]
    lower_limit(SCAN_BYTES, 2_000)
    return write_inputs(tmp_path / "in", stock_history=lines)


def test_large_model_summarises_only_first_row_candidates(
    spark, many_months, tmp_path, monkeypatch
):
    candidate_dfs = []
    original_summarise = dimensions.summarise_products
    monkeypatch.setattr(
        dimensions,
        "summarise_products",
        lambda df: candidate_dfs.append(df) or original_summarise(df),
    )
    staged_model = stage_model(
        DerivedModel.read(spark, many_months), f"{tmp_path}/model"
    )
    assert [df.count() for df in candidate_dfs] == [3]
    names = dict(
        collect_sorted_tuples(
            staged_model.table("dim_product"), "product_code", "product_name"
        )
    )
    assert names == {"P": "April 2026", None: "June 2026", "Q": "March 2026"}
    counts = collect_sorted_tuples(
        staged_model.table("category_counts"), "row_count", "total_stock_cost_value"
    )
    assert counts == [(9, 18)]


@pytest.mark.parametrize(("labels", "broadcast"), [(256, 10**6), (2, 10**6), (256, 0)])
def test_product_summary_at_scale_matches_standard_summary(
    spark, awkward_dir, lower_limit, monkeypatch, labels, broadcast
):
    monkeypatch.setattr(month_labels, "MAX_LISTED_LABELS", labels)
    lower_limit(BROADCAST_BYTES, broadcast)
    clean_df = DerivedModel.read(spark, awkward_dir).clean
    actual_df = dimensions.summarise_products_at_scale(clean_df)
    expected_df = dimensions.summarise_products(clean_df)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_tuples(
        actual_df
    ) == collect_sorted_tuples(expected_df)


def test_staged_fact_uses_zstd_compression(spark, scenario_dir, tmp_path):
    stage_model(DerivedModel.read(spark, scenario_dir), str(tmp_path))
    footers = map(parquet.read_metadata, tmp_path.glob("*/fact_inventory/*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
