"""CLI tests that run against the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from shelftally import cli
from shelftally.catalog import QUERIES, REPORTS, STREAMS
from shelftally.measures.catalog import MEASURES
from shelftally.measures.evaluate import evaluate
from shelftally.model.stored import load_published_model
from tests.support import (
    read_csv_records,
    make_stock_line,
    collect_sorted_tuples,
    write_inputs,
)
from tests.workbook_files import build_stock_workbook, write_drop_folder


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_describes_all_catalog_entries(capsys):
    assert cli.main(["list"]) == 0
    entries = [line.split() for line in capsys.readouterr().out.splitlines()]
    described_names = {tokens[0] for tokens in entries if len(tokens) > 1}
    assert described_names == {*QUERIES, *REPORTS, *MEASURES, *STREAMS}


def test_measures_and_reports_run_on_built_model(run, scenario_dir, tmp_path, capsys):
    assert run("build-model", "--input", scenario_dir, "--output", tmp_path) == 0
    model_args = ("--model", tmp_path / "model", "--slice", "month_number", 6)

    result_path = tmp_path / "answer.csv"
    assert (
        run(
            "measure",
            "mom_delta_value",
            "--by",
            "state",
            *model_args,
            "--save",
            result_path,
        )
        == 0
    )
    assert [list(record.values()) for record in read_csv_records(result_path)] == [
        ["2026-06-01", "EAST", "400.00"],
        ["2026-06-01", "WEST", "-300.00"],
    ]
    rollup_path = tmp_path / "levels.csv"
    rollup_args = ("--by", "state", "--rollup", "--save", rollup_path)
    assert run("measure", "mom_delta_value", *rollup_args, *model_args) == 0
    deltas = [record["mom_delta_value"] for record in read_csv_records(rollup_path)]
    assert deltas == ["100.00", "400.00", "-300.00"]

    capsys.readouterr()
    assert (
        run("report", "executive_kpis", *model_args, "--slice", "city", "PORT", "HILL")
        == 0
    )
    assert "2000.00" in capsys.readouterr().out


def test_failed_check_exits_nonzero_and_reports_cause(run, tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path, stock_history=[make_stock_line("Mai 2026", "S", "P", 1, 1)]
    )
    assert run("build-model", "--input", data_dir, "--output", tmp_path / "out") == 1
    assert "BAD_MONTH" in capsys.readouterr().err
    assert (
        run("build-model", "--input", tmp_path / "typo", "--output", tmp_path / "out")
        == 2
    )
    assert "has no table stock_history" in capsys.readouterr().err


def test_query_accepts_only_known_arguments(run, spark, scenario_dir, tmp_path):
    query_args = (
        "query",
        "working_subset",
        "--input",
        scenario_dir,
        "--save",
        tmp_path / "subset",
    )
    assert run(*query_args, "--arguments", '{"size": 4}') == 0
    assert spark.read.parquet(str(tmp_path / "subset")).count() == 4
    assert run(*query_args, "--arguments", '{"length": 4}') == 2


def test_stream_supports_initial_backfill(run, scenario_dir, tmp_path, capsys):
    stream_args = (
        "stream",
        "fact_upsert",
        "--landing",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
    )
    assert run(*stream_args, "--backfill") == 2
    assert run(*stream_args, "--backfill", "--input", scenario_dir) == 0
    assert "1200.00" in capsys.readouterr().out


def test_load_workbooks_applies_name_rules_and_replaces_months(
    run, spark, scenario_dir, tmp_path
):
    def load_workbook(store: str, *options: str) -> int:
        drop_dir = write_drop_folder(
            tmp_path / store, {f"Cedar {store}.xlsx": build_stock_workbook(store, 1)}
        )
        path_args = ("--input", scenario_dir, "--output", tmp_path, "--drop", drop_dir)
        return run("load-workbooks", *path_args, "--name-rule", "cedar", *options)

    assert load_workbook("A") == 2
    assert load_workbook("A", "CHAIN_C", "July 2026") == 0
    assert load_workbook("B", "CHAIN_C", "July 2026", "--replace-months") == 0
    combined_df = spark.read.parquet(f"{tmp_path}/combined")
    assert collect_sorted_tuples(combined_df, "report_month", "store_code") == [
        ("July 2026", "B")
    ]


def test_publishes_sliced_reports_only_when_cost_reconciles(
    run, scenario_dir, tmp_path
):
    publish_args = (
        "publish-reports",
        "--output",
        tmp_path,
        "--slice",
        "month_name",
        "June",
        "--input",
    )
    assert run(*publish_args, scenario_dir) == 0
    (june_row,) = pq.read_table(tmp_path / "reports/movement_by_month").to_pylist()
    assert (june_row["total_cost"], june_row["prior_month_value"]) == (2000, 1900)

    published_paths = set((tmp_path / "reports").rglob("*"))
    invalid_dir = write_inputs(
        tmp_path / "in", stock_history=[make_stock_line("May 2026", "S", "P", None, 7)]
    )
    assert run(*publish_args, invalid_dir) == 1
    assert set((tmp_path / "reports").rglob("*")) == published_paths


def test_imports_external_model_and_applies_new_mapping(run, spark, tmp_path):
    # Synthetic files. Store 09 and June are missing from their dimension tables.
    files = {
        "Fact_Inventory.csv": b"Date,Store_Code,Product_Code,Stock_Qty,Stock_Cost_Value,Note\n"
        b"2026-05-01,07,P,1,10.5,x\n2026-06-01,09,P,1,20,y\n",
        "Dim_Store.csv": b"State,Store_Code\nEAST,07\n",
        "Dim_Product.csv": b"Product_Code,Category,Clean_Therapy_Area\nP,CARDIO,OTHERS\n",
        "Dim_Date.csv": b"Date,Month_Sort\n2026-05-01,202605\n",
        "quarantined_negative_qty.csv": b"Store_Code,Stock_Cost_Value\n07,-3\n",
        "map.csv": b"Category,Clean_Therapy_Area\nCARDIO,HEART\nCARDIO,HEART\n",
        "torn.csv": b"Category,Clean_Therapy_Area\nCARDIO,GUT\nCARDIO,PAIN\n",
    }
    input_dir = write_drop_folder(tmp_path / "in", files)
    model_dir = tmp_path / "model"
    assert run("import-model", "--input", input_dir, "--output", tmp_path) == 0
    assert (
        run("apply-mapping", "--model", model_dir, "--mapping", f"{input_dir}/map.csv")
        == 0
    )
    assert (
        run("apply-mapping", "--model", model_dir, "--mapping", f"{input_dir}/torn.csv")
        == 1
    )
    write_drop_folder(tmp_path / "in", {"Dim_Store.csv": b"Store_Code\n07\n07\n"})
    assert run("import-model", "--input", input_dir, "--output", tmp_path) == 1

    model = load_published_model(spark, str(model_dir))
    group_by = ["month_name", "state", "clean_therapy_area"]
    assert collect_sorted_tuples(
        evaluate(model, ["total_cost", "quarantined_value"], group_by)
    ) == [
        ("June", None, "HEART", 20, -3),
        ("May", "EAST", "HEART", 10.5, -3),
    ]
    assert len(list(model_dir.glob("*/fact_inventory"))) == 1
