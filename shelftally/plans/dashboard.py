"""Build and publish the datasets that the dashboard reads."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelftally.conform.feeds import combine_latest, read_feeds
from shelftally.errors import RequestError
from shelftally.functions.amounts import sum_amount_or_zero
from shelftally.limits import BROADCAST_BYTES
from shelftally.measures.aggregates import aggregate
from shelftally.measures.evaluate import evaluate
from shelftally.measures.requests import validate_request
from shelftally.model.selection import (
    NO_SLICERS,
    Slicers,
    get_selected_months,
    drop_date_slicers,
)
from shelftally.model.star import DerivedModel, StarModel
from shelftally.model.stored import load_published_model, stage_model
from shelftally.operators.stacking import union_by_name
from shelftally.plans.build_model import build_and_publish
from shelftally.reports import (
    chains,
    data_quality,
    dead_stock,
    executive,
    geography,
    movement,
    pareto,
)
from shelftally.schemas import COMBINED_COLUMNS, build_schema
from shelftally.session import temporary_setting
from shelftally.sources.partitioned import PartitionedTable
from shelftally.sources.tables import write_table
from shelftally.workspace import new_scratch_path, run_concurrently


@dataclass(frozen=True)
class Dataset:
    """A report, its dashboard page, and the column summed for its control total."""

    page: str
    report: Callable[..., DataFrame]
    is_monthly: bool = False
    control_column: str = "total_cost"


DATASETS = (
    Dataset("executive", executive.executive_kpis),
    Dataset("executive", executive.value_by_account_and_state),
    Dataset("executive", executive.movement_by_month, is_monthly=True),
    Dataset("chain", chains.chain_therapy_matrix),
    Dataset("chain", pareto.top_products, is_monthly=True),
    Dataset("chain", chains.store_value_by_chain),
    Dataset("movement", movement.movement_by_therapy, is_monthly=True),
    Dataset("movement", movement.gainers_decliners, is_monthly=True),
    Dataset("movement", dead_stock.dead_stock_list, is_monthly=True),
    Dataset("geography", geography.geography_rollup),
    Dataset(
        "quality", data_quality.data_quality_summary, control_column="quarantined_value"
    ),
    Dataset("quality", data_quality.unmapped_categories),
)

# Default slicer selections for report packs.
SAVED_SELECTIONS: Mapping[str, Slicers] = {
    "chain_a": {"account_name": ["CHAIN_A"]},
    "focus": {
        "account_name": ["CHAIN_B", "CHAIN_C"],
        "state": ["VELMORA", "OSKAVIA", "NORTH TARQUEL"],
        "clean_therapy_area": ["CARDIAC", "DIABETES", "GASTRO"],
        "month_name": ["January", "March", "August"],
    },
}


def publish_report_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite all datasets in ``<out_dir>/reports``; return their row counts and control totals.

    All datasets are built from one stored model version, so the pages stay consistent even if the
    input changes during the run. This is the version published in ``model_dir`` if given, or else a
    new snapshot built from the input directory. With ``strict``, a snapshot that fails the model
    build checks raises an error before anything is overwritten. ``slicers`` apply to every page
    except data quality.
    """
    model = _build_model_version(spark, data_dir, model_dir, strict)
    reports_dir = f"{out_dir or new_scratch_path(spark, 'dashboard')}/reports"
    return _publish_datasets(model, slicers, reports_dir).drop("prior_total")


def publish_report_packs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    selections: Mapping[str, Slicers] = SAVED_SELECTIONS,
    strict: bool = False,
) -> DataFrame:
    """Publish all datasets once per named selection, under ``<out_dir>/packs/<name>``.

    All packs share one model version, resolved and validated as in :func:`publish_report_datasets`.
    """
    if not selections or not all(
        re.fullmatch(r"\w[\w -]*", name) for name in selections
    ):
        raise RequestError(
            "Name at least one selection, in letters, digits, spaces and dashes"
        )
    model = _build_model_version(spark, data_dir, model_dir, strict)
    for slicers in selections.values():
        validate_request(model, (), (), slicers)
    packs_dir = f"{out_dir or new_scratch_path(spark, 'dashboard')}/packs"

    def publish_pack(name: str) -> DataFrame:
        summary = _publish_datasets(model, selections[name], f"{packs_dir}/{name}")
        return summary.select(lit(name).alias("selection_name"), "*")

    return union_by_name(map(publish_pack, selections))


def _build_model_version(
    spark: SparkSession, data_dir: str, model_dir: str | None, strict: bool
) -> StarModel:
    if model_dir:
        return load_published_model(spark, model_dir)
    model = DerivedModel.read(spark, data_dir)
    snapshot_dir = new_scratch_path(spark, "snapshot")
    return (
        build_and_publish(model, snapshot_dir, strict).model
        if strict
        else stage_model(model, snapshot_dir)
    )


def _publish_datasets(
    model: StarModel, slicers: Slicers, reports_dir: str
) -> DataFrame:
    """Write the datasets for one selection, covering only the months in which it has stock."""
    monthly_slicers, has_stock = slicers, True
    if slicers:
        validate_request(model, (), (), slicers)
        selected_months = get_selected_months(model, slicers)
        stock_by_month = aggregate(
            model, ["total_qty"], ["month_date"], slicers, selected_months
        ).collect()
        months = [month for month, _ in stock_by_month if month]
        monthly_slicers, has_stock = {
            **drop_date_slicers(slicers),
            "month_date": months,
        }, bool(stock_by_month)

    def build_report(dataset: Dataset) -> DataFrame:
        if dataset.page == "quality":
            return dataset.report(model)
        df = dataset.report(model, monthly_slicers if dataset.is_monthly else slicers)
        return (
            df
            if has_stock or dataset.report is executive.executive_kpis
            else df.limit(0)
        )

    def write_dataset(dataset: Dataset) -> DataFrame:
        name = dataset.report.__name__
        written_df = write_table(build_report(dataset), f"{reports_dir}/{name}")
        prior_value = (
            "prior_month_value" if "prior_month_value" in written_df.columns else lit(0)
        )
        return written_df.agg(
            lit(name).alias("dataset"),
            lit(dataset.page).alias("page"),
            count("*").alias("row_count"),
            sum_amount_or_zero(dataset.control_column).alias("control_total"),
            sum_amount_or_zero(prior_value).alias("prior_total"),
        )

    overall_jobs = [
        partial(write_dataset, dataset)
        for dataset in DATASETS
        if not dataset.is_monthly
    ]
    monthly_jobs = [
        partial(write_dataset, dataset) for dataset in DATASETS if dataset.is_monthly
    ]
    summaries = run_concurrently(model.spark, *overall_jobs)
    # Monthly reports join names to only a month or two of stock. Shuffling those rows is cheaper
    # than broadcasting all names for each report, so split the broadcast threshold between them.
    broadcast_threshold = BROADCAST_BYTES.for_session(model.spark) // len(monthly_jobs)
    with temporary_setting(model.spark, BROADCAST_BYTES.setting, broadcast_threshold):
        return union_by_name(summaries + run_concurrently(model.spark, *monthly_jobs))


def raw_feeds_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the pipeline end to end and return stock value and movement by all four slicers.

    Writes the ``combined_feeds`` table, the validated ``model`` with its quarantined rows, and the
    returned dataset as ``reports/stock_by_slicer``.
    """
    out_dir = out_dir or new_scratch_path(spark, "dashboard")
    schema = build_schema("src_row", *COMBINED_COLUMNS)
    table = PartitionedTable(spark, f"{out_dir}/combined_feeds", schema)
    table.overwrite(combine_latest(read_feeds(spark, data_dir)))
    model = DerivedModel.read(spark, data_dir, table.path)
    build = build_and_publish(model, f"{out_dir}/model", strict)
    base_measures = ["total_qty", "total_cost", "distinct_skus", "distinct_stores"]
    group_cols = ["month_date", "account_name", "state", "clean_therapy_area"]
    dataset = evaluate(
        build.model,
        [*base_measures, "prior_month_value", "mom_delta_value"],
        group_cols,
    )
    return write_table(dataset, f"{out_dir}/reports/stock_by_slicer")
