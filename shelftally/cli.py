"""Command-line interface for running monthly batch jobs, queries and streaming jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelftally.catalog import QUERIES, REPORTS, STREAMS
from shelftally.errors import DataCheckError, RequestError
from shelftally.measures.catalog import MEASURES
from shelftally.measures.evaluate import evaluate
from shelftally.measures.hierarchies import rollup
from shelftally.model.lines import count_lines
from shelftally.model.selection import Slicers
from shelftally.model.star import DerivedModel, StarModel
from shelftally.model.stored import load_published_model
from shelftally.plans import (
    backlog,
    build_model,
    category_template,
    combine,
    dashboard,
    geography_repair,
    model_folder,
    refresh,
    workbook_load,
)
from shelftally.session import build_session
from shelftally.sources.csv_files import write_csv
from shelftally.streaming.feeds import FeedJob

# Maps each job parameter to its CLI flag and help text.
_OPTIONS = {
    "data_dir": ("--input", "folder with the input tables"),
    "out_dir": ("--output", "folder to write into"),
    "drop_dir": (
        "--drop",
        "folder of stock sheets, in place of the input's workbooks table",
    ),
    "report_month": (
        "--month",
        "label of the drop's month, if the paths don't name it",
    ),
    "rules": (
        "--name-rule",
        "TEXT CHAIN [MONTH], for files whose name holds TEXT; repeatable",
    ),
    "replace_months": (
        "--replace-months",
        "clear the months and chains that the drop covers",
    ),
    "source": (
        "--source",
        "combined table, Parquet or CSV, in place of the input's stock_history",
    ),
    "table_dir": ("--table", "the stored combined table, by default OUTPUT/combined"),
    "template": (
        "--template",
        "an earlier template, in place of the input's category_map",
    ),
    "mapping": (
        "--mapping",
        "XLSX or CSV file with the headings Category and Clean_Therapy_Area",
    ),
    "model_dir": ("--model", "folder of the model"),
    "slicers": ("--slice", "keep only these members of a column; may be repeated"),
    "selections": (
        "--selections",
        'slicers by name, such as {"east": {"state": ["EAST"]}}',
    ),
}
# argparse settings for options that don't take a single string value.
_OPTION_KWARGS = {
    "rules": {"nargs": "+", "action": "append", "metavar": "WORD"},
    "replace_months": {"action": "store_true"},
    "slicers": {"nargs": "+", "action": "append", "metavar": ("COLUMN", "MEMBER")},
    "selections": {"type": json.loads, "metavar": "JSON"},
}


@dataclass(frozen=True)
class Job:
    """A batch job exposed as a subcommand. ``summary`` summarizes its result for display."""

    function: Callable[..., DataFrame]
    meaning: str
    required: tuple[str, ...] = ("data_dir", "out_dir")
    optional: tuple[str, ...] = ()
    summary: Callable[[DataFrame], DataFrame] = lambda df: df


JOBS = {
    "load-workbooks": Job(
        workbook_load.load_drop,
        "Load a drop of stock sheets into the combined table.",
        optional=("drop_dir", "report_month", "rules", "replace_months"),
    ),
    "combine": Job(
        combine.combine_monthly_feeds,
        "Conform the latest deliveries and export them as sorted CSV.",
        summary=count_lines,
    ),
    "refresh": Job(
        refresh.refresh_monthly_drop,
        "Merge new deliveries into the stored table and update the model.",
        optional=("table_dir",),
    ),
    "load-backlog": Job(
        backlog.load_backlog, "Load pending deliveries, resuming a stopped run."
    ),
    "fill-places": Job(
        geography_repair.backfill_store_geography,
        "Fill the stored table's missing places from the extended store lists.",
        optional=("table_dir",),
        summary=lambda changes_df: changes_df.groupBy("report_month").count(),
    ),
    "build-model": Job(
        build_model.build_star_model,
        "Build, check and publish the model.",
        optional=("source",),
    ),
    "build-sku-model": Job(
        build_model.build_sku_model,
        "Build, check and publish the model keyed by SKU.",
        optional=("source",),
        summary=count_lines,
    ),
    "category-template": Job(
        category_template.update_category_template,
        "Add new categories to the therapy-area template.",
        optional=("source", "template"),
    ),
    "apply-mapping": Job(
        category_template.remap_model,
        "Give the published model the therapy areas of an edited template.",
        required=("model_dir", "mapping"),
    ),
    "publish-reports": Job(
        dashboard.publish_report_datasets,
        "Write every report page's datasets.",
        optional=("model_dir", "slicers"),
    ),
    "publish-packs": Job(
        dashboard.publish_report_packs,
        "Write them once per named selection.",
        optional=("model_dir", "selections"),
    ),
    "run-all": Job(
        dashboard.raw_feeds_to_dashboard, "Conform, model and measure in one go."
    ),
    "export-model": Job(
        model_folder.export_model_folder,
        "Write the model as a folder of CSV files.",
        required=("data_dir", "model_dir"),
        optional=("source",),
    ),
    "load-model": Job(
        model_folder.load_model_folder,
        "Check a folder of model CSV files against its source.",
        required=("data_dir", "model_dir"),
        optional=("source",),
    ),
    "import-model": Job(
        model_folder.import_model_folder,
        "Check and publish a folder of model CSV files that another tool wrote.",
        summary=lambda keys_df: keys_df.groupBy("relationship", "status").count(),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 for a failed data check or 2 for an invalid request."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelftally").setLevel(logging.INFO)
    try:
        args.run(build_session(f"shelftally {args.command}", args.local), args)
    except (DataCheckError, RequestError, FileExistsError, FileNotFoundError) as exc:
        print(f"shelftally {args.command}: {exc}", file=sys.stderr)
        return 1 if isinstance(exc, DataCheckError) else 2
    return 0


def _run_job(job: Job, spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: getattr(args, name) for name in (*job.required, *job.optional)}
    kwargs = {name: value for name, value in options.items() if value is not None}
    if any(len(rule) not in (2, 3) for rule in kwargs.get("rules", ())):
        raise RequestError("--name-rule takes a text, a chain and perhaps a month")
    if "slicers" in kwargs:
        kwargs["slicers"] = _slicers(args)
    if "strict" in inspect.signature(job.function).parameters:
        kwargs["strict"] = True
    job.summary(job.function(spark, **kwargs)).show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    try:
        bound_args = inspect.signature(query).bind(
            spark, args.data_dir, **args.arguments
        )
    except TypeError as exc:
        raise RequestError(f"{args.name} {exc}") from None
    _show_or_save(query(*bound_args.args, **bound_args.kwargs), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_save(REPORTS[args.name](_model(spark, args), _slicers(args)), args)


def _run_measures(spark: SparkSession, args: argparse.Namespace) -> None:
    evaluate_fn = rollup if args.rollup else evaluate
    result_df = evaluate_fn(_model(spark, args), args.measures, args.by, _slicers(args))
    group_cols = [name for name in result_df.columns if name not in args.measures]
    _show_or_save(result_df.orderBy(*group_cols) if group_cols else result_df, args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls = STREAMS[args.name]
    lookup_args = [args.data_dir] if issubclass(job_cls, FeedJob) else []
    if (lookup_args or args.backfill) and not args.data_dir:
        raise RequestError(
            "--input must name the folder of lookups or of tables to backfill"
        )
    job = job_cls(spark, args.landing, args.out_dir, *lookup_args)
    if args.backfill:
        job.backfill(args.data_dir)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
    job.result().show(args.rows, truncate=False)


def _model(spark: SparkSession, args: argparse.Namespace) -> StarModel:
    if args.model_dir:
        return load_published_model(spark, args.model_dir)
    return DerivedModel.read(spark, args.data_dir)


def _slicers(args: argparse.Namespace) -> Slicers:
    return {column: members for column, *members in args.slicers or ()}


def _show_or_save(df: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        df.show(args.rows, truncate=False)
    elif args.save.lower().endswith(".csv"):
        write_csv(df, args.save, mode="errorifexists")
    else:
        df.write.parquet(args.save)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0].replace("``", "")


def _print_catalog() -> None:
    sections = {
        "Queries": {name: _get_doc_summary(query) for name, query in QUERIES.items()},
        "Reports": {name: _get_doc_summary(report) for name, report in REPORTS.items()},
        "Measures": {name: measure.meaning for name, measure in MEASURES.items()},
        "Streams": {name: _get_doc_summary(job) for name, job in STREAMS.items()},
    }
    for title, entries in sections.items():
        print(
            title,
            *(f"  {name:32}{text}" for name, text in entries.items()),
            "",
            sep="\n",
        )


def _add_option(parser, name: str, required: bool = False) -> None:
    flag, help_text = _OPTIONS[name]
    kwargs = _OPTION_KWARGS.get(name, {"metavar": flag.removeprefix("--").upper()})
    parser.add_argument(flag, dest=name, required=required, help=help_text, **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    common_opts = argparse.ArgumentParser(add_help=False)
    common_opts.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_opts.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )

    query_opts = argparse.ArgumentParser(add_help=False, parents=[common_opts])
    query_opts.add_argument(
        "--save", metavar="PATH", help="a new Parquet table, or NAME.csv"
    )

    model_opts = argparse.ArgumentParser(add_help=False, parents=[query_opts])
    source_group = model_opts.add_mutually_exclusive_group(required=True)
    _add_option(source_group, "model_dir")
    _add_option(source_group, "data_dir")
    _add_option(model_opts, "slicers")

    parser = argparse.ArgumentParser(prog="shelftally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, parent: argparse.ArgumentParser
    ):
        command = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=[parent]
        )
        command.set_defaults(run=handler)
        return command

    for name, job in JOBS.items():
        command = add_command(name, partial(_run_job, job), job.meaning, common_opts)
        for option in (*job.required, *job.optional):
            _add_option(command, option, option in job.required)

    report = add_command(
        "report", _run_report, "One report of a model, under slicers.", model_opts
    )
    report.add_argument("name", choices=REPORTS, metavar="REPORT")

    measure = add_command(
        "measure",
        _run_measures,
        "Any measures by any columns, under slicers.",
        model_opts,
    )
    measure.add_argument("measures", nargs="+", choices=MEASURES, metavar="MEASURE")
    measure.add_argument(
        "--by", nargs="+", default=[], metavar="COLUMN", help="what to group by"
    )
    measure.add_argument(
        "--rollup", action="store_true", help="answer at every level of --by"
    )

    query = add_command(
        "query", _run_query, "One query over an input folder.", query_opts
    )
    query.add_argument("name", choices=QUERIES, metavar="QUERY")
    _add_option(query, "data_dir", required=True)
    query.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        metavar="JSON",
        help='such as {"strict": true}',
    )

    stream = add_command(
        "stream", _run_stream, "Process the files that have landed.", common_opts
    )
    stream.add_argument("name", choices=STREAMS, metavar="STREAM")
    stream.add_argument(
        "--landing", required=True, help="folder with one subfolder per input"
    )
    _add_option(stream, "out_dir", required=True)
    _add_option(stream, "data_dir")
    stream.add_argument(
        "--backfill", action="store_true", help="begin with the input's tables"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )

    subparsers.add_parser("list", help="Name every query, report, measure and stream.")
    return parser
