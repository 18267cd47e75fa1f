"""Registry of the batch jobs, queries, reports and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelftally.conform import queries as conform
from shelftally.estimates import queries as estimates
from shelftally.learning import queries as learning
from shelftally.matching import queries as matching
from shelftally.measures import queries as measures
from shelftally.model import queries as model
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
from shelftally.quality import queries as quality
from shelftally.reports import (
    chains,
    dead_stock,
    executive,
    geography,
    movement,
    pareto,
)
from shelftally.reports import queries as reports
from shelftally.sources import queries as sources
from shelftally.streaming import feeds, lines
from shelftally.streaming import queries as streaming
from shelftally.streaming.job import StreamJob


def _discover_functions(
    leading_params: list[str], *modules: ModuleType
) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions defined in ``modules`` that take ``leading_params`` first."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[: len(leading_params)]
        == leading_params
    }


# Each query takes a SparkSession and an input directory.
QUERIES = _discover_functions(
    ["spark", "data_dir"],
    *(workbook_load, combine, backlog, build_model, refresh, geography_repair),
    *(category_template, model_folder, dashboard),
    *(sources, conform, model, quality, measures, reports),
    *(streaming, estimates, matching, learning),
)

# Each report takes a model and slicers.
REPORTS = _discover_functions(
    ["model", "slicers"], executive, chains, pareto, movement, dead_stock, geography
)

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        *(feeds.FeedDeliveries, feeds.StoreGeography),
        *(
            lines.FactUpsert,
            lines.QuarantineSplit,
            lines.DeadStock,
            lines.ArrivalCounts,
        ),
    )
}
