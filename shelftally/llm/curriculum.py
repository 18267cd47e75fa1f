"""Curriculum mixing with time-varying source weights, using only built-in Spark expressions.

A source's schedule gives its weight at evenly spaced points from the start of training (position 0)
to the end (position 1), with linear interpolation in between. The integral of the schedule sets the
source's share. Its cumulative integral is the demand for the source's words so far, and a document
is positioned where that demand reaches the document's midpoint. Sorting by position then yields a
stream whose composition follows the weights throughout training.
"""

import operator
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelftally.llm.columns import (
    bind,
    nest_input_columns,
    prefix_scan,
    unnest_input_columns,
    with_exclusive_prefix_sum,
)
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.workspace import materialize_summary


def assign_schedules_round_robin(schedules: Sequence[Sequence[float]]) -> Column:
    """Assign schedules to sources round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([[float(weight) for weight in schedule] for schedule in schedules])[
        source_index % len(schedules)
    ]


def assign_positions(
    documents: DataFrame,
    schedule: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    band_bits: int | None = None,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions`` (one for each time the row is sampled).

    ``documents`` must have ``doc_id``, ``source`` and ``size``, and is scanned twice. ``schedule``
    is an array of weights, evaluated over one row per ``source`` with its ``source_size``.
    The budget is ``budget_share`` of the total size. Each target is capped at ``max_epochs`` times
    its source's size, and the excess is redistributed to the other sources by weight.

    Documents are sampled whole, ordered by a hash of ``seed`` and their id, so each source's sample
    is deterministic and within half a document of its target. The hash range is split into
    ``2**band_bits`` bands, which a task processes one at a time. The band count does not affect the
    result. It defaults to a few per shuffle partition, so even the largest source spans all tasks.

    Null is a valid source or id, and duplicate rows count as separate documents. Rows with a null,
    zero or negative size are never sampled. Null or negative weights and empty schedules count as 0.
    Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    size = greatest(col("size").cast("long"), lit(0))
    sample_hash = xxhash64(lit(seed), "doc_id", size)
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    band = shiftright(
        sample_hash, 64 - (band_bits or (4 * num_partitions).bit_length())
    )
    nested_df = nest_input_columns(
        documents, source=col("source"), size=size, draw=sample_hash, band=band
    )
    band_sizes = materialize_summary(
        nested_df.groupBy("source", "band").agg(F.sum("size").alias("size"))
    )
    sources = band_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_source_targets(
        sources.withColumn("schedule", schedule), budget_share, max_epochs
    )

    # Break ties on id and size with a hash of the full row, so retries assign the same positions.
    nested_df = nested_df.withColumn("tie", xxhash64(col("row").cast("string")))
    offsets_df = with_exclusive_prefix_sum(
        nested_df, band_sizes, ["source"], ["draw", "tie"], "size", "before"
    )
    joined_df = join_lookups(offsets_df, Lookup.measure(targets, ["source"]))
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("before") + col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _position_at_demand_share(midpoint / col("target")),
    )
    return unnest_input_columns(
        joined_df.withColumn("positions", positions),
        "source_size",
        "target",
        "positions",
    )


def expand_to_training_order(positions_df: DataFrame) -> DataFrame:
    """Explode each document into one row per ``epoch`` and ``position``, sorted by position."""
    nested_df = nest_input_columns(positions_df, positions=col("positions"))
    exploded_df = nested_df.select(
        "row", posexplode("positions").alias("epoch", "position")
    )
    sorted_df = exploded_df.orderBy("position", "row.source", "row.doc_id")
    return unnest_input_columns(sorted_df, "epoch", "position").drop("positions")


def with_training_step(mix_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a mix stored as Parquet and add each row's zero-based ``step``.

    Spark reads files in arbitrary order, so the step is derived from the file path and row index.
    If the rows are not read directly from files, the order is unknown and the step is null.
    """
    try:
        metadata = mix_df.metadataColumn("_metadata")
    except AnalysisException:
        return mix_df.select(*columns, lit(None).cast("long").alias("step"))
    indexed_df = mix_df.select(
        *columns, metadata.file_path.alias("_file"), metadata.row_index.alias("_row")
    )
    # This unpartitioned window only processes one row per file.
    file_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets_df = (
        indexed_df.groupBy("_file").count().select("_file", file_offset.alias("_start"))
    )
    step = (col("_start") + col("_row")).alias("step")
    return join_lookups(indexed_df, Lookup.measure(offsets_df, ["_file"])).select(
        *columns, step
    )


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``weights``, their cumulative integral ``demand``, and its ``target``.

    The unpartitioned windows only process one row per source.
    """
    schedule = col("schedule").cast("array<double>")
    clamped_weights = transform(schedule, lambda weight: greatest(weight, lit(0.0)))
    constant_weights = array_repeat(coalesce(get(clamped_weights, 0), lit(0.0)), 2)
    weights = col("weights")
    num_segments = F.size("weights") - 1
    areas = transform(
        F.slice(weights, 2, num_segments),
        lambda end, i: (weights[i] + end) / 2 / num_segments,
    )
    demand_df = (
        sources.withColumn(
            "weights",
            when(F.size(clamped_weights) > 1, clamped_weights).otherwise(
                constant_weights
            ),
        )
        .withColumn("demand", prefix_scan(concat(array(lit(0.0)), areas), operator.add))
        .withColumn("weight", element_at("demand", -1))
    )

    # Water-filling: sources saturate in order of capacity per unit weight. Each saturated prefix
    # gives a candidate level (remaining budget / remaining weight). The true level is the maximum.
    capacity = col("source_size") * float(max_epochs)
    saturation_order = Window.orderBy(
        try_divide(capacity, col("weight")).asc_nulls_last(), "source"
    )
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget_share * F.sum("source_size").over(full_window) - (
        F.sum(capacity).over(running_window) - capacity
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    levels_df = demand_df.withColumn(
        "level", when(col("weight") > 0, remaining_budget / remaining_weight)
    )
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    target = least(capacity, level * col("weight")).alias("target")
    return levels_df.select("source", "source_size", "weights", "demand", target)


def _position_at_demand_share(share: Column) -> Column:
    """Return the position where a source's demand reaches ``share`` (below 1) of its total."""
    weights = col("weights")
    demand = col("demand")
    num_segments = F.size("weights") - 1
    target_demand = share * element_at(demand, -1)

    def solve_in_segment(segment: Column) -> Column:
        # Solve start * x + slope * x**2 / 2 = area, in a form that also holds for zero slope.
        start = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        area = (target_demand - demand[segment]) * num_segments
        root = sqrt(greatest(start * start + 2 * slope * area, lit(0.0)))
        return (segment + 2 * area / (start + root)) / num_segments

    return bind(
        F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1,
        solve_in_segment,
    )
