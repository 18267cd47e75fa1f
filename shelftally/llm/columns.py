"""Native Spark expressions and column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    transform,
    when,
)

from shelftally.operators.lookups import Lookup, join_lookups

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def word_count(column: str) -> Column:
    """Count the words in each value of a text column."""
    return regexp_count(sanitize_text(column), lit(WORD)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if array lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, such as a cumulative sum.

    Each step doubles the range that an element covers (Hillis-Steele scan). This takes O(n log n)
    work, whereas appending to an accumulator would copy the array once per element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    last_step = floor(log2(greatest(size(values), lit(1))))
    return aggregate(sequence(lit(0), last_step), values, scan_step)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = rows.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def nest_input_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_input_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`nest_input_columns`, keeping the extra columns named in ``result_cols``."""
    aliases = {f"_{uuid.uuid4().hex}": name for name in result_cols}
    unnested_df = rows.select(
        "row.*", *(col(name).alias(alias) for alias, name in aliases.items())
    )
    return unnested_df.drop(*result_cols).withColumnsRenamed(aliases)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    band_totals: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows, by ``band`` then ``order_cols``.

    ``band_totals`` holds the sum of ``value_col`` per group and band. One window covers a single
    band and the other covers one row per band, so no task has to process an entire group.
    """

    def exclusive_sum(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value_col).over(running_window) - col(value_col)

    join_keys = [*group_cols, "band"]
    band_start = exclusive_sum(Window.partitionBy(*group_cols).orderBy("band")).alias(
        "_band_start"
    )
    joined_df = join_lookups(
        rows, Lookup.measure(band_totals.select(*join_keys, band_start), join_keys)
    )
    within_band = exclusive_sum(Window.partitionBy(*join_keys).orderBy(*order_cols))
    return joined_df.withColumn(output_col, col("_band_start") + within_band).drop(
        "_band_start"
    )
