"""Calendar-aware lags for monthly time series with missing months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shelftally.functions.months import month_index


def month_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window ordered by month. With one row per month, partitions stay small."""
    return Window.partitionBy(*keys).orderBy("month_date")


def lag_column(name: str, months: int = 1) -> Column:
    """Return column ``name`` lagged by ``months``. Call :func:`with_lag_columns` first."""
    return col(_lag_column_name(name, months))


def with_lag_columns(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], depth: int = 1
) -> DataFrame:
    """Add lags of 1 to ``depth`` calendar months for ``names``, read with :func:`lag_column`.

    ``df`` must have one row per key and ``month_date``. A missing month yields a null lag, never
    an older month's value. Up to ``depth`` missing months after each row are padded with rows
    whose current values are null, so the end of a series shows up in the output. This needs only
    one window and no cross join of keys and months.
    """
    window = month_window(keys)
    month_idx = month_index("month_date")
    row_struct = struct(month_idx.alias("index"), *names)
    lagged_structs = {
        f"_back_{lag}": F.lag(row_struct, lag).over(window) if lag else row_struct
        for lag in range(depth + 1)
    }
    months_to_pad = least(lead(month_idx).over(window) - month_idx - 1, lit(depth))
    padded = df.withColumns({**lagged_structs, "_padding": months_to_pad}).withColumn(
        "_offset", explode(sequence(lit(0), "_padding"))
    )
    offset = col("_offset")

    def build_lag_column(name: str, months: int) -> Column:
        target_idx = col("_back_0.index") + offset - months
        candidates = [col(f"_back_{lag}") for lag in range(months + 1)]
        lag_value = coalesce(
            *(when(row["index"] == target_idx, row[name]) for row in candidates)
        )
        return lag_value.alias(_lag_column_name(name, months))

    value_columns = [name for name in df.columns if name not in (*keys, "month_date")]
    return padded.select(
        *keys,
        add_months("month_date", offset).alias("month_date"),
        *(when(offset == 0, col(name)).alias(name) for name in value_columns),
        *(
            build_lag_column(name, months)
            for name in names
            for months in range(1, depth + 1)
        ),
    )


def _lag_column_name(name: str, months: int) -> str:
    return f"_{name}_before_{months}"
