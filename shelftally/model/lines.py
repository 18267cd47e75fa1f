"""Classify stock lines by quantity sign and aggregate them to the fact table's grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from shelftally.functions.amounts import or_zero, safe_divide, sum_amount
from shelftally.operators.stacking import union_by_name
from shelftally.schemas import AMOUNT_COLUMNS, LINE_COLUMNS
from shelftally.sources.files import is_large
from shelftally.workspace import repartition_by_key_range

FACT_GRAIN = ("report_month", "account_name", "store_code", "product_code")


def is_clean() -> Column:
    """Match non-negative quantities. Zero is valid: it shows that the store lists the product."""
    return col("stock_qty") >= 0


def is_quarantined() -> Column:
    """Match negative quantities, which are adjustments or errors that need manual review."""
    return col("stock_qty") < 0


def is_rejected() -> Column:
    """Match null quantities.

    These lines are neither clean nor quarantined, so any cost on them fails reconciliation.
    """
    return col("stock_qty").isNull()


def filter_clean_rows(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-negative quantity, from which the model is built."""
    return lines.filter(is_clean())


def filter_quarantined_rows(lines: DataFrame) -> DataFrame:
    """Return the lines with a negative quantity, unaggregated and unchanged."""
    return lines.filter(is_quarantined()).select(*LINE_COLUMNS)


def sum_amounts(lines: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Sum quantity, cost and retail value per ``grain``, including duplicate lines."""
    return lines.groupBy(*grain).agg(
        *(sum_amount(name).alias(name) for name in AMOUNT_COLUMNS)
    )


def with_unit_cost(merged: DataFrame) -> DataFrame:
    """Add ``unit_cost`` as total cost divided by total quantity, or null for zero stock."""
    return merged.withColumn("unit_cost", safe_divide("stock_cost_value", "stock_qty"))


def aggregate_lines(
    clean: DataFrame,
    grain: Sequence[str] = FACT_GRAIN,
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Aggregate to ``grain`` and recompute the unit cost.

    The default grain is month label, account, store and product. Few lines share a key, so a large
    table is shuffled into range partitions of bounded size before any aggregation.
    ``count_source`` is a DataFrame with the same row count that is cheaper to count.
    """
    count_source = clean if count_source is None else count_source
    if is_large(count_source):
        clean = repartition_by_key_range(clean, grain, count_source.count())
    return with_unit_cost(sum_amounts(clean, grain))


def unpivot_codes(lines: DataFrame, code_column: str) -> DataFrame:
    """Unpivot each line's codes into ``code_column``, with ``code_kind`` 'store' or 'product'."""
    code_structs = [
        struct(lit(kind).alias("code_kind"), col(f"{kind}_code").alias(code_column))
        for kind in ("store", "product")
    ]
    return lines.select("*", inline(array(*code_structs)))


def count_lines(lines: DataFrame) -> DataFrame:
    """Count lines per month label and chain, and add a grand total row flagged ``is_total``."""
    keys = ["report_month", "account_name"]
    counts = lines.groupBy(*keys).agg(count("*").alias("row_count"))
    grand_total = counts.agg(or_zero(F.sum("row_count")).alias("row_count"))
    return union_by_name(
        df.select(lit(is_total).alias("is_total"), "*")
        for df, is_total in ((counts, False), (grand_total, True))
    )
