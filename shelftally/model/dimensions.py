"""Store and product dimensions, deduplicated to one row per code even when source lines conflict.

Attributes come from each code's first clean line in canonical order. Chains that use the same code
share one row; pass ``keys=("account_name", code)`` to get a separate row per chain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lag,
    lead,
    min_by,
    struct,
    when,
    xxhash64,
)

from shelftally.functions.amounts import sum_amount
from shelftally.model.categories import with_therapy_area
from shelftally.model.month_labels import label_rank
from shelftally.operators.lookups import Lookup, first_row_per_key, null_safe_join
from shelftally.operators.ordering import sort_key
from shelftally.operators.periods import month_window
from shelftally.schemas import CANONICAL_ORDER
from shelftally.workspace import materialize

STORE_ATTRIBUTES = ("store_name", "account_name", "state", "city", "pincode")
PRODUCT_ATTRIBUTES = (
    "product_name",
    "category",
    "manufacturer_name",
    "clean_therapy_area",
)
_PRODUCT_NAME_COLUMNS = ("product_name", "manufacturer_name")


def _most_common(value: Column) -> Column:
    """Aggregate to the non-null value with the highest ``_lines`` count, the lowest on ties."""
    return F.min(
        when(value.isNotNull(), struct(-col("_lines"), value.alias("value")))
    ).value


def summarise_stores(
    clean: DataFrame, columns: Sequence[str], amount_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate clean lines by month label and the given store ``columns``.

    Store attributes repeat on every line, so the result is thousands of times smaller than the
    input. It can replace the lines in :func:`build_store_dimension` and in sums of
    ``amount_columns``.
    """
    sum_exprs = [sum_amount(name).alias(name) for name in amount_columns]
    if set(columns).isdisjoint(STORE_ATTRIBUTES):
        return clean.groupBy("report_month", *columns).agg(*sum_exprs)
    grain = dict.fromkeys([*CANONICAL_ORDER[:-1], "store_code", *columns])
    metadata_exprs = (F.min("src_row").alias("src_row"), count("*").alias("_lines"))
    return clean.groupBy(*grain).agg(*metadata_exprs, *sum_exprs)


def build_store_dimension(
    clean: DataFrame,
    attributes: Sequence[str] = STORE_ATTRIBUTES,
    keys: Sequence[str] = ("store_code",),
) -> DataFrame:
    """Build one row per store from lines or their summary, using its most frequent ``pincode``."""
    attributes = [name for name in attributes if name not in keys]
    if not attributes:
        return clean.select(*keys).distinct()
    summary = (
        clean if "_lines" in clean.columns else summarise_stores(clean, attributes)
    )
    if "pincode" not in attributes:
        return first_row_per_key(summary, keys, sort_key(CANONICAL_ORDER), attributes)
    sortable_row = struct(sort_key(CANONICAL_ORDER).alias("_order"), *attributes)
    stores = (
        summary.groupBy(*keys, "pincode")
        .agg(F.min(sortable_row).alias("_first"), F.sum("_lines").alias("_lines"))
        .groupBy(*keys)
        .agg(
            F.min("_first")
            .withField("pincode", _most_common(col("pincode")))
            .alias("_first")
        )
    )
    return stores.select(*keys, "_first.*").drop("_order")


def summarise_products(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first line, line count and total cost per product, category and ``by`` columns.

    The result can replace the lines in :func:`build_product_dimension` and in category profiling.
    """
    grain = ["product_code", "category", *by]
    value_columns = [
        name for name in (*CANONICAL_ORDER, *_PRODUCT_NAME_COLUMNS) if name not in grain
    ]
    summary = clean.groupBy(_sort_key_hash(grain), *grain).agg(
        min_by(struct(*value_columns), sort_key(CANONICAL_ORDER)).alias("_first"),
        count("*").alias("_lines"),
        sum_amount("stock_cost_value").alias("stock_cost_value"),
    )
    return summary.select(*grain, "_first.*", "_lines", "stock_cost_value")


def summarise_products_at_scale(clean: DataFrame) -> DataFrame:
    """Summarise products in a large table, where a task sees most products only once or twice.

    Totals cover all lines but skip the name columns. Only first-line candidates are compared.
    """
    grain = ["product_code", "category"]
    agg_exprs = count("*").alias("_lines"), sum_amount("stock_cost_value").alias(
        "stock_cost_value"
    )
    candidates, group_totals = get_first_line_candidates(clean, grain, *agg_exprs)
    first_lines = summarise_products(candidates).drop("_lines", "stock_cost_value")
    return null_safe_join(first_lines, group_totals.hint("merge"), grain)


def get_first_line_candidates(
    clean: DataFrame, grain: Sequence[str], *agg_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each ``grain`` group's first-line candidates, and ``agg_exprs`` over all its lines.

    A group's first line has its minimum month label. For most groups that is the global minimum, so
    the lookup holds only the exceptions. If it is too large to broadcast, all lines are returned.
    """
    rank = col("_rank")
    ranked = clean.withColumn("_rank", label_rank(clean))
    group_totals = materialize(
        ranked.groupBy(*grain).agg(F.min(rank).alias("_rank"), *agg_exprs)
    )
    join_key = xxhash64(*grain, rank)
    later_groups = Lookup.measure(
        group_totals.filter(rank > 1).select(join_key.alias("_mark")).distinct(),
        ["_mark"],
    )
    if later_groups.is_small:
        joined = ranked.join(
            broadcast(later_groups.table), join_key == col("_mark"), "left"
        )
        ranked = joined.filter((rank == 1) | col("_mark").isNotNull())
    return ranked.select(*clean.columns), group_totals.drop("_rank")


def _sort_key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys. Spark sorts to find first rows, and numbers compare far faster than codes."""
    return xxhash64(*keys).alias("_hash")


def build_product_dimension(
    clean: DataFrame,
    category_map: DataFrame | None = None,
    attributes: Sequence[str] = PRODUCT_ATTRIBUTES,
    keys: Sequence[str] = ("product_code",),
) -> DataFrame:
    """Build one row per product, mapping its first line's category to a therapy area."""
    if not attributes:
        return clean.select(*keys).distinct()
    source_columns = dict.fromkeys(
        "category" if name == "clean_therapy_area" else name for name in attributes
    )
    hashed = clean.select("*", _sort_key_hash(keys))
    products = first_row_per_key(
        hashed, ["_hash", *keys], sort_key(CANONICAL_ORDER), [*source_columns]
    )
    if "clean_therapy_area" in attributes:
        products = with_therapy_area(products, category_map)
    return products.select(*keys, *attributes)


def build_store_history(store_summary: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of store names and locations from a summary with ``month_date``.

    Each month uses the store's most frequent value of each attribute. A version stays valid until
    a reported month has different values; months without a report don't close it.
    """
    store_keys = ["account_name", "store_code"]
    tracked_columns = ["store_name", "pincode", "state", "city"]
    store_month_keys = [*store_keys, "month_date"]
    monthly_snapshots = (
        store_summary.filter(col("store_code").isNotNull())
        .unpivot([*store_month_keys, "_lines"], tracked_columns, "attribute", "value")
        .groupBy(*store_month_keys, "attribute", "value")
        .agg(F.sum("_lines").alias("_lines"))
        .groupBy(*store_month_keys)
        .agg(
            *(
                _most_common(when(col("attribute") == name, col("value"))).alias(name)
                for name in tracked_columns
            )
        )
    )
    tracked_values = struct(*tracked_columns)
    has_changed = ~tracked_values.eqNullSafe(
        lag(tracked_values).over(month_window(store_keys))
    )
    versions = (
        monthly_snapshots.withColumn("_changed", has_changed)
        .withColumn(
            "version_no",
            count_if("_changed").over(month_window(store_keys)).cast("int"),
        )
        .groupBy(*store_keys, "version_no", *tracked_columns)
        .agg(
            F.min("month_date").alias("valid_from"), count("*").alias("months_reported")
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*store_keys).orderBy("version_no")
    )
    return versions.select(
        *store_keys,
        "version_no",
        *tracked_columns,
        "valid_from",
        valid_to.alias("valid_to"),
        "months_reported"
    )
