"""Lookup tables with unique keys, and skew-resistant many-to-one joins to them."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelftally.errors import DuplicateKeyError
from shelftally.limits import BROADCAST_BYTES, ROWS_PER_TASK
from shelftally.workspace import materialize, materialize_summary

# Cap on salted keys, to bound the hot key table. Any remaining key has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the lowest ``order_by`` per key, preserving nulls.

    Uses an aggregation, so each task shuffles only one row per key.
    """
    first_row = min_by(struct(*columns), order_by).alias("_first")
    return rows.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def deduplicate_lookup(
    table: DataFrame, keys: Sequence[str], order_by: Column | str = "src_row"
) -> DataFrame:
    """Deduplicate a manually maintained table: drop null keys and keep the first row per key."""
    value_columns = [name for name in table.columns if name not in keys]
    return first_row_per_key(
        table.dropna(subset=list(keys)), keys, order_by, value_columns
    )


def find_duplicate_keys(
    table: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return keys that occur more than once, with their ``row_count`` and any extra aggregates."""
    key_counts = table.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggs)
    return key_counts.filter(col("row_count") > 1)


def require_unique(table: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise :class:`DuplicateKeyError` with a few examples if ``keys`` are not unique."""
    examples = find_duplicate_keys(table, keys).take(3)
    if examples:
        raise DuplicateKeyError(
            f"{name} repeats keys, such as {[row.asDict() for row in examples]}"
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, leaving the join strategy to Spark."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key and a size estimate, for :func:`join_lookups`."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    how: str

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str], how: str = "left") -> Self:
        """Materialize ``table`` and estimate its size.

        With ``how="inner"``, joining to the lookup drops unmatched rows.
        """
        materialized = materialize_summary(table)
        row_bytes = lit(32 + 16 * len(materialized.columns))
        for name, dtype in materialized.dtypes:
            if dtype.startswith(("string", "binary", "array", "map", "struct")):
                row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
        return cls(
            materialized,
            tuple(keys),
            materialized.agg(F.sum(row_bytes)).first()[0] or 0,
            how,
        )

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES.for_table(self.table)

    def renamed(self, **names: str) -> Self:
        """Return a copy of the lookup with the given columns renamed, including join keys."""
        keys = tuple(names.get(key, key) for key in self.keys)
        return replace(self, table=self.table.withColumnsRenamed(names), keys=keys)


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Null-safe join each lookup to ``rows``, which must contain all of the join keys.

    Small lookups are broadcast to avoid shuffling ``rows``. Larger ones use a shuffle join with
    hot keys salted. Salting requires counting the keys first, so streaming queries must join a
    large lookup per micro-batch.
    """
    return _join_lookups(rows, lookups, counted=rows)


def aggregate_and_join_lookups(
    rows: DataFrame,
    grain: Sequence[str],
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    *lookups: Lookup,
) -> DataFrame:
    """Join lookups to ``aggregate_fn(rows, grain)``. The grain must include all of the join keys.

    If the largest lookup is too big to broadcast, its join reuses the aggregation's shuffle.
    """
    if all(lookup.is_small for lookup in lookups):
        return join_lookups(aggregate_fn(rows, grain), *lookups)
    *other_lookups, largest = sorted(lookups, key=lambda lookup: lookup.size_bytes)
    salted_keys = [*largest.keys, "_salt"]
    join_sides = _add_salt(
        rows, largest, _find_hot_keys(rows, largest.keys), xxhash64(*grain)
    )
    # Wrap the keys in a struct so that nulls compare equal.
    salted_df, replicated_lookup = (
        side.withColumn("_slot", struct(*salted_keys)) for side in join_sides
    )
    aggregated = aggregate_fn(salted_df.repartition("_slot"), ["_slot", *grain])
    joined = aggregated.join(
        replicated_lookup.drop(*salted_keys).hint("shuffle_hash"), "_slot", largest.how
    )
    return _join_lookups(joined.drop("_slot"), other_lookups, counted=rows)


def _join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], counted: DataFrame
) -> DataFrame:
    joined = rows
    for lookup in lookups:
        if lookup.is_small:
            joined = null_safe_join(
                joined, broadcast(lookup.table), lookup.keys, lookup.how
            )
        else:
            joined = _salted_join(joined, lookup, _find_hot_keys(counted, lookup.keys))
    return joined


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most skewed keys, with the number of salt buckets (tasks) each one needs."""
    num_buckets = (
        ceil(count("*") / ROWS_PER_TASK.for_table(rows)).cast("int").alias("_pieces")
    )
    hot_keys = rows.groupBy(*keys).agg(num_buckets).filter(col("_pieces") > 1)
    return materialize(hot_keys.orderBy(desc("_pieces")).limit(MAX_HOT_KEYS))


def _salted_join(rows: DataFrame, lookup: Lookup, hot_keys: DataFrame) -> DataFrame:
    # The row hash spreads rows from the same input partition, and the partition ID spreads
    # identical rows. Both are deterministic across task retries, regardless of row order.
    is_hashable = not re.search(r"map<|variant", rows.schema.simpleString())
    hash_input = struct("*") if is_hashable else struct("*").cast("string")
    salt_source = F.hash(hash_input).cast("long") + spark_partition_id()
    salted_df, replicated_lookup = _add_salt(rows, lookup, hot_keys, salt_source)
    # Force a sort-merge join: Spark estimates size from compressed files and might still broadcast.
    return null_safe_join(
        salted_df, replicated_lookup.hint("merge"), [*lookup.keys, "_salt"], lookup.how
    ).drop("_salt")


def _add_salt(
    rows: DataFrame, lookup: Lookup, hot_keys: DataFrame, draw: Column
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with ``_salt`` derived from ``draw``, and the lookup replicated per salt."""
    num_buckets = coalesce("_pieces", lit(1))
    salt = when(num_buckets > 1, pmod(draw, num_buckets).cast("int")).otherwise(0)
    salted_df = null_safe_join(rows, broadcast(hot_keys), lookup.keys).withColumn(
        "_salt", salt
    )
    replicated_lookup = null_safe_join(
        lookup.table, broadcast(hot_keys), lookup.keys
    ).withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.drop("_pieces"), replicated_lookup.drop("_pieces")
