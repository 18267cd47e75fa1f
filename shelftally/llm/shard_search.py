"""Sharded index search that holds each shard's index rows in memory and streams its probe rows."""

from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shelftally.llm.batches import find_run_boundaries

SearchFunction = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def search_shards(
    df: DataFrame, num_shards: int, search: SearchFunction, output_schema: pa.Schema
) -> DataFrame:
    """Run ``search(index_rows, probe_batches)`` per ``shard``, returning ``output_schema`` rows.

    ``is_probe`` separates probe rows from index rows. Only a shard's index rows must fit in memory.
    """

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("shard", "is_probe")
            ]
            yield from (
                batch[start:stop]
                for start, stop in pairwise(find_run_boundaries(*keys))
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_runs in groupby(
            split_into_runs(batches), lambda run: run["shard"][0].as_py()
        ):
            index_batches, probe_batches = [], iter(())
            for run in shard_runs:
                if run["is_probe"][0].as_py():
                    probe_batches = chain([run], shard_runs)
                    break
                index_batches.append(run)
            if index_batches:
                yield from search(pa.concat_batches(index_batches), probe_batches)

    # Searching is expensive relative to its input size, so give each shard its own task.
    partitioned = df.repartitionById(
        num_shards, (col("shard") % num_shards).cast("int")
    )
    sorted_df = partitioned.sortWithinPartitions("shard", "is_probe")
    return sorted_df.mapInArrow(search_partition, from_arrow_schema(output_schema))
