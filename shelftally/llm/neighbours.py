"""Approximate nearest neighbour search by cosine similarity, using a vantage-point tree per shard.

Candidates are partitioned into bounded-size shards by a hash of the row, so duplicate vectors do
not cause skew. Queries are streamed through every shard in batches, and each shard returns its
local top-k. Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from shelftally.llm.batches import flatten_lists, build_record_batch
from shelftally.llm.shard_search import search_shards
from shelftally.llm.vector_tree import VectorTree
from shelftally.operators.ordering import top_n_per_group

_QUERY_BATCH_SIZE = 2048
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    count: int = 5,
    relaxation: float = 2.0,
    leaf_size: int = 256,
    values_per_shard: int = 4_000_000,
) -> DataFrame:
    """Return each query's ``count`` nearest candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact cosine similarity in double
    precision, with ties broken by ascending id. A ``relaxation`` of 1 gives an exact search; larger
    values prune more and return neighbours within that factor of the true neighbours' distance.

    Queries exclude their own id and only match vectors of the same dimension. Rows that share an id
    count as one item, scored by its closest vector. Rows are dropped if the id is null, or if
    the vector is null, empty, zero, or has a null or non-finite component. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if relaxation < 1 or count < 1 or leaf_size < 1:
        raise ValueError("The relaxation, the count and the leaf size are at least 1")
    valid_candidates = _filter_valid_embeddings(candidates)
    valid_queries = _filter_valid_embeddings(queries)
    num_rows, num_values = valid_candidates.agg(
        F.count("*"), F.sum(size("embedding"))
    ).first()
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    parallelism = min(num_cores, num_rows // (8 * leaf_size))
    num_shards = max(math.ceil((num_values or 0) / values_per_shard), parallelism, 1)

    def query_shard(
        shard_candidates: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = VectorTree(*_as_matrix(shard_candidates), count, leaf_size)
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                ids, vectors = _as_matrix(batch[start : start + _QUERY_BATCH_SIZE])
                nearest = tree.search(ids, vectors, relaxation)
                match_indices = np.nonzero(np.isfinite(nearest.scores))
                yield build_record_batch(
                    _NEIGHBOUR_SCHEMA,
                    ids[match_indices[0]],
                    nearest.ids[match_indices],
                    nearest.scores[match_indices],
                )

    shard_offset = size("embedding").cast("long") * num_shards
    candidate_shard = shard_offset + pmod(
        xxhash64("vec_id", "embedding"), lit(num_shards)
    )
    query_shards = explode(sequence(shard_offset, shard_offset + num_shards - 1))
    sharded_df = valid_candidates.withColumns(
        {"shard": candidate_shard, "is_probe": lit(False)}
    ).unionByName(
        valid_queries.withColumns({"shard": query_shards, "is_probe": lit(True)})
    )
    matches_df = search_shards(
        sharded_df, num_shards, query_shard, _NEIGHBOUR_SCHEMA
    ).repartition("query_id")
    max_scores_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = top_n_per_group(
        max_scores_df, ["query_id"], [desc("score"), asc("vec_id")], count, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found in ``approximate_df``, for tuning ``relaxation``."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.select(*join_keys).join(
        approximate_df.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits_df.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _as_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), flatten_lists(batch["embedding"])[0].reshape(
        len(batch), -1
    )
