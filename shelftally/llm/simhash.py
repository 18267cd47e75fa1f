"""Near-duplicate detection with SimHash, using vantage-point trees for exact neighbour search.

Fingerprints are deduplicated first. Two small trees then partition them into shards, and each
fingerprint also probes the later shards that overlap its search radius. Each shard searches a local
tree and emits only a spanning forest of the edges, so a large group of near duplicates yields about
as many rows as it has members. A connected components step merges the forests.

The search cost grows roughly as n^1.35, where n is the number of distinct fingerprints.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelftally.llm.batches import (
    build_record_batch,
    broadcast_object,
    with_arrow_columns,
)
from shelftally.llm.columns import (
    nest_input_columns,
    sanitize_text,
    unnest_input_columns,
)
from shelftally.llm.hamming_tree import HALF_MASKS, HammingTree, hamming_distances
from shelftally.llm.shard_search import search_shards
from shelftally.operators.components import connected_components
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.operators.ordering import top_n_per_group
from shelftally.workspace import materialize, materialize_summary

_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_LEAF_SIZE = 64
_PROBE_BATCH_SIZE = 200_000
_PAIR_BATCH_SIZE = 500_000
# Fingerprints sampled per shard to choose the boundaries. A shard holds at least ten times as many.
_SAMPLE_PER_SHARD = 32
# Caps the size of the sample and the broadcast routing trees. Past this limit, shards grow instead.
_MAX_SHARDS = 100_000

_FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})
_ROUTING_SCHEMA = pa.schema(
    {"shard": pa.int32(), "is_probe": pa.bool_(), "fingerprint": pa.int64()}
)
_EDGE_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with the signed 64-bit SimHash of each full text.

    A bit is set if it is set in the XXH64 of more than half the shingles, after ASCII lowercasing.
    A text with fewer than ``shingle_words`` words is one shingle. A text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return [
            np.frombuffer(
                b"".join(_simhash(doc, shingle_words) for doc in encoded), "<i8"
            )
        ]

    return with_arrow_columns(
        documents, compute_fingerprints, _FINGERPRINT_SCHEMA, sanitize_text(text)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Texts are connected if their fingerprints differ in at most ``max_distance`` bits. Rows that
    share an id are grouped by their own texts. A group with only null ids has a null id. Null and
    empty texts have fingerprint 0. Other columns are ignored, and empty input gives empty output.
    """
    hashed_df = with_fingerprints(documents.select("doc_id", text), shingle_words, text)
    fingerprints_df = materialize(hashed_df.select("doc_id", "fingerprint"))
    group_lookup = Lookup.measure(
        _find_duplicate_components(fingerprints_df, max_distance), ["fingerprint"]
    )
    component_id = coalesce("first_id", "doc_id").alias("component_id")
    return join_lookups(fingerprints_df, group_lookup).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by row hash, and
    identical rows are kept once. Input column names cannot collide with internal ones, and empty
    input gives empty output.
    """
    join_keys = ["doc_id", "text_hash"]
    nested_df = nest_input_columns(
        documents, doc_id=col("doc_id"), text_hash=xxhash64(text)
    )
    hashed_df = with_fingerprints(nested_df, shingle_words, f"row.{text}")
    fingerprints_df = materialize(hashed_df.select(*join_keys, "fingerprint"))
    group_lookup = Lookup.measure(
        _find_duplicate_components(fingerprints_df, max_distance),
        ["fingerprint"],
        "inner",
    )
    labels_df = (
        join_lookups(fingerprints_df, group_lookup)
        .select(*join_keys, "component", "first_id")
        .distinct()
    )
    labelled_df = join_lookups(nested_df, Lookup.measure(labels_df, join_keys))

    is_grouped = col("component").isNotNull()
    candidates_df = labelled_df.where(
        is_grouped & col("doc_id").eqNullSafe(col("first_id"))
    )
    tie_break = [xxhash64(col("row").cast("string"))]
    canonical_df = top_n_per_group(candidates_df, ["component"], tie_break, 1, "place")
    return unnest_input_columns(
        labelled_df.where(~is_grouped).select("row").union(canonical_df.select("row"))
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 1_000_000
) -> DataFrame:
    """Return ``(left, right)`` edges with the connectivity of all pairs within ``max_distance`` bits.

    ``fingerprints`` must be distinct. Each task holds about ``shard_size`` of them regardless of
    skew, and the resulting components do not depend on that size.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("A distance between fingerprints is from 0 to 64 bits")
    spark = fingerprints.sparkSession
    points_df = fingerprints.select("fingerprint")
    n_points = points_df.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_points // (10 * _SAMPLE_PER_SHARD)
    )
    n_shards = min(max(math.ceil(n_points / shard_size), parallelism, 1), _MAX_SHARDS)
    sample_size = _SAMPLE_PER_SHARD * (n_shards - 1)
    sample_key = pmod(xxhash64("fingerprint"), lit(max(n_points, 1)))
    sample_df = (
        points_df.where(sample_key < 2 * sample_size)
        .orderBy(sample_key, "fingerprint")
        .limit(sample_size)
    )
    sample = _to_unsigned_fingerprints(sample_df.toArrow())
    routing_trees = [
        HammingTree(sample, _SAMPLE_PER_SHARD, max_distance, mask)
        for mask in HALF_MASKS
    ]
    broadcast_trees = broadcast_object(spark, routing_trees)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probes in _rebatch_fingerprints(batches):
            for tree_idx, tree in enumerate(broadcast_trees.value):
                assigned_leaves = tree.homes(probes)
                for leaf, probe_idx in tree.overlaps(probes, assigned_leaves):
                    shard_ids = np.full(
                        len(probe_idx), len(HALF_MASKS) * leaf + tree_idx
                    )
                    yield build_record_batch(
                        _ROUTING_SCHEMA,
                        shard_ids,
                        assigned_leaves[probe_idx] != leaf,
                        probes[probe_idx].view("i8"),
                    )

    routed_df = points_df.mapInArrow(
        route_to_shards, from_arrow_schema(_ROUTING_SCHEMA)
    )
    n_shard_ids = len(HALF_MASKS) * max(len(tree.leaves) for tree in routing_trees)
    return search_shards(
        routed_df,
        n_shard_ids,
        partial(_build_spanning_forest, max_distance),
        _EDGE_SCHEMA,
    )


def _find_duplicate_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``component`` and ``first_id`` for each ``fingerprint`` in a multi-row group."""
    aggregations = F.min("doc_id").alias("id"), count("*").alias("rows")
    distinct_df = materialize(df.groupBy("fingerprint").agg(*aggregations))
    labels_df = connected_components(build_fingerprint_edges(distinct_df, max_distance))
    duplicates_df = (
        distinct_df.join(labels_df, col("fingerprint") == col("node"), "left")
        .where(col("node").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint", "id", coalesce("component", "fingerprint").alias("component")
        )
    )
    members_df = materialize_summary(duplicates_df)
    min_ids_df = members_df.groupBy("component").agg(F.min("id").alias("first_id"))
    return join_lookups(
        members_df.drop("id"), Lookup.measure(min_ids_df, ["component"])
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def _to_unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _rebatch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield fingerprints in arrays large enough to amortize the cost of a tree traversal."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(_to_unsigned_fingerprints(batch))
        size += len(batch)
        if size >= _PROBE_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _build_spanning_forest(
    reach: int, member_rows: pa.RecordBatch, probe_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of a shard's member-to-member and probe-to-member edges.

    Each tree is a star rooted at its lowest fingerprint, so connected components can merge it in
    one pass.
    """
    members = _to_unsigned_fingerprints(member_rows.sort_by("fingerprint"))
    mask = HALF_MASKS[member_rows["shard"][0].as_py() % len(HALF_MASKS)]
    tree = HammingTree(members, _LEAF_SIZE, reach, mask)
    parents = np.arange(len(members))

    def iter_neighbour_pairs(
        probes: np.ndarray, first_leaves: np.ndarray
    ) -> Iterator[tuple]:
        for leaf, probe_idx in tree.overlaps(probes, first_leaves):
            member_idx = tree.leaves[leaf]
            for start in range(
                0, len(probe_idx), step := _PAIR_BATCH_SIZE // _LEAF_SIZE
            ):
                block = probe_idx[start : start + step]
                is_neighbour = (
                    hamming_distances(members[member_idx, None], probes[block]) <= reach
                )
                if is_neighbour.any():
                    leaf_pos, block_pos = np.nonzero(is_neighbour)
                    yield block[block_pos], member_idx[leaf_pos]

    def build_edge_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        return build_record_batch(
            _EDGE_SCHEMA, left.view(np.int64), right.view(np.int64)
        )

    for left_idx, right_idx in iter_neighbour_pairs(members, tree.homes(members)):
        _union_components(parents, left_idx, right_idx)
    for probes in _rebatch_fingerprints(probe_batches):
        # Link each probe to one anchor neighbour, and union the anchor with its other neighbours.
        anchors = np.full(len(probes), -1)
        for probe_idx, member_idx in iter_neighbour_pairs(
            probes, np.zeros(len(probes), np.int32)
        ):
            anchors[probe_idx] = np.where(
                anchors[probe_idx] < 0, member_idx, anchors[probe_idx]
            )
            _union_components(parents, anchors[probe_idx], member_idx)
        yield build_edge_batch(
            probes[anchors >= 0], members[_find_roots(parents, anchors[anchors >= 0])]
        )
    non_roots = np.flatnonzero(parents != np.arange(len(members)))
    yield build_edge_batch(members[non_roots], members[_find_roots(parents, non_roots)])


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[parents[nodes]] != parents[nodes]).any():
        parents[nodes] = parents[parents[nodes]]
    return parents[nodes]


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
