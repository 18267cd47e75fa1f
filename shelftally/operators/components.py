"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.workspace import materialize_summary

_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(left, right)`` edges to its ``component``'s representative node.

    Each pass contracts every node into its minimum neighbour and drops the resulting self-loops.
    The first passes compare node IDs, which collapses stars and dense subgraphs immediately.
    Later passes compare a reseeded hash, shrinking the graph by a constant factor each time, so the
    number of passes is logarithmic even for a long chain. Adjacency lists are never collected.
    Nodes that have only self-loops are excluded.
    """
    edges = materialize_summary(_normalize_edges(edges))
    mappings: list[Lookup] = []
    while not edges.isEmpty():
        mapping = Lookup.measure(
            _find_min_neighbours(edges, seed=len(mappings)), ["node"]
        )
        mappings.append(mapping)
        endpoints = [
            mapping.renamed(node=side, target=f"new_{side}")
            for side in ("left", "right")
        ]
        contracted = (
            join_lookups(edges, *endpoints)
            .select("new_left", "new_right")
            .toDF("left", "right")
        )
        edges = materialize_summary(_normalize_edges(contracted))
    if not mappings:
        return edges.toDF("node", "component")

    # Compose the mappings in reverse order so each join only covers the nodes of its own pass.
    labels = mappings.pop().renamed(target="component")
    for mapping in reversed(mappings):
        joined = join_lookups(mapping.table, labels.renamed(node="target"))
        endpoints = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
        labels = Lookup.measure(endpoints, ["node"])
    return labels.table


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return ordered.filter(col("left") != col("right")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    node_col = explode(array("left", "right")).alias("node")
    if seed < _ORDERED_PASSES:
        return (
            edges.select(node_col, "left")
            .groupBy("node")
            .agg(F.min("left").alias("target"))
        )
    ranked_endpoints = [
        struct(xxhash64(lit(seed), side).alias("rank"), col(side).alias("target"))
        for side in ("left", "right")
    ]
    candidates = edges.select(node_col, least(*ranked_endpoints).alias("offer"))
    return candidates.groupBy("node").agg(F.min("offer").target.alias("target"))
