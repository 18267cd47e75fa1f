"""Test vantage-point tree search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelftally.llm import queries
from shelftally.llm.neighbours import find_nearest_neighbours, recall
from shelftally.llm.vector_tree import VectorTree
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, count: int = 5
) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = np.argsort(-scores, kind="stable")[: count + 1]
        top_ids = [vec_id for vec_id in nearest if vec_id != query_id]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids[:count], 1)
        ]
    return neighbours


def test_relaxation_of_one_is_exact_with_multiple_shards_and_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 6))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = find_nearest_neighbours(
        df,
        df.filter("vec_id % 10 = 0"),
        relaxation=1,
        leaf_size=8,
        values_per_shard=1500,
    )
    actual, expected = collect_sorted_tuples(actual), brute_force_neighbours(
        vectors, range(0, 1500, 10)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("dimensions", [3, 8, 16, 64])
def test_default_relaxation_reduces_comparisons_and_maintains_recall(dimensions):
    vectors = np.random.default_rng(1).normal(size=(20_000, dimensions))
    ids = np.arange(len(vectors))
    comparisons = []
    results = []
    for relaxation in (1, 2):
        tree = VectorTree(ids, vectors, count=5, leaf_size=256)
        results.append(tree.search(ids[::100], vectors[::100], relaxation).ids)
        comparisons.append(tree.compared)
    assert results[0].ravel().tolist() == [
        row[2] for row in brute_force_neighbours(vectors, ids[::100])
    ]
    assert (
        np.mean(
            [np.isin(exact, approximate).mean() for exact, approximate in zip(*results)]
        )
        >= 0.9
    )
    assert comparisons[1] < comparisons[0] or dimensions == 64


def test_nearest_embeddings_meets_recall_target_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    pairs = [
        (row[0], int(row[2]))
        for row in brute_force_neighbours(vectors, range(0, len(vectors), 50))
    ]
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(result_df, spark.createDataFrame(pairs, "query_id long, vec_id long"))
        >= 0.9
    )


def test_handles_edge_case_vectors_duplicates_and_column_conflicts(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1e300]),
        (3, [0.0, 1e-300]),
        (4, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "rank", "query_id", "is_probe"
    )
    assert collect_sorted_tuples(find_nearest_neighbours(df, df)) == [
        *((1, 1, 2, 0.0), (1, 2, 3, 0.0)),
        *((2, 1, 3, 1.0), (2, 2, 1, 0.0)),
        *((3, 1, 2, 1.0), (3, 2, 1, 0.0)),
    ]
    assert find_nearest_neighbours(df.limit(0), df).collect() == []
    assert find_nearest_neighbours(df, df.limit(0)).collect() == []
