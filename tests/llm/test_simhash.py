"""Test SimHash near-duplicate groups against brute-force fingerprints and edges."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from shelftally.limits import BROADCAST_BYTES, ROWS_PER_TASK
from shelftally.llm import queries, simhash
from shelftally.llm.hamming_tree import HALF_MASKS, HammingTree, hamming_distances
from tests.llm.corpus import (
    assert_column_conflicts_handled,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_documents,
)


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(
    points: list[int], max_distance: int
) -> list[tuple[int, int]]:
    unsigned = np.array([point % 2**64 for point in points], np.uint64)
    pairs = np.argwhere(hamming_distances(unsigned[:, None], unsigned) <= max_distance)
    return [(points[i], points[j]) for i, j in pairs]


def clustered_points() -> list[int]:
    """Generate random fingerprints, pairs 0-5 bits apart, a dense cluster and a long chain."""
    rng = random.Random(5)

    def flip_bits(point, n_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    points = [rng.getrandbits(64) for _ in range(900)] + [0, 2**64 - 1]
    points += [flip_bits(point, i % 6) for i, point in enumerate(points)]
    points += [flip_bits(points[0], rng.randint(1, 4)) for _ in range(1000)]
    for _ in range(150):
        points.append(flip_bits(points[-1], 3))
    return sorted({point - 2**64 * (point >> 63) for point in points})


@pytest.mark.parametrize(
    ("reach", "shard_size"), [(3, 1_000_000), (3, 150), (5, 700), (0, 700)]
)
def test_connected_components_match_all_pairs_search(spark, reach, shard_size):
    points = clustered_points()
    df = spark.createDataFrame([(point,) for point in points], "fingerprint long")
    edges = simhash.build_fingerprint_edges(df, reach, shard_size).collect()
    assert reference_connected_components(
        points, edges
    ) == reference_connected_components(
        points, find_pairs_within_distance(points, reach)
    )


def test_edge_count_is_linear_for_a_clique(spark):
    points = sorted({(1 << i) | (1 << j) for i in range(40) for j in range(40)})
    df = spark.createDataFrame([(point,) for point in points], "fingerprint long")
    assert simhash.build_fingerprint_edges(df, 4).count() < 2 * len(points)


def count_compared_pairs(count: int) -> int:
    points = np.unique(np.random.default_rng(0).integers(0, 2**64, count, np.uint64))
    return sum(
        len(tree.leaves[leaf]) * len(probes)
        for tree in (HammingTree(points, 64, 3, mask) for mask in HALF_MASKS)
        for leaf, probes in tree.overlaps(points, tree.homes(points))
    )


def test_triangle_inequality_pruning_scales_subquadratically():
    small_count = count_compared_pairs(20_000)
    large_count = count_compared_pairs(200_000)
    assert small_count < 0.05 * 20_000**2 / 2
    assert large_count < 10**1.4 * small_count


def test_leaf_size_is_bounded_when_fingerprints_share_one_half():
    points = np.arange(5000, dtype=np.uint64)
    assert max(map(len, HammingTree(points, 64, 3, HALF_MASKS[1]).leaves)) <= 64


def near_duplicate_and_edge_case_rows() -> list[tuple]:
    original = generate_text(7, 1500)
    variants = [original.upper(), original.replace(" ", "\t"), f"{original} added"]
    variants += [original] * 40
    return [
        *edge_case_rows(),
        *enumerate(variants, 100),
        (None, generate_text(8, 50)),
        (None, generate_text(8, 50)),
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )

    def get_min_id(group):
        ids = (
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in group and row[0] is not None
        )
        return min(ids, default=None)

    return [
        (row[0], fp, groups[fp], get_min_id(groups[fp]))
        for row, fp in zip(rows, fingerprints)
    ]


def test_near_duplicates_matches_brute_force_on_edge_cases(spark, tmp_path):
    rows = near_duplicate_and_edge_case_rows()
    result = queries.near_duplicates(spark, write_documents(tmp_path, rows)).collect()
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, _, min_id in expected_groups(rows)
    ]
    assert Counter(map(tuple, result)) == Counter(expected)
    assert {row.component_id for row in result if (row.doc_id or 0) >= 100} == {100}


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_deduplication_keeps_one_row_per_group(spark, lower_limit, broadcast_bytes):
    lower_limit(BROADCAST_BYTES, broadcast_bytes)
    lower_limit(ROWS_PER_TASK, 10)
    rows = near_duplicate_and_edge_case_rows()
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "component")
    )
    min_ids = {group: min_id for _, _, group, min_id in expected_groups(rows)}
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_ids.values()
    )
    assert_column_conflicts_handled(deduplicated_df)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
