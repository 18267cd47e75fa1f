"""Test source targets against iterative redistribution, and training order against the schedules."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, expr, lit

from shelftally.limits import BROADCAST_BYTES, ROWS_PER_TASK
from shelftally.llm import queries
from shelftally.llm.curriculum import (
    assign_positions,
    assign_schedules_round_robin,
    expand_to_training_order,
)
from tests.llm.corpus import (
    assert_column_conflicts_handled,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import get_physical_plan, collect_sorted_tuples

SCHEMA = "doc_id long, source string, size long"


def redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + index % 3 for index, name in enumerate(names)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        scale = (sum(sizes.values()) - sum(capped.values())) / uncapped_weight
        over_cap = {
            name: 3 * sizes[name]
            for name in names
            if scale * weights[name] > 3 * sizes[name]
        }
        if over_cap.keys() <= capped.keys():
            return {name: scale * weights[name] for name in names} | capped
        capped |= over_cap


def test_source_mix_meets_capped_targets_with_skew_and_edge_cases(spark, tmp_path):
    rng = random.Random(3)
    sources = rng.choices(
        ["big", "Z", "é", "small", "tiny", None], [60, 15, 8, 4, 1, 12], k=600
    )
    rows = [
        (n, generate_text(n, rng.randint(1, 60)), None, name)
        for n, name in enumerate(sources, 100)
    ]
    rows += [(*row, None, "big") for row in edge_case_rows()] + [
        (0, " ", None, "blank")
    ]
    sizes = Counter({"blank": 0})
    for _, text, _, name in rows:
        sizes[name] += len(split_words(text))

    mix_df = queries.source_mix(spark, write_documents(tmp_path, rows))
    assert not re.search("Python|Arrow", get_physical_plan(mix_df))
    result = mix_df.collect()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert all(
        row.taken in [row.size * repeats for repeats in range(4)] for row in result
    )
    for name, target in redistributed_targets(sizes).items():
        source_rows = [row for row in result if row.source == name]
        assert all(
            (r.source_size, r.target) == (sizes[name], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_training_order_follows_schedules_throughout(spark):
    df = spark.createDataFrame([(n, "abc"[n % 3], 10) for n in range(3000)], SCHEMA)
    schedules = assign_schedules_round_robin([(2, 0, 0), (1, 1, 1), (0, 2, 2)])
    stream = expand_to_training_order(assign_positions(df, schedules)).collect()
    assert [row.position for row in stream] == sorted(row.position for row in stream)
    expected_counts = {
        0.25: (375, 250, 125),
        0.5: (500, 500, 500),
        1: (500, 1000, 1500),
    }
    for progress, expected in expected_counts.items():
        counts = Counter(row.source for row in stream if row.position <= progress)
        assert (counts["a"], counts["b"], counts["c"]) == expected
    assert [row.epoch for row in stream if row.source == "c"] == [0] * 1000 + [1] * 500


def test_result_is_independent_of_bands_partitioning_and_join_strategy(
    spark, lower_limit
):
    df = spark.createDataFrame(
        [(n % 150, "aab"[n % 3], n % 7) for n in range(400)], SCHEMA
    )

    def collect_mix(input_df, **options):
        assigned_df = assign_positions(
            input_df, assign_schedules_round_robin(queries.SCHEDULES), **options
        )
        return collect_sorted_tuples(expand_to_training_order(assigned_df))

    expected = collect_mix(df)
    lower_limit(BROADCAST_BYTES, 0)
    lower_limit(ROWS_PER_TASK, 50)
    assert collect_mix(df.repartition(5), band_bits=2) == expected


def test_handles_invalid_sizes_and_schedules(spark):
    rows = [
        (1, "a", 5),
        (2, "a", None),
        (3, "a", -4),
        (4, "b", 5),
        (5, "c", 5),
        (6, "d", 5),
    ]
    schedule = expr("map('a', array(1), 'b', array(), 'c', array(-1, null))[source]")
    assigned_df = assign_positions(
        spark.createDataFrame(rows, SCHEMA), schedule
    ).orderBy("doc_id")
    actual = [(row.target, len(row.positions)) for row in assigned_df.collect()]
    assert actual == [(15, 3), (15, 0), (15, 0), (0, 0), (0, 0), (0, 0)]


def test_handles_column_conflicts_and_empty_input(spark):
    base_df = with_conflicting_columns(
        spark.createDataFrame([(1, "a")], "doc_id long, source string"), "target"
    )
    df = base_df.withColumn("size", lit(4))
    schedule = array(lit(1))
    assert_column_conflicts_handled(
        expand_to_training_order(assign_positions(df, schedule)), "size", "target"
    )
    assert (
        expand_to_training_order(assign_positions(df.limit(0), schedule)).collect()
        == []
    )
