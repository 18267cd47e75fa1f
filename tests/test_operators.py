"""Check DataFrame operators against plain Python on their small-data and large-data code paths."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, spark_partition_id

from shelftally.errors import DuplicateKeyError
from shelftally.limits import BROADCAST_BYTES, ROWS_PER_TASK, ROWS_PER_WINDOW
from shelftally.operators import lookups, ranking
from shelftally.operators.components import connected_components
from shelftally.operators.lookups import (
    Lookup,
    join_lookups,
    deduplicate_lookup,
    require_unique,
)
from shelftally.operators.ordering import top_n_rows, number_rows, top_n_per_group
from shelftally.operators.periods import lag_column, with_lag_columns
from shelftally.operators.stacking import union_by_name
from tests.support import get_physical_plan, collect_sorted_tuples


def make_partitioned_df(spark, names: str, rows: list[tuple], partitions: int = 4):
    arrow_table = pa.table([list(column) for column in zip(*rows)], names.split())
    return spark.createDataFrame(arrow_table).repartition(partitions)


def test_deduplicate_lookup_keeps_first_row_intact_and_drops_null_keys(spark):
    rows = [(3, "a", "late"), (1, "a", None), (2, None, "keyless"), (4, "b", "only")]
    deduplicated_df = deduplicate_lookup(
        make_partitioned_df(spark, "src_row key value", rows), ["key"]
    )
    assert collect_sorted_tuples(deduplicated_df, "key", "value") == [
        ("a", None),
        ("b", "only"),
    ]


def test_require_unique_reports_duplicate_keys(spark):
    df = make_partitioned_df(spark, "key", [("a",), (None,), (None,)])
    require_unique(df.distinct(), ["key"], "The list")
    with pytest.raises(DuplicateKeyError, match="The list repeats.*None"):
        require_unique(df, ["key"], "The list")


class TestJoinLookups:
    KEYS = ["hot"] * 300 + [None] * 200 + ["unlisted"] * 150 + ["cold", ""]
    LISTED = {"hot": 1, None: 2, "cold": 3, "unused": 4}

    @pytest.fixture
    def rows(self, spark):
        return make_partitioned_df(
            spark, "key", [(key,) for key in self.KEYS], partitions=12
        )

    @pytest.fixture(params=["broadcast", "salted"])
    def strategy(self, request, monkeypatch, lower_limit):
        if request.param == "salted":
            lower_limit(BROADCAST_BYTES, 0)
            lower_limit(ROWS_PER_TASK, 25)
            monkeypatch.setattr(lookups, "MAX_HOT_KEYS", 2)
        return request.param

    def lookup(self, spark, how: str) -> Lookup:
        return Lookup.measure(
            make_partitioned_df(spark, "key value", list(self.LISTED.items())),
            ["key"],
            how,
        )

    def test_left_join_neither_duplicates_nor_drops_rows(self, spark, rows, strategy):
        joined_df = join_lookups(rows, self.lookup(spark, "left"))
        assert Counter(collect_sorted_tuples(joined_df)) == Counter(
            (key, self.LISTED.get(key)) for key in self.KEYS
        )
        assert ("_salt" in get_physical_plan(joined_df)) == (strategy == "salted")

    @pytest.mark.parametrize("how", ["inner", "left_semi"])
    def test_inner_and_semi_joins_keep_only_matched_keys(
        self, spark, rows, strategy, how
    ):
        key_counts = Counter(
            key
            for (key,) in collect_sorted_tuples(
                join_lookups(rows, self.lookup(spark, how)), "key"
            )
        )
        assert key_counts == {"hot": 300, None: 200, "cold": 1}

    @pytest.mark.parametrize(
        "identical", [True, False], ids=["identical rows", "one partition"]
    )
    def test_salting_distributes_hot_keys_across_partitions(self, spark, identical):
        session = spark.newSession()
        settings = {
            BROADCAST_BYTES.setting: 0,
            ROWS_PER_TASK.setting: 25,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 50,
        }
        for setting, value in settings.items():
            session.conf.set(setting, value)
        records = [
            (key, 0 if identical else serial) for serial, key in enumerate(self.KEYS)
        ]
        skewed_df = make_partitioned_df(
            session, "key serial", records, partitions=12 if identical else 1
        )
        joined_df = join_lookups(skewed_df, self.lookup(session, "left"))
        rows_per_task = Counter(
            collect_sorted_tuples(joined_df.select(spark_partition_id().alias("task")))
        )
        assert max(rows_per_task.values()) <= 100


def test_lookup_size_estimate_counts_string_bytes(spark):
    lookup = Lookup.measure(
        make_partitioned_df(spark, "key name", [("a", "é" * 5_000), ("b", None)]),
        ["key"],
    )
    assert 10_000 < lookup.size_bytes < 10_500


class TestOrdering:
    ORDER = ("name", "serial")

    @pytest.fixture
    def ordered(self):
        rng = random.Random(3)
        names = ["hot"] * 5 + [None, "", "a", "Z", "ＷEST", "𝔚EST"]
        rows = [
            (rng.choice(names), serial) for serial in rng.sample(range(-500, 500), 300)
        ]
        return sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))

    def test_rows_are_numbered_in_code_point_order(self, spark, ordered):
        numbered_df = number_rows(
            make_partitioned_df(spark, "name serial", ordered), self.ORDER, "position"
        )
        expected = [(position, *row) for position, row in enumerate(ordered, 1)]
        assert collect_sorted_tuples(numbered_df, "position", *self.ORDER) == expected

    @pytest.mark.parametrize("count", [0, 1, 7, 150, 299, 1_000])
    def test_top_n_rows_returns_first_rows_in_sort_order(self, spark, ordered, count):
        top_df = top_n_rows(
            make_partitioned_df(spark, "name serial", ordered), self.ORDER, count
        )
        assert Counter(collect_sorted_tuples(top_df)) == Counter(ordered[:count])

    def test_top_n_per_group_applies_limit_before_shuffle(self, spark, ordered):
        df = make_partitioned_df(spark, "name serial", ordered)
        top_df = top_n_per_group(df, ["name"], [asc("serial")], 2, "position")
        hot_key_rows = [row for row in ordered if row[0] == "hot"]
        assert (
            collect_sorted_tuples(top_df.filter("name = 'hot'"), *self.ORDER)
            == hot_key_rows[:2]
        )
        assert "WindowGroupLimit" in get_physical_plan(top_df)


def test_lag_columns_use_calendar_month_offsets(spark):
    def to_month_date(index: int) -> date:
        return date(2025 + index // 12, index % 12 + 1, 1)

    rng = random.Random(5)
    values = {
        (key, index): rng.choice([None, 1, 2, 3])
        for key in ("a", "b", "c", None)
        for index in rng.sample(range(20), 9)
    }
    rows = [
        (key, to_month_date(index), value) for (key, index), value in values.items()
    ]
    lagged_df = with_lag_columns(
        make_partitioned_df(spark, "key month_date value", rows),
        ["key"],
        ["value"],
        depth=3,
    )

    expected_keys = {
        (key, index + offset) for key, index in values for offset in range(4)
    }
    expected = [
        (
            key,
            to_month_date(index),
            *(values.get((key, index - lag)) for lag in range(4)),
        )
        for key, index in expected_keys
    ]
    lag_columns = [lag_column("value", lag) for lag in (1, 2, 3)]
    assert Counter(
        collect_sorted_tuples(
            lagged_df.select("key", "month_date", "value", *lag_columns)
        )
    ) == Counter(expected)


@pytest.mark.parametrize("groups", [["team"], []], ids=["grouped", "overall"])
@pytest.mark.parametrize("rows_per_window", [1, 100, 10_000])
def test_ranking_is_independent_of_window_partition_size(
    spark, lower_limit, groups, rows_per_window
):
    lower_limit(ROWS_PER_WINDOW, rows_per_window)
    rng = random.Random(7)
    cents = [0] * 20 + [-40, -1, 1, 10**20, 10**20 + 1, *range(99_990, 100_010)]
    rows = [
        (
            rng.choice(["big"] * 5 + ["small", None]),
            Decimal(rng.choice(cents)).scaleb(-2),
        )
        for _ in range(300)
    ]

    def compute_expected_ranking(team: str | None, value: Decimal) -> tuple:
        group_values = [
            other for other_team, other in rows if not groups or other_team == team
        ]
        rank = 1 + sum(other > value for other in group_values)
        return (
            team,
            value,
            rank,
            sum(other for other in group_values if other >= value),
            sum(group_values),
        )

    ranked_df = ranking.with_ranking(
        make_partitioned_df(spark, "team value", rows), groups, "value"
    )
    actual = collect_sorted_tuples(ranked_df, "team", "value", *ranking.RANKING_COLUMNS)
    assert Counter(actual) == Counter(compute_expected_ranking(*row) for row in rows)


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path_edges = [(f"c{i}", f"c{i + 1}") for i in range(60)]
    star_edges = [("hub", f"h{i}") for i in range(100)]
    edges_df = make_partitioned_df(
        spark, "left right", [*path_edges, *star_edges, *star_edges, ("alone", "alone")]
    )
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(
        connected_components(edges_df), "node", "component"
    ):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [
        sorted({node for edge in graph for node in edge})
        for graph in (path_edges, star_edges)
    ]
    assert sorted(nodes_by_component.values()) == expected


def test_union_by_name_null_fills_missing_columns_and_keeps_duplicates(spark):
    dfs = [
        make_partitioned_df(spark, "a b", [(1, 2), (1, 2)]),
        make_partitioned_df(spark, "b", [(3,)]),
    ]
    assert collect_sorted_tuples(union_by_name(dfs)) == [(1, 2), (1, 2), (None, 3)]
