"""Models outperform their baselines on held-out data, with no leakage into training."""

from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression

from shelftally.errors import ConvergenceError
from shelftally.learning import linear, queries, store_segments
from shelftally.sql_definitions import load_definitions
from tests.support import (
    connect_duckdb,
    make_stock_line,
    make_records,
    collect_sorted_tuples,
    write_inputs,
)


@pytest.fixture(scope="module")
def altered_dir(sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample history with the latest month's quantities and costs tripled."""
    output_dir = tmp_path_factory.mktemp("altered")
    with connect_duckdb(sample_dir) as conn:
        conn.sql(load_definitions()["dim_date"]).create("months")
        query = """
            SELECT history.* REPLACE (
                (stock_qty * factor)::DECIMAL(18, 2) AS stock_qty,
                (stock_cost_value * factor)::DECIMAL(18, 2) AS stock_cost_value
            )
            FROM stock_history AS history
            JOIN (SELECT *, if(month_date = max(month_date) OVER (), 3, 1) AS factor FROM months)
            USING (report_month)
        """
        conn.sql(query).write_parquet(str(output_dir / "stock_history.parquet"))
    return str(output_dir)


def test_therapy_area_classifier_beats_majority_class_baseline(spark, sample_dir):
    rows = queries.suggest_therapy_area(spark, sample_dir).collect()
    train_counts = Counter(
        row.clean_therapy_area for row in rows if row.data_split == "train"
    )
    held_out = [row for row in rows if row.data_split == "test"]
    majority_class = max(train_counts, key=train_counts.get)
    accuracy = np.mean(
        [row.predicted_area == row.clean_therapy_area for row in held_out]
    )
    assert (
        accuracy
        > np.mean([row.clean_therapy_area == majority_class for row in held_out]) + 0.25
    )
    assert all(
        row.predicted_area in train_counts and 0 <= row.confidence <= 1 for row in rows
    )


def test_predicts_therapy_area_from_name_stem_ignoring_case(spark, tmp_path):
    categories = {
        "ABAPRIL": "C",
        "KELOPRIL 5": "C",
        "MUZOLE": "G",
        "TIRAZOLE": "G",
        "BEXAPRIL": "C",
    }
    categories |= dict.fromkeys(["Vixazole", "VIXAZOLE", "", None], "NEW")
    lines = [
        make_stock_line("May 2026", "S", name, 1, 1, category=categories[name])
        for name in categories
    ]
    category_map = make_records(
        "category clean_therapy_area", ("C", "HEART"), ("G", "GUT")
    )
    data_dir = write_inputs(tmp_path, stock_history=lines, category_map=category_map)
    predictions = {
        row[0]: row for row in queries.suggest_therapy_area(spark, data_dir).collect()
    }
    assert predictions.keys() == categories.keys() - {None}
    assert predictions["BEXAPRIL"][1:4] == ("HEART", "test", "HEART")
    assert predictions["Vixazole"][1:4] == (None, "unmapped", "GUT")
    assert predictions["Vixazole"][1:] == predictions["VIXAZOLE"][1:]


def test_short_history_falls_back_to_level_forecast(spark, tmp_path):
    costs = {
        "steady": (50, 50, 70),
        "empty": (0, None, 5),
        "owing": (-3, -3, 1),
        None: (1, 1, 1),
    }
    lines = [
        make_stock_line(month, store, "P", 1, cost)
        for store in costs
        for month, cost in zip(("Jan 2026", "Feb 2026", "May 2026"), costs[store])
    ]
    data_dir = write_inputs(
        tmp_path, stock_history=[*lines, make_stock_line("May 2026", "new", "P", 1, 1)]
    )
    assert collect_sorted_tuples(
        queries.forecast_store_value(spark, data_dir).drop("account_name")
    ) == [
        ("empty", date(2026, 5, 1), 5, 0, 0),
        ("owing", date(2026, 5, 1), 1, -3, 0),
        ("steady", date(2026, 5, 1), 70, 50, pytest.approx(50)),
    ]


def make_training_examples(spark):
    columns = [
        "id / 20 AS x",
        "id % 3 / 3 AS noise",
        "double(id > 9) AS label",
        "1D AS weight",
    ]
    return spark.range(20).selectExpr(*columns)


@pytest.mark.parametrize("estimator", [LogisticRegression, LinearRegression])
def test_linear_model_fits_small_training_set(spark, estimator):
    train_df = make_training_examples(spark)
    score = linear.fit_linear_score(estimator(regParam=1e-3), train_df, ["x", "noise"])
    ranked_labels = [
        label
        for _, label in collect_sorted_tuples(
            train_df.select(score.alias("score"), "label")
        )
    ]
    assert ranked_labels[:8] == [0] * 8 and ranked_labels[-8:] == [1] * 8


def test_fit_raises_convergence_error_at_iteration_limit(
    spark, scenario_dir, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_PASSES", 1)
    monkeypatch.setattr(store_segments, "MAX_PASSES", 0)
    with pytest.raises(ConvergenceError):
        linear.fit_linear_score(
            LogisticRegression(), make_training_examples(spark), ["x", "noise"]
        )
    with pytest.raises(ConvergenceError):
        queries.segment_stores(spark, scenario_dir)


def therapy_area_shares_by_store(data_dir: str) -> pd.DataFrame:
    lines = pd.read_parquet(Path(data_dir) / "stock_history.parquet")
    lines = lines[(lines.stock_qty.astype(float) > 0) & lines.store_code.notna()]
    category_map = pd.read_parquet(Path(data_dir) / "category_map.parquet").dropna(
        subset="category"
    )
    lookup = (
        category_map.sort_values("src_row")
        .drop_duplicates("category")
        .set_index("category")
    )
    areas = lines.category.map(lookup.clean_therapy_area).fillna("no area")
    return pd.crosstab([lines.account_name, lines.store_code], areas, normalize="index")


def min_inertia_across_restarts(points: np.ndarray) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(20):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_segment_inertia_is_close_to_best_kmeans_restart(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    area_shares = therapy_area_shares_by_store(data_dir)
    stores = queries.segment_stores(spark, data_dir).toPandas()
    stores = stores.set_index(["account_name", "store_code"]).loc[area_shares.index]
    centroids = area_shares.groupby(stores.segment_no).mean()
    distances = np.square(area_shares.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assigned_distances = distances[np.arange(len(stores)), stores.segment_no]
    assert stores.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == stores.segment_no) >= 0.99
    assert assigned_distances.sum() <= 1.15 * min_inertia_across_restarts(
        area_shares.to_numpy()
    )


def test_identical_features_share_a_segment_even_if_segments_are_left_empty(
    spark, tmp_path
):
    categories = {"S1": "CG", "S2": "CCGG", "S3": "C"}
    lines = [
        make_stock_line("", store, "P", 1, 1, category=c)
        for store in categories
        for c in categories[store]
    ]
    category_map = make_records("category clean_therapy_area", ("C", "HEART"))
    data_dir = write_inputs(tmp_path, stock_history=lines, category_map=category_map)
    stores = collect_sorted_tuples(
        queries.segment_stores(spark, data_dir).drop("account_name")
    )
    assert stores[0][2] == stores[1][2] != stores[2][2]
    assert [(store[1], store[3]) for store in stores] == [(2, 0), (4, 0), (1, 0)]


@pytest.mark.parametrize("count", [5, 12])
def test_small_dataset_with_distinct_features_has_no_empty_segments(
    spark, tmp_path, count
):
    lines = [
        make_stock_line("", f"S{store}", "P", 1, 1, category=category)
        for store in range(count)
        for category in "G" + "C" * (store + 1) ** 2
    ]
    category_map = make_records("category clean_therapy_area", ("C", "HEART"))
    data_dir = write_inputs(tmp_path, stock_history=lines, category_map=category_map)
    segments = collect_sorted_tuples(
        queries.segment_stores(spark, data_dir), "segment_no"
    )
    assert len(segments) == count and {segment_no for (segment_no,) in segments} == {
        0,
        1,
        2,
        3,
        4,
    }
