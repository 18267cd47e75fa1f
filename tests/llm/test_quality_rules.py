"""Test statistics against brute force, sketches against exact quantiles, and adaptive filtering."""

import random
from collections import Counter

import numpy as np
import pytest

from shelftally.limits import BROADCAST_BYTES, ROWS_PER_TASK
from shelftally.llm import quantile_sketch, queries
from shelftally.llm.quality_rules import evaluate_quality
from shelftally.llm.text_statistics import with_statistics
from tests.llm.corpus import (
    assert_column_conflicts_handled,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import collect_sorted_tuples


def reference_statistics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 10 or 5 * n_repeated_words > len(words),
    )


def test_query_statistics_match_brute_force(spark, tmp_path):
    rng = random.Random(6)
    fragments = ["a ", "a ", "é ", "#<", "\n", "\r\n", " ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = queries.quality_verdicts(spark, write_documents(tmp_path, rows)).collect()
    expected = [(doc_id, *reference_statistics(text or "")) for doc_id, text in rows]
    assert Counter(row[:7] for row in result) == Counter(expected)
    assert all(
        row.kept is (not row.base_failed and not row.failed_rules) for row in result
    )


def test_sketches_merge_exactly_and_stay_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000))
    df = spark.createDataFrame([("k", n % 7, v) for n, v in enumerate(values.tolist())])
    df = df.toDF("key", "batch", "value")
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketch(df, ["key", "batch"], "value"), ["key"]
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        quantile_sketch.build_sketch(df, ["key"], "value")
    )
    (actual,) = quantile_sketch.estimate_quantiles(
        merged_df, ["key"], low=0.1, mid=0.5, top=0.99
    ).collect()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert actual[2:] == pytest.approx(tuple(exact), rel=quantile_sketch.RELATIVE_ERROR)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_quality_thresholds_adapt_to_each_source(spark, lower_limit, broadcast_bytes):
    def generate_tabular_text(seed):
        return generate_text(seed, 120).replace(" ", "| ")

    lower_limit(BROADCAST_BYTES, broadcast_bytes)
    lower_limit(ROWS_PER_TASK, 100)
    rows = [(n, generate_text(n, 120), "aa", None) for n in range(600)]
    rows += [(n, generate_tabular_text(n), "aa", "tables") for n in range(600, 750)]
    rows += [
        (-1, generate_tabular_text(600), "aa", None),
        (-2, generate_text(1, 120).upper(), "aa", "a source of one"),
    ]
    rows.append(
        (
            -3,
            " ".join(f"{word} {word}" for word in split_words(generate_text(2, 60))),
            "aa",
            None,
        )
    )
    rejected_df = evaluate_quality(with_statistics(documents(spark, rows))).filter(
        "not kept"
    )
    assert {row.doc_id: row.failed_rules for row in rejected_df.collect()} == {
        -1: ["symbols"],
        -2: ["capitals"],
        -3: ["echoes"],
    }


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.98
    )
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1


def test_handles_column_conflicts_and_empty_input(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 30))]), "n_words", "rule", "symbols_high"
    )
    assert_column_conflicts_handled(
        evaluate_quality(with_statistics(df)), "n_words", "kept"
    )
    assert evaluate_quality(with_statistics(documents(spark, []))).collect() == []
