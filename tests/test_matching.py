"""Compare similarity searches with brute-force all-pairs matching on synthetic names."""

import random
import re

import pytest
from pyspark.sql.functions import lit, size

from shelftally.matching import minhash, queries, trigrams
from tests.support import (
    make_stock_line,
    get_physical_plan,
    collect_sorted_tuples,
    write_inputs,
)


def add_typos(rng: random.Random, name: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + rng.choice(["", *"AEX𝔚"]) + name[pos + rng.randint(0, 1) :]
    return name


def similarity(left: str | None, right: str | None) -> float:
    normalized = [
        re.sub("[^A-Za-z0-9]", "", name or "").upper() for name in (left, right)
    ]
    left_grams, right_grams = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in normalized
    )
    return (
        len(left_grams & right_grams) / len(left_grams | right_grams)
        if left_grams and right_grams
        else 0
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(("threshold", "block"), [(0.5, 5_000), (0.3, 4)])
def test_matches_each_product_code_to_most_similar_name(
    spark, tmp_path, monkeypatch, threshold, block
):
    monkeypatch.setattr(trigrams, "_NAMES_PER_BLOCK", block)
    rng = random.Random(11)

    def make_product_name(num_syllables: int) -> str:
        stem = "".join(
            rng.choices(["BA", "KE", "LO", "MU", "TIR", "VEX", "ZOL"], k=num_syllables)
        )
        return f"{stem} {rng.choice([5, 50, 500])}mg {rng.choice(['TAB', 'CAP'])}"

    edge_cases = [
        None,
        "",
        "ab",
        "गोली",
        "AAAAAA",
        "ABC",
        "ABCDE",
        make_product_name(500),
    ]
    reference_names = [
        make_product_name(rng.randint(1, 5)) for _ in range(150)
    ] + edge_cases
    query_names = [
        add_typos(rng, name, rng.randint(0, 5)) for name in reference_names if name
    ]
    query_names += [*edge_cases, "a-a-a", "ABCD", "ABCDX"]
    skus = [
        rng.choice([None, "SKU Not Found", *[f"K{n}"] * 8])
        for n in range(len(reference_names))
    ]
    data_dir = write_inputs(
        tmp_path,
        stock_history=[
            make_stock_line("May 2026", "S", str(code), 1, 1, product_name=name)
            for code, name in enumerate(query_names)
        ],
        sku_reference=[
            {"sku_no": sku, "product_name": name}
            for sku, name in zip(skus, reference_names)
        ],
    )
    exact_matches = queries.suggest_sku_matches(
        spark, data_dir, threshold, exact=True
    ).collect()

    candidates = [
        name for name, sku in zip(reference_names, skus) if sku and sku.startswith("K")
    ]
    best_scores = [
        max(similarity(name, candidate) for candidate in candidates)
        for name in query_names
    ]
    expected = [
        (code, score) for code, score in enumerate(best_scores) if score >= threshold
    ]
    assert (
        sorted((int(row.product_code), row.similarity) for row in exact_matches)
        == expected
    )
    for row in exact_matches:
        ref_index = row.reference_row - 1
        assert row.sku_no == skus[ref_index]
        assert row.similarity == similarity(
            query_names[int(row.product_code)], reference_names[ref_index]
        )

    approx_matches = queries.suggest_sku_matches(spark, data_dir, threshold).collect()
    actual = {(int(row.product_code), row.similarity) for row in approx_matches}
    assert len(actual & set(expected)) >= 0.97 * len(expected)
    for code, ref_index, score in (
        (int(row[1]), row[2] - 1, row[4]) for row in approx_matches
    ):
        assert (
            threshold
            <= score
            == similarity(query_names[code], reference_names[ref_index])
        )


def generate_names_with_typos(
    count: int, num_edits: int
) -> tuple[list[str], list[str]]:
    rng = random.Random(count)
    syllables = [consonant + vowel for consonant in "BDKLMNPRSTVZ" for vowel in "AEIOU"]
    names = ["".join(rng.choices(syllables, k=6)) + "TAB" for _ in range(count)]
    return names, [add_typos(rng, name, num_edits) for name in names]


@pytest.mark.parametrize("count", [400, 6400])
def test_candidates_per_product_scale_with_cube_root_of_reference_size(spark, count):
    reference_df, query_df = (
        spark.createDataFrame(list(enumerate(names)), "entry long, text string")
        for names in generate_names_with_typos(count, 2)
    )
    assert minhash.find_candidate_pairs(
        query_df, reference_df, 0.5
    ).count() / count < 2 * count ** (1 / 3)


def test_candidate_join_prunes_only_dissimilar_pairs(spark, monkeypatch):
    reference_df, query_df = (
        spark.createDataFrame(
            list(enumerate(names)), "entry long, text string"
        ).withColumn("text", trigrams.normalize_for_matching("text"))
        for names in generate_names_with_typos(200, 2)
    )
    with monkeypatch.context() as no_pruning:
        no_pruning.setattr(minhash, "_can_reach", lambda threshold: lit(True))
        pairs_df = minhash.find_candidate_pairs(query_df, reference_df, 0.5)
        captured_dfs = []
    assert "Aggregate" not in get_physical_plan(pairs_df)
    monkeypatch.setattr(
        minhash,
        "best_matches",
        lambda df: captured_dfs.append(df) or trigrams.best_matches(df),
    )
    minhash.most_similar(query_df, reference_df, 0.5)

    candidates = collect_sorted_tuples(pairs_df, "text", "entry", "known_text")
    reference_rows = collect_sorted_tuples(reference_df, "text")
    scored = {
        (text, entry, similarity(text, ref_text))
        for text, entry, ref_text in candidates
    }
    similar = {
        pair for pair in scored if pair[2] >= 0.5 and pair[:1] not in reference_rows
    }
    retained = set(
        collect_sorted_tuples(captured_dfs[0], "text", "entry", "similarity")
    )
    assert similar and similar <= retained <= scored and len(retained) < len(scored) / 2


def test_lsh_band_count_is_capped_for_large_reference_tables(spark):
    name_df = spark.createDataFrame([("BAKELO5MGTAB",)], "text string")
    band_counts = [
        size(minhash._compute_band_hashes(10**exponent, 0.5)).alias(f"of_{exponent}")
        for exponent in (5, 7)
    ]
    assert collect_sorted_tuples(name_df.select(*band_counts)) == [(176, 176)]


def make_names_df_with_shared_code(spark, names: list[str]):
    rows = [(src_row, "0", name) for src_row, name in enumerate(names)]
    return spark.createDataFrame(rows, "src_row long, code_key string, name_key string")
