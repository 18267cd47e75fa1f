"""Test character models against textbook Kneser-Ney, and language ID on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelftally.llm import kneser_ney, queries
from shelftally.llm.kneser_ney import (
    CharacterModel,
    NormalizedTexts,
    compute_cross_entropies,
)
from shelftally.llm.language_id import identify_languages, train_identifier
from tests.llm.corpus import (
    assert_column_conflicts_handled,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_documents,
)

KNOWN_LANGUAGES = ("aa", "bb", "cc")


def labelled_rows(ids: range) -> list[tuple]:
    return [
        (
            n,
            generate_text(n, 5 + n % 90, KNOWN_LANGUAGES[n % 3]),
            KNOWN_LANGUAGES[n % 3],
        )
        for n in ids
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(documents(spark, labelled_rows(range(600))))


def trigrams(text: str) -> list[str]:
    normalized = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [normalized[i : i + 3] for i in range(len(normalized) - 2)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / (n1 + 2 * n2), 0.1), 0.9) if n1 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_chunked_cross_entropies_match_reference_kneser_ney(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_NGRAMS_AT_ONCE", 7)
    counts = Counter(trigrams(generate_text(1, 60)))
    ngrams = np.array([list(map(ord, ngram)) for ngram in counts], np.uint32)
    model = CharacterModel(ngrams, np.array(list(counts.values())))
    keys = [table.hashes for pair in model.orders for table in pair]
    assert all((hashes[1:] > hashes[:-1]).all() for hashes in keys)

    texts = [generate_text(2, 10), "  THE 12 st, ", generate_text(3, 10, "bb")]
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in trigrams(text)
            ]
        )
        for text in texts
    ]
    actual = compute_cross_entropies([model], NormalizedTexts(pa.array(texts), 3))[:, 0]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    unknown_rows = [(n, generate_text(n, 30, "dd"), "dd") for n in range(20)] + [
        (0, "Привет, мир!", "ru")
    ]
    df = documents(spark, [*labelled_rows(range(1000, 1300)), *unknown_rows])
    for row in identify_languages(df, identifier).collect():
        assert row.lang_pred in KNOWN_LANGUAGES
        assert row.rejected == (row.lang not in KNOWN_LANGUAGES)
        assert row.rejected or (row.lang_pred == row.lang and row.score > 0.9)


def test_long_text_is_scored_without_truncation(spark, identifier):
    text = f"{generate_text(1, 50_000, 'aa')} {generate_text(2, 400_000, 'cc')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), identifier).first().lang_pred
        == "cc"
    )


def test_training_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    rows = labelled_rows(range(300))
    limits = {"texts_per_language": 20, "max_ngrams": 900}
    baseline = train_identifier(documents(spark, rows), **limits)
    with_duplicates = train_identifier(
        documents(spark, [*rows[::-1], *[rows[0]] * 200]), **limits
    )
    assert [len(model.orders[-1][0].hashes) for model in baseline.models] == [300] * 3
    assert baseline.usual_entropies == pytest.approx(with_duplicates.usual_entropies)


def test_query_handles_edge_cases_and_excludes_held_out_rows_from_training(
    spark, tmp_path
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    labelled = labelled_rows(range(100, 400))
    rows = [(n, text, "leak" if is_held_out(n) else lang) for n, text, lang in labelled]
    rows += edge_case_rows()
    result = queries.language_predictions(
        spark, write_documents(tmp_path, rows)
    ).collect()
    assert [row.doc_id for row in result] == [row[0] for row in rows]
    assert [row.lang_pred for row in result[:300]] == [row[2] for row in labelled]
    for prediction, (doc_id, text, *_) in zip(result, rows):
        assert prediction.held_out is is_held_out(doc_id)
        assert prediction.lang_pred in (
            KNOWN_LANGUAGES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= prediction.score <= 1


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [
        row.lang_pred == row.lang and not row.rejected for row in held_out_df.collect()
    ]
    assert np.mean(is_correct) > 0.97


def test_ties_are_broken_by_language_name(spark):
    df = documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    result = identify_languages(df, train_identifier(df)).collect()
    predictions = {(row.lang_pred, round(row.score, 9), row.rejected) for row in result}
    assert predictions == {("mm", 0.5, False)}


def test_handles_column_conflicts_missing_labels_and_empty_input(spark, identifier):
    df = with_conflicting_columns(
        documents(spark, [(1, "words"), (2, "123", "aa")]), "label", "rejected"
    )
    result_df = identify_languages(df, train_identifier(df))
    assert_column_conflicts_handled(result_df, "score", "rejected")
    assert {
        (row.doc_id, row.lang_pred, row.rejected) for row in result_df.collect()
    } == {
        (1, "und", False),
        (2, "und", True),
    }
    assert identify_languages(documents(spark, []), identifier).collect() == []
