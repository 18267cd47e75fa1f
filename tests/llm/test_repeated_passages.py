"""Test passage deduplication against a brute-force reference."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from shelftally.llm import queries
from shelftally.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    assert_column_conflicts_handled,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_documents,
)


def expected_retained_words(rows: list[tuple], width: int) -> list[list[str]]:
    def extract_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in extract_ngrams(split_words(text)):
            min_doc_ids.setdefault(ngram, doc_id)

    def get_retained_words(doc_id, words):
        indexed_ngrams = enumerate(extract_ngrams(words) if doc_id is not None else [])
        starts = [i for i, ngram in indexed_ngrams if min_doc_ids[ngram] < doc_id]
        removed = {start + offset for start in starts for offset in range(width)}
        return [word for i, word in enumerate(words) if i not in removed]

    return [get_retained_words(doc_id, split_words(text)) for doc_id, text in rows]


def test_merges_overlapping_ngrams_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d e"), (2, " x\ta b  c d\ny\n\nc d e "), (3, "p q r p q r")]
    result = (
        remove_repeated_passages(documents(spark, rows), width=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in result] == [
        "a b c d e",
        " x\ty\n\n",
        "p q r p q r",
    ]
    assert [list(map(tuple, row.removed)) for row in result] == [
        [],
        [(1, 5), (6, 9)],
        [],
    ]
    assert [(row.n_words, row.n_removed) for row in result] == [(5, 0), (9, 7), (6, 0)]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(1, {}), (6, {"bucket_bytes": 500}), (6, {"bucket_bytes": 500, "fan_out": 3})],
)
def test_random_texts_match_brute_force_regardless_of_bucketing(spark, width, sizes):
    rng = random.Random(width)
    ids = [None, -(2**63), 2**63 - 1, *range(-20, 100)]
    rows = [
        (rng.choice(ids), " ".join(rng.choices("abcd", k=rng.randint(0, 60))))
        for _ in range(150)
    ]
    result = remove_repeated_passages(documents(spark, rows), width, **sizes).collect()
    actual = Counter(
        (row.doc_id, row.text, *split_words(row.kept_text)) for row in result
    )
    assert actual == Counter(
        (*row, *retained)
        for row, retained in zip(rows, expected_retained_words(rows, width))
    )


def test_passage_removals_handles_edge_cases_and_high_frequency_passage(
    spark, tmp_path
):
    passage = generate_text(9, 55)
    rows = [
        *edge_case_rows(),
        *((n, f"{generate_text(n, 20)} {passage} end{n}") for n in range(100, 160)),
    ]
    rows.append((200, generate_text(2, 30_000)))
    expected = Counter(
        (
            doc_id,
            n_words,
            n_words - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (doc_id, text), retained in zip(rows, expected_retained_words(rows, 13))
        for n_words in [len(split_words(text))]
    )
    result_df = queries.passage_removals(spark, write_documents(tmp_path, rows))
    assert Counter(map(tuple, result_df.collect())) == expected


def test_handles_column_conflicts_blank_texts_and_empty_input(spark):
    df = with_conflicting_columns(
        documents(spark, [(1, None), (2, "")]), "n_words", "removed"
    )
    assert_column_conflicts_handled(remove_repeated_passages(df), "n_words", "removed")
    assert remove_repeated_passages(documents(spark, [])).collect() == []
