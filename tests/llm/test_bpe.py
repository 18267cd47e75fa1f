"""Test the merge automaton against naive BPE, and the codec against the tokenizers library."""

from collections import Counter
from copy import copy
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftally.llm import bpe, queries, word_cache
from shelftally.llm.merge_automaton import MergeAutomaton
from shelftally.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_column_conflicts_handled,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_documents,
)

pytestmark = pytest.mark.usefixtures("vocabularies")

FRAGMENTS = [*" \n\t\r'sa1.<é  　\x85\x1c中😀", "  ", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def codec():
    return bpe.load_codec(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


def apply_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


@st.composite
def merge_lists(draw):
    tokens, merges = list("abc"), []
    for _ in range(draw(st.integers(0, 25))):
        left = draw(st.sampled_from(tokens))
        right = draw(st.sampled_from(tokens))
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    return tokens, merges


@given(merge_lists(), st.lists(st.text("abc", max_size=30), max_size=10))
@settings(max_examples=300, deadline=None)
def test_automaton_matches_naive_bpe(vocabulary, words):
    tokens, merges = vocabulary
    automaton = MergeAutomaton("abc", merges)
    for word in words:
        assert automaton.path(word) == apply_merges(word, merges)
    for pair in product(tokens, repeat=2):
        assert automaton.accepts(pair) == (
            apply_merges("".join(pair), merges) == list(pair)
        )


def test_rejects_out_of_order_merges_and_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="out of order"):
        MergeAutomaton("ab", [("ab", "a"), ("a", "b")])
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(resolve_tokenizer_path(queries.WORD_VOCABULARY))


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
@settings(max_examples=500, deadline=None)
def test_encoding_matches_library_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids) == texts


def test_encoding_matches_library_for_every_vocabulary_token(codec, library):
    texts = [
        library.decode([token_id, token_id])
        for token_id in range(library.get_vocab_size())
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_full_cache_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOTS", 5)
    encode = copy(codec.encode)
    similar_words = [
        "a" * length + suffix for length in range(21, 26) for suffix in ("", "b", "\0")
    ]
    text = " ".join([generate_text(4, 200), *similar_words, "😀" * 5])
    for _ in range(2):
        assert encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_round_trip_query_hashes_ids_and_text_of_edge_case_rows(
    spark, tmp_path, library
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    rows = [*edge_case_rows(), (99, "xy" * 100_000), (100, generate_text(5, 450_000))]
    result_df = queries.bpe_round_trip(spark, write_documents(tmp_path, rows))
    assert Counter(map(tuple, result_df.collect())) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, codec, library):
    partial_emoji_ids = library.encode("😀").ids[:1]
    id_lists = [None, [], [15496, None, -1, 99_999, 995], partial_emoji_ids]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    decoded = [row.decoded_text for row in bpe.decode(df, codec).collect()]
    assert decoded == ["", "", "Hello world", library.decode(partial_emoji_ids)]


def test_handles_conflicting_columns_and_empty_input(spark, codec):
    df = with_conflicting_columns(
        documents(spark, [(1, "Hello world")]), "token_ids", "decoded_text"
    )
    result_df = bpe.decode(bpe.encode(df, codec), codec)
    assert_column_conflicts_handled(result_df, "token_ids", "decoded_text")
    assert bpe.round_trip(documents(spark, []), codec).collect() == []
