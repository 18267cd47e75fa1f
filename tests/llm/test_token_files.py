"""Test lossless round trips, ordering and random access for bit-packed token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftally.llm import queries
from shelftally.llm.token_files import read_token_files, write_token_files
from shelftally.llm.token_shard import TokenShard, required_bit_width, pack_shard
from shelftally.llm.word_cache import load_cached_encoder, resolve_tokenizer_path
from shelftally.session import temporary_setting
from tests.llm.corpus import edge_case_rows, with_conflicting_columns, write_documents

pytestmark = pytest.mark.usefixtures("vocabularies")

FRAGMENTS = [*" \n\t'sA1.<İΣ́  中😀", "<|endoftext|>", "<|startoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return load_cached_encoder(resolve_tokenizer_path(queries.WORD_VOCABULARY))


def test_required_bit_width_is_minimal():
    assert [required_bit_width(size) for size in (1, 2, 3, 256, 257, 49_408)] == [
        1,
        1,
        2,
        8,
        9,
        16,
    ]


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31])
def test_any_bit_width_round_trips_with_random_access(bits):
    rng = np.random.default_rng(bits)
    ids = np.append(rng.integers(0, 2**bits, 10_000), 2**bits - 1)
    offsets = np.array([0, 0, 4097, len(ids)])
    content = pack_shard(0, 0, bits, pa.array([7, None, -1]), ids, offsets)
    assert len(content) < len(ids) * bits / 8 + 160
    shard = TokenShard(content)
    assert shard.doc_ids.to_pylist() == [7, None, -1]
    assert shard.documents(2, 3).tolist() == ids[4097:].tolist()
    positions = rng.integers(0, len(ids), 500)
    assert shard.take(positions).tolist() == ids[positions].tolist()


def test_rejects_oversized_ids_corrupt_files_and_out_of_range_positions():
    with pytest.raises(ValueError, match="3 bits"):
        pack_shard(0, 0, 3, pa.array([1]), np.array([8]), np.array([0, 1]))
    content = pack_shard(0, 0, 3, pa.array([1]), np.arange(8), np.array([0, 8]))
    with pytest.raises(ValueError, match="cut short"):
        TokenShard(content[:-1])
    with pytest.raises(ValueError, match="Not a file"):
        TokenShard(content[1:])
    with pytest.raises(IndexError):
        TokenShard(content).take([8])


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoder_matches_reference_tokenizer_for_latin_characters(encoder, library):
    texts = [
        f"{char} {char}b\nS{char}{char}. a{char},"
        for char in map(chr, range(0x21, 0x300))
    ]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_shards_form_contiguous_stream_in_doc_id_order(spark, tmp_path):
    tokens_by_doc = {
        doc_id: list(range(doc_id % 50)) for doc_id in range(300, 0, -1)
    } | {0: None}
    df = spark.createDataFrame(
        list(tokens_by_doc.items()), "doc_id long, token_ids array<int>"
    )
    path = tmp_path / "tokens"
    with (
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 20),
    ):
        manifest_df = write_token_files(
            with_conflicting_columns(df, "content"), str(path), 50, ids_per_file=600
        )
    files = manifest_df.orderBy("start").collect()
    assert 1 < len({file.band for file in files}) < len(files)

    expected = [tokens_by_doc[doc_id] or [] for doc_id in sorted(tokens_by_doc)]
    shards = [
        TokenShard(np.memmap(path / "shards" / file.file_name, mode="r"))
        for file in files
    ]
    stream = np.concatenate([shard.take(np.arange(shard.n_tokens)) for shard in shards])
    assert {shard.bits for shard in shards} == {6}
    assert stream.tolist() == sum(expected, [])

    stored = read_token_files(spark, str(path)).orderBy("doc_id").collect()
    assert [row.token_ids for row in stored] == expected
    assert [row.start for row in stored] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]

    (path / "shards" / files[1].file_name).unlink()
    with pytest.raises(FileNotFoundError, match=files[1].file_name):
        read_token_files(spark, str(path))


def test_token_index_has_correct_offsets_and_checksums_for_edge_cases(
    spark, tmp_path, library
):
    def build_expected_row(doc_id, text):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        return doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))

    rows = edge_case_rows()
    result_df = queries.packed_token_index(spark, write_documents(tmp_path, rows))
    stored = result_df.orderBy("start").collect()
    actual = [(row.doc_id, row.n_tokens, row.ids_crc32) for row in stored]
    assert sorted(actual, key=str) == sorted(
        (build_expected_row(*row) for row in rows), key=str
    )
    ids = [row.doc_id for row in stored]
    assert ids == [*sorted(ids[:-2]), None, None]
    lengths = [row.n_tokens for row in stored]
    assert [row.start for row in stored] == list(accumulate(lengths, initial=0))[:-1]


def test_empty_corpus_produces_empty_index(spark, tmp_path):
    assert (
        queries.packed_token_index(spark, write_documents(tmp_path, [])).collect() == []
    )
