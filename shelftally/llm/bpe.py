"""Byte-level BPE encoding and decoding of a corpus using a tokenization automaton.

Rows are processed independently, so there is no shuffle and duplicate rows get the same token IDs.
Only the automaton is broadcast, and its size depends only on the vocabulary.
"""

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from shelftally.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    with_arrow_columns,
)
from shelftally.llm.columns import sanitize_text
from shelftally.llm.merge_automaton import MergeAutomaton
from shelftally.llm.word_cache import CachedEncoder

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted({*range(0x100)} - {*_PRINTABLE})
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE)
}

_TOKEN_IDS_FIELD = pa.field("token_ids", pa.list_(pa.int32()))
_DECODED_TEXT_FIELD = pa.field("decoded_text", pa.string())


class BpeCodec:
    """A byte-level BPE encoder and decoder, compiled from a parsed ``tokenizer.json``.

    Added tokens are matched in the text. Raises ``ValueError`` for any other kind of tokenizer.
    """

    def __init__(self, config: dict) -> None:
        _validate_byte_level_bpe(config)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.automaton = MergeAutomaton(_CHAR_TO_BYTE, merges)
        self._ids = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)

        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in self._ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        vocab_size = max(id_to_bytes) + 1
        # Unknown token IDs map to an extra empty entry after the last ID.
        self._labels = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size + 1)]
        )
        self.encode = CachedEncoder(self._encode_words, vocab_size, self._added)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [self._encode_word(word) for word in words]

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._around_added.split(word):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for pre_token, _ in self._splitter.pre_tokenize_str(part):
                ids += map(self._ids.__getitem__, self.automaton.path(pre_token))
        return ids

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token IDs to a string by concatenating the tokens' bytes."""
        ids, offsets = flatten_lists(id_lists)
        unknown_id = len(self._labels) - 1
        indices = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = flatten_bytes(self._labels.take(indices))
        texts = binary_array(data, token_offsets[offsets]).to_numpy(
            zero_copy_only=False
        )
        return [text.decode(errors="replace") for text in texts]


@lru_cache(maxsize=2)
def load_codec(path: str) -> BpeCodec:
    """Load and compile the ``tokenizer.json`` at ``path``, which only needs to exist on the driver."""
    return BpeCodec(json.loads(Path(path).read_text(encoding="utf-8")))


def encode(documents: DataFrame, codec: BpeCodec, text_col: str = "text") -> DataFrame:
    """Tokenize each text into ``token_ids`` without truncation. Null or empty text has no tokens.

    Duplicate rows get the same IDs, an existing ``token_ids`` column is replaced, and an empty
    input produces an empty result.
    """
    schema = pa.schema([_TOKEN_IDS_FIELD])
    return with_arrow_columns(
        documents, lambda texts: [codec.encode(texts)], schema, sanitize_text(text_col)
    )


def decode(
    documents: DataFrame, codec: BpeCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into ``decoded_text``. A null list decodes to an empty string.

    Null and unknown IDs are skipped, and invalid UTF-8 bytes become U+FFFD. An existing
    ``decoded_text`` column is replaced.
    """
    schema = pa.schema([_DECODED_TEXT_FIELD])
    id_lists = col(ids_col).cast("array<long>")
    return with_arrow_columns(
        documents, lambda batch: [codec.decode(batch)], schema, id_lists
    )


def round_trip(
    documents: DataFrame, codec: BpeCodec, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, sending data to Python workers once."""

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return with_arrow_columns(
        documents,
        encode_and_decode,
        pa.schema([_TOKEN_IDS_FIELD, _DECODED_TEXT_FIELD]),
        sanitize_text(text_col),
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        or any(map(model.get, model_options))
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE without a normalizer can be compiled"
        )
