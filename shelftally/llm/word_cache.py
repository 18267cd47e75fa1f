"""Word-level tokenization cache, for tokenizers whose tokens never cross word boundaries."""

import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelftally.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)

# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's 2  words,\n\n then\tmore. Or.so,it,'s"
_LATIN_LETTERS = [
    chr(codepoint) for codepoint in range(0x250) if chr(codepoint).isalpha()
]

# A slot has a 24-byte key (the word and its length) and a 12-element value (token count and ids).
_SLOTS, _KEY_BYTES, _ID_CELLS = 1_500_007, 24, 12
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachedEncoder:
    """Encodes an Arrow array of texts as token id lists, calling ``encode_words`` on cache misses.

    Texts are split only at pre-tokenizer boundaries: before the last space or newline preceding a
    word, and between a letter and a full stop or comma. They are not split before multibyte
    whitespace or an added token, since either changes how the preceding spaces are grouped.

    The cache is a fixed-size, direct-mapped table (72 MB for 16-bit ids) in which a collision evicts
    the old entry. Lookups compare the full word, and words too long for a slot are never cached.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        vocabulary_size: int,
        added_tokens: Iterable[str],
    ) -> None:
        self.vocabulary_size = vocabulary_size
        self._encode_words = encode_words
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[_MULTIBYTE_SPACE_LEAD_BYTES] = False
        for token in added_tokens:
            if re.search(r"\s|[A-Za-z][.,]", token):
                raise ValueError(f"The added token {token!r} is more than one word")
            self._begins_word[token.encode()[0]] = False

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            (prev_bytes == 0x20) | (prev_bytes == 0x0A)
        ) & self._begins_word[next_bytes]
        # Ignore the lookahead from a text's last byte, since it reads into the next text.
        is_boundary[text_offsets - 1] = False
        is_letter = (prev_bytes | 0x20) - ord("a") < 26
        is_boundary[1:-1] |= is_letter & (
            (next_bytes == ord(".")) | (next_bytes == ord(","))
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        id_bytes, offsets = flatten_bytes(
            self._id_bytes(words.dictionary).take(words.indices)
        )
        text_starts = offsets[np.searchsorted(word_offsets, text_offsets)]
        return list_array(id_bytes.view(np.int32), text_starts // 4)

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray]:
        id_type = np.uint16 if self.vocabulary_size <= 2**16 else np.int32
        keys = np.zeros((_SLOTS, _KEY_BYTES // 8), np.uint64)
        return keys, np.zeros((_SLOTS, _ID_CELLS), id_type)

    def _id_bytes(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as the bytes of an int32 array."""
        cached_keys, cached_values = self._cache
        keys, fits_in_key = _build_cache_keys(words)
        slots = keys @ _HASH_MULTIPLIERS % _SLOTS
        is_hit = (cached_keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        values = cached_values[slots[hits]]
        positions = np.arange(_ID_CELLS - 1)
        hit_ids = values[:, 1:][positions < values[:, :1]]
        hit_counts = values[:, 0]

        uncached_words = (
            words.take(misses).cast(pa.large_string()).to_numpy(zero_copy_only=False)
        )
        encoded = self._encode_words(uncached_words.tolist())
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        counts = np.fromiter(map(len, encoded), np.int64)

        cacheable = np.flatnonzero(fits_in_key[misses] & (counts < _ID_CELLS))
        target_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        insert_idx = cacheable[first_idx]
        cached_keys[target_slots], cached_values[target_slots, 0] = (
            keys[misses[insert_idx]],
            counts[insert_idx],
        )
        cached_values[target_slots, 1:] = _extract_windows(
            ids, lengths_to_offsets(counts)[insert_idx], len(positions)
        )

        offsets = lengths_to_offsets(np.concatenate([hit_counts, counts]))
        id_bytes = binary_array(
            np.concatenate([hit_ids, ids], dtype=np.int32), 4 * offsets
        )
        return id_bytes.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's prefix and length into a row of integers, and flag words that fit in full."""
    data, offsets = flatten_bytes(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = _extract_windows(data, offsets[:-1], _KEY_BYTES)
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES


def _extract_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, width)), width)[
        starts
    ]


def load_cached_encoder(path: str) -> CachedEncoder:
    """Load a cached encoder backed by the ``tokenizers`` library. It adds no special tokens.

    Raises ``ValueError`` if a short probe text shows that tokenization depends on adjacent words.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    # Normalization and pre-tokenization dominate encoding time. For plain words they reduce to a
    # character mapping, so the fast path applies that mapping and calls the model directly.
    space_map = _pretokenize_characters(tokenizer, " \n", "")
    letter_map = _pretokenize_characters(tokenizer, _LATIN_LETTERS, "a")
    plain_word_pattern = re.compile(
        f"(?:{'|'.join(space_map)})?[{''.join(letter_map) or 'a'}]+"
    )
    has_fast_path = bool(letter_map) and not any(map(str.isalpha, added_tokens))
    translation_table = str.maketrans(space_map | letter_map)

    def encode_words(words: list[str]) -> list[list[int]]:
        tokenize = tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if has_fast_path and plain_word_pattern.fullmatch(word)
                else tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]

    encoder = CachedEncoder(
        encode_words, max(tokenizer.get_vocab().values()) + 1, added_tokens
    )
    expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
        raise ValueError(f"{path} does not tokenize word by word")
    return encoder


def _pretokenize_characters(
    tokenizer: Tokenizer, characters: Iterable[str], prefix: str
) -> dict[str, str]:
    """Map characters to their normalized, pre-tokenized form.

    A character is included only if ``prefix + character + "a"`` remains a single pre-token.
    """
    char_map = {}
    for character in characters if tokenizer.pre_tokenizer else ():
        text = f"{prefix}{character}a"
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pieces = [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        if (
            len(pieces) == 1
            and pieces[0].startswith(prefix)
            and pieces[0].endswith("a")
        ):
            char_map[character] = pieces[0][len(prefix) : -1]
    return char_map
