"""Character-level interpolated Kneser-Ney models, stored in sorted hash arrays.

Smoothing follows Chen and Goodman (1998), with one discount per order.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelftally.llm.batches import count_flags_per_segment, lengths_to_offsets

_SPACE = 0x20
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Every model backs off to the same uniform distribution, so their entropies are comparable.
_UNSEEN_PROBABILITY = 2.0**-16
_NGRAMS_AT_ONCE = 2_500_000


class Ngrams(NamedTuple):
    """N-gram occurrences, each with a text index (``owners``) and a row of ``distinct`` (``codes``)."""

    owners: np.ndarray
    codes: np.ndarray
    distinct: np.ndarray


class NormalizedTexts:
    """Texts normalized to runs of lowercase letters and marks, each followed by one space."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        self._order = order
        padding = " " * (order - 1)
        padded = [f"{padding}{text} " for text in texts.to_numpy(zero_copy_only=False)]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")

        unique_code_points = pa.array(code_points).unique().to_numpy()
        characters = [chr(code_point) for code_point in unique_code_points.tolist()]
        normalization_table = np.zeros(0x110000, np.uint32)
        is_letter = np.zeros(0x110000, bool)
        normalization_table[unique_code_points] = [
            _normalize_character(character) for character in characters
        ]
        is_letter[unique_code_points] = [
            character.isalpha() for character in characters
        ]
        self.has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])

        symbols = normalization_table[code_points]
        is_predicted = symbols != _SPACE
        is_predicted[1:] |= symbols[:-1] != _SPACE
        self.lengths = count_flags_per_segment(is_predicted, offsets)
        keep_mask = is_predicted.copy()
        keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
        self._symbols = symbols[keep_mask]
        self._is_predicted = is_predicted[keep_mask]

    def ngrams(self) -> Iterator[Ngrams]:
        """Yield the n-gram ending at each character of each text, in chunks of bounded size."""
        context_length = self._order - 1
        text_indices = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths + context_length
        )
        for start in range(context_length, len(self._symbols), _NGRAMS_AT_ONCE):
            chunk = slice(start, start + _NGRAMS_AT_ONCE)
            symbols = self._symbols[start - context_length : chunk.stop]
            ngrams = np.lib.stride_tricks.sliding_window_view(symbols, self._order)
            rows = np.flatnonzero(self._is_predicted[chunk])
            encoded = pa.array(_hash(ngrams)[rows]).dictionary_encode()
            codes = encoded.indices.to_numpy()
            distinct_rows = np.empty(len(encoded.dictionary), np.int64)
            distinct_rows[codes] = rows
            yield Ngrams(text_indices[chunk][rows], codes, ngrams[distinct_rows])


class _HashLookup(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel:
    """A model of one language, built from a matrix of distinct code point n-grams and their counts.

    For each order, stores the discounted probability of each n-gram and the backoff weight of each
    context. Lower orders use continuation counts (distinct preceding characters), not raw counts.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self.orders: list[tuple[_HashLookup, _HashLookup]] = []
        while ngrams.shape[1]:
            hashes, first_indices, codes = np.unique(
                _hash(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(codes, counts)
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(n1 / (n1 + 2 * n2), 0.1, 0.9) if n1 else 0.75
            contexts, context_codes = np.unique(
                _hash(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_codes, counts)
            discounted_probs = (counts - discount) / totals[context_codes]
            backoff_weights = discount * np.bincount(context_codes) / totals
            tables = _HashLookup(hashes, discounted_probs.astype("f4")), _HashLookup(
                contexts, backoff_weights.astype("f4")
            )
            self.orders.insert(0, tables)
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the surprisal in bits of each n-gram's last character given its context."""
    # Sorted, deduplicated keys make the binary searches cheap and are reused across models.
    keys = [
        [
            np.unique(_hash(part), return_inverse=True)
            for part in (suffix, suffix[:, :-1])
        ]
        for suffix in (ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1))
    ]
    for model in models:
        probability = np.full(len(ngrams), _UNSEEN_PROBABILITY)
        for (discounted_probs, backoff_weights), (
            (hashes, codes),
            (contexts, context_codes),
        ) in zip(model.orders, keys):
            probability *= backoff_weights.get(contexts, 1.0)[context_codes]
            probability += discounted_probs.get(hashes, 0.0)[codes]
        yield -np.log2(probability)


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: NormalizedTexts
) -> np.ndarray:
    """Return cross-entropies in bits per character, with a row per text and a column per model."""
    total_bits = np.zeros((len(texts.lengths), len(models)))
    for text_indices, codes, distinct in texts.ngrams():
        for model_index, surprisals in enumerate(compute_surprisals(models, distinct)):
            total_bits[:, model_index] += np.bincount(
                text_indices, surprisals[codes], len(total_bits)
            )
    return total_bits / np.maximum(texts.lengths, 1)[:, None]


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_BASE
    return hashes
