"""Exact counts for text quality filtering: symbols, uppercase letters and repetition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftally.llm.batches import (
    WordBatch,
    count_flags_per_segment,
    flatten_bytes,
    is_white_space,
    split_words,
    with_arrow_columns,
)
from shelftally.llm.columns import sanitize_text

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the following counts for each full text. All are 0 for null or blank text.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_capitals``: ASCII uppercase letters.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any 5-gram that occurs more than once in the text.
    - ``n_echo_words``: words equal to the previous word.
    """
    schema = pa.schema(dict.fromkeys(STATISTICS, pa.int64()))
    return with_arrow_columns(
        documents, _compute_statistics, schema, sanitize_text(text)
    )


def _compute_statistics(texts: pa.Array) -> tuple:
    data, offsets = flatten_bytes(texts)
    words = split_words(texts)
    is_continuation_byte = (data & 0xC0) == 0x80
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    return (
        np.diff(words.offsets),
        np.diff(offsets)
        - count_flags_per_segment(is_continuation_byte | is_white_space(data), offsets),
        count_flags_per_segment(is_symbol[data], offsets),
        count_flags_per_segment((data >= ord("A")) & (data <= ord("Z")), offsets),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        count_flags_per_segment(_in_repeated_window(words), words.offsets),
        count_flags_per_segment(_is_consecutive_duplicate(words), words.offsets),
    )


def _is_consecutive_duplicate(words: WordBatch) -> np.ndarray:
    starts = words.window_starts(2)
    return words.covered(starts[words.codes[starts] == words.codes[starts + 1]] + 1, 1)


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    """Flag the words in any window that repeats within its text.

    Windows are grouped by prefix, one word at a time, and pruned as soon as they are unique.
    """
    starts = words.window_starts(REPEAT_WINDOW)
    group_ids = words.owners()[starts]
    for offset in range(REPEAT_WINDOW):
        keys = (
            group_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    return words.covered(starts, REPEAT_WINDOW)
