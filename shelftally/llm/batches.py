"""Utilities for processing text with NumPy on executors in 1 MB slices."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shelftally.llm.columns import with_struct_fields

# Intermediate arrays are a few dozen times the size of their input, so this keeps them near 50 MB.
SLICE_SIZE = 1024 * 1024


class _PickleByValue:
    """Wrapper that serializes an object and its code with cloudpickle, and unpickles as that object."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker receives it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: pa.Schema, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``inputs`` in an Arrow UDF.

    ``func`` takes one Arrow array per input and returns one array per field. Only ``inputs`` leave
    the JVM. The first must be a string or array column, and determines the slice boundaries.
    """
    broadcast_func = broadcast_object(df.sparkSession, func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                results = broadcast_func.value(
                    *(column[row_slice] for column in columns)
                )
                yield build_record_batch(schema, *results).to_struct_array()
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst doesn't evaluate it again for a filter on its result.
    udf = arrow_udf(process_batches, from_arrow_schema(schema)).asNondeterministic()
    return with_struct_fields(df, udf(struct(*inputs)))


def build_record_batch(schema: pa.Schema, *columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from one list, NumPy array or Arrow array per schema field."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` bytes or elements. A larger row gets its own slice."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    offsets = flatten_lists(values)[1] if is_list else flatten_bytes(values)[1]
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of ``lists`` and their offsets. Null lists count as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch. Text ``t`` spans words ``offsets[t]:offsets[t + 1]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    first_bytes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that fits within one text."""
        text_indices = self.owners()
        end_text_indices = text_indices[width - 1 :]
        return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the windows at ``starts``, which must be distinct."""
        deltas = np.zeros(len(self.codes) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + width] -= 1
        return np.cumsum(deltas[:-1]) > 0


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    data, text_offsets = flatten_bytes(texts)
    in_word = ~is_white_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    encoded = binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return WordBatch(encoded.indices.to_numpy(), encoded.dictionary, starts, offsets)


def count_flags_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set flags in each segment delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
