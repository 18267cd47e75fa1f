"""Deduplicate passages across documents using Rabin-Karp hashes of word windows.

1. Each task hashes every window of its texts. Within each chunk of a few megabytes, only a window's
   earliest document becomes a candidate, so even a passage in a third of all rows is not a hot key.
2. Candidates are shuffled into buckets of bounded size. They are packed into blocks at about nine
   bytes per window, since one row per window would be several times larger than the corpus.
3. Each bucket emits a duplicate report (hash and document id) for windows that also occur in an
   earlier document. Reports are shuffled in blocks by document and grouped into one row each.
4. The reports are joined to the texts, and duplicate windows are merged into intervals and removed.

Windows are considered equal if they share a 64-bit hash and a bucket, which is chosen by a second
hash. The probability of a false match is about one in 100,000 per gigabyte of text.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from shelftally.llm.batches import (
    WordBatch,
    binary_array,
    count_flags_per_segment,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    build_record_batch,
    find_run_boundaries,
    iter_slices,
    split_words,
    with_arrow_columns,
)
from shelftally.llm.columns import (
    nest_input_columns,
    sanitize_text,
    unnest_input_columns,
)
from shelftally.workspace import stage

# Odd bases for the two polynomial hashes, which are computed modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
_BUCKETING_BATCH_SIZE = 16 * 1024 * 1024

# Blocks hold one bucket's candidates or, if the bucket is negative, a document group's reports.
_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "hashes": pa.binary(), "doc_ids": pa.binary()}
)
_DUPLICATE_SCHEMA = pa.schema({"doc_id": pa.int64(), "hashes": pa.list_(pa.int64())})
_INTERVAL_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_INTERVAL_TYPE),
        "kept_text": pa.string(),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    width: int = 13,
    text: str = "text",
    bucket_bytes: int = 8 * 1024 * 1024,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove each ``width``-word window that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal word intervals, zero-based, end exclusive)
    and ``kept_text``, which preserves the remaining text's layout. Windows are compared on the
    original input. Repeats within a document are kept, as are repeats among rows tied for the
    smallest ``doc_id``. Rows with a null ``doc_id`` are left intact and do not affect other rows.
    Null text has no words. Existing columns with the output names are overwritten. Empty input
    returns an empty result.

    Each bucket holds the windows of ``bucket_bytes`` of text. A shuffle writes to at most
    ``fan_out`` buckets to keep blocks large; more buckets require additional shuffles. Neither
    setting changes the result.
    """
    if width < 1 or fan_out < 2:
        raise ValueError(
            "A window needs at least one word, and a shuffle at least two buckets"
        )
    doc_id = col("doc_id").cast("long")
    texts = documents.select(doc_id, sanitize_text(text).alias("text")).where(
        doc_id.isNotNull()
    )
    duplicates = stage(
        _find_duplicate_windows(texts, width, bucket_bytes, fan_out), "repeated-windows"
    )
    # Both sides are plain scans, so AQE can split skewed partitions in this join.
    joined = nest_input_columns(documents, doc_id=doc_id).join(
        duplicates.hint("merge"), "doc_id", "left"
    )
    inputs = sanitize_text(f"row.{text}"), col("hashes")
    deduplicated = with_arrow_columns(
        joined, partial(_remove_duplicate_windows, width), _RESULT_SCHEMA, *inputs
    )
    return unnest_input_columns(deduplicated, *_RESULT_SCHEMA.names)


def _find_duplicate_windows(
    texts: DataFrame, width: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return the ``hashes`` of windows seen in earlier documents, per ``doc_id`` that has any."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(2, math.ceil(total_bytes / bucket_bytes))
    num_shuffles = math.ceil(math.log(num_buckets, fan_out))
    radix = math.ceil(num_buckets ** (1 / num_shuffles))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], bucket_bytes):
                words = split_words(batch["text"][chunk])
                starts, (hashes, partition_hashes) = compute_window_hashes(words, width)
                doc_ids = batch["doc_id"][chunk].to_numpy()[words.owners()[starts]]
                yield from _partition_windows(
                    hashes, doc_ids, _radix_digit(partition_hashes, 0, radix), radix
                )

    def split_candidates(
        level: int, bucket: int, hashes: np.ndarray, doc_ids: np.ndarray
    ):
        return _partition_windows(
            hashes, doc_ids, bucket * radix + _radix_digit(hashes, level, radix), radix
        )

    def split_reports(level: int, bucket: int, hashes: np.ndarray, doc_ids: np.ndarray):
        yield _pack_blocks(
            hashes, doc_ids, ~(~bucket * radix + _radix_digit(doc_ids, level, radix))
        )

    def find_bucket_duplicates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() < 0:
            yield from batches
        else:
            hashes, doc_ids = map(np.concatenate, zip(*map(_unpack_blocks, batches)))
            *_, duplicate_indices = _deduplicate_windows(hashes, doc_ids)
            yield _pack_duplicates(
                hashes[duplicate_indices], doc_ids[duplicate_indices], radix
            )

    blocks = texts.mapInArrow(hash_texts, from_arrow_schema(_BLOCK_SCHEMA))
    for level in range(1, num_shuffles):
        blocks = _repartition_blocks(
            blocks, partial(split_candidates, level), of_reports=False
        )
    blocks = blocks.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, blocks.schema
    )
    for level in range(1, num_shuffles):
        blocks = _repartition_blocks(
            blocks, partial(split_reports, level), of_reports=True
        )
    return blocks.groupBy("bucket").applyInArrow(
        _group_hashes_by_document, from_arrow_schema(_DUPLICATE_SCHEMA)
    )


def _repartition_blocks(
    blocks: DataFrame, split_bucket: Callable, of_reports: bool
) -> DataFrame:
    """Shuffle by bucket, then subdivide the candidate or report buckets with ``split_bucket``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                find_run_boundaries(batch["bucket"].to_numpy())
            ):
                bucket_blocks = batch[start:stop]
                bucket = batch["bucket"][start].as_py()
                if (bucket < 0) != of_reports:
                    yield bucket_blocks
                    continue
                for chunk in iter_slices(
                    bucket_blocks["hashes"], _BUCKETING_BATCH_SIZE
                ):
                    yield from split_bucket(
                        bucket, *_unpack_blocks(bucket_blocks[chunk])
                    )

    partitioned = blocks.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(process_partition, blocks.schema)


def compute_window_hashes(
    words: WordBatch, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the start index and two independent Rabin-Karp hashes of every window.

    A window's hash is the difference of two prefix sums of ``word * base**position``, rescaled
    using the base's modular inverse, so the cost per window is independent of its width.
    """
    starts = words.window_starts(width)
    digests = map(
        xxhash.xxh3_128_digest, words.vocabulary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    hashes = []
    for values, base in zip(word_hashes.T, _HASH_BASES):
        prefix_sums = np.zeros(len(words.codes) + 1, np.uint64)
        np.cumsum(
            values[words.codes] * _powers(base, len(words.codes)), out=prefix_sums[1:]
        )
        scale = _powers(pow(base, -1, 2**64), len(words.codes))[starts]
        hashes.append(
            ((prefix_sums[starts + width] - prefix_sums[starts]) * scale).view(np.int64)
        )
    return starts, hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _deduplicate_windows(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one index per distinct window, its minimum doc id, and indices in later documents."""
    order = np.argsort(hashes)
    bounds = find_run_boundaries(hashes[order])
    sorted_ids = doc_ids[order]
    min_doc_ids = np.minimum.reduceat(sorted_ids, bounds[:-1])
    return (
        order[bounds[:-1]],
        min_doc_ids,
        order[sorted_ids > np.repeat(min_doc_ids, np.diff(bounds))],
    )


def _partition_windows(
    hashes: np.ndarray, doc_ids: np.ndarray, buckets: np.ndarray, radix: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with one candidate per distinct window, then blocks of local duplicates."""
    distinct_indices, min_doc_ids, duplicate_indices = _deduplicate_windows(
        hashes, doc_ids
    )
    yield _pack_blocks(hashes[distinct_indices], min_doc_ids, buckets[distinct_indices])
    yield _pack_duplicates(hashes[duplicate_indices], doc_ids[duplicate_indices], radix)


def _pack_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray, radix: int
) -> pa.RecordBatch:
    return _pack_blocks(hashes, doc_ids, ~_radix_digit(doc_ids, 0, radix))


def _radix_digit(keys: np.ndarray, level: int, radix: int) -> np.ndarray:
    """Hash each key to one of ``radix`` sub-buckets for the given shuffle level."""
    hashed_keys = (keys.view(np.uint64) * np.uint64(_HASH_BASES[0]) >> 24).view(
        np.int64
    )
    return hashed_keys // radix**level % radix


def _pack_blocks(
    hashes: np.ndarray, doc_ids: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Pack one block per bucket, sorting and delta-encoding the ids so they compress well."""
    order = np.lexsort((doc_ids, buckets))
    doc_ids, buckets = doc_ids[order], buckets[order]
    bounds = find_run_boundaries(buckets)
    codec = pa.Codec("zstd")
    deltas = np.diff(doc_ids, prepend=0)
    deltas[bounds[:-1]] = doc_ids[bounds[:-1]]
    compressed = [
        codec.compress(deltas[start:stop], asbytes=True)
        for start, stop in pairwise(bounds)
    ]
    hash_blocks = binary_array(hashes[order], 8 * bounds)
    return build_record_batch(
        _BLOCK_SCHEMA, buckets[bounds[:-1]], hash_blocks, compressed
    )


def _unpack_blocks(blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(blocks["hashes"])
    codec = pa.Codec("zstd")
    doc_ids = [
        np.frombuffer(codec.decompress(compressed.as_buffer(), size), np.int64).cumsum()
        for compressed, size in zip(blocks["doc_ids"], np.diff(offsets).tolist())
    ]
    return data.copy().view(np.int64), np.concatenate(doc_ids)


def _group_hashes_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hashes, doc_ids = map(np.concatenate, zip(*map(_unpack_blocks, batches)))
    order = np.lexsort((hashes, doc_ids))
    order = order[find_run_boundaries(doc_ids[order], hashes[order])[:-1]]
    bounds = find_run_boundaries(doc_ids[order])
    yield build_record_batch(
        _DUPLICATE_SCHEMA,
        doc_ids[order[bounds[:-1]]],
        list_array(hashes[order], bounds),
    )


def _remove_duplicate_windows(width: int, texts: pa.Array, reports: pa.Array) -> tuple:
    """Remove the windows whose hashes are reported for each text and return the result columns."""
    words = split_words(texts)
    starts, (hashes, _) = compute_window_hashes(words, width)
    window_offsets = np.searchsorted(starts, words.offsets)
    duplicate_hashes, duplicate_offsets = flatten_lists(reports)
    is_duplicate = np.zeros(len(starts), bool)
    for row in np.flatnonzero(np.diff(duplicate_offsets)):
        row_slice = slice(window_offsets[row], window_offsets[row + 1])
        is_duplicate[row_slice] = np.isin(
            hashes[row_slice],
            duplicate_hashes[duplicate_offsets[row] : duplicate_offsets[row + 1]],
        )

    is_removed = words.covered(starts[is_duplicate], width)
    word_rows = words.owners()
    bounds = find_run_boundaries(is_removed, word_rows)
    removed_runs = np.flatnonzero(is_removed[bounds[:-1]])
    run_starts = bounds[removed_runs]
    run_ends = bounds[removed_runs + 1]
    rows = word_rows[run_starts]
    interval_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    intervals = [run_starts - words.offsets[rows], run_ends - words.offsets[rows]]

    # Each removed byte range extends to the next retained word or to the end of its text.
    data, text_offsets = flatten_bytes(texts)
    byte_starts = words.first_bytes[run_starts]
    byte_ends = np.minimum(
        np.append(words.first_bytes, len(data))[run_ends], text_offsets[rows + 1]
    )
    output_segments = [
        data[a:b]
        for a, b in zip(np.append(0, byte_ends), np.append(byte_starts, len(data)))
    ]
    output_offsets = (
        text_offsets - lengths_to_offsets(byte_ends - byte_starts)[interval_offsets]
    )
    return (
        np.diff(words.offsets),
        count_flags_per_segment(is_removed, words.offsets),
        list_array(
            pa.StructArray.from_arrays(intervals, ["start", "end"]), interval_offsets
        ),
        binary_array(np.concatenate(output_segments), output_offsets),
    )
