"""Read and write a tokenized corpus as fixed-width, bit-packed ids in ascending ``doc_id`` order.

A dataset directory contains ``shards``, in the :mod:`shelftally.llm.token_shard` format, and a
Parquet ``manifest`` with each file's name, size and global ``start`` token offset. Spark writes and
commits both, so any storage backend works and task retries leave no orphaned files.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    substring,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelftally.llm.batches import (
    binary_array,
    flatten_lists,
    list_array,
    build_record_batch,
    broadcast_object,
    iter_slices,
)
from shelftally.llm.columns import sanitize_text, with_exclusive_prefix_sum
from shelftally.llm.token_shard import (
    HEADER,
    MAGIC,
    TokenShard,
    required_bit_width,
    pack_shard,
)
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.workspace import materialize

_IDS_PER_BATCH = 1 << 17


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary_size: int,
    column: str = "token_ids",
    encode: Callable[[pa.Array], pa.Array] | None = None,
    end_id: int | None = None,
    ids_per_file: int = 1 << 22,
) -> DataFrame:
    """Write a new dataset at ``path``, which must not exist, and return its manifest.

    ``column`` holds token id lists, or texts if ``encode`` is given. Texts are encoded after the
    sort because they are smaller than their ids. ``end_id`` is appended to every document, even a
    null or empty one. Files roll over soon after ``ids_per_file`` ids, always between documents.

    Every row is written. Null ``doc_id`` values sort last, and ties are broken by content hash. A
    token id that is null or exceeds the vocabulary's bit width fails the job. Other columns are
    ignored, and empty input produces a readable, empty dataset.
    """
    spark = documents.sparkSession
    bits = required_bit_width(vocabulary_size)
    broadcast_encoder = broadcast_object(spark, encode or (lambda id_lists: id_lists))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (
                batch["doc_id"][row_slice],
                broadcast_encoder.value(batch["content"][row_slice]),
            )
            for batch in batches
            for row_slice in iter_slices(batch["content"])
        )
        for file_idx, (doc_ids, id_lists) in enumerate(
            _batch_by_file_size(encoded, ids_per_file)
        ):
            ids, offsets = flatten_lists(id_lists)
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets += np.arange(len(offsets))
            shard_bytes = pack_shard(
                TaskContext.get().partitionId(), file_idx, bits, doc_ids, ids, offsets
            )
            yield pa.record_batch([pa.array([shard_bytes], pa.binary())], ["file"])
            pa.default_memory_pool().release_unused()

    content = sanitize_text(column) if encode else col(column).cast("array<int>")
    content_df = documents.select(col("doc_id").cast("long"), content.alias("content"))
    sorted_df = content_df.orderBy(asc_nulls_last("doc_id"), xxhash64("content"))
    # The text writer stores the bytes unchanged, and its trailing newline only extends the padding.
    packed_df = sorted_df.mapInArrow(pack_partition, "file binary").select(
        col("file").cast("string")
    )
    packed_df.write.option("maxRecordsPerFile", 1).text(
        f"{path}/shards", compression="none"
    )
    _build_manifest(spark, path).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``token_ids``.

    With ``as_bytes`` the ids are little-endian 32-bit integers in one binary value, not an array.
    """
    id_type = pa.binary() if as_bytes else pa.list_(pa.int32())
    metadata_fields = [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens")]
    schema = pa.schema([*metadata_fields, ("token_ids", id_type)])

    def iter_document_batches(
        shard: TokenShard, file_start: int
    ) -> Iterator[pa.RecordBatch]:
        split_points = np.searchsorted(
            shard.offsets, np.arange(0, shard.n_tokens, _IDS_PER_BATCH)
        )
        for start, stop in pairwise(np.unique([0, *split_points, len(shard.doc_ids)])):
            ids = shard.documents(start, stop)
            offsets = shard.offsets[start : stop + 1]
            batch_offsets = offsets - offsets[0]
            token_ids = (
                binary_array(ids, 4 * batch_offsets)
                if as_bytes
                else list_array(ids, batch_offsets)
            )
            doc_ids = shard.doc_ids[start:stop]
            yield build_record_batch(
                schema, doc_ids, file_start + offsets[:-1], np.diff(offsets), token_ids
            )

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"]):
                yield from iter_document_batches(
                    TokenShard(content.as_buffer()), start.as_py()
                )

    manifest_df = spark.read.parquet(f"{path}/manifest").select("file_name", "start")
    files_df = _read_files(spark, path)
    if missing := manifest_df.join(
        files_df.select("file_name"), "file_name", "left_anti"
    ).take(1):
        raise FileNotFoundError(f"{path} lacks the shard {missing[0].file_name}")
    joined_df = join_lookups(
        files_df, Lookup.measure(manifest_df, ["file_name"], "inner")
    )
    return joined_df.select("content", "start").mapInArrow(
        unpack_partition, from_arrow_schema(schema)
    )


def _batch_by_file_size(
    encoded: Iterator[tuple[pa.Array, pa.Array]], ids_per_file: int
) -> Iterator[tuple[pa.Array, ...]]:
    """Concatenate consecutive ``(doc_ids, id_lists)`` chunks into file-sized batches."""
    buffer, size = [], 0
    for doc_ids, id_lists in encoded:
        buffer.append((doc_ids, id_lists))
        size += len(doc_ids) + len(id_lists.flatten())
        if size >= ids_per_file:
            batch = tuple(map(pa.concat_arrays, zip(*buffer)))
            buffer = []
            size = 0
            yield batch
    if buffer:
        yield tuple(map(pa.concat_arrays, zip(*buffer)))


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(f"{path}/shards")
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"), "content"
    )


def _build_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Build the manifest from the headers of the committed shard files."""
    header_columns = [
        conv(F.hex(substring("content", len(MAGIC) + 8 * field_idx + 1, 8)), 16, 10)
        .cast("long")
        .alias(name)
        for field_idx, name in enumerate(HEADER)
    ]
    headers_df = materialize(
        _read_files(spark, path).select("file_name", *header_columns)
    )
    partition_totals_df = headers_df.groupBy("band").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    return with_exclusive_prefix_sum(
        headers_df, partition_totals_df, [], ["number"], "n_tokens", "start"
    )
