"""File format for a shard of bit-packed token ids, which can be memory-mapped for training.

    magic          8 bytes, "TOKPACK1"
    header         5 big-endian int64: band, number, bits, n_documents, n_tokens
    doc_ids        int64 per document
    doc offsets    int64 per document, plus an end offset: token offsets within this file
    block offsets  int64 per block, plus an end offset: byte offsets within the payload
    validity mask  1 byte per document, 0 where doc_id is null
    payload        blocks of 4,096 ids, ``bits`` bits per id, least significant bit first
    padding        at least 8 bytes, so that any id can be fetched with one 64-bit read

Tables are little-endian. Files are ordered by ``(band, number)``: the partition id and the file's
index within that partition.
"""

import numpy as np
import pyarrow as pa

from shelftally.llm.batches import lengths_to_offsets

MAGIC = b"TOKPACK1"
HEADER = ("band", "number", "bits", "n_documents", "n_tokens")
_BLOCK_SHIFT = 12
_BLOCK_IDS = 1 << _BLOCK_SHIFT


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id in the vocabulary."""
    if not 1 <= vocabulary_size <= 2**31:
        raise ValueError("A vocabulary has between 1 and 2**31 ids")
    return max(1, (vocabulary_size - 1).bit_length())


def pack_shard(
    partition_id: int,
    file_idx: int,
    bits: int,
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> bytes:
    """Serialize a shard from flattened token ``ids`` and their per-document ``offsets``."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**bits:
        raise ValueError(f"A token id is null or does not fit in {bits} bits")
    blocks = [
        _pack_block(ids[i : i + _BLOCK_IDS], bits)
        for i in range(0, len(ids), _BLOCK_IDS)
    ]
    header = np.array([partition_id, file_idx, bits, len(doc_ids), len(ids)], ">i8")
    block_offsets = lengths_to_offsets([len(block) for block in blocks])
    tables = np.concatenate(
        [doc_ids.fill_null(0).to_numpy(), offsets, block_offsets], dtype="<i8"
    )
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return b"".join([MAGIC, header, tables, has_id, *blocks, bytes(8)])


def _pack_block(ids: np.ndarray, bits: int) -> np.ndarray:
    all_bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(all_bits.reshape(-1, 32)[:, :bits], bitorder="little")


class TokenShard:
    """Random-access shard reader over bytes or a memory map. Token ids are unpacked on demand."""

    def __init__(self, content: bytes | np.ndarray | pa.Buffer) -> None:
        data = np.frombuffer(content, np.uint8)
        if data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("Not a file of packed token ids")
        header_end = len(MAGIC) + 8 * len(HEADER)
        header = data[len(MAGIC) : header_end].view(">i8").tolist()
        self.band, self.number, self.bits, n_documents, self.n_tokens = header
        n_blocks = -(-self.n_tokens // _BLOCK_IDS)
        sizes = [
            8 * n_documents,
            8 * (n_documents + 1),
            8 * (n_blocks + 1),
            n_documents,
        ]
        if len(data) < header_end + sum(sizes) + self.n_tokens * self.bits / 8 + 8:
            raise ValueError("The file of packed token ids is cut short")
        doc_ids, offsets, block_offsets, has_id, payload = np.split(
            data[header_end:], np.cumsum(sizes)
        )
        self.doc_ids = pa.array(doc_ids.view("<i8").copy(), mask=has_id == 0)
        self.offsets = offsets.view("<i8")
        self._block_offsets = block_offsets.view("<i8").copy()
        self._from_byte = np.ndarray(len(payload) - 7, "<i8", payload, strides=(1,))

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions in this shard."""
        positions = np.asarray(positions, np.int64)
        if (
            positions.size
            and not 0 <= positions.min() <= positions.max() < self.n_tokens
        ):
            raise IndexError(f"The file holds {self.n_tokens} ids")
        bit_offsets = (positions & (_BLOCK_IDS - 1)) * self.bits
        packed = self._from_byte[
            self._block_offsets[positions >> _BLOCK_SHIFT] + (bit_offsets >> 3)
        ]
        return ((packed >> (bit_offsets & 7)) & (2**self.bits - 1)).astype("<i4")

    def documents(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents at indices ``[start, stop)``."""
        return self.take(np.arange(self.offsets[start], self.offsets[stop]))
