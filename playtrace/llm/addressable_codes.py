"""The token shard file format: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Level 0 stores the lowest bits of every token id. A continuation bitmap flags the ids that have more
bits, and the next level stores the next chunk for those ids only. An id's rank (the number of set
bits before it) is its index in the next level. A rank directory of cumulative counts provides that
rank with one short read.

All numbers are little-endian. A file contains, in order:

- the header: 8 magic bytes, the number of documents and the number of levels (uint64 each);
- for each level, its chunk width in bits and its number of chunks (uint64 each);
- for each document, its id (int64), whether it has one (uint8), and its token count (uint32);
- for each level, its chunks, packed least significant bit first. In all but the last level, these
  are followed by the bitmap, padded to 512-bit blocks, and the rank at each block start (uint32).
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playtrace.llm.tokenizing import TOKEN_ID_DTYPE

# Bits per level. Frequent tokens have small ids, and most vocabularies fit in three levels.
WIDTHS = (8, 4, 4, 8, 8)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_MAGIC = b"PTDAC001"
_HEADER, _HEADER_BYTES = "<8sQQ", 24
_LEVEL, _LEVEL_BYTES = "<QQ", 16
_RANK_DTYPE = np.dtype("<u4")
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def serialize_shard(documents: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """Yield the shard file's bytes for an array of `DOCUMENT_DTYPE` records and their token ids."""
    level_headers, arrays = [], []
    for width in WIDTHS:
        level_headers.append(struct.pack(_LEVEL, width, len(ids)))
        arrays.append(_pack(ids.astype(np.uint8) & (2**width - 1), width))
        has_more_bits = ids >= 2**width
        ids = np.compress(has_more_bits, ids) >> width
        if not len(ids):
            break
        blocks = _pad_and_reshape(has_more_bits, _BLOCK_BITS)
        popcounts = np.count_nonzero(blocks, axis=1)
        arrays += [
            np.packbits(blocks, bitorder="little"),
            (np.cumsum(popcounts) - popcounts).astype(_RANK_DTYPE),
        ]
    yield struct.pack(_HEADER, _MAGIC, len(documents), len(level_headers))
    yield from level_headers
    for array in (documents, *arrays):
        yield array.tobytes()


class _Level(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class ShardReader:
    """Reader for an open shard file. Only the header is read eagerly."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, self._n_documents, n_levels = struct.unpack(
            _HEADER, self._read(0, _HEADER_BYTES)
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self._documents_at = _HEADER_BYTES + n_levels * _LEVEL_BYTES
        self._levels = []
        offset = self._documents_at + self._n_documents * DOCUMENT_DTYPE.itemsize
        level_headers = self._read(_HEADER_BYTES, n_levels * _LEVEL_BYTES)
        for width, size in struct.iter_unpack(_LEVEL, level_headers):
            n_blocks = -(-size // _BLOCK_BITS)
            bitmap_offset = offset + -(-size * width // 8)
            ranks_offset = bitmap_offset + n_blocks * _BLOCK_BYTES
            self._levels.append(
                _Level(width, size, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + n_blocks * _RANK_DTYPE.itemsize

    def documents(self) -> np.ndarray:
        size = self._n_documents * DOCUMENT_DTYPE.itemsize
        return np.frombuffer(self._read(self._documents_at, size), DOCUMENT_DTYPE)

    def id_at(self, index: int) -> int:
        """Return the token id at `index`, reading at most 69 bytes per level."""
        if not 0 <= index < self._levels[0].size:
            raise IndexError(index)
        token_id, shift = 0, 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            chunk = self._number(level.chunks_at + byte, 1) >> bit & (
                2**level.width - 1
            )
            token_id |= chunk << shift
            shift += level.width
            if level is self._levels[-1]:
                break
            block, bit_in_block = divmod(index, _BLOCK_BITS)
            bitmap = self._number(level.bitmap_at + block * _BLOCK_BYTES, _BLOCK_BYTES)
            if not bitmap >> bit_in_block & 1:
                break
            block_rank = self._number(
                level.ranks_at + block * _RANK_DTYPE.itemsize, _RANK_DTYPE.itemsize
            )
            index = block_rank + (bitmap & (2**bit_in_block - 1)).bit_count()
        return token_id

    def all_ids(self) -> np.ndarray:
        """Decode all token ids, starting from the deepest level."""
        high_bits = None
        for level in reversed(self._levels):
            chunks = self._array(level.chunks_at, level.bitmap_at)
            ids = _unpack(chunks, level.width)[: level.size].astype(TOKEN_ID_DTYPE)
            if high_bits is not None:
                bitmap = self._array(level.bitmap_at, level.ranks_at)
                has_more_bits = np.unpackbits(
                    bitmap, count=level.size, bitorder="little"
                ).view(bool)
                high_bits <<= level.width
                high_bits |= np.compress(has_more_bits, ids)
                np.place(ids, has_more_bits, high_bits)
            high_bits = ids
        return high_bits

    def _read(self, offset: int, size: int) -> bytes:
        content = self._file.read_at(size, offset)
        if len(content) < size:
            raise ValueError("the token shard is cut off")
        return content

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")

    def _array(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._read(start, stop - start), np.uint8)


def _pad_and_reshape(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % width)).reshape(-1, width)


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    columns = _pad_and_reshape(chunks, 8 // width).T
    return sum(column << (index * width) for index, column in enumerate(columns))


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    columns = [(packed >> shift) & (2**width - 1) for shift in range(0, 8, width)]
    return np.stack(columns, axis=1).ravel()
