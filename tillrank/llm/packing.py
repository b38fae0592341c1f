"""Serialise batches of small records into single binary values.

One Spark row per token would be several times the size of the text, so stages that exchange
per-token data shuffle one row per task and key range instead.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

from tillrank.llm.text import run_start_mask

# Each array is prefixed with its dtype code and compressed size.
_HEADER_FORMAT = "<cI"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays. Keys (uint64 arrays) are delta-encoded and compress best when sorted."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for array in arrays:
        values = np.array(array)
        if values.dtype == np.uint64:
            values[1:] -= array[:-1]
        payload = compressor.compress(
            values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
        )
        parts += [
            struct.pack(_HEADER_FORMAT, values.dtype.char.encode(), len(payload)),
            payload,
        ]
    return b"".join(parts)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Decode the arrays serialised by :func:`pack_arrays`."""
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    offset = 0
    while offset < len(packed):
        dtype_code, size = struct.unpack_from(_HEADER_FORMAT, packed, offset)
        offset += struct.calcsize(_HEADER_FORMAT) + size
        dtype = np.dtype(dtype_code.decode())
        byte_planes = np.frombuffer(
            decompressor.decompress(packed[offset - size : offset]), np.uint8
        )
        values = byte_planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype)
        arrays.append(np.cumsum(values) if dtype == np.uint64 else values)
    return arrays


def unpack_and_concat(packed_values: Iterable) -> list[np.ndarray]:
    """Unpack each value in an Arrow column and concatenate the corresponding arrays."""
    return [
        np.concatenate(parts)
        for parts in zip(*(unpack_arrays(value.as_py()) for value in packed_values))
    ]


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_shards`` equal-width ranges."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int32)


def iter_shard_slices(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over ``(shard_id, slice)`` pairs for a sorted array of shard ids."""
    starts = np.flatnonzero(run_start_mask(shard_ids))
    return zip(
        shard_ids[starts].tolist(), map(slice, starts, [*starts[1:], len(shard_ids)])
    )
