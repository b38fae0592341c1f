"""Vectorized operations on a small in-memory batch of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import xxhash

_WORDS_IN_CACHE = 1 << 13
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() or chr(code) == "\n" else ord(" ")
    for code in range(256)
).lower()


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class Texts:
    """UTF-8 texts concatenated into one byte buffer, each followed by a newline."""

    def __init__(self, texts: Iterable[bytes | None]):
        self.items = [text or b"" for text in texts]
        self.sizes = np.fromiter(map(len, self.items), np.int64, len(self.items))
        self.starts = offsets(self.sizes + 1)
        self.joined = b"\n".join([*self.items, b"\n" * 8])
        self.data = np.frombuffer(self.joined, np.uint8)

    def __len__(self) -> int:
        return len(self.items)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(map(bytes.lower, self.items))

    def folded(self) -> "Texts":
        """Lowercase ASCII and Latin-1 letters and replace ASCII punctuation with spaces.

        Byte positions are preserved, so offsets into the result also apply to the original.
        """
        data = np.frombuffer(
            self.joined.translate(_NORMALIZATION_TABLE), np.uint8
        ).copy()
        second_byte = np.flatnonzero(data == 0xC3) + 1
        data[
            second_byte[(data[second_byte] - 0x80 < 0x1F) & (data[second_byte] != 0x97)]
        ] += 0x20
        return Texts(
            data[start : start + size].tobytes()
            for start, size in zip(self.starts, self.sizes)
        )

    def words(self) -> WordSpans:
        """Tokenize on ASCII whitespace and return the word spans."""
        starts, ends = runs((self.data != 0x20) & (self.data - 0x09 > 4))
        return WordSpans(starts, ends, np.searchsorted(starts, self.starts))

    def word_hashes(self, words: WordSpans) -> np.ndarray:
        hashes = np.empty(len(words.starts), np.uint64)
        for base in range(0, len(hashes), _WORDS_IN_CACHE):
            chunk = slice(base, base + _WORDS_IN_CACHE)
            hashes[chunk] = hash_ranges(
                self.data, words.starts[chunk], words.ends[chunk]
            )
        return hashes


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]


def find_sorted_indices(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted table, or ``len(table)`` if it is missing."""
    indices = np.searchsorted(table, keys)
    if len(table):
        indices[table.take(indices, mode="clip") != keys] = len(table)
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the hash ``first`` with the integer ``second`` into an order-dependent hash."""
    return mix64(
        first * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64, copy=False)
    )


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes of byte ranges. ``data`` must extend seven bytes past each range."""
    uint64_view = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = chain(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]), lengths
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = chain(hashes[pending], block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` hashes."""
    return _reduce_windows(hashes, width, chain)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the upper 32 bits."""
    indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    return _reduce_windows(indexed_hashes, width, np.minimum).astype(np.uint32)


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
