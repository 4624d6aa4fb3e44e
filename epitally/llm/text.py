"""Vectorised NumPy helpers for processing batches of text as bytes, words and hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 256 * 1024
_MIN_ROW_BYTES = 1024

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Translation table that lower-cases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_BYTES = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)


def byte_set(members: bytes) -> bytes:
    """Build a byte membership lookup table for :meth:`Texts.where`."""
    return bytes(byte in members for byte in range(256))


WHITE_SPACE = byte_set(b" \t\n\v\f\r")


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each with at most ``max_bytes`` of text after its first row."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_constants(count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers, reproducible across machines and NumPy versions."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO)


@dataclass(frozen=True)
class Texts:
    """Texts in one UTF-8 buffer. Text ``i`` plus a newline occupies ``bounds[i]:bounds[i + 1]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*encoded, b""]),
            counts_to_bounds([len(text) + 1 for text in encoded]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def translate(self, table: bytes) -> Self:
        return type(self)(self.raw.translate(table), self.bounds)

    def where(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_set`."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the whitespace-delimited words."""
        boundaries = np.flatnonzero(np.diff(self.where(WHITE_SPACE), prepend=True))
        return boundaries[0::2], boundaries[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))
        sizes = ends - starts
        hashes = splitmix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        multi_block_ids = np.flatnonzero(sizes > 8)
        bounds = counts_to_bounds((sizes[multi_block_ids] - 1) // 8)
        group_ids = bounds_to_group_ids(bounds)
        offsets = 8 * (np.arange(bounds[-1]) - bounds[group_ids] + 1)
        range_ids = multi_block_ids[group_ids]
        tail_blocks = (
            blocks[starts[range_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[range_ids] - offsets, 8)]
        )
        tail_hashes = splitmix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_RATIO)
        hashes[multi_block_ids] += np.add.reduceat(tail_hashes, bounds[:-1])
        return hashes
