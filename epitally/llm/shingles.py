"""Word shingling, MinHash signatures and exact Jaccard similarity for batches of texts.

A word is a run of anything but ASCII punctuation, space and control characters, with A-Z
lower-cased. Each shingle is represented by a 64-bit hash of its words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from epitally.llm.text import (
    GOLDEN_RATIO,
    WORD_BYTES,
    Texts,
    counts_to_bounds,
    splitmix64,
    bounds_to_group_ids,
    random_constants,
    run_start_mask,
    slice_by_bytes,
)

_COLUMN_BATCH_SIZE = 2048


class Shingles(NamedTuple):
    """Ordered shingle hashes. Text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``, never empty."""

    hashes: np.ndarray
    bounds: np.ndarray


def compute_shingles(column: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
    """Hash the ``width``-word shingles of each text.

    A shorter text yields a single shingle. A text without words is hashed from its raw bytes.
    """
    raw_texts = Texts.of(column)
    texts = raw_texts.translate(WORD_BYTES)
    starts, ends = texts.words()
    word_bounds = np.searchsorted(starts, texts.bounds)
    n_words = np.diff(word_bounds)

    # Zero-pad each text's word hashes so that a short text still fills one shingle.
    text_offsets = word_bounds[:-1] + width * np.arange(len(texts))
    word_hashes = np.zeros(len(starts) + width * len(texts), np.uint64)
    word_hashes[np.arange(len(starts)) + width * bounds_to_group_ids(word_bounds)] = (
        texts.hashes(starts, ends)
    )
    wordless = np.flatnonzero(n_words == 0)
    word_hashes[text_offsets[wordless]] = raw_texts.hashes(
        texts.bounds[wordless], texts.bounds[wordless + 1]
    )

    window_hashes = word_hashes.copy()
    for step in range(1, width):
        window_hashes[:-step] = (
            window_hashes[:-step] * GOLDEN_RATIO + word_hashes[step:]
        )
    counts = np.maximum(n_words - width + 1, 1)
    bounds = counts_to_bounds(counts)
    starts = np.arange(bounds[-1]) + np.repeat(text_offsets - bounds[:-1], counts)
    return Shingles(splitmix64(window_hashes[starts]), bounds)


def compute_minhashes(shingles: Shingles, n_permutations: int) -> np.ndarray:
    """Compute each text's MinHash signature using permutations of the 32-bit integers."""
    values = shingles.hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((n_permutations, len(shingles.bounds) - 1), np.uint32)
    for row, multiplier in zip(
        signatures, random_constants(n_permutations).astype(np.uint32) | 1
    ):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, shingles.bounds[:-1], out=row)
    return signatures.T


def pairwise_jaccard(
    column: pa.ChunkedArray, left: slice, right: slice, width: int
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between the ``left`` and ``right`` row slices."""
    batches = [
        compute_shingles(column[row_slice], width)
        for row_slice in slice_by_bytes(column)
    ]
    hashes = np.concatenate([batch.hashes for batch in batches])
    rows = bounds_to_group_ids(
        counts_to_bounds(np.concatenate([np.diff(batch.bounds) for batch in batches]))
    )
    order = np.argsort(hashes, kind="stable")
    is_new_hash = run_start_mask(hashes[order])
    rows = rows[order]
    is_distinct = is_new_hash | run_start_mask(rows)
    is_new_hash = is_new_hash[is_distinct]
    rows = rows[is_distinct]
    set_sizes = np.bincount(rows)

    # Only shingles shared by at least two texts become columns of the incidence matrix.
    is_shared = ~(is_new_hash & np.append(is_new_hash[1:], True))
    columns = np.cumsum(is_new_hash[is_shared]) - 1
    rows = rows[is_shared]
    intersection = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
    splits = np.flatnonzero(run_start_mask(columns // _COLUMN_BATCH_SIZE))[1:]
    for batch_rows, batch_columns in zip(
        np.split(rows, splits), np.split(columns, splits)
    ):
        incidence = np.zeros((len(set_sizes), _COLUMN_BATCH_SIZE), np.float32)
        incidence[batch_rows, batch_columns % _COLUMN_BATCH_SIZE] = 1
        intersection += incidence[left] @ incidence[right].T
    row_ids = np.arange(len(set_sizes))
    similarity = intersection / (
        set_sizes[left, None] + set_sizes[right] - intersection
    )
    return np.where(row_ids[left, None] == row_ids[right], 1.0, similarity)
