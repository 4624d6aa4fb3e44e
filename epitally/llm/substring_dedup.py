"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text. In every ``window`` consecutive words, a chunk
boundary is placed before the word with the lowest hash. Boundaries depend only on local content, so
a passage splits into the same chunks regardless of its position or any earlier insertions. As in
winnowing (Schleimer, Wilkerson and Aiken, 2003), every window contains a boundary, which guarantees
that long duplicate passages are detected.

Each chunk is identified by a digest of its exact bytes. In a large corpus most chunks recur by
chance, so each digest is chained with the following ones until the run reaches the minimum passage
length.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.llm import runtime
from epitally.llm.text import (
    WHITE_SPACE,
    Texts,
    counts_to_bounds,
    splitmix64,
    bounds_to_group_ids,
    random_constants,
    run_start_mask,
)

# Chunks average (WINDOW + 1) / 2 words. At the start of a shared passage, the rolling hashes take
# up to 8 words to converge, and at either end up to one window falls outside the shared chunk
# boundaries. Every shared passage of over 50 words therefore has a common run of at least 20.
WINDOW = 12
MIN_RUN_WORDS = 20

_GEAR_TABLE = random_constants(256).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16
# UTF-8 lead bytes from this value up cover scripts without spaces; each character counts as a word.
_CJK_LEAD_BYTE = 0xE3
_PASSAGES_SCHEMA = "array<struct<start: int, end: int>>"


class Chunks(NamedTuple):
    """Parallel arrays of each chunk's row index, buffer byte range, word count and digest."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_words: np.ndarray
    digests: np.ndarray


class Runs(NamedTuple):
    """Parallel arrays of each chunk run's row index, buffer byte range and digest."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + gear[byte]`` at every byte, by window doubling."""
    hashes = _GEAR_TABLE.take(data)
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


def _window_minima(hashes: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each text's sliding-window minima, leftmost on ties."""
    n_windows = max(len(hashes) - window + 1, 0)
    packed = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    minima = reduce(
        np.minimum, (packed[step : step + n_windows] for step in range(window))
    )
    indices = minima[rows[:n_windows] == rows[window - 1 :]] & 0xFFFFFFFF
    return indices[run_start_mask(indices)]


def chunk_texts(texts: Texts, window: int = WINDOW) -> Chunks:
    """Split each text into chunks with no gaps or overlaps. An empty text yields no chunks."""
    is_space = texts.where(WHITE_SPACE)
    word_starts = np.flatnonzero(
        ~is_space & np.roll(is_space, 1) | (texts.data >= _CJK_LEAD_BYTE)
    )
    word_rows = bounds_to_group_ids(np.searchsorted(word_starts, texts.bounds))
    # Skip the start of each text, where the rolling hash still includes bytes of the previous text.
    is_eligible = word_starts - texts.bounds[word_rows] >= _GEAR_WINDOW_BYTES
    candidates = word_starts[is_eligible]
    cut_points = candidates[
        _window_minima(
            gear_hashes(texts.data)[candidates - 1], word_rows[is_eligible], window
        )
    ]

    starts = np.sort(np.concatenate([texts.bounds[:-1], cut_points]))
    ends = np.sort(np.concatenate([cut_points, texts.bounds[1:] - 1]))
    starts, ends = starts[starts < ends], ends[starts < ends]
    chunk_bytes = (
        texts.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    return Chunks(
        rows=bounds_to_group_ids(np.searchsorted(starts, texts.bounds)),
        starts=starts,
        ends=ends,
        n_words=np.diff(np.searchsorted(word_starts, starts), append=len(word_starts)),
        digests=np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, chunk_bytes)), "<u8"),
    )


def build_chunk_runs(chunks: Chunks, min_run_words: int = MIN_RUN_WORDS) -> Runs:
    """Build the shortest run of at least ``min_run_words`` words from each chunk, within a text."""
    word_offsets = counts_to_bounds(chunks.n_words)
    last = np.searchsorted(word_offsets, word_offsets[:-1] + min_run_words) - 1
    first = np.flatnonzero(np.append(chunks.rows, -1)[last] == chunks.rows)
    last, digests = last[first], chunks.digests[first]
    for step in range(1, (last - first).max(initial=0) + 1):
        active = np.flatnonzero(first + step <= last)
        digests[active] = (
            splitmix64(digests[active]) + chunks.digests[first[active] + step]
        )
    return Runs(
        chunks.rows[first],
        chunks.starts[first],
        chunks.ends[last],
        digests.view(np.int64),
    )


def _run_digests(
    batches: Iterator[pa.RecordBatch], window: int, min_run_words: int
) -> Iterator[tuple]:
    for batch in runtime.split_text_batches(batches):
        runs = build_chunk_runs(
            chunk_texts(Texts.of(batch["text"]), window), min_run_words
        )
        order = np.lexsort((runs.digests, runs.rows))
        distinct = order[
            run_start_mask(runs.rows[order]) | run_start_mask(runs.digests[order])
        ]
        yield runs.digests[distinct], batch["doc_id"].take(runs.rows[distinct])


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent intervals, given in ascending order."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return zip([*starts[:1], *starts[gaps + 1]], [*ends[gaps], *ends[-1:]])


def _remove_byte_ranges(
    text: bytes, byte_ranges: Iterator[tuple[int, int]]
) -> tuple[str, list[tuple]]:
    """Remove the byte ranges; return the remaining text and the removed ranges in code points."""
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in byte_ranges:
        kept_parts.append(text[byte_offset:start].decode())
        char_start = char_offset + len(kept_parts[-1])
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        spans.append((char_start, char_offset))
    return "".join(kept_parts) + text[byte_offset:].decode(), spans


def _remove_runs(
    column: pa.Array, lost: pa.ListArray, window: int, min_run_words: int
) -> tuple[list, list]:
    cleaned = column.to_pylist()
    removed = [[] for _ in range(len(column))]
    affected_rows = np.flatnonzero(np.array(lost.is_valid()))
    texts = Texts.of(column.take(affected_rows))
    runs = build_chunk_runs(chunk_texts(texts, window), min_run_words)
    bounds = np.searchsorted(runs.starts, texts.bounds)
    for i, row in enumerate(affected_rows.tolist()):
        run_ids = np.arange(bounds[i], bounds[i + 1])
        offset = texts.bounds[i]
        duplicates = run_ids[
            np.isin(runs.digests[run_ids], lost[row].values.to_numpy())
        ]
        byte_ranges = _merge_intervals(
            runs.starts[duplicates] - offset, runs.ends[duplicates] - offset
        )
        text = texts.raw[offset : texts.bounds[i + 1] - 1]
        cleaned[row], removed[row] = _remove_byte_ranges(text, byte_ranges)
    return cleaned, removed


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW, min_run_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a smaller ``doc_id``.

    A passage is a run of chunks with at least ``min_run_words`` words that appears in the same
    order in one such document, so common phrases are kept. With the defaults, every duplicate of
    over 50 words is detected. ``removed`` lists the passages' ranges in the original text, in code
    points. Repeats within one document are kept. Null and empty texts and rows with a null id are
    left unchanged, and rows that share an id are treated as one document.
    """
    if window < 1 or min_run_words < 1:
        raise ValueError("A window and a run each need at least one word")
    compute_digests = partial(_run_digests, window=window, min_run_words=min_run_words)
    runs = runtime.map_batches(
        runtime.select_documents_with_id(docs),
        compute_digests,
        "digest long, doc_id long",
    )
    runs = runtime.materialize_to_scratch(runs, "chunk-runs")
    digest_stats = runs.groupBy("digest").agg(
        *alias_columns(
            owner=F.min("doc_id"), last=F.max("doc_id"), n_copies=F.count("*")
        )
    )
    shared_runs = runtime.materialize_to_scratch(
        digest_stats.where(F.col("owner") < F.col("last")), "shared-runs"
    )
    duplicates = runtime.salted_join(runs, shared_runs, "digest", "n_copies").where(
        "doc_id > owner"
    )
    digests_col = runtime.unique_column_name(docs, "lost")
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_set("digest").alias(digests_col)
    )
    return runtime.with_arrow_columns(
        runtime.join_documents(docs, duplicates_by_doc),
        partial(_remove_runs, window=window, min_run_words=min_run_words),
        f"text string, removed {_PASSAGES_SCHEMA}",
        ["text", digests_col],
    ).drop(digests_col)
