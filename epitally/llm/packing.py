"""Pack tokenised documents, in order, into fixed-length training sequences.

Documents are range-partitioned into runs of consecutive ids. Within a run, dynamic programming
chooses the sequence boundaries that minimise padding plus the penalties for splitting documents.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm import runtime
from epitally.llm.text import counts_to_bounds, bounds_to_group_ids
from epitally.llm.tokenizing import ID_TYPE, shared_encoder

# The first id of every run is held in memory, so run length is increased to stay under this cap.
MAX_RUNS = 100_000
_SAMPLED_IDS_PER_RUN = 8
_SEQUENCES_PER_RUN = 1 << 40
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Penalties are measured in padding tokens: a split is made if it saves more than its penalty.
    """

    sequence_tokens: int = 2048
    end_id: int = 1
    between_sentences_penalty: int = 16
    inside_sentence_penalty: int = 128
    # Interval, in tokens, between candidate split points within a sentence.
    long_sentence_tokens: int = 64
    documents_per_run: int = 1024
    # Number of tokens a task packs at a time, rounded up to whole documents.
    planned_tokens: int = 2_000_000


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the minimum-cost splits, from the first of the ascending ``positions`` to the last.

    A sequence from position ``a`` to ``b`` costs its padding ``capacity - (b - a)`` plus the
    penalty of ``b``. The best start for ``b`` is therefore the one within ``capacity`` that
    minimises ``cost(a) + a``, which a monotonic queue gives in amortised constant time. Ties go to
    the earliest start.
    """
    predecessors = {}
    queue = deque([(positions[0], positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - capacity:
            queue.popleft()
        best_cost, predecessors[position] = queue[0]
        start_cost = best_cost + capacity + penalty
        while queue[-1][0] > start_cost:
            queue.pop()
        queue.append((start_cost, position))
    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def _candidate_splits(
    is_sentence_end: np.ndarray, doc_bounds: np.ndarray, settings: PackingSettings
) -> tuple[list[int], list[int]]:
    penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
    penalties[1:][is_sentence_end] = settings.between_sentences_penalty
    penalties[doc_bounds] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = min(settings.long_sentence_tokens, settings.sequence_tokens)
    inner_split_bounds = counts_to_bounds((np.diff(boundaries) - 1) // step)
    sentence_indices = bounds_to_group_ids(inner_split_bounds)
    steps = np.arange(inner_split_bounds[-1]) - inner_split_bounds[sentence_indices] + 1
    penalties[boundaries[sentence_indices] + step * steps] = (
        settings.inside_sentence_penalty
    )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pack_sequences(
    documents: list[tuple],
    first_sequence_id: int,
    sentence_end_ids: np.ndarray,
    settings: PackingSettings,
) -> dict:
    _, doc_ids, encoded = zip(*documents)
    stream = b"".join(encoded)
    doc_bounds = counts_to_bounds([len(ids) // ID_TYPE.itemsize for ids in encoded])
    is_sentence_end = np.isin(np.frombuffer(stream, ID_TYPE), sentence_end_ids)
    positions, penalties = _candidate_splits(is_sentence_end, doc_bounds, settings)
    splits = np.array(
        find_optimal_splits(positions, penalties, settings.sequence_tokens)
    )
    piece_bounds = np.union1d(doc_bounds, splits)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer(piece_bounds * ID_TYPE.itemsize),
        pa.py_buffer(stream),
    ]
    return {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
        "start": starts - doc_bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - splits[sequence_indices],
        "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
    }


def _batch_by_tokens(
    documents: Iterable[tuple], max_tokens: int
) -> Iterator[list[tuple]]:
    batch, n_tokens = [], 0
    for document in documents:
        batch.append(document)
        n_tokens += len(document[-1]) // ID_TYPE.itemsize
        if n_tokens >= max_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _assign_runs(docs: DataFrame, documents_per_run: int) -> DataFrame:
    """Assign each document a ``run`` number by id range.

    Range boundaries are sampled by hashing the ids, so they are the same on any cluster.
    """
    ids = docs.select("doc_id").dropna()
    run_length = max(documents_per_run, math.ceil(ids.count() / MAX_RUNS))
    is_sampled = (
        F.pmod(
            F.xxhash64("doc_id"), F.lit(math.ceil(run_length / _SAMPLED_IDS_PER_RUN))
        )
        == 0
    )
    sample = ids.where(is_sampled).distinct().toArrow()["doc_id"].to_numpy()
    bounds = np.unique(sample.astype(float))[
        _SAMPLED_IDS_PER_RUN::_SAMPLED_IDS_PER_RUN
    ].tolist()
    if not bounds:
        return docs.withColumn("run", F.lit(0))
    position = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="position", outputCol="run"
    )
    bucketed = bucketizer.transform(docs.withColumn("position", position))
    return bucketed.select(
        "doc_id", "text", F.col("run").cast("int").alias("run", metadata={})
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack documents, returning one row per piece (the part of a document in one sequence).

    A document is its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece holds
    ``length`` tokens from ``start``, as little-endian 32-bit ``ids`` with checksum ``ids_crc32``,
    at ``offset`` in its sequence. Sorting by ``sequence_id`` and ``offset`` gives the documents in
    ``doc_id`` order. Sequence ids are not contiguous and do not depend on the input partitioning.

    A null or empty text is encoded as just ``end_id``. Every row is packed: null ids come first,
    and rows with duplicate ids are ordered by a hash of their text. Other columns are dropped.
    ``tokenizer_path`` is read on the driver and its contents are broadcast to the executors.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as source:
        broadcast_tokenizer = spark.sparkContext.broadcast(source.read())
    end_token = np.array([settings.end_id], ID_TYPE).tobytes()

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        encoder = shared_encoder(broadcast_tokenizer.value)
        documents = (
            (run, doc_id, ids + end_token)
            for batch in runtime.split_text_batches(batches)
            for run, doc_id, ids in zip(
                batch["run"].to_pylist(),
                batch["doc_id"].to_pylist(),
                encoder.encode(batch["text"]),
            )
        )
        for run, run_docs in groupby(documents, itemgetter(0)):
            next_sequence_id = run * _SEQUENCES_PER_RUN
            for doc_batch in _batch_by_tokens(run_docs, settings.planned_tokens):
                pieces = _pack_sequences(
                    doc_batch, next_sequence_id, encoder.sentence_ends, settings
                )
                next_sequence_id = pieces["sequence_id"][-1] + 1
                yield pieces.values()

    runs = _assign_runs(runtime.select_id_and_text(docs), settings.documents_per_run)
    partitioned = runs.repartitionById(runtime.get_shuffle_partitions(spark), "run")
    ordered = partitioned.sortWithinPartitions("run", "doc_id", F.xxhash64("text"))
    return runtime.map_batches(ordered, pack_runs, _PIECES_SCHEMA).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, ``piece_lengths`` for attention masks and ``ids``.

    The ids are padded to ``sequence_tokens`` unless ``n_tokens`` is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_tokens - F.col("n_tokens")
    ).otherwise(0)
    pad_hex = F.lit(np.array([pad_id], ID_TYPE).tobytes().hex())
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("piece_lengths"),
        F.concat(ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
    )
