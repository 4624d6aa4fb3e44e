"""Exact top-k inner-product search by three-phase uniform threshold (Cao and Wang, 2004).

The dimensions are split into ``n_lists`` ranges, so a score is the sum of one partial score from
each list.

1. Each candidate block scores the top entries of its lists. The k-th best score collected for a
   query is a safe cutoff: it is a lower bound on the true k-th score.
2. The cutoffs are sent to all blocks. A score that reaches the cutoff has a partial score of at
   least ``cutoff / n_lists`` in some list, so entries below that threshold can be pruned.
3. The other partial scores of the remaining candidates are looked up, and the exact scores ranked.

All lists of a block are processed in one task, so lookups are local. Queries and candidates are
cogrouped block by block, so neither side has to fit on a single machine.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm import runtime
from epitally.llm.text import run_start_mask

# Up to this squared norm, no full or partial inner product overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**61
_MIN_SCORE = -(2**62)
_MAX_SCORES_IN_MEMORY = 1 << 20
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class SearchSettings:
    """List count and block sizes. These affect performance only, never the result."""

    n_lists: int = 2
    candidates_per_block: int = 8192
    queries_per_block: int = 8192


def quantize(vector: Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision; null if not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _prepare_vectors(df: DataFrame, key: str, label: str) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.where(F.col(key).isNotNull() & (squared_norm <= _MAX_SQUARED_NORM))
    deduped_df = valid_df.groupBy(F.col(key).cast("long").alias(key)).agg(
        F.min(vector).alias("vector")
    )
    return runtime.materialize_to_scratch(deduped_df, label)


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), n_dims), np.int64)
    has_value = np.arange(n_dims) < list_array.value_lengths().to_numpy()[:, None]
    matrix[has_value] = list_array.flatten().to_numpy()
    return matrix


def _score_lists(
    queries: pa.Table, block: pa.Table, n_lists: int
) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
    """Yield query chunks with one query-by-candidate matrix of exact partial scores per list."""
    sides = [queries["vector"], block["vector"]]
    n_dims = max(
        side.combine_chunks().value_lengths().to_numpy().max() for side in sides
    )
    left, right = (_to_matrix(side, n_dims) for side in sides)
    score_bound = math.prod(
        np.linalg.norm(side, axis=1).max() for side in (left, right)
    )
    # Floating-point products are much faster, and exact while the integers fit the mantissa.
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )
    left_parts, right_parts = (
        np.array_split(side.astype(dtype), n_lists, axis=1) for side in (left, right)
    )
    chunk_size = max(1, _MAX_SCORES_IN_MEMORY // len(block))
    for start in range(0, len(queries), chunk_size):
        lists = [
            a[start : start + chunk_size] @ b.T for a, b in zip(left_parts, right_parts)
        ]
        yield queries.slice(start, chunk_size), lists


def _select_top_k(
    queries: pa.Table,
    block: pa.Table,
    lists: list[np.ndarray],
    mask: np.ndarray,
    k: int,
) -> pa.Table:
    """Sum partial scores within ``mask`` and keep each query's top ``k`` that meet its cutoff."""
    row, column = np.divmod(np.flatnonzero(mask), mask.shape[1])
    score = sum(partial_scores[row, column] for partial_scores in lists).astype(
        np.int64
    )
    query_id = queries["query_id"].to_numpy()[row]
    vec_id = block["vec_id"].to_numpy()[column]
    is_self = queries["skips_self"].to_numpy()[row] & (query_id == vec_id)
    eligible = np.flatnonzero((score >= queries["cutoff"].to_numpy()[row]) & ~is_self)
    eligible = eligible[np.lexsort((vec_id[eligible], -score[eligible], row[eligible]))]
    position = np.arange(len(eligible))
    top_k = eligible[
        position - np.maximum.accumulate(position * run_start_mask(row[eligible])) < k
    ]
    return pa.table(
        {"query_id": query_id[top_k], "vec_id": vec_id[top_k], "score": score[top_k]}
    )


def _list_heads_mask(
    lists: list[np.ndarray], cutoffs: np.ndarray, k: int
) -> np.ndarray:
    mask = np.zeros(lists[0].shape, bool)
    # Take one extra entry, since the query itself may be among the top candidates.
    n_top = min(k + 1, mask.shape[1])
    for partial_scores in lists:
        np.put_along_axis(
            mask, np.argpartition(partial_scores, -n_top)[:, -n_top:], True, axis=1
        )
    return mask


def _above_threshold_mask(
    lists: list[np.ndarray], cutoffs: np.ndarray, k: int
) -> np.ndarray:
    threshold = (-(-cutoffs // len(lists))).astype(lists[0].dtype)[:, None]
    return np.logical_or.reduce(
        [partial_scores >= threshold for partial_scores in lists]
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_self: bool = False,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    ``queries`` needs a ``query_id``, ``candidates`` a ``vec_id``, and both an integer ``vector``
    (see :func:`quantize`). Ties are broken by ascending ``vec_id``. With ``skip_self``, the
    candidate with the same id as the query is excluded.

    Rows are dropped if their id, vector or any component is null, or if the vector's norm exceeds
    1.5e9, where scores could overflow. Shorter arrays are zero-padded. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are not returned.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = candidates.sparkSession
    runtime.ship_library(spark)
    candidates = _prepare_vectors(candidates, "vec_id", "search-candidates")
    queries = _prepare_vectors(queries, "query_id", "search-queries")
    n_blocks = max(1, math.ceil(candidates.count() / settings.candidates_per_block))
    n_batches = max(1, math.ceil(queries.count() / settings.queries_per_block))

    def group_by_tile(df: DataFrame, batch: Column, block: Column):
        tiled_df = df.withColumn("batch", batch).withColumn("block", block)
        n_partitions = runtime.get_shuffle_partitions(spark)
        return tiled_df.repartition(n_partitions, "batch", "block").groupBy(
            "batch", "block"
        )

    def hash_to_bucket(key: str, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def run_search_pass(
        query_df: DataFrame, mask_fn: Callable, k_per_block: int
    ) -> DataFrame:
        def search_tile(batch: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(batch) and len(block)):
                return pa.table(
                    [np.empty(0, np.int64)] * 3, ["query_id", "vec_id", "score"]
                )
            results = []
            for chunk, lists in _score_lists(batch, block, settings.n_lists):
                mask = mask_fn(lists, chunk["cutoff"].to_numpy(), k)
                results.append(_select_top_k(chunk, block, lists, mask, k_per_block))
            return pa.concat_tables(results)

        query_df = query_df.withColumn("skips_self", F.lit(skip_self))
        batches = group_by_tile(
            query_df, hash_to_bucket("query_id", n_batches), explode_buckets(n_blocks)
        )
        blocks = group_by_tile(
            candidates, explode_buckets(n_batches), hash_to_bucket("vec_id", n_blocks)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        matches = batches.cogroup(blocks).applyInArrow(search_tile, _MATCHES_SCHEMA)
        return matches.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )

    # Any k scores give a safe cutoff, so each block can return fewer as the block count grows.
    initial_k = min(k, math.ceil(2 * k / n_blocks))
    initial_matches = run_search_pass(
        queries.withColumn("cutoff", F.lit(_MIN_SCORE)), _list_heads_mask, initial_k
    )
    cutoffs = initial_matches.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("cutoff")
    )
    cutoff = F.coalesce("cutoff", F.lit(_MIN_SCORE))
    queries_with_cutoff = queries.join(cutoffs, "query_id", "left").withColumn(
        "cutoff", cutoff
    )
    return run_search_pass(queries_with_cutoff, _above_threshold_mask, k).select(
        "query_id", "rank", "vec_id", "score"
    )
