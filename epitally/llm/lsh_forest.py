"""An LSH forest (Bawa, Condie and Ganesan, 2005) for generating near-duplicate candidates.

Each tree is a trie of MinHash signatures, stored as sorted rows. Two texts with similarity ``s``
share a prefix of length ``d`` in a tree with probability ``s ** d``. Prefixes shorter than
``shortest_prefix`` are never needed, so that part of the signature is hashed into a ``root``
bucket, and the rest is stored in a ``tail`` with one byte per level.

In a small bucket, all pairs are candidates. Oversized (``crowded``) buckets are mostly caused by
boilerplate. In those, each text starts from its full signature and shortens the matched prefix
only until the combined recall of its trees reaches the target.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.llm import runtime
from epitally.llm.shingles import Shingles, compute_minhashes
from epitally.llm.text import splitmix64, random_constants, run_start_mask

_TAIL_LEVELS = 4
# This fraction of the trees reaches the target at the shortest prefix; the rest may match deeper.
_EFFECTIVE_TREE_FRACTION = 0.75


@dataclass(frozen=True)
class LshForest:
    """An LSH forest tuned for ``target_recall`` at the similarity ``threshold``.

    Recall is higher for pairs above the threshold.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    n_trees: int = 32
    max_uncrowded: int = 32

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shortest_prefix == 0:
            raise ValueError(
                f"{self} cannot reach its target recall; it needs more trees"
            )

    def _miss(self, prefix_len: int, n_trees: float) -> float:
        return (1 - self.threshold**prefix_len) ** n_trees

    @property
    def shortest_prefix(self) -> int:
        effective_trees = _EFFECTIVE_TREE_FRACTION * self.n_trees
        return max(
            d
            for d in range(17)
            if self._miss(d, effective_trees) <= 1 - self.target_recall
        )

    def levels_kept(self, n_oversized: int) -> int:
        """Return the maximum tail depth a text can require while meeting the target recall.

        ``n_oversized`` is the number of its root buckets that are oversized.
        """
        min_prefix_len = self.shortest_prefix
        other_miss_prob = self._miss(min_prefix_len, self.n_trees - n_oversized)
        max_miss_prob = 1 - self.target_recall
        depth = _TAIL_LEVELS
        while (
            depth
            and other_miss_prob * self._miss(min_prefix_len + depth, n_oversized)
            > max_miss_prob
        ):
            depth -= 1
        return depth

    def signatures(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's root and tail in every tree."""
        min_prefix_len = self.shortest_prefix
        n_hashes = self.n_trees * (min_prefix_len + _TAIL_LEVELS)
        hashes = splitmix64(
            compute_minhashes(shingles, n_hashes) + random_constants(n_hashes)
        )
        hashes = hashes.reshape(len(hashes), self.n_trees, -1)
        bit_shifts = 8 * np.arange(_TAIL_LEVELS, dtype=np.uint64)[::-1]
        tails = ((hashes[:, :, min_prefix_len:] & 0xFF) << bit_shifts).sum(axis=2)
        return hashes[:, :, :min_prefix_len].sum(axis=2).astype(np.int64), tails.astype(
            np.int32
        )

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Assign each text to trie nodes, given its ``doc_id``, ``roots`` and ``tails``.

        Two texts are a candidate pair if their ``nodes`` share a trie node and at least one of them
        queries it (``asks``). ``lowest`` is the smallest id in any of a text's root buckets. Texts
        that share no root with another text are omitted.
        """
        root_and_tail = F.inline(F.arrays_zip("roots", "tails")).alias("root", "tail")
        entries = signatures.select("doc_id", root_and_tail)
        sort_keys = ["root", "tail", "doc_id"]
        tries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        pruned = runtime.map_batches(
            tries, _prune_singletons, "doc_id long, root long, tail int"
        )
        pruned = runtime.materialize_to_scratch(pruned, "forest")
        roots = pruned.groupBy("root").agg(
            *alias_columns(size=F.count("*"), lowest=F.min("doc_id"))
        )
        roots = runtime.materialize_to_scratch(
            roots.where(F.col("size") > 1), "forest-roots"
        )

        entry = F.struct(
            "root", "tail", (F.col("size") > self.max_uncrowded).alias("crowded")
        )
        entries_by_doc = runtime.salted_join(pruned, roots, "root", "size").groupBy(
            "doc_id"
        )
        entries_by_doc = entries_by_doc.agg(
            F.collect_list(entry).alias("places"),
            *alias_columns(
                n_crowded=F.count_if(entry["crowded"]), lowest=F.min("lowest")
            ),
        )
        depth_lookup = F.lit(
            [self.levels_kept(n_oversized) for n_oversized in range(self.n_trees + 1)]
        )
        query_depth = F.get(depth_lookup, F.col("n_crowded").cast("int"))
        nodes = F.flatten(
            F.transform("places", lambda entry: _trie_nodes(entry, query_depth))
        )
        return entries_by_doc.select("doc_id", "lowest", nodes.alias("nodes"))


def _trie_nodes(entry: Column, query_depth: Column) -> Column:
    """Return a text's trie nodes within one root bucket.

    In an oversized bucket, the text queries the node at ``query_depth`` and is also indexed at
    deeper nodes so that texts querying those can find it. Otherwise it queries only the root.
    """

    def make_node(depth: Column, is_query: Column) -> Column:
        dropped_bits = 8 * (_TAIL_LEVELS - depth)
        prefix = F.call_function("shiftrightunsigned", entry["tail"], dropped_bits)
        prefix = F.when(depth > 0, prefix)
        return F.struct(
            *alias_columns(node=F.xxhash64(entry["root"], depth, prefix), asks=is_query)
        )

    depths = F.sequence(query_depth, F.lit(_TAIL_LEVELS))
    path_nodes = F.transform(
        depths, lambda depth: make_node(depth, depth == query_depth)
    )
    return F.when(entry["crowded"], path_nodes).otherwise(
        F.array(make_node(F.lit(0), F.lit(True)))
    )


def _prune_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Drop entries whose root occurs only once in the sorted input.

    The first and last rows of a batch are always kept, since their root may span batches.
    """
    for batch in batches:
        is_run_start = run_start_mask(batch["root"].to_numpy())
        is_singleton = np.zeros(len(batch), bool)
        is_singleton[1:-1] = is_run_start[1:-1] & is_run_start[2:]
        yield batch.filter(~is_singleton).columns
