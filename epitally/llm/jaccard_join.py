"""Self-join documents on the Jaccard similarity of their word shingles.

Documents with the same words are first deduplicated, with the smallest id as the representative.
An LSH forest then finds candidate pairs among the representatives. These are partitioned into
blocks that keep near-duplicates together, and each pair of blocks with candidates forms a tile. One
task computes exact similarities for a tile, and since each pair belongs to only one tile, no edge
is counted twice. A large near-duplicate cluster is therefore spread across many tasks of bounded
size, without materializing its pairs as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.llm import runtime
from epitally.llm.components import connected_components
from epitally.llm.lsh_forest import LshForest
from epitally.llm.shingles import compute_shingles, pairwise_jaccard

_SIGNATURE_SCHEMA = (
    "digest binary, n_shingles long, roots array<long>, tails array<int>"
)
_PAIRS_SCHEMA = "left_id long, right_id long, similarity double"
_STAR_EDGES_SCHEMA = "doc_id long, parent long, n_links long"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    A block holds about ``block_texts`` texts, or fewer if it reaches ``block_shingles`` shingles.
    A bucket (``home``) with more than ``max_plain_blocks`` blocks is treated as skewed; see
    :func:`drop_near_duplicates`.
    """

    shingle_words: int = 5
    forest: LshForest = LshForest()
    block_texts: int = 1000
    block_shingles: int = 1_000_000
    max_plain_blocks: int = 8


class _TileEdges(NamedTuple):
    """A tile's documents and the index pairs that meet the similarity threshold."""

    doc_ids: np.ndarray
    n_copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def _compute_signatures(texts: pa.Array, settings: JoinSettings) -> tuple:
    shingles = compute_shingles(texts, settings.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles.hashes[start:end])
        for start, end in pairwise(shingles.bounds)
    ]
    offsets = settings.forest.n_trees * np.arange(len(texts) + 1)
    parts = settings.forest.signatures(shingles)
    signatures = [pa.ListArray.from_arrays(offsets, part.ravel()) for part in parts]
    return digests, np.diff(shingles.bounds), *signatures


def _verify_candidates(tile: pa.Table, settings: JoinSettings) -> _TileEdges:
    tile = tile.sort_by("in_second")
    n_first = len(tile) - np.count_nonzero(tile["in_second"].to_numpy())
    is_same_block = tile["first"][0] == tile["second"][0]
    offset = 0 if is_same_block else n_first
    similarity = pairwise_jaccard(
        tile["text"], slice(n_first), slice(offset, None), settings.shingle_words
    )
    is_match = similarity >= settings.forest.threshold
    left, right = np.nonzero(np.triu(is_match, 1) if is_same_block else is_match)
    doc_ids = tile["doc_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    return _TileEdges(doc_ids, n_copies, left, right + offset, similarity[left, right])


def _to_pairs(links: _TileEdges) -> pa.Table:
    endpoints = links.doc_ids[links.left], links.doc_ids[links.right]
    columns = [np.minimum(*endpoints), np.maximum(*endpoints), links.similarity]
    return pa.table(columns, ["left_id", "right_id", "similarity"])


def _to_star_edges(links: _TileEdges) -> pa.Table:
    """Return each matched document's neighbour count and the smallest id reachable in the tile."""
    doc_ids, first_idx, inverse = np.unique(
        links.doc_ids, return_index=True, return_inverse=True
    )
    src = inverse[np.append(links.left, links.right)]
    dst = inverse[np.append(links.right, links.left)]
    n_links = np.bincount(src, links.n_copies[first_idx][dst], len(doc_ids)).astype(
        np.int64
    )
    labels = np.arange(len(doc_ids))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    star_edges = pa.table(
        {"doc_id": doc_ids, "parent": doc_ids[labels], "n_links": n_links}
    )
    return star_edges.filter(n_links > 0)


class _MinHashCorpus:
    """Documents with their MinHash signatures, and the join stages that use them."""

    def __init__(self, docs: DataFrame, settings: JoinSettings):
        self._settings = settings
        self._docs = runtime.select_documents_with_id(docs).withColumn(
            "text_hash", F.xxhash64("text")
        )
        signatures = runtime.with_arrow_columns(
            self._docs,
            partial(_compute_signatures, settings=settings),
            _SIGNATURE_SCHEMA,
        )
        version = F.struct("text_hash", "digest", "n_shingles", "roots", "tails")
        deduplicated = signatures.groupBy("doc_id").agg(
            *alias_columns(version=F.min(version), n_rows=F.count("*"))
        )
        deduplicated = deduplicated.select("doc_id", "n_rows", "version.*")
        self._signed = runtime.materialize_to_scratch(deduplicated, "signatures")
        aggregations = alias_columns(
            representative=F.min("doc_id"), n_copies=F.count("*")
        )
        self._groups = runtime.materialize_to_scratch(
            self._signed.groupBy("digest").agg(*aggregations), "copies"
        )

    def members(self, results: DataFrame | None = None) -> DataFrame:
        """Return each document's ``representative`` and ``n_copies``.

        If ``results`` is given, its ``doc_id`` is matched to the representative in a left join.
        """
        groups = self._groups
        if results is not None:
            results = results.withColumnRenamed("doc_id", "representative")
            groups = groups.join(results, "representative", "left")
        digests = self._signed.select("doc_id", "digest")
        return runtime.salted_join(digests, groups, "digest", "n_copies").drop("digest")

    def repeated_ids(self) -> DataFrame:
        return self._signed.where(F.col("n_rows") > 1).select("doc_id")

    def housed(self) -> DataFrame:
        """Assign the representatives that have trie ``nodes`` to buckets.

        ``home`` is the bucket id and ``n_residents`` is the bucket size.
        """
        group_sizes = self._groups.select(
            F.col("representative").alias("doc_id"), "n_copies"
        )
        representatives = runtime.join_documents(self._signed, group_sizes, "inner")
        neighbours = runtime.materialize_to_scratch(
            self._settings.forest.neighbourhoods(representatives), "neighbours"
        )
        # Two hops towards the smallest id put almost all near-duplicates of a text in one bucket.
        child_counts = neighbours.groupBy("lowest").agg(
            F.count("*").alias("n_followers")
        )
        buckets = child_counts.join(
            neighbours.select(*alias_columns(lowest="doc_id", home="lowest")), "lowest"
        )
        bucket_sizes = buckets.groupBy("home").agg(
            F.sum("n_followers").alias("n_residents")
        )
        buckets = runtime.materialize_to_scratch(
            buckets.join(bucket_sizes, "home"), "homes"
        )
        metadata = representatives.select(
            "doc_id", "text_hash", "n_shingles", "n_copies"
        )
        bucketed = runtime.salted_join(
            neighbours.join(metadata, "doc_id"), buckets, "lowest", "n_followers"
        )
        return runtime.materialize_to_scratch(
            bucketed.withColumn("connected", F.lit(False)), "housed"
        )

    def settled(self, bucketed: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Move each large component of a skewed bucket to its own bucket, marked ``connected``.

        Returns the updated assignments and the star edges found. Comparing each document with
        only the first block of its bucket is enough to find almost all of such a component.
        """
        skewed = bucketed.where(self._n_blocks() > self._settings.max_plain_blocks)
        if skewed.isEmpty():
            return bucketed, []
        bucket_node = F.struct(*alias_columns(node="home", asks=self._lane() == 0))
        star_edges = self.verified(
            skewed.withColumn("nodes", F.array(bucket_node)),
            _to_star_edges,
            _STAR_EDGES_SCHEMA,
        )
        components = _with_group_sizes(
            _cluster_star_edges([star_edges]), "class_id", "size"
        )
        large_components = components.where(
            F.col("size") > self._settings.block_texts
        ).select("doc_id", "class_id")
        is_connected = F.col("class_id").isNotNull()
        bucket_id = F.when(is_connected, -1 - F.col("class_id")).otherwise(
            F.col("home")
        )
        reassigned = bucketed.join(large_components, "doc_id", "left")
        reassigned = reassigned.withColumns(
            {"connected": is_connected, "home": bucket_id}
        )
        reassigned = _with_group_sizes(
            reassigned.drop("n_residents"), "home", "n_residents"
        )
        return runtime.materialize_to_scratch(reassigned, "housed"), [star_edges]

    def verified(
        self,
        bucketed: DataFrame,
        convert_edges: Callable[[_TileEdges], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Verify each tile's candidate pairs and apply ``convert_edges`` to the resulting edges."""
        settings = self._settings
        # Tiles are compute-heavy for their size, so small shuffle partitions must not be coalesced.
        n_partitions = runtime.get_shuffle_partitions(bucketed.sparkSession)
        tiles = (
            self._tiles(bucketed)
            .repartition(n_partitions, "first", "second")
            .groupBy("first", "second")
        )
        edges = tiles.applyInArrow(
            lambda tile: convert_edges(_verify_candidates(tile, settings)), schema
        )
        return runtime.materialize_to_scratch(edges, "links")

    def _n_blocks(self) -> Column:
        """Estimate a bucket's block count, assuming all its texts are as long as this row's."""
        shingle_fraction = F.col("n_shingles") / self._settings.block_shingles
        block_fraction = F.greatest(
            F.lit(1 / self._settings.block_texts), shingle_fraction
        )
        return F.ceil(F.col("n_residents") * block_fraction)

    def _lane(self) -> Column:
        return F.pmod(F.xxhash64("doc_id"), self._n_blocks())

    def _tiles(self, bucketed: DataFrame) -> DataFrame:
        """Replicate each text to every tile (``first``, ``second``) in which it has a candidate."""
        doc_keys = ["doc_id", "text_hash"]
        block_key = F.struct("home", "connected", self._lane().alias("lane")).alias(
            "block"
        )
        doc_nodes = bucketed.select(*doc_keys, "n_copies", block_key, F.inline("nodes"))
        block, partner = F.col("block"), F.col("partner")
        external_blocks = runtime.materialize_to_scratch(
            _count_external_blocks(doc_nodes), "meetings"
        )
        doc_nodes = doc_nodes.withColumn(
            "meeting", F.xxhash64("node", _connected_group_key(block))
        )
        candidate_blocks = F.when(F.col("asks"), F.col("present")).otherwise(
            F.col("asking")
        )
        assignments = (
            runtime.salted_join(doc_nodes, external_blocks, "meeting", "n_visits")
            .groupBy(*doc_keys, "n_copies", "block")
            .agg(
                F.array_distinct(F.flatten(F.collect_set(candidate_blocks))).alias(
                    "partners"
                )
            )
        )
        tile_keys = alias_columns(
            first=F.least(block, partner), second=F.greatest(block, partner)
        )
        return (
            self._docs.join(assignments.hint("shuffle_hash"), doc_keys)
            .dropDuplicates(doc_keys)
            .withColumn("partner", F.explode("partners"))
            .select(
                *tile_keys,
                (block > partner).alias("in_second"),
                "doc_id",
                "n_copies",
                "text",
            )
        )


def _connected_group_key(block: Column) -> Column:
    """Return the key of a block's connected group, or null if it has none (the usual case).

    Blocks in the same group are known to be connected and need not be compared.
    """
    return F.when(block["connected"], block["home"])


def _count_external_blocks(doc_nodes: DataFrame) -> DataFrame:
    """For each trie node and connected group (``party``), list the node's blocks outside the group.

    ``present`` holds all such blocks, and ``asking`` holds those that query the node.
    """
    nodes = doc_nodes.groupBy("node").agg(
        F.count("*").alias("n_visits"),
        F.collect_set("block").alias("present"),
        F.collect_set(F.when(F.col("asks"), F.col("block"))).alias("asking"),
    )

    def filter_external(blocks_column: str) -> Column:
        return F.filter(
            blocks_column,
            lambda block: F.nvl(
                _connected_group_key(block) != F.col("party"), F.lit(True)
            ),
        )

    external_columns = alias_columns(
        present=filter_external("present"), asking=filter_external("asking")
    )
    return (
        nodes.where((F.col("n_visits") > 1) & (F.size("asking") > 0))
        .withColumn(
            "party",
            F.explode(F.array_distinct(F.transform("present", _connected_group_key))),
        )
        .select(
            F.xxhash64("node", "party").alias("meeting"), "n_visits", *external_columns
        )
        .where(F.size("present") > 0)
    )


def _with_group_sizes(df: DataFrame, key: str, size_column: str) -> DataFrame:
    group_sizes = runtime.materialize_to_scratch(
        df.groupBy(key).agg(F.count("*").alias(size_column)), "sizes"
    )
    return runtime.salted_join(df, group_sizes, key, size_column)


def _cluster_star_edges(star_edge_dfs: list[DataFrame]) -> DataFrame:
    edges = reduce(DataFrame.union, star_edge_dfs).select("doc_id", "parent")
    return connected_components(edges.where(F.col("parent") < F.col("doc_id")))


def _drop_duplicate_rows(docs: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Deduplicate by id and text, aggregating only the rows whose id is in ``duplicate_ids``."""
    if duplicate_ids.isEmpty():
        return docs
    duplicates = runtime.join_documents(docs, duplicate_ids, "left_semi")
    versions = duplicates.select(
        "doc_id", *alias_columns(text_hash=F.xxhash64("text"), row=F.struct("*"))
    )
    first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    deduplicated = (
        versions.groupBy("doc_id", "text_hash").agg(first_row).select("row.*")
    )
    return runtime.join_documents(docs, duplicate_ids, "left_anti").union(deduplicated)


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of representatives and the document-to-representative mapping.

    The first DataFrame is ``left_id < right_id, similarity``; ``n`` distinct near-duplicates
    produce up to ``n * (n - 1) / 2`` rows. The second is ``doc_id, representative, n_copies``.
    Edge cases are handled as in :func:`cluster_near_duplicates`.
    """
    corpus = _MinHashCorpus(docs, settings)
    return corpus.verified(corpus.housed(), _to_pairs, _PAIRS_SCHEMA), corpus.members()


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster (``class_id``) and degree (``n_links``).

    Two documents are linked if their similarity meets the threshold. ``n_links`` counts a
    document's neighbours, including exact duplicates. ``class_id`` is the smallest id in its
    connected component.

    Texts too short for a shingle are linked to texts with the same words. Texts with no words are
    linked to identical texts, with null treated as empty. Rows with a null id are dropped, and when
    rows share an id, the text with the smallest hash is used. Other columns are not returned.
    """
    corpus = _MinHashCorpus(docs, settings)
    star_edges = corpus.verified(corpus.housed(), _to_star_edges, _STAR_EDGES_SCHEMA)
    clusters = (
        star_edges.unionByName(
            _cluster_star_edges([star_edges]), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(*alias_columns(class_id=F.min("class_id"), n_links=F.sum("n_links")))
    )
    return corpus.members(clusters).select(
        "doc_id",
        *alias_columns(
            class_id=F.coalesce("class_id", "representative"),
            n_links=F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1,
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows with a null id are also kept. Among rows with the same id and text, the one whose string
    representation sorts first is kept.

    Edge counts are not needed here, so texts already known to be connected are not compared. The
    cost of a very large near-duplicate cluster is therefore linear in its size, not quadratic.
    """
    corpus = _MinHashCorpus(docs, settings)
    bucketed, star_edge_dfs = corpus.settled(corpus.housed())
    clusters = _cluster_star_edges(
        [*star_edge_dfs, corpus.verified(bucketed, _to_star_edges, _STAR_EDGES_SCHEMA)]
    )
    exact_duplicates = corpus.members().where(F.col("representative") < F.col("doc_id"))
    ids_to_drop = exact_duplicates.select("doc_id").union(clusters.select("doc_id"))
    retained_docs = runtime.join_documents(docs, ids_to_drop, "left_anti")
    return _drop_duplicate_rows(retained_docs, corpus.repeated_ids())
