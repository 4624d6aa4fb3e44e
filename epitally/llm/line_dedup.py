"""Incremental, reversible line deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lower-cased, identified by its
128-bit digest, ``(high, low)``. A key that occurs in several documents is owned by the one with the
smallest ``doc_id``, and lines with that key are removed from all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.functions.columns import alias_columns
from epitally.llm import runtime
from epitally.llm.cuckoo import CuckooFilter
from epitally.llm.text import counts_to_bounds
from epitally.storage import join_path, read_json, write_json

MIN_KEY_CHARS = 10
# Cap the shard count because one row per shard is broadcast.
MAX_SHARDS = 1 << 20
REFERENCES_PER_TASK = 1_000_000

_TOLERATED_SKEW = 1.5
_KEY = ["high", "low"]
_TABLES = {
    "references": "high long, low long, doc_id long",
    "counts": "high long, low long, n_docs long, owner long",
    "filters": "shard int, n_references long, n_buckets int, slots binary",
}
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class LineIndex:
    """An immutable index from line keys to documents. ``insert`` and ``delete`` return a new index.

    ``references`` has one row per key and document, and ``counts`` has each key's exact document
    count and owner. ``filters`` has one cuckoo filter per key shard, containing the keys with a
    count of two or more, so that other lines can skip the join with ``counts``.

    An update writes only the affected keys and shards; :meth:`save` compacts the updates. Rows with
    the same ``doc_id`` are one document. Rows with a null id are neither indexed nor modified.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_key_chars: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        n_shards: int | None = None,
        min_key_chars: int = MIN_KEY_CHARS,
    ) -> Self:
        """Create an empty index.

        Defaults to one shard per shuffle partition. A task holds one shard in memory.
        """
        n_shards = n_shards or runtime.get_shuffle_partitions(spark)
        if not 0 < n_shards <= MAX_SHARDS:
            raise ValueError(f"An index has 1 to {MAX_SHARDS} shards, not {n_shards}")
        tables = {
            name: create_small_dataframe(spark, [], schema)
            for name, schema in _TABLES.items()
        }
        return cls(**tables, n_shards=n_shards, min_key_chars=min_key_chars)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        settings = read_json(spark, join_path(folder, _SETTINGS_FILE))
        tables = {
            name: spark.read.schema(schema).parquet(join_path(folder, name))
            for name, schema in _TABLES.items()
        }
        return cls(**tables, **settings)

    def save(self, folder: str) -> Self:
        """Write the index to a new folder.

        The settings file is written last so that a partially written index cannot be loaded.
        """
        spark = self.counts.sparkSession
        for name in _TABLES:
            getattr(self, name).write.parquet(join_path(folder, name))
        settings = {"n_shards": self.n_shards, "min_key_chars": self.min_key_chars}
        write_json(spark, join_path(folder, _SETTINGS_FILE), settings)
        return self.load(spark, folder)

    def insert(self, docs: DataFrame) -> Self:
        """Add documents to the index. Reinserting a document is a no-op."""
        extract = partial(_extract_line_references, min_key_chars=self.min_key_chars)
        input_refs = runtime.map_batches(
            runtime.select_documents_with_id(docs), extract, _TABLES["references"]
        )
        new_refs = input_refs.distinct().join(
            self.references, [*_KEY, "doc_id"], "left_anti"
        )
        added_refs = runtime.materialize_to_scratch(new_refs, "line-references")
        deltas = added_refs.groupBy(_KEY).agg(
            *alias_columns(gained=F.count("*"), first=F.min("doc_id"))
        )
        old_counts = self.counts.join(deltas, _KEY, "left_semi")
        old_n_docs = F.coalesce("n_docs", F.lit(0))
        changes = deltas.join(old_counts, _KEY, "left").select(
            *_KEY,
            *alias_columns(
                n_docs=old_n_docs + F.col("gained"),
                owner=F.least("owner", "first"),
                before=old_n_docs,
            ),
        )
        return self._updated(self.references.unionByName(added_refs), changes)

    def delete(self, doc_ids: DataFrame) -> Self:
        """Remove documents from the index, ignoring unknown ids.

        Each key they owned is reassigned to the smallest remaining ``doc_id`` that contains it.
        """
        deleted_ids = runtime.materialize_to_scratch(
            doc_ids.select("doc_id").distinct(), "deleted-documents"
        )
        affected_keys = (
            self.references.join(deleted_ids, "doc_id", "left_semi")
            .select(_KEY)
            .distinct()
        )
        remaining_refs = self.references.join(deleted_ids, "doc_id", "left_anti")
        new_counts = (
            remaining_refs.join(affected_keys, _KEY, "left_semi")
            .groupBy(_KEY)
            .agg(*alias_columns(n_docs=F.count("*"), owner=F.min("doc_id")))
        )
        old_counts = self.counts.join(affected_keys, _KEY, "left_semi").select(
            *_KEY, *alias_columns(before="n_docs")
        )
        return self._updated(
            remaining_refs,
            old_counts.join(new_counts, _KEY, "left").fillna({"n_docs": 0}),
        )

    def losses(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return the keys that the given documents (all by default) contain but do not own."""
        references = self.references
        if doc_ids is not None:
            references = references.join(
                doc_ids.select("doc_id"), "doc_id", "left_semi"
            )
        # Salt shards skewed by a very common line. Each salt (``lane``) gets its own filter copy.
        avg_refs = self.filters.agg(F.avg("n_references")).first()[0] or 1
        refs_per_salt = min(_TOLERATED_SKEW * avg_refs, REFERENCES_PER_TASK)
        n_salts = F.greatest(F.ceil(F.col("n_references") / refs_per_salt), F.lit(1))
        salt_counts = F.broadcast(
            self.filters.select("shard", n_salts.alias("n_lanes"))
        )
        all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lanes") - 1))

        def add_salt(keys: DataFrame, salt: Column) -> DataFrame:
            sharded = keys.withColumn("shard", self._shard).join(salt_counts, "shard")
            return sharded.withColumn("lane", salt).drop("n_lanes")

        probes = add_salt(references, F.pmod(F.xxhash64("doc_id"), "n_lanes"))
        filters = self.filters.withColumn("n_lanes", n_salts).withColumn(
            "lane", all_salts
        )
        runtime.ship_library(references.sparkSession)
        candidates = (
            probes.groupBy("shard", "lane")
            .cogroup(filters.groupBy("shard", "lane"))
            .applyInArrow(_probe_filters, f"{_TABLES['references']}, lane long")
        )
        duplicate_keys = add_salt(self.counts.where(F.col("n_docs") > 1), all_salts)
        confirmed = candidates.join(duplicate_keys, [*_KEY, "lane"])
        return confirmed.where(F.col("doc_id") != F.col("owner")).select(
            "doc_id", *_KEY
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from indexed documents, adding ``n_lines`` and ``n_dropped``.

        Pass the original ``text`` so that lines whose owner changed after a deletion are restored.
        A null or empty text counts as one empty line and is left unchanged.
        """
        return self._without(docs, self.losses(docs))

    @property
    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.n_shards)).cast("int")

    def _without(self, docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
        keys_col = runtime.unique_column_name(docs, "lost")
        keys_by_doc = keys_to_drop.groupBy("doc_id").agg(
            F.collect_list(F.array(_KEY)).alias(keys_col)
        )
        return runtime.with_arrow_columns(
            runtime.join_documents(docs, keys_by_doc),
            partial(_drop_lines, min_key_chars=self.min_key_chars),
            "text string, n_lines long, n_dropped long",
            ["text", keys_col],
        ).drop(keys_col)

    def _updated(self, references: DataFrame, changes: DataFrame) -> Self:
        """Return a new index with ``changes`` applied to the counts and filters.

        ``changes`` has each affected key's new ``n_docs`` and ``owner``, and its previous count in
        ``before``.
        """
        changes = runtime.materialize_to_scratch(changes, "line-counts")
        upserts = changes.where(F.col("n_docs") > 0).drop("before")
        counts = self.counts.join(changes, _KEY, "left_anti").unionByName(upserts)

        def refresh_filters(key_changes: DataFrame, filters: DataFrame) -> DataFrame:
            is_duplicate = F.col("n_docs") > 1
            was_duplicate = F.col("before") > 1
            shard_changes = key_changes.groupBy(self._shard.alias("shard")).agg(
                *alias_columns(
                    inserted=F.collect_list(
                        F.when(is_duplicate & ~was_duplicate, F.col("low"))
                    ),
                    deleted=F.collect_list(
                        F.when(was_duplicate & ~is_duplicate, F.col("low"))
                    ),
                    gained=F.sum(F.col("n_docs") - F.col("before")),
                )
            )
            updates = shard_changes.join(filters, "shard", "left")
            return runtime.materialize_to_scratch(
                runtime.map_batches(updates, _update_filters, _TABLES["filters"]),
                "line-filters",
            )

        updated_filters = refresh_filters(changes, self.filters)
        overflowed_shards = updated_filters.where(F.isnull("slots")).select("shard")
        if not overflowed_shards.isEmpty():
            keys = counts.join(
                F.broadcast(overflowed_shards),
                self._shard == F.col("shard"),
                "left_semi",
            )
            rebuilt_filters = refresh_filters(
                keys.withColumn("before", F.lit(0)), self.filters.limit(0)
            )
            updated_filters = updated_filters.where(
                F.col("slots").isNotNull()
            ).unionByName(rebuilt_filters)
        unchanged_filters = self.filters.join(
            updated_filters.select("shard"), "shard", "left_anti"
        )
        filters = unchanged_filters.unionByName(updated_filters)
        return replace(self, references=references, counts=counts, filters=filters)


def deduplicate_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Index a whole corpus and remove its duplicate lines; see :meth:`LineIndex.deduplicate`."""
    index = LineIndex.empty(docs.sparkSession, min_key_chars=min_key_chars).insert(docs)
    return index._without(docs, index.losses())


def _hash_lines(
    lines: pa.ListArray, min_key_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices and ``(high, low)`` digests of lines long enough to have a key."""
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), " \t\n\v\f\r"))
    indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_key_chars)
    digests = map(
        xxhash.xxh3_128_digest, keys.take(indices).cast(pa.large_binary()).to_pylist()
    )
    return indices, np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _extract_line_references(
    batches: Iterator[pa.RecordBatch], min_key_chars: int
) -> Iterator[tuple]:
    for batch in runtime.split_text_batches(batches):
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        indices, digests = _hash_lines(lines, min_key_chars)
        yield *digests.T, batch["doc_id"].take(
            pc.list_parent_indices(lines).take(indices)
        )


def _update_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Apply each shard's insertions and deletions. Emit null ``slots`` if its filter overflows."""
    for batch in batches:
        for update in batch.to_struct_array():
            inserted = np.sort(update["inserted"].values.to_numpy())
            if update["slots"].is_valid:
                shard_filter = CuckooFilter.from_bytes(
                    update["slots"].as_py(), update["n_buckets"].as_py()
                )
            else:
                shard_filter = CuckooFilter.sized_for(len(inserted))
            shard_filter.delete(update["deleted"].values.to_numpy())
            has_capacity = shard_filter.has_room_for(len(inserted))
            if has_capacity:
                shard_filter.insert(inserted)
            n_references = (update["n_references"].as_py() or 0) + update[
                "gained"
            ].as_py()
            slots = shard_filter.to_bytes() if has_capacity else None
            yield [update["shard"].as_py()], [n_references], [shard_filter.n_buckets], [
                slots
            ]


def _probe_filters(references: pa.Table, filters: pa.Table) -> pa.Table:
    shard_filter = CuckooFilter.from_bytes(
        filters["slots"][0].as_py(), filters["n_buckets"][0].as_py()
    )
    candidates = references.filter(shard_filter.contains(references["low"].to_numpy()))
    return candidates.select([*_KEY, "doc_id", "lane"])


def _drop_lines(texts: pa.Array, lost: pa.ListArray, min_key_chars: int) -> tuple:
    lines = pc.split_pattern(texts.fill_null("").cast(pa.string()), "\n")
    rows = pc.list_parent_indices(lines).to_numpy()
    indices, digests = _hash_lines(lines, min_key_chars)
    keys_to_drop = {
        (row, *key) for row, keys in enumerate(lost.to_pylist()) for key in keys or ()
    }
    keep_mask = np.ones(len(rows), bool)
    keep_mask[indices] = [
        line not in keys_to_drop
        for line in zip(rows[indices].tolist(), *digests.T.tolist())
    ]
    n_lines = np.bincount(rows)
    n_kept = np.bincount(rows[keep_mask], minlength=len(texts))
    kept_lines = pa.ListArray.from_arrays(
        counts_to_bounds(n_kept), lines.flatten().filter(keep_mask)
    )
    deduped_texts = pc.if_else(texts.is_valid(), pc.binary_join(kept_lines, "\n"), None)
    return deduped_texts, n_lines, n_lines - n_kept
