"""Tests for line deduplication against brute force, covering inserts, deletes and restarts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitally.llm import line_dedup
from epitally.llm.cuckoo import CuckooFilter
from epitally.llm.line_dedup import LineIndex, deduplicate_lines
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, documents
from tests.support import assert_rows_equal


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives_after_deletes():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 60_000)
    cuckoo_filter = CuckooFilter.sized_for(10_000)
    cuckoo_filter.insert(keys[:29_000])
    cuckoo_filter = CuckooFilter.from_bytes(
        cuckoo_filter.to_bytes(), cuckoo_filter.n_buckets
    )
    cuckoo_filter.delete(keys[:9_000])
    assert (
        len(cuckoo_filter) == 20_000
        and cuckoo_filter.contains(keys[9_000:29_000]).all()
    )
    assert cuckoo_filter.contains(np.append(keys[:9_000], keys[29_000:])).mean() < 0.001


def test_cuckoo_filter_retains_all_keys_when_over_capacity():
    keys = np.arange(50)
    cuckoo_filter = CuckooFilter.sized_for(2)
    cuckoo_filter.insert(keys)
    assert cuckoo_filter.contains(keys).all()
    cuckoo_filter.delete(keys)
    assert len(cuckoo_filter) == 0
    with pytest.raises(KeyError):
        cuckoo_filter.delete(keys[:1])


def test_deduplicate_lines_handles_edge_cases_and_skew(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "REFERENCES_PER_TASK", 20)
    rows = list(enumerate(EDGE_CASE_TEXTS * 2, 100))
    rows += [(n, f"All rights reserved\nonly in number {n}") for n in range(200, 300)]
    rows += [
        (
            -5,
            "all rights reserved\nnine char\nALL RIGHTS RESERVED\nÉcole du soir\n𠮷𠮷𠮷",
        ),
        (
            7,
            " \tAll Rights Reserved\r\nnine char\nécole du soir\n𠮷𠮷𠮷\n\xa0all rights reserved\n",
        ),
        (None, "all rights reserved"),
        *[(8, "delivered twice\nall rights reserved")] * 2,
    ]
    docs = documents(spark, rows).withColumns(
        {"lost": F.lit("mine"), "N_LINES": F.lit("stale")}
    )
    result = deduplicate_lines(docs).select(
        "doc_id", "text", "n_lines", "n_dropped", "lost"
    )
    assert_rows_equal(result, [(*row, "mine") for row in brute_force_line_dedup(rows)])


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "\n".join(f"stock line {rng.randrange(300)}" for _ in range(6)))
        for n in range(150)
    ]
    initial_index = LineIndex.empty(spark, n_shards=3).insert(
        documents(spark, rows[140:])
    )
    # This batch repeats some documents, reassigns lines to lower IDs and exceeds filter capacity.
    index_after_insert = initial_index.insert(documents(spark, rows[:145])).save(
        str(tmp_path / "index")
    )
    assert_rows_equal(
        index_after_insert.deduplicate(documents(spark, rows)),
        brute_force_line_dedup(rows),
    )

    deleted_docs = documents(spark, [*rows[:100], (999, "never inserted")])
    index_after_delete = LineIndex.load(spark, str(tmp_path / "index")).delete(
        deleted_docs
    )
    assert_rows_equal(
        index_after_delete.deduplicate(documents(spark, rows[100:])),
        brute_force_line_dedup(rows[100:]),
    )
    filters = [
        CuckooFilter.from_bytes(row.slots, row.n_buckets)
        for row in index_after_delete.filters.collect()
    ]
    assert (
        sum(map(len, filters)) == index_after_delete.counts.where("n_docs > 1").count()
    )


def test_rejects_too_many_shards(spark):
    with pytest.raises(ValueError, match="shards"):
        LineIndex.empty(spark, line_dedup.MAX_SHARDS + 1)
