"""Tests for content-defined chunking and chunk-based substring deduplication."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epitally.llm.substring_dedup import (
    chunk_texts,
    deduplicate_substrings,
    gear_hashes,
)
from epitally.llm.text import Texts
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import assert_rows_equal


def pieces(*strings):
    texts = Texts.of(pa.array(strings, pa.string()))
    chunks = chunk_texts(texts)
    chunks_by_row = [[] for _ in strings]
    for row, start, end in zip(chunks.rows, chunks.starts, chunks.ends):
        chunks_by_row[row].append(texts.raw[start:end].decode())
    return chunks_by_row


def test_gear_hash_matches_recurrence():
    data = np.frombuffer(prose(0, 50).encode(), np.uint8)
    gear = [int(gear_hashes(np.uint8([byte]))[0]) for byte in range(256)]
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + gear[byte]) & 0xFFFF
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_each_text_and_are_independent_of_batching():
    texts = [prose(0, 300), *EDGE_CASE_TEXTS, prose(1, 300, "dd")]
    batch_chunks = pieces(*texts)
    assert ["".join(chunks) for chunks in batch_chunks] == [
        text or "" for text in texts
    ]
    assert batch_chunks == [pieces(text)[0] for text in texts]


def test_insertion_changes_only_nearby_chunks():
    text = prose(0, 2000)
    before, after = pieces(text, f"{text[:5000]} something new {text[5000:]}")
    assert len(before) > 150 and len(set(before) - set(after)) <= 3


def test_periodic_text_splits_into_short_matching_chunks():
    first, second = pieces(
        "Look: " + "spam " * 60, f"{prose(0, 30)} " + "spam " * 80 + "end"
    )
    assert sum(len(chunk.split()) for chunk in second if chunk in first) >= 48


def test_removes_only_duplicate_passages_over_fifty_words(spark):
    passages = [prose(f"passage {n}", 51 + n % 30) for n in range(200)]
    phrase = prose("stock phrase", 15)
    texts = [
        f"{prose(n, 40)} {passages[n % 200]} {prose(-n - 1, 40)} {phrase} {prose(n + 0.5, 9)}"
        for n in range(400)
    ]
    for doc_id, row in collect_by_doc_id(
        deduplicate_substrings(documents(spark, texts))
    ).items():
        text = texts[doc_id]
        passage = passages[doc_id % 200]
        if doc_id < 200:
            assert (row.text, row.removed) == (text, [])
        else:
            [(start, end)] = row.removed
            assert (
                row.text == text[:start] + text[end:]
                and text[start:end].strip() in passage
            )


def test_handles_edge_cases_exact_duplicates_and_text_without_spaces(spark):
    long_text = prose(0, 30_000, "cc")
    periodic_text = f"{prose(1, 80)} " * 3
    cjk_text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5000), k=300)))
    unchanged_rows = [
        *enumerate([*EDGE_CASE_TEXTS * 2, long_text, periodic_text, cjk_text]),
        (None, long_text),
        (19, periodic_text),
    ]
    duplicate_rows = [(50, long_text), *((n, cjk_text) for n in range(60, 660))]
    docs = documents(spark, unchanged_rows + duplicate_rows).withColumn(
        "lost", F.lit(0)
    )
    expected = [(*row, 0, []) for row in unchanged_rows] + [
        (n, "", 0, [(0, len(text))]) for n, text in duplicate_rows
    ]
    assert_rows_equal(deduplicate_substrings(docs), expected)


def test_short_matches_from_different_documents_are_not_merged(spark):
    words = prose("patchwork", 120).split()
    phrases = [" ".join(words[start : start + 19]) for start in range(102)]
    texts = [f"{prose(n, 9)} <{n}> {phrase} <{n}>" for n, phrase in enumerate(phrases)]
    deduplicated = deduplicate_substrings(documents(spark, [*texts, " ".join(words)]))
    assert deduplicated.where(F.size("removed") > 0).collect() == []


@pytest.mark.parametrize(
    "vocabulary",
    [prose(0, 5000).split(), string.ascii_letters, "ab"],
    ids=["prose", "letters", "two letters"],
)
def test_detects_all_duplicate_passages_of_fifty_one_words(spark, vocabulary):
    rng = random.Random(0)

    def make_text(n_words):
        return " ".join(rng.choices(vocabulary, k=n_words))

    passages = [make_text(51) for _ in range(5000)]
    texts = [
        f"{make_text(n % 31)} {passage} {make_text(n % 17)}"
        for n, passage in enumerate(passages * 2)
    ]
    deduplicated = deduplicate_substrings(documents(spark, texts))
    assert (
        deduplicated.where((F.col("doc_id") >= 5000) & (F.size("removed") == 0)).count()
        == 0
    )
