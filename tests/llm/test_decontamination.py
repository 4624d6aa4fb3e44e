"""Tests for benchmark decontamination against a brute-force reference."""

import pytest
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    tokenize_words,
)
from tests.support import assert_rows_equal

LONG = prose("long", 30)
OTHER = prose("other", 13)
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, LONG),
    (9, OTHER),
    (3, "Zoë's answer"),
    (4, "hapax"),
    (5, None),
    (6, "?!"),
    (None, "no id"),
]
SAMPLE_TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{prose(1, 20)} {LONG.upper().replace(' ', ' -- ')} {prose(2, 20)}",
    " ".join(LONG.split()[3:15]),
    " ".join(LONG.split()[3:16]),
    f"{prose(3, 247)} {OTHER}",
    f"{prose(3, 248)} {OTHER}",
    "ZOË'S ANSWER is not Zoë_s answer; hapax hapax hapaxes",
    "hapax",
    "it has no id",
    f"{prose(4, 30_000)} {LONG}",
]


def brute_force_contamination(text):
    words = tokenize_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        tokens = tokenize_words(item_text)
        width = min(len(tokens), 13)
        ngrams = {
            tuple(tokens[n : n + width])
            for n in range(len(tokens) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hits |= set(range(start, start + width))
                item_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        sorted(hits),
        sorted(item_ids),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("huge", [False, True])
def test_find_contamination_matches_brute_force(spark, request, benchmark_items, huge):
    if huge:
        request.getfixturevalue("nothing_is_small")
    rows = [*enumerate(SAMPLE_TEXTS), (None, OTHER), (0, "same id, hapax")]
    kwargs = {"max_broadcast_windows": 12} if huge else {}
    actual = find_contamination(
        documents(spark, rows + rows[:12]), benchmark_items, **kwargs
    )
    assert_rows_equal(
        actual.drop("text_hash"),
        [(doc_id, *brute_force_contamination(text)) for doc_id, text in rows],
    )


def test_removes_contaminated_spans_and_documents(spark, benchmark_items):
    below_threshold = f"{prose(3, 248)}\n{OTHER}"
    rows = [
        (1, f"-- Keep, {OTHER}!\nthis. HAPAX"),
        (2, below_threshold),
        (3, None),
        (None, "hapax"),
    ]
    docs = documents(spark, rows).withColumns({"finding": F.lit(1), "pieces": F.lit(2)})
    findings = find_contamination(docs, benchmark_items)
    expected = [
        (1, "-- Keep, this. "),
        (2, f"{prose(3, 248)}\n"),
        (3, None),
        (None, ""),
    ]
    assert_rows_equal(
        remove_contaminated_spans(docs, findings), [(*row, 1, 2) for row in expected]
    )
    assert_rows_equal(
        remove_contaminated_documents(docs, findings),
        [(2, below_threshold, 1, 2), (3, None, 1, 2)],
    )


def test_empty_benchmark_yields_no_contamination(spark, benchmark_items):
    actual = collect_by_doc_id(
        find_contamination(documents(spark, [LONG]), benchmark_items.limit(0))
    )
    assert (actual[0].n_words, actual[0].hit_words, actual[0].contaminated) == (
        30,
        [],
        False,
    )
