"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.llm.components import connected_components
from epitally.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from epitally.llm.lsh_forest import LshForest
from epitally.llm.shingles import compute_shingles, pairwise_jaccard
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, tokenize_words
from tests.support import assert_rows_equal

SMALL_BLOCK_SETTINGS = JoinSettings(
    forest=LshForest(max_uncrowded=3),
    block_texts=12,
    block_shingles=3000,
    max_plain_blocks=2,
)


def shingles_of(text):
    words = tokenize_words(text) or [(text or "",)]
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_corpus():
    base = prose("base", 150)
    words = [f"w{n}" for n in range(400)]
    texts = EDGE_CASE_TEXTS * 2 + ["Two words", "two, WORDS!", "words two"]
    texts += [base] * 300 + [
        apply_random_edits(base, seed, 1 + seed % 4) for seed in range(50)
    ]
    # A chain of near-duplicates with disjoint ends, and pairs at and just below the threshold.
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [" ".join(words[330 : 330 + size]) for size in (54, 44)]
    texts += [prose("short", size) for size in (54, 43)]
    texts += [f"{prose('boilerplate', 60)} {prose(n, 25)}" for n in range(60)]
    texts += [prose("long", 20_000), apply_random_edits(prose("long", 20_000), 0, 99)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def links():
    shingles = {
        doc_id: frozenset(shingles_of(text))
        for doc_id, text in enumerate(make_corpus())
    }
    similarities = {
        frozenset(pair): jaccard(*pair)
        for pair in combinations(set(shingles.values()), 2)
    }
    scored_pairs = (
        (a, b, similarities.get(frozenset((shingles[a], shingles[b])), 1.0))
        for a, b in combinations(shingles, 2)
    )
    return [edge for edge in scored_pairs if edge[2] >= 0.8]


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize(
    "settings", [JoinSettings(), SMALL_BLOCK_SETTINGS], ids=["default", "cramped"]
)
def test_clusters_and_degrees_match_brute_force(spark, links, settings):
    rows = list(enumerate(make_corpus()))
    docs = documents(spark, [*rows, *rows[:40], (None, prose("base", 150))])
    docs = docs.withColumn("class_id", F.lit(-1))
    clusters = cluster_near_duplicates(docs, settings)
    roots = find_connected_components(range(len(rows)), links)
    degrees = np.bincount(
        [node for edge in links for node in edge[:2]], minlength=len(rows)
    )
    assert_rows_equal(
        clusters, [(doc_id, roots[doc_id], degrees[doc_id]) for doc_id in roots]
    )
    deduplicated = drop_near_duplicates(docs, settings).drop("text").distinct()
    assert_rows_equal(
        deduplicated, [(doc_id, -1) for doc_id in {None, *roots.values()}]
    )


def test_similar_pairs_use_representatives_of_exact_duplicates(spark, links):
    pairs, members = find_similar_pairs(
        documents(spark, make_corpus()), SMALL_BLOCK_SETTINGS
    )
    representatives = find_connected_components(
        range(len(make_corpus())), [edge for edge in links if edge[2] == 1]
    )
    assert_rows_equal(members.drop("n_copies"), representatives.items())
    assert_rows_equal(
        pairs,
        [
            (a, b, score)
            for a, b, score in links
            if (representatives[a], representatives[b]) == (a, b)
        ],
    )


def test_pairwise_jaccard_is_exact():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e " * 9,
        "a b c d e a",
        *(apply_random_edits(prose(0, 3000), n, 30 * n) for n in range(4)),
    ]
    actual = pairwise_jaccard(
        pa.chunked_array([texts[:3], texts[3:]]), slice(None), slice(2, None), 5
    )
    shingles = list(map(shingles_of, texts))
    assert actual.tolist() == [
        [jaccard(left, right) for right in shingles[2:]] for left in shingles
    ]


def test_lsh_collision_rate_at_threshold_matches_theory():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(size))
        for pair in range(1000)
        for size in (54, 44)
    ]
    forest = LshForest()
    roots, _ = forest.signatures(compute_shingles(pa.array(texts), 5))
    collisions = roots[0::2] == roots[1::2]
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.8**forest.shortest_prefix, abs=0.01)


def test_prefix_length_is_non_increasing_with_oversized_bucket_count():
    levels = [LshForest().levels_kept(n_oversized) for n_oversized in range(33)]
    assert levels == sorted(levels, reverse=True) and (levels[8], levels[32]) == (4, 1)
    with pytest.raises(ValueError, match="more trees"):
        LshForest(threshold=0.1, n_trees=4)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n + 1, n) for n in range(12)] + [(700, n) for n in range(400, 700)]
    edges += [
        tuple(sorted(rng.sample(range(100, 160), 2), reverse=True)) for _ in range(40)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "doc_id long, parent long")
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if root < node]
    )


def test_repeated_rows_are_deduplicated(spark):
    first, second, third = (prose(n, 50) for n in range(3))
    rows = (
        [(1, first)] * 300
        + [(2, first)] * 2
        + [(3, second), (4, None), (4, None), (1, third)]
    )
    extra_columns = {"row": F.lit(7), "text_hash": F.create_map(F.lit("a"), F.lit(1))}
    docs = documents(spark, rows).withColumns(extra_columns)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(1, first, 7), (1, third, 7), (3, second, 7), (4, None, 7)]
    assert_rows_equal(deduplicated.drop("text_hash"), expected)
