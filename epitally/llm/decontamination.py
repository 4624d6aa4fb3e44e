"""Find and remove benchmark passages in training documents, using only built-in Spark functions.

Words are delimited by ASCII punctuation, space and control characters, with A-Z lowercased. A
window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is
shorter. Window hashes are broadcast so that documents can be scanned without a shuffle; only the
hash matches are shuffled, and each is verified against the window text.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.execution import compute_once
from epitally.functions.columns import alias_columns
from epitally.llm.runtime import (
    select_id_and_text,
    materialize_to_scratch,
    unique_column_name,
    with_struct_fields,
)
from epitally.operators.lookup import Lookup

WINDOW_WORDS = 13
# A document is contaminated when at least one in this many of its words is in a matched window.
WORDS_PER_HIT = 20
# About 100 MB of hash tables. Larger benchmarks are broadcast in chunks, with one scan per chunk.
MAX_BROADCAST_WINDOWS = 2_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_MAX_ANCHOR_WORDS = 3
_DOCUMENT = ("doc_id", "text_hash")


def _words(text_column: str) -> Column:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _anchor_hash(words: Column, start: Column, anchor_words: int) -> Column:
    """Hash a window's first words, as a cheap prefilter that rules out most positions."""
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(anchor_words)))


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct ``window`` with its ``width`` in words and its sorted ``items``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), compute_once(_words("text").alias("words"))
    ).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return (
        items.select("item_id", *alias_columns(width=width, window=F.explode(windows)))
        .groupBy("window", "width")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def _scan(docs: DataFrame, windows: DataFrame, anchor_words: int) -> DataFrame:
    """Return positions matching a window hash, plus each document's first for its word count."""
    anchor = _anchor_hash(F.split("window", " "), F.lit(0), anchor_words)
    anchors = windows.groupBy(anchor.alias("anchor")).agg(
        F.collect_set("width").alias("widths")
    )
    hashes = windows.select(F.xxhash64("window").alias("window_hash")).distinct()

    tokenized = select_id_and_text(docs).select(
        "doc_id",
        compute_once(
            *alias_columns(text_hash=F.xxhash64("text"), words=_words("text"))
        ),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - anchor_words, F.lit(0)))
    doc_anchor = _anchor_hash(F.col("words"), F.col("start"), anchor_words)
    window = F.array_join(F.slice("words", F.col("start") + 1, F.col("width")), " ")
    is_first = F.col("start") == 0
    is_match = F.col("window_hash").isNotNull()
    return (
        tokenized.withColumn("start", F.explode(starts))
        .join(F.broadcast(anchors), doc_anchor == F.col("anchor"), "left")
        .where(is_first | F.col("anchor").isNotNull())
        .withColumn("width", F.explode_outer("widths"))
        .join(F.broadcast(hashes), F.xxhash64(window) == F.col("window_hash"), "left")
        .where(is_first | is_match)
        .select(
            *_DOCUMENT,
            "start",
            *alias_columns(n_words=F.size("words"), window=F.when(is_match, window)),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return the benchmark overlap, with one row per distinct ``doc_id`` and ``text_hash``.

    ``n_words`` is the word count, ``hit_words`` holds the zero-based positions of words covered by
    a matched window, and ``items`` holds the sorted string ids of those windows' benchmark items.
    ``contaminated`` is true when at least one word in ``words_per_hit`` is matched.

    Null texts have no words. A null ``doc_id`` is treated as a regular id. Items that share an
    ``item_id`` count as one; an item with a null id still matches but is omitted from ``items``.
    """
    windows = materialize_to_scratch(
        benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    n_windows, min_width = windows.agg(F.count("*"), F.min("width")).first()
    anchor_words = min(min_width or 1, _MAX_ANCHOR_WORDS)
    n_chunks = max(1, math.ceil(n_windows / max_broadcast_windows))
    chunk_id = F.pmod(F.xxhash64("window"), F.lit(n_chunks))
    scans = [
        _scan(docs, windows.where(chunk_id == i), anchor_words) for i in range(n_chunks)
    ]
    candidates = reduce(
        DataFrame.unionByName,
        [materialize_to_scratch(scan, "benchmark-hits") for scan in scans],
    )

    verified = Lookup(windows, ["window"]).join(
        candidates.where(F.isnotnull("window")), "left"
    )
    positions = verified.unionByName(
        candidates.where(F.isnull("window")), allowMissingColumns=True
    )
    covered_positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    findings = positions.groupBy(*_DOCUMENT).agg(
        *alias_columns(
            n_words=F.max("n_words").cast("long"),
            hit_words=F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(covered_positions)))
            ),
            items=F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))),
        )
    )
    n_hit_words = F.size("hit_words").cast("long")
    is_contaminated = (n_hit_words > 0) & (
        words_per_hit * n_hit_words >= F.col("n_words")
    )
    return findings.withColumn("contaminated", is_contaminated)


def _join_findings(
    docs: DataFrame, findings: DataFrame, finding_column: str, how: str
) -> DataFrame:
    finding_structs = findings.select(
        F.struct(*_DOCUMENT, "hit_words").alias(finding_column)
    ).hint("shuffle_hash")
    same_id = F.col("doc_id").eqNullSafe(F.col(finding_column)["doc_id"])
    return docs.join(
        finding_structs,
        same_id & (F.xxhash64("text") == F.col(finding_column)["text_hash"]),
        how,
    )


def remove_contaminated_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flagged as contaminated."""
    contaminated = findings.where("contaminated")
    return _join_findings(
        docs, contaminated, unique_column_name(docs, "finding"), "left_anti"
    )


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all rows."""
    finding_column = unique_column_name(docs, "finding")
    tokens_column = unique_column_name(docs, "pieces")
    joined = _join_findings(
        docs, findings.where(F.size("hit_words") > 0), finding_column, "left"
    )
    has_match = F.col(finding_column).isNotNull()
    tokens = F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    joined = with_struct_fields(
        joined,
        F.struct(F.when(has_match, tokens).alias(tokens_column)),
        [tokens_column],
    )
    unmatched_positions = F.array_except(
        F.sequence(F.lit(0), F.size(tokens_column) - 1),
        F.col(finding_column)["hit_words"],
    )
    cleaned_text = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(
            F.transform(
                unmatched_positions, lambda position: F.get(tokens_column, position)
            ),
            "",
        ),
    )
    return joined.withColumn(
        "text", F.when(has_match, cleaned_text).otherwise(F.col("text"))
    ).drop(finding_column, tokens_column)
