"""Queries that apply each corpus operator to its full table. All take ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.llm.decontamination import find_contamination
from epitally.llm.jaccard_join import cluster_near_duplicates
from epitally.llm.language_id import fit_language_model, identify_languages
from epitally.llm.line_dedup import deduplicate_lines
from epitally.llm.packing import pack_documents
from epitally.llm.pii import find_pii
from epitally.llm.pii_patterns import BASE_KINDS
from epitally.llm.substring_dedup import deduplicate_substrings
from epitally.llm.tables import read_documents, read_table, get_tokenizer_path
from epitally.llm.top_k import quantize, top_k_search
from epitally.llm.toxicity import fit_toxicity_model, score_toxicity
from epitally.llm.training import in_fold
from epitally.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines duplicated from earlier documents and hash the remaining text."""
    deduplicated = deduplicate_lines(read_documents(spark, data_dir))
    kept_sha256 = _sha256(F.col("text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to the terms in its URL."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    reason_cols = ("terms", "n_strict", "n_soft", "soft_weight")
    return classified.select("page_id", "host", "path", "rule", "verdict", *reason_cols)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_hit=F.size("hit_words").cast("long"),
            n_items=F.size("items").cast("long"),
            items_sha256=_sha256(F.array_join("items", ",")),
        ),
        "contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree (Jaccard 0.8, 5-word shingles)."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents; return the text and removal counts."""
    deduplicated = deduplicate_substrings(read_documents(spark, data_dir))
    lengths = F.transform("removed", lambda passage: passage["end"] - passage["start"])
    return deduplicated.select(
        "doc_id",
        "text",
        *alias_columns(
            n_removed_passages=F.size("removed").cast("long"),
            n_removed_chars=F.aggregate(
                lengths, F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
        ),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", *alias_columns(held_out=held_out), "lang_pred", "score", "ambiguous"
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_search(queries, vectors, k=20, skip_self=True)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", *alias_columns(held_out=held_out), "score", "predicted"
    )


def pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the rule-based spans."""

    def format_spans(spans_col: str) -> Column:
        parts = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        *alias_columns(
            base_sha256=_sha256(format_spans("base_spans")), spans=format_spans("spans")
        ),
    )
