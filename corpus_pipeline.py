"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's output. All stages except the last preserve their input columns.
Each result is partitioned for writing to Parquet, so a stage can also run as a standalone job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
)
from epitally.llm.jaccard_join import drop_near_duplicates
from epitally.llm.language_id import fit_language_model, drop_ambiguous_documents
from epitally.llm.line_dedup import deduplicate_lines
from epitally.llm.packing import pack_documents
from epitally.llm.runtime import (
    collecting_scratch,
    compact_for_write,
    rewrite_texts,
    materialize_to_scratch,
)
from epitally.llm.tables import read_documents, read_table, get_tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents whose language is ambiguous."""
    return compact_for_write(drop_ambiguous_documents(docs, fit_language_model(docs)))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in the first document containing it; update ``n_chars``."""
    deduped_df = rewrite_texts(docs, deduplicate_lines)
    return compact_for_write(
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingle Jaccard >= 0.8)."""
    return compact_for_write(drop_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return compact_for_write(remove_contaminated_documents(docs, contamination))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return the token ID chunks packed into 2,048-token sequences."""
    return compact_for_write(pack_documents(docs, get_tokenizer_path()))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory. The previous stage's
    output and the current stage's intermediate tables are then deleted.
    """
    docs = read_documents(spark, sf_dir)
    previous_dirs = []
    for name, stage in STAGES:
        with collecting_scratch() as scratch_dirs:
            docs = materialize_to_scratch(stage(spark, docs, sf_dir), name)
        for stale_dir in previous_dirs + scratch_dirs[:-1]:
            stale_dir.remove()
        previous_dirs = scratch_dirs[-1:]
    return docs
