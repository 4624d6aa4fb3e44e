"""Size-limited training samples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.llm.runtime import select_documents_with_id
from epitally.operators.lookup import join_lookup

_SAMPLING_HASH_RANGE = 1 << 53


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def balanced_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` class-balanced rows of ``doc_id, label, population, text``.

    ``labels`` has a ``doc_id`` and a ``label``; ``population`` is its row count for that label.
    Sampling uses a hash of the id, so it is deterministic across clusters. Rows with a null id,
    label or text are dropped, and the sample is deduplicated.
    """
    labelled = labels.select("doc_id", "label").dropna()
    label_counts = labelled.groupBy("label").agg(F.count("*").alias("population"))
    # Approximate rank of each row in a random ordering of the rows with its label.
    approx_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        * F.col("population")
    )
    candidates = (
        join_lookup(labelled, label_counts, ["label"])
        .where(approx_rank <= 2 * max_examples)
        .distinct()
    )
    sampled = candidates.orderBy(approx_rank, "doc_id", "label").limit(max_examples)
    examples = (
        select_documents_with_id(docs).dropna().join(F.broadcast(sampled), "doc_id")
    )
    return examples.groupBy("doc_id", "label", "population").agg(
        F.min("text").alias("text")
    )
