"""Train/test splits, cross-validation folds and per-group sampling.

``randomSplit`` returns different results whenever the partitioning changes. Hashing a key is
deterministic on any cluster, keeps duplicate rows together, and needs neither a sort nor a shuffle.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.operators.lookup import join_lookup
from epitally.operators.ranking import top_k_per_group

TRAIN, TEST = "train", "test"
DEFAULT_SEED = 42
TRAIN_FRACTION = 0.8
HELD_OUT_DAYS = 14


def draw(key: str, seed: int, salt: str) -> Column:
    """Hash ``key`` to a uniform value in [0, 1). Different salts give independent values."""
    hashed = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(hashed, 11) / float(2**53)


def with_train_test_split(
    df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``side``: ``train`` for about ``train_fraction`` of the keys, ``test`` for the rest."""
    is_train = draw(key, seed, "split") < train_fraction
    return df.withColumn("side", F.when(is_train, TRAIN).otherwise(TEST))


def in_split(split_name: str) -> Column:
    return F.col("side") == split_name


def split(
    df: DataFrame,
    weights: Sequence[float] = (TRAIN_FRACTION, 1 - TRAIN_FRACTION),
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> list[DataFrame]:
    """Split all rows into disjoint subsets by weight. Only a split by ``key`` is deterministic."""
    if key is None:
        return df.randomSplit([float(weight) for weight in weights], seed)
    hash_value = draw(key, seed, "split")
    cumulative_weights = [0.0, *accumulate(weights)]
    bounds = [weight / cumulative_weights[-1] for weight in cumulative_weights]
    return [
        df.where((hash_value >= low) & (hash_value < high))
        for low, high in pairwise(bounds)
    ]


def with_fold(
    df: DataFrame, key: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column, assigned uniformly by hashing ``key``."""
    return df.withColumn("fold", (draw(key, seed, "fold") * n_folds).cast("int"))


def last_history_day(
    reports: DataFrame, held_out_days: int = HELD_OUT_DAYS
) -> int | None:
    """Return the training cutoff in days since the Unix epoch, holding out the latest days."""
    return reports.agg(F.unix_date(F.max("report_date")) - held_out_days).first()[0]


def is_history(cutoff_day: int | None) -> Column:
    """Return a predicate for reports on or before the cutoff from :func:`last_history_day`."""
    return F.col("report_date") <= F.date_from_unix_date(F.lit(cutoff_day))


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    n: int,
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> DataFrame:
    """Sample exactly ``n`` rows per group, or all rows of a smaller group.

    Adds ``n_rows`` (the group size) and ``draw`` (the row number within the sample). Sampling is
    uniform, and a unique ``key`` makes it independent of partitioning.

    The ``n`` rows with the lowest sampling keys are selected. Each group is prefiltered to about
    ``2n + 200`` rows before ranking; the probability that fewer than ``n`` remain is below 1e-40.
    """
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("n_rows"))
    return sample_by_lowest_key(
        join_lookup(with_sampling_key(df, seed, key), group_sizes, group_cols),
        group_cols,
        n,
    )


def with_sampling_key(
    df: DataFrame, seed: int = DEFAULT_SEED, key: str | None = None
) -> DataFrame:
    """Add a random sampling key. Call before any shuffle so that retries get the same values."""
    return df.withColumn(
        "_ticket", F.rand(seed) if key is None else draw(key, seed, "sample")
    )


def sample_by_lowest_key(df: DataFrame, group_cols: Sequence[str], n: int) -> DataFrame:
    """Sample like :func:`sample_per_group`, given existing ``_ticket`` and ``n_rows`` columns."""
    candidates = df.where(F.col("_ticket") < (2 * n + 200) / F.col("n_rows"))
    return top_k_per_group(candidates, group_cols, ["_ticket"], n, "draw").drop(
        "_ticket"
    )
