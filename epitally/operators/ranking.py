"""Deduplication, top-k ranking and row numbering without shuffling a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.execution import is_small, materialize
from epitally.functions.columns import ColumnOrName, as_column, alias_columns
from epitally.functions.numeric import is_finite
from epitally.operators.lookup import join_lookup

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_BUCKETS_PER_RANK = 8


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Supports streaming.

    Partial aggregation means each task shuffles one row per key, regardless of duplicates. All
    columns are included in the shuffle, so select only the required ones first.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def max_with_name(name: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate to the maximum finite ``value`` and its ``name``. Ties go to the smallest name."""
    name, value = as_column(name), as_column(value)
    # The second key orders integers that are too large for a double, and cannot overflow.
    descending_key = F.struct(-value.cast("double"), -1 - value)
    candidate = F.struct(
        *alias_columns(
            order=descending_key, unnamed=name.isNull(), name=name, value=value
        )
    )
    return F.min(F.when(is_finite(value), candidate))


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1. The window runs after the limit."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def with_top_k_ranks(
    df: DataFrame, ranked_df: DataFrame, keys: Sequence[str], rank_col: str = "place"
) -> DataFrame:
    """Left join the ranks from a :func:`top_k` result onto ``df``; unmatched rows get null."""
    ranks = ranked_df.select(F.struct(*keys).alias("_key"), rank_col)
    return df.join(F.broadcast(ranks), F.struct(*keys) == F.col("_key"), "left").drop(
        "_key"
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle. If ``k``
    exceeds the threshold for that optimization, each input partition is ranked separately first.
    """

    def rank_and_limit(input_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return input_df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)

    if not by:
        return top_k(df, order_by, k, rank_col)
    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted_df = df.withColumn("_partition", F.spark_partition_id())
        df = rank_and_limit(salted_df, *by, "_partition").drop("_partition")
    return rank_and_limit(df, *by)


def filter_top_k_candidates(
    df: DataFrame, by: Sequence[str], keys: Sequence[str], value: str, k: int
) -> DataFrame:
    """Drop rows whose ``value`` is too low to put their key in the group's top ``k``.

    Keys are hashed into buckets. The ``k`` highest bucket maxima belong to ``k`` distinct keys, so
    no lower value can rank in the top ``k``. This avoids a full shuffle just to deduplicate keys.
    """
    bucket = F.pmod(F.hash(*keys), F.lit(k * _BUCKETS_PER_RANK))
    bucket_maxima = df.groupBy(*by, bucket).agg(F.max(value).alias("_bar"))
    thresholds = top_k_per_group(bucket_maxima, by, [F.desc("_bar")], k).where(
        F.col("place") == k
    )
    if by:
        with_threshold_df = join_lookup(df, thresholds.select(*by, "_bar"), by, "left")
    else:
        with_threshold_df = df.withColumn("_bar", thresholds.select("_bar").scalar())
    return with_threshold_df.where(
        F.col("_bar").isNull() | (F.col(value) >= F.col("_bar"))
    ).drop("_bar")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number to a materialized table, overall or within each group.

    A small table uses a plain window function. A large one is range-partitioned and sorted in
    parallel, then each partition's numbers are offset by the row counts of preceding partitions.
    """
    window = Window.partitionBy(*by)
    if is_small(df):
        return df.withColumn(
            output_col, F.row_number().over(window.orderBy(*order_by)).cast("bigint")
        )

    sorted_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range", *by).agg(
        *alias_columns(_size=F.count("*"), _first=F.min("_id"))
    )
    n_preceding = F.sum("_size").over(window.orderBy("_range")) - F.col("_size")
    offsets = partition_stats.select(
        "_range", *by, (n_preceding + 1 - F.col("_first")).alias("_shift")
    )
    joined_df = join_lookup(sorted_df, offsets, ["_range", *by])
    return joined_df.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
