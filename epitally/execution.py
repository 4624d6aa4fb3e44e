"""Execution helpers for caching, partitioning and concurrency. They never change query results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.storage import shared_dir

# A table up to this measured size may be broadcast, or sorted by a single task.
SMALL_TABLE_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48
_MAX_CONCURRENT_JOBS = 8
_MAX_SKETCHES = 10_000
_MODEST_TASKS_PER_CORE = 4

Result = TypeVar("Result")


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss.

    Spark deletes it after use only if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_dir(table.sparkSession)
    return table.checkpoint()


def pin_partitioning(df: DataFrame) -> DataFrame:
    """Pin a scan's partitioning so that every action sees the same rows in the same partitions.

    Nothing is persisted. Without this, Spark reassigns files to partitions for each action, based
    on the cores available at the time.
    """
    spark = df.sparkSession
    java_rdd, schema = df._jdf.rdd(), df._jdf.schema()
    return DataFrame(spark._jsparkSession.createDataFrame(java_rdd, schema), spark)


def is_small(table: DataFrame, n_parts: int = 1) -> bool:
    """Check whether a table's size, divided by ``n_parts``, is within :data:`SMALL_TABLE_BYTES`.

    This scans the table, so materialize it first.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= SMALL_TABLE_BYTES * n_parts


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition to use all cores if there are too few partitions; otherwise skip the shuffle."""
    n_cores = cores(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def rebalance_by_keys(exploded_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition exploded rows by ``keys`` when a single input row could cause skew.

    One input row can dominate a micro-batch or a small scan. Rows are limited to 2 GB, so this
    cannot happen in a scan with many tasks per core, and such a scan is not shuffled.
    """
    if exploded_df.isStreaming:
        return exploded_df.repartition(*keys)
    n_cores = cores(exploded_df.sparkSession)
    has_few_partitions = (
        exploded_df.rdd.getNumPartitions() <= _MODEST_TASKS_PER_CORE * n_cores
    )
    return (
        exploded_df.repartition(n_cores, *keys) if has_few_partitions else exploded_df
    )


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Cap the partition count, since one task must merge a group's sketches from all partitions."""
    return rows.coalesce(_MAX_SKETCHES)


def compute_once(*columns: Column) -> Column:
    """Wrap expensive aliased columns in a generator so downstream filters do not re-evaluate them.

    Spark inlines a projected expression into each filter on it, but not a generator's output.
    """
    return F.inline(F.array(F.struct(*columns)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
