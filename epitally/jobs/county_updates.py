"""Resumable jobs that incrementally merge batches of county reports into stored tables.

Each job records the path, size and modification time of every file it has merged. The next run
reads only new or modified files.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.sources.county_stores import CurrentReports, StateFeatures
from epitally.sources.listing import hash_file_listing, list_files
from epitally.sources.stored_table import StoredTable
from epitally.storage import escape_glob, join_path, is_folder

DEFAULT_BATCHES = 3
MERGED_FILES = "merged_files"

Store = CurrentReports | StateFeatures


def split_by_arrival_time(reports: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split reports into equal arrival-time intervals, with filters that push down to the scan."""
    arrival = F.col("received_at").cast("timestamp")
    first, last = reports.agg(
        F.unix_micros(F.min(arrival)), F.unix_micros(F.max(arrival))
    ).first()
    first, span = (0, 0) if first is None else (first, last + 1 - first)
    edges = [
        F.timestamp_micros(F.lit(first + span * n // n_batches))
        for n in range(n_batches + 1)
    ]
    predicates = [
        (arrival >= start) & (arrival < end) for start, end in pairwise(edges)
    ]
    predicates[0] |= arrival.isNull()
    return [reports.where(predicate) for predicate in predicates]


def apply_batches(store: Store, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Apply the batches that the store has not yet committed, and return its table."""
    for batch_id, reports in batches.items():
        if not store.reports.has_batch(batch_id):
            store.apply(reports, batch_id)
    return store.table.read()


def _merge_new_files(
    spark: SparkSession, source: str, output: str, store: Store, n_batches: int
) -> DataFrame:
    manifest = StoredTable(spark, join_path(output, MERGED_FILES))
    files = list_files(spark, source)
    if manifest.exists():
        files = files.join(manifest.read(), files.columns, "left_anti")
    if paths := [escape_glob(path) for (path,) in files.select("path").collect()]:
        reader = (
            spark.read.option("basePath", source)
            if is_folder(spark, source)
            else spark.read
        )
        # Batch IDs are deterministic for the same files, so a restart can skip committed batches.
        id_suffix = f"of {n_batches} from {hash_file_listing(files)}"
        batches = enumerate(split_by_arrival_time(reader.parquet(*paths), n_batches), 1)
        apply_batches(
            store, {f"{number} {id_suffix}": reports for number, reports in batches}
        )
        manifest.upsert(files, ["path"])
    return store.table.read()


def upsert_county_days(
    spark: SparkSession, source: str, output: str, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Upsert reports into the table of current counts, keyed by county and day."""
    return _merge_new_files(
        spark, source, output, CurrentReports(spark, output), n_batches
    )


def refresh_state_features(
    spark: SparkSession, source: str, output: str, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Update the state feature table with new and revised reports."""
    return _merge_new_files(
        spark, source, output, StateFeatures(spark, output), n_batches
    )
