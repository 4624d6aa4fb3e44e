"""Stream sources and restartable sinks shared by the streaming jobs."""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from epitally.execution import cores
from epitally.operators.ranking import get_latest_per_key
from epitally.sources.csv_files import data_file_pattern
from epitally.sources.schemas import TABLE_SCHEMAS
from epitally.sources.stored_table import StoredTable
from epitally.storage import FreshFolder, escape_glob, join_path, exists, is_folder

# Approximate input size per core of each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 1024**3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# State grows with the number of locations, so keep it on disk rather than in the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a callable that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the named table."""
    reader = _build_stream_reader(spark, files_per_batch).schema(
        TABLE_SCHEMAS[table_name]
    )
    return reader.parquet(_to_stream_source_path(spark, path))


def stream_csv_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each incoming CSV file; see :func:`append_parsed_files`."""
    reader = (
        _build_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    pattern = data_file_pattern(spark, path)
    return reader.load(
        _to_stream_source_path(spark, path), pathGlobFilter=pattern
    ).select("path")


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", cores(spark) * _BATCH_BYTES_PER_CORE)


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    if is_folder(spark, path) or not exists(spark, path):
        return path
    parent_dir, filename = posixpath.split(path)
    escaped_name = escape_glob(filename).replace(",", "\\,")
    return join_path(parent_dir, f"{{{escaped_name}}}")


def append_to_table(df: DataFrame, output: str, interval: str | None) -> RunningJob:
    """Append each row exactly once: Spark's file sink only exposes files of committed batches."""
    path = join_path(output, "table")
    writer = df.writeStream.format("parquet").option("path", path)
    query = _start_query(df.sparkSession, writer, output, interval)
    return RunningJob(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def append_parsed_files(
    files_df: DataFrame,
    parse: Callable[[list[str]], DataFrame],
    output: str,
    interval: str | None,
) -> RunningJob:
    """Read each micro-batch of paths with ``parse`` and write the rows to ``table/batch=<id>``.

    This lets a batch reader split large files. Each batch is staged and renamed when complete, and
    a replayed batch is skipped if its directory exists, so each row is appended exactly once.
    """
    spark = files_df.sparkSession
    table_path = join_path(output, "table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = join_path(table_path, f"batch={batch_id}")
        paths = [escape_glob(path) for (path,) in batch_df.select("path").collect()]
        if paths and not exists(spark, batch_dir):
            staging_dir = FreshFolder(spark, table_path, "_draft")
            parse(paths).write.parquet(staging_dir.path, mode="append")
            staging_dir.publish(batch_dir)

    query = _start_query(
        spark, files_df.writeStream.foreachBatch(append_batch), output, interval
    )
    return RunningJob(query, lambda: spark.read.parquet(table_path).drop("batch"))


def upsert_to_table(
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output: str,
    interval: str | None,
) -> RunningJob:
    """Upsert rows or aggregate updates, keeping the row with the greatest ``order_by`` per key."""
    table = StoredTable(updates_df.sparkSession, join_path(output, "table"))

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(get_latest_per_key(batch_df, keys, order_by), keys, order_by)

    return RunningJob(
        for_each_batch(updates_df, upsert_batch, output, interval), table.read
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` on each batch's new or updated rows. A restart may replay the last batch.

    Filter and select on the stream: operations in ``batch_fn`` are not pushed down to the scan.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: batch_fn(df)
    )
    return _start_query(stream_df.sparkSession, writer, output, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger ``interval`` (e.g. ``"5 minutes"``), or else ``availableNow``."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", join_path(output, "checkpoint")
    )
    with _state_store_defaults(spark):
        return writer.start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a query copies them at startup."""
    defaults = dict(_STATE_STORE_CONF)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        # State partitions are never coalesced at runtime, and each one commits in every batch.
        defaults["spark.sql.shuffle.partitions"] = str(cores(spark))
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
