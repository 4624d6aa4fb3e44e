"""Spark execution helpers for corpus operators: Arrow UDFs, materialization and salted joins."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.execution import cores
from epitally.llm.text import SLICE_BYTES, slice_by_bytes
from epitally.storage import FreshFolder, join_path, scratch_dir, shared_dir, write_file

MAX_HOT_KEYS = 1_000
_ROWS_PER_SALT = 256
_INPUT_BYTES_PER_FILE = 16 * 1024 * 1024
# An extra shuffle is only worthwhile if it reduces the file count by at least this factor.
_MIN_REDUCTION_FACTOR = 10

_contexts_with_library: WeakSet = WeakSet()
_scratch_folders: ContextVar[list[FreshFolder]] = ContextVar("scratch")


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, through the shared folder, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).resolve().parents[1]
    # If this is not a directory, the library runs from an archive distributed by ``--py-files``.
    if package.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package.rglob("*.py")):
                zip_file.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        path = join_path(scratch_dir(spark, "library"), f"{package.name}-sources.zip")
        write_file(spark, path, [archive.getvalue()])
        spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the plan's sources. Spark treats unknown sizes as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def compact_for_write(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with small inputs to avoid writing many small files.

    A session sized for a whole corpus would write a nearly empty file per shuffle partition, and
    each file costs several object store requests, or several subprocesses on a mounted disk.
    Upstream parallelism is preserved, and a DataFrame with large inputs is not shuffled.
    """
    spark = df.sparkSession
    n_files = max(
        cores(spark), math.ceil(_estimate_input_bytes(df) / _INPUT_BYTES_PER_FILE)
    )
    should_repartition = n_files * _MIN_REDUCTION_FACTOR <= get_shuffle_partitions(
        spark
    )
    return df.repartition(n_files) if should_repartition else df


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, so it survives executor loss.

    Unlike a checkpoint, the output is compressed and supports column pruning. It is removed when
    the application exits, or earlier by a caller using :func:`collecting_scratch`.
    """
    spark = df.sparkSession
    folder = FreshFolder(spark, shared_dir(spark), label)
    folder.remove_on_exit()
    _scratch_folders.get([]).append(folder)
    compact_for_write(df).write.parquet(folder.path, mode="append")
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def collecting_scratch() -> Iterator[list[FreshFolder]]:
    """Track the folders :func:`materialize_to_scratch` creates, in order, for early cleanup."""
    token = _scratch_folders.set([])
    try:
        yield _scratch_folders.get()
    finally:
        _scratch_folders.reset(token)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add an expensive struct's fields as columns, so that later filters don't re-evaluate it."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence[Any]],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``input_cols``.

    The first input is a text column. ``func`` receives about ``slice_bytes`` of it per call, so
    its memory usage does not depend on the session's batch size.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_slice(columns: Sequence[pa.Array]) -> pa.StructArray:
        results = zip(func(*columns), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in results]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(return_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [process_slice([column[rows] for column in columns]) for rows in slices]
        )

    text_col, *other_cols = input_cols
    return with_struct_fields(
        df,
        process_batch(F.col(text_col).cast("string"), *other_cols),
        return_type.names,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain sequences of columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the amount of ``text`` in each."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            yield batch[rows]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def select_documents_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    return select_id_and_text(docs).where(F.col("doc_id").isNotNull())


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may update ``text`` or drop rows, but not add or alter other columns."""
    transformed = operator(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    return transformed.select(updated_row.alias("row")).select("row.*")


def join_documents(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join one narrow row per ``doc_id`` to ``docs``. A shuffle hash join avoids sorting texts."""
    join_key = unique_column_name(docs, "found_in")
    build_side = results.withColumnRenamed("doc_id", join_key).hint("shuffle_hash")
    return docs.join(build_side, F.col("doc_id") == F.col(join_key), how).drop(join_key)


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner-join ``df``, which needs a ``doc_id``, to a materialized table with a unique ``key``.

    ``groups[count_col]`` is the row count per key. Hot keys are salted in proportion to that count
    to reduce skew. Only those keys, at most :data:`MAX_HOT_KEYS`, are broadcast.
    """
    max_salts = get_shuffle_partitions(df.sparkSession)
    salts_per_key = F.least(F.ceil(F.col(count_col) / _ROWS_PER_SALT), F.lit(max_salts))
    skewed_groups = groups.where(F.col(count_col) > _ROWS_PER_SALT).orderBy(
        F.desc(count_col), key
    )
    hot_keys = F.broadcast(
        skewed_groups.limit(MAX_HOT_KEYS).select(key, salts_per_key.alias("salts"))
    )
    n_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), n_salts)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    replicated = (
        groups.join(hot_keys, key, "left")
        .withColumn("salt", exploded_salts)
        .drop("salts")
    )
    return salted.join(replicated.hint("shuffle_hash"), [key, "salt"]).drop(
        "salt", "salts"
    )
