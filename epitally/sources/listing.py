"""File listings and fingerprints for detecting added, removed or replaced files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list non-hidden files with ``path``, ``length`` and modification time (``changed``)."""
    files = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    return files.select(
        "path", "length", F.unix_millis("modificationTime").alias("changed")
    )


def hash_file_listing(files: DataFrame) -> str:
    """Return a fingerprint made of the file count and an order-independent hash of the listing."""
    n_files, digest = files.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64(*files.columns)))
    ).first()
    return f"{n_files} files ({digest})"


def fingerprint(spark: SparkSession, location: str) -> str:
    return hash_file_listing(list_files(spark, location))
