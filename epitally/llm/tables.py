"""Read corpus tables from a data directory and locate the default tokenizer for packing."""

import os

from pyspark.sql import DataFrame, SparkSession

from epitally.execution import cores
from epitally.sources.tables import table_path

TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repartition_documents(docs: DataFrame) -> DataFrame:
    """Repartition a single-file table, since it may be one row group read by a single task."""
    return (
        docs.repartition(cores(docs.sparkSession))
        if len(docs.inputFiles()) == 1
        else docs
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_documents(read_table(spark, data_dir, "documents"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, or else in ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
