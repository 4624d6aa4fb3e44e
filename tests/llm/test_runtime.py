import pytest
from pyspark.sql import functions as F

from epitally.execution import cores
from epitally.llm.runtime import (
    compact_for_write,
    get_shuffle_partitions,
    materialize_to_scratch,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def wide_session(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, 12 * cores(spark))
    yield spark
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def test_small_table_is_compacted_without_data_loss(wide_session):
    keys_df = wide_session.range(3_000).select(
        F.nullif(F.col("id") % 1_000, F.lit(0)).alias("key")
    )
    df = materialize_to_scratch(
        keys_df.repartition(get_shuffle_partitions(wide_session), "key"), "keys"
    )
    assert len(df.inputFiles()) <= cores(wide_session)
    counts = dict(df.groupBy("key").count().collect())
    assert counts == dict.fromkeys([None, *range(1, 1_000)], 3)


def test_table_with_large_input_is_not_shuffled(wide_session):
    joined_df = wide_session.range(10).join(wide_session.range(10**12), "id")
    assert compact_for_write(joined_df) is joined_df


def test_table_of_unknown_size_is_not_shuffled(wide_session):
    df = wide_session.createDataFrame(wide_session.sparkContext.emptyRDD(), "id long")
    assert compact_for_write(df) is df


def test_compaction_is_skipped_with_few_shuffle_partitions(spark):
    df = spark.range(10)
    assert compact_for_write(df) is df
