"""Tests for feature transformers, compared with their MLlib counterparts."""

import math

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.sql import functions as F

from epitally import execution
from epitally.execution import create_small_dataframe
from epitally.models.features import assemble_features, index_categories, standardize
from epitally.operators.cleaning import HOTSPOT_RULE
from epitally.sources.tables import read_table
from tests.support import assert_rows_equal, get_physical_plan


def names(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "county string"
    )


def test_index_categories_matches_string_indexer(spark):
    train_df = names(spark, ["b", "a", "c", "c", None])
    test_df = names(spark, ["a", "b", "c", "z", None])
    indexed_df = index_categories(train_df, ["county"]).transform(test_df)
    indexer = StringIndexer(inputCol="county", outputCol="index", handleInvalid="keep")
    assert_rows_equal(indexed_df, [("c", 0), ("a", 1), ("b", 2), ("z", 3), (None, 3)])
    assert_rows_equal(indexed_df, indexer.fit(train_df).transform(test_df))


@pytest.mark.parametrize(
    ("room", "join"), [(100_000, "ShuffledHashJoin"), (1000, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_if_index_exceeds_task_memory(
    spark, monkeypatch, room, join
):
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", room)
    indexer = index_categories(
        names(spark, [f"{n:04}" for n in range(3000)]), ["county"]
    )
    indexed_df = indexer.transform(names(spark, ["0007", "0007", "2999", "new", None]))
    assert join in get_physical_plan(indexed_df)
    assert_rows_equal(
        indexed_df,
        [("0007", 7), ("0007", 7), ("2999", 2999), ("new", 3000), (None, 3000)],
    )


def test_streaming_spreads_skewed_categories_across_partitions(
    spark, tmp_path, nothing_is_small
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexer = index_categories(names(session, ["hot", "hot", "rare"]), ["county"])
    input_df = names(session, ["hot", None] * 400 + ["rare", "new"])
    input_df.repartition(8).write.parquet(str(tmp_path / "in"))
    stream_df = session.readStream.schema("county string").parquet(str(tmp_path / "in"))
    indexed_df = indexer.transform(stream_df).withColumn("task", F.spark_partition_id())
    writer = indexed_df.writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "log")
    ).awaitTermination()
    by_category = spark.read.parquet(str(tmp_path / "out")).groupBy(
        "county", "county_index"
    )
    assert_rows_equal(
        by_category.agg(F.count("*"), F.count_distinct("task") > 1),
        [
            ("hot", 0, 400, True),
            (None, 2, 400, True),
            ("rare", 1, 1, False),
            ("new", 2, 1, False),
        ],
    )


def test_standardize_matches_standard_scaler(spark, tiny_dir):
    reports_df = HOTSPOT_RULE.apply(read_table(spark, tiny_dir, "county_daily"))
    scaler = standardize(reports_df, ["lat", "deaths"])
    mllib_scaler = StandardScaler(inputCol="features").fit(
        assemble_features(reports_df, ["lat", "deaths"])
    )
    assert np.allclose([*scaler.means.values()], mllib_scaler.mean)
    assert np.allclose([*scaler.deviations.values()], mllib_scaler.std)


@pytest.mark.parametrize("values", [[], [0.1], [0.1] * 9])
def test_zero_variance_feature_scales_to_zero(spark, values):
    scaler = standardize(
        create_small_dataframe(spark, [(value,) for value in values], "x double"), ["x"]
    )
    assert_rows_equal(
        scaler.transform(create_small_dataframe(spark, [(5.0,)], "x double")),
        [(5.0, 0.0)],
    )


def test_assemble_features_raises_or_skips_on_missing_values(spark):
    df = create_small_dataframe(
        spark, [(1.0, 2), (math.nan, 3), (4.0, None)], "a double, b int"
    )
    assert [
        list(row.features)
        for row in assemble_features(df, ["b", "a"], "skip").collect()
    ] == [[2, 1]]
    with pytest.raises(Py4JJavaError, match="handleInvalid"):
        assemble_features(df, ["b", "a"]).collect()
