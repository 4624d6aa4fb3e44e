"""Tests for physical query plans, caching, checkpointing and scratch storage."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from epitally import storage
from epitally.execution import cached, materialize, spread
from epitally.plans.catalog import QUERIES
from epitally.sources.counties import parse_county_files
from epitally.sources.tables import read_table
from tests.support import make_table_df, get_physical_plan

FORBIDDEN_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("region_summary", "confirmed deaths recovered who_region", ""),
        ("state_features", "state lat lon confirmed deaths", "LessThan(lat,Infinity)"),
        (
            "state_case_quantiles_approx",
            "state confirmed",
            "GreaterThanOrEqual(confirmed,0)",
        ),
        ("predicted_hotspots", "model state county prediction", "IsNotNull(county)"),
        (
            "prediction_folder_load",
            "file_id folder file_name content",
            "EndsWith(file_name,.csv)",
        ),
    ],
)
def test_scans_apply_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, name, columns, pushed
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_physical_plan(QUERIES[name](session, tiny_dir))
    [(filters, schema)] = re.findall(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    )
    assert re.findall(r"(\w+):", schema) == columns.split() and pushed in filters
    assert not re.search(FORBIDDEN_OPERATORS_PATTERN, plan)


@pytest.mark.parametrize(
    "name",
    [
        "county_new_cases",
        "county_snapshot_build",
        "county_feed_audit",
        "country_reconciliation",
        "weekly_top_states",
        "state_top_counties",
        "largest_errors",
        "model_head_to_head",
        "residual_summary",
        "scatter_sample",
    ],
)
def test_rows_are_reduced_map_side_before_first_shuffle(spark, tiny_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, tiny_dir))
    scan_stages = [
        stage for stage in re.split(r"\bExchange ", plan) if "FileScan" in stage
    ]
    assert scan_stages and all(
        re.search("partial_|, Partial|functions=\\[]", s) for s in scan_stages
    )
    assert not re.search(FORBIDDEN_OPERATORS_PATTERN, plan)


def test_filters_do_not_duplicate_parsing_expressions(spark, tiny_dir):
    parsed_df = parse_county_files(read_table(spark, tiny_dir, "county_files"))
    filtered_df = parsed_df.where("confirmed >= 0 AND lat < 90 AND lat > -90")
    assert get_physical_plan(filtered_df).count("RLIKE") == get_physical_plan(
        parsed_df
    ).count("RLIKE")


def test_repartitions_only_when_scan_has_fewer_partitions_than_cores(spark, tiny_dir):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=num_cores + 1)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(read_table(spark, tiny_dir, "county_files")).rdd.getNumPartitions()
        == num_cores
    )


def test_single_large_file_is_parsed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    files = [
        {
            "file_id": 1,
            "file_name": "huge.csv",
            "content": "header" + "\nthe,same" * 8000,
        }
    ]
    lines_df = parse_county_files(make_table_df(session, "county_files", files))
    partition_sizes = [
        row["count"]
        for row in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    existing_names = storage.list_names(spark, checkpoint_dir)
    assert materialize(spark.range(5)).count() == 5
    assert set(storage.list_names(spark, checkpoint_dir)) - set(existing_names)


def test_scratch_dirs_are_unique_and_inside_shared_dir(spark):
    first_dir, second_dir = (storage.scratch_dir(spark, "trial") for _ in range(2))
    assert first_dir != second_dir and storage.is_within_folder(
        spark, first_dir, storage.shared_dir(spark)
    )


def make_unconfigured_session(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_dir(make_unconfigured_session(master))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_unconfigured_session("local[4]")
    shared_dir = storage.shared_dir(session)
    assert Path(shared_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


@pytest.mark.parametrize("is_named", [False, True])
def test_only_library_created_dir_is_removed_on_exit(monkeypatch, tmp_path, is_named):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs_to_remove = []
    monkeypatch.setattr(
        storage, "_remove_on_exit", lambda _, path: dirs_to_remove.append(path)
    )
    session = make_unconfigured_session("local[4]")
    session.conf.get.return_value = str(tmp_path) if is_named else None
    shared_dir = storage.shared_dir(session)
    assert dirs_to_remove == ([] if is_named else [shared_dir])
