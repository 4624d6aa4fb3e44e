"""Tests for generic DataFrame operators, compared with brute-force results on small inputs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitally.execution import materialize, create_small_dataframe
from epitally.operators import cleaning, diagnostics, ranking, sampling, snapshot
from epitally.operators.histograms import histogram
from epitally.operators.lookup import join_lookup
from epitally.operators.predictions import hotspots, largest_errors, preview
from epitally.operators.quantiles import mean_and_median
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(params=["small", "huge"])
def either_path(request):
    if request.param == "huge":
        request.getfixturevalue("nothing_is_small")
    return request.param


def make_grouped_df(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    random.Random(1).shuffle(rows)
    return create_small_dataframe(spark, rows, "name string, value double")


def test_cast_columns_converts_invalid_values_to_null(spark):
    rows = [("x", 1.9), ("1.5", math.nan), ("3e9", -1.9)]
    df = create_small_dataframe(spark, rows, "text string, n double")
    cast_df = cleaning.cast_columns(df, {"text": "int", "n": "bigint"})
    assert cast_df.dtypes == [("text", "int"), ("n", "bigint")]
    assert_rows_equal(cast_df, [(None, 1), (1, None), (None, -1)])


def test_cleaning_drops_rows_with_null_or_nan_in_required_columns(spark):
    rows = [(None, "a"), (math.nan, "b"), (math.inf, None), (0.0, ""), (-1.0, "c")]
    df = create_small_dataframe(spark, rows, "value double, other string")
    assert_rows_equal(cleaning.drop_incomplete(df, ["value"]), rows[2:])
    assert_rows_equal(cleaning.keep_non_negative(df, "value"), rows[2:4])
    assert_rows_equal(
        cleaning.CleaningRule(("value",), ("value",)).apply(df), [(0.0, "")]
    )


def test_left_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark, either_path):
    keys = ["hot"] * 3000 + [None, None, "unknown", *map(str, range(2000))]
    df = create_small_dataframe(spark, [(key,) for key in keys], "key string")
    value_by_key = {
        key: n for n, key in enumerate(["hot", None, *map(str, range(2000))])
    }
    lookup_df = create_small_dataframe(spark, value_by_key.items(), "key string, n int")
    joined_df = join_lookup(df, lookup_df, ["key"], "left")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        either_path == "small"
    )
    assert_rows_equal(joined_df, [(key, value_by_key.get(key)) for key in keys])


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_join_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(64_000, numPartitions=64).select(
        F.least("id", F.lit(500)).alias("key")
    )
    joined_df = join_lookup(skewed_df, session.range(501).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 20_000


@pytest.mark.parametrize("by", [[], ["name"]])
def test_row_numbers_are_consecutive(spark, either_path, by):
    groups = {"large": range(500), None: range(500, 530), "single": [999]}
    numbered_df = ranking.with_row_number(
        materialize(make_grouped_df(spark, groups)), [F.desc("value")], "n", by
    )
    all_values = [value for values in groups.values() for value in values]
    expected = [
        (
            name,
            float(value),
            sum(other >= value for other in (values if by else all_values)),
        )
        for name, values in groups.items()
        for value in values
    ]
    assert_rows_equal(numbered_df, expected)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(spark, k):
    groups = {"copies": [*range(1500), *[1499] * 800], None: [1, 1]}
    top_k_df = ranking.top_k_per_group(
        make_grouped_df(spark, groups), ["name"], [F.desc("value")], k
    )
    expected = [
        (name, float(value), rank)
        for name, values in groups.items()
        for rank, value in enumerate(sorted(values, reverse=True)[:k], 1)
    ]
    assert_rows_equal(top_k_df, expected)


def test_candidate_filter_prunes_rows_and_retains_top_k(spark, either_path):
    groups = {"copies": [*range(5000), *[4999] * 800], None: [1, 2]}
    candidates_df = ranking.filter_top_k_candidates(
        make_grouped_df(spark, groups), ["name"], ["value"], "value", 3
    ).distinct()
    expected_top_k = {
        ("copies", 4999),
        ("copies", 4998),
        ("copies", 4997),
        (None, 1),
        (None, 2),
    }
    assert (
        expected_top_k <= set(map(tuple, candidates_df.collect()))
        and candidates_df.count() < 12
    )


def test_max_with_name_is_exact_at_bigint_limits(spark):
    rows = [
        ("A", 2**63 - 2),
        (None, 2**63 - 1),
        ("B", 2**63 - 1),
        ("C", -(2**63)),
        ("D", None),
    ]
    df = create_small_dataframe(spark, rows, "name string, n bigint")
    assert df.agg(ranking.max_with_name("name", "n")).first()[0].name == "B"


def test_get_latest_per_key_preserves_nulls_in_latest_record(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, 2, None)]
    df = create_small_dataframe(spark, rows, "k int, at int, v string")
    assert_rows_equal(ranking.get_latest_per_key(df, ["k"], ["at"]), [(1, 2, None)])


def test_median_is_exact(spark, either_path):
    rng = np.random.default_rng(3)
    groups = {
        "even": [1, 2, 3, 10],
        "single": [-4],
        "constant": [0.1] * 50,
        "two blocks": [0] * 2000 + [7] * 2000,
        "heavy middle": [*rng.normal(size=3000), *[0.25] * 3000],
        "just past a block": [*[0] * 2999, *rng.uniform(1, 2, 3001)],
        "just before a block": [*rng.uniform(1, 2, 3001), *[5] * 3000],
        "extreme": [-1.7e308, 1.6e308, 1.7e308, 1.7e308],
        None: rng.lognormal(0, 8, 40_001),
    }
    medians_df = mean_and_median(
        make_grouped_df(spark, groups), ["name"], "value"
    ).drop("mean")
    halved = {name: np.array(values) / 2 for name, values in groups.items()}
    expected = {
        (name, len(values), 2 * np.median(values)) for name, values in halved.items()
    }
    assert set(map(tuple, medians_df.collect())) == expected


@pytest.mark.parametrize("bins", [1, 30, 32])
def test_histogram_matches_numpy(spark, bins):
    groups = {
        "on the edges": np.linspace(-0.7, 2.3, 31),
        "constant": [2.0] * 5,
        None: np.random.default_rng(5).standard_cauchy(2000),
    }
    expected = []
    for name, values in groups.items():
        counts, edges = np.histogram(values, bins)
        density, _ = np.histogram(values, bins, density=True)
        expected += [
            (name, n, edges[n], edges[n + 1], counts[n], density[n])
            for n in range(bins)
        ]
    assert_rows_equal(
        histogram(make_grouped_df(spark, groups), ["name"], "value", bins), expected
    )


@pytest.mark.parametrize("key", [None, "id"])
def test_splits_are_disjoint_complete_and_proportional(spark, key):
    splits = sampling.split(spark.range(20_000), (5, 3, 2), key=key)
    ids_by_split = [[row.id for row in split.collect()] for split in splits]
    assert sorted(sum(ids_by_split, [])) == list(range(20_000))
    assert [len(split) for split in ids_by_split] == pytest.approx(
        [10_000, 6000, 4000], abs=300
    )


def test_train_test_split_depends_on_seed_not_partitioning(spark):
    def get_test_ids(df, seed):
        split_df = sampling.with_train_test_split(df, "id", seed)
        return {
            row.id for row in split_df.where(sampling.in_split(sampling.TEST)).collect()
        }

    df = spark.range(2000)
    assert (
        get_test_ids(df, 1)
        == get_test_ids(df.union(df).repartition(7), 1)
        != get_test_ids(df, 2)
    )


def test_folds_are_independent_of_train_test_split(spark):
    train_df, _ = sampling.split(spark.range(25_000), key="id")
    fold_sizes = Counter(
        row.fold for row in sampling.with_fold(train_df, "id", 5).collect()
    )
    assert fold_sizes == pytest.approx(dict.fromkeys(range(5), 4000), abs=250)


def test_sample_per_group_has_exact_size_and_samples_duplicates_individually(spark):
    df = make_grouped_df(
        spark, {"few": range(3), "half copies": [*range(1, 3001), *[0] * 3000]}
    )
    sample = sampling.sample_per_group(df, ["name"], 500).toPandas()
    assert sample.groupby("name").draw.apply(sorted).to_dict() == {
        "few": [1, 2, 3],
        "half copies": list(range(1, 501)),
    }
    assert (sample[sample.name == "half copies"].value == 0).mean() == pytest.approx(
        0.5, abs=0.1
    )


def test_keyed_sample_is_independent_of_partitioning(spark):
    df = make_grouped_df(spark, {"only": range(600)})
    samples = [
        sampling.sample_per_group(partitioned_df, ["name"], 50, key="value")
        for partitioned_df in (df.coalesce(1), df.repartition(5))
    ]
    assert_rows_equal(*samples)


def test_top_regions_includes_negative_corrections(spark):
    changes = [("A", 10), ("A", -3), (None, 7), ("B", 7), ("C", 1), ("D", None)]
    df = create_small_dataframe(spark, changes, "who_region string, week_change bigint")
    assert_rows_equal(
        snapshot.top_regions(df), [("A", 7, 1), ("B", 7, 2), (None, 7, 3)]
    )


def test_models_with_identical_predictions_tie_regardless_of_row_order(spark):
    rng = random.Random(2)
    pairs = [(rng.uniform(0, 900), rng.uniform(0, 900)) for _ in range(500)]
    models = ["A", "B", "C", "D", "E", "Cross Validation", "Random Forest"]
    rows = [
        (model, *pair) for model in models for pair in rng.sample(pairs, len(pairs))
    ]
    df = create_small_dataframe(
        spark, rows, "model string, actual double, prediction double"
    )
    assert diagnostics.model_metrics(df).select("r2").distinct().count() > 1
    metrics_df = diagnostics.deterministic_model_metrics(df)
    assert metrics_df.select("rmse", "r2").distinct().count() == 1
    assert_rows_equal(
        diagnostics.best_models(metrics_df), [("Random Forest", "Random Forest")]
    )
    assert_rows_equal(diagnostics.best_models(metrics_df, ["E"]), [("E", "E")])


def test_prediction_rankings_for_single_model(spark):
    rows = [
        ("North", "Elm", 1.0, 4.0),
        ("South", "Elm", 9.0, 6.0),
        ("South", None, 0.0, 8.0),
    ]
    schema = "state string, county string, actual double, prediction double"
    df = create_small_dataframe(spark, rows, schema)
    assert_rows_equal(
        hotspots(df), [("South", "Elm", 1, 6.0, 1), ("North", "Elm", 1, 4.0, 2)]
    )
    assert_rows_equal(
        largest_errors(df, ["state"], 2), [(*rows[2], 8.0, 1), (*rows[0], 3.0, 2)]
    )
    assert_rows_equal(preview(df, ["state", "county"], 2), rows[:2])
