"""Tests on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import timedelta

import pytest

from epitally.execution import create_small_dataframe
from epitally.operators import diagnostics, predictions, profiling, snapshot, timeline
from epitally.operators.cleaning import CleaningRule
from epitally.operators.head_to_head import compare_models_pairwise
from epitally.operators.histograms import prediction_grid
from tests.made_up import MONDAY, report
from tests.support import assert_rows_equal, make_table_df


def day(offset):
    return MONDAY + timedelta(days=offset)


@pytest.fixture
def feed(spark):
    """County 1 has a duplicate, a revision, a decrease and a negative count. County 2 is three days late."""
    reports = [
        *[report(1, day=0, confirmed=10, deaths=1)] * 2,
        report(2, day=1, confirmed=99, deaths=1),
        report(3, day=1, hour=2, confirmed=16, deaths=2),
        report(4, day=7, confirmed=12, deaths=None),
        report(5, day=9, confirmed=40, deaths=4),
        report(6, day=10, confirmed=-1),
        report(7, day=2, hour=72, county_uid=2, confirmed=60, deaths=3),
        report(
            8, day=6, county_uid=3, state=None, country="Bel", confirmed=0, deaths=0
        ),
        report(
            9, day=8, county_uid=3, state=None, country="Bel", confirmed=24, deaths=6
        ),
    ]
    return make_table_df(spark, "county_daily", reports)


def test_daily_changes(feed):
    expected = [
        (1, day(0), 10, None, None, None, None),
        (1, day(1), 16, 6, 1, 1, None),
        (1, day(7), 12, -4, None, 6, 2),
        (1, day(9), 40, 28, None, 2, None),
    ]
    assert_rows_equal(timeline.daily_changes(feed).where("county_uid = 1"), expected)


def test_county_snapshot(feed):
    expected = [
        (1, day(9), "North", "Elm", 40, 4, 16, 24, 150.0, 10.0),
        (2, day(2), "North", "Elm", 60, 3, None, None, None, 5.0),
        (3, day(8), None, "Elm", 24, 6, None, None, None, 25.0),
    ]
    assert_rows_equal(timeline.county_snapshot(feed), expected)


def test_state_summary(feed):
    expected = [("North", 2, 100, 7, 7.5, 2, 60), (None, 1, 24, 6, 25.0, 3, 24)]
    assert_rows_equal(timeline.state_summary(feed), expected)


def test_null_state_ranks_last_when_weekly_increase_is_tied(feed):
    expected = [(day(7), 1, "North", 24, 1), (day(7), 2, None, 24, 1)]
    assert_rows_equal(timeline.fastest_rising_states(feed), expected)


def test_reconciliation(spark, feed):
    published = create_small_dataframe(
        spark,
        [("Alba", 90), ("Alba", 70), ("Cor", 5)],
        "country string, confirmed long",
    )
    expected = [("Alba", 2, 100, 90, 10), ("Bel", 1, 24, None, None)]
    assert_rows_equal(timeline.reconcile_countries(feed, published), expected)


def test_feed_audit(feed):
    assert_rows_equal(
        timeline.feed_audit(feed), [("North", 8, 7, 1, 2, 3), (None, 2, 2, 0, 0, 0)]
    )


def test_column_profile(spark):
    df = create_small_dataframe(
        spark, [(x,) for x in (None, math.nan, math.inf, -2.0, 0.0, 5.0)], "x double"
    )
    expected = ("x", 1, 2, 3, 1, 1, -2.0, 5.0, 1.0, math.sqrt(13))
    assert_rows_equal(profiling.column_profile(df, ["x"]), [expected])


def test_cleaning_audit(feed):
    rules = {
        "strict": CleaningRule(("confirmed", "deaths"), non_negative=("confirmed",))
    }
    expected = [("North", "strict", 8, 1, 1, 6), (None, "strict", 2, 0, 0, 2)]
    assert_rows_equal(profiling.cleaning_audit(feed, rules, "state"), expected)


def test_label_correlations(spark):
    values = [(1, 6, 1, 7), (2, 4, 3, 7), (3, 2, 2, 7), (None, 0, 0, 0)]
    df = create_small_dataframe(
        spark, values, "y int, falling int, loose int, flat int"
    )
    setup = profiling.TrainingSetup("job", CleaningRule(("y",)), df.columns, "y")
    expected = [
        ("y", 1.0, True),
        ("falling", -1.0, False),
        ("loose", 0.5, False),
        ("flat", None, False),
    ]
    assert_rows_equal(
        profiling.label_correlations(df, [setup]).drop("job", "n_obs"), expected
    )


def test_field_types(spark):
    fields = [["1", "1", "1", "1", ""], ["", "2147483648", "inf", "5%", ""]]
    lines = create_small_dataframe(
        spark, [(line,) for line in fields], "fields array<string>"
    )
    result = profiling.infer_field_types(lines, 5).select(
        "field_no", "n_empty", "n_int", "inferred_type"
    )
    expected = [
        (1, 1, 1, "int"),
        (2, 0, 1, "bigint"),
        (3, 0, 1, "double"),
        (4, 0, 1, "string"),
        (5, 2, 0, "string"),
    ]
    assert_rows_equal(result, expected)


def test_pairwise_comparison_counts_shared_rows_once(spark):
    errors = {
        "A": {1: 1, 2: -3, 3: 2, 4: 9},
        "B": {1: 2, 2: 1, 3: -2, 4: math.nan},
        "C": {5: 0},
    }
    values = [
        (n, model, 10.0, 10.0 + e)
        for model, row_errors in errors.items()
        for n, e in row_errors.items()
    ]
    df = create_small_dataframe(
        spark,
        values + values[:1],
        "row_id int, model string, actual double, prediction double",
    )
    assert_rows_equal(
        compare_models_pairwise(df),
        [("A", "B", 3, 1, 1, 1, math.sqrt(14 / 3), math.sqrt(3))],
    )


def test_rank_actual_hotspots(spark):
    areas = [
        ("Elm", 9.0, 1.0),
        ("Elm", 7.0, 3.0),
        ("Oak", 5.0, 8.0),
        ("Ash", 1.0, 2.0),
        (None, 99.0, 99.0),
    ]
    schema = (
        "model string, state string, county string, actual double, prediction double"
    )
    df = create_small_dataframe(
        spark, [("M", "North", *area) for area in areas], schema
    )
    expected = [("M", 1, "North", "Elm", 3, 0.5), ("M", 2, "North", "Oak", 1, 0.5)]
    assert_rows_equal(predictions.rank_actual_hotspots(df, k=2), expected)


def test_prediction_grid(spark):
    points = [(0.0, -5.0), (2.4, 1.0), (2.5, 7.4), (9.0, 10.0)]
    df = create_small_dataframe(
        spark,
        [("M", *point) for point in points],
        "model string, actual double, prediction double",
    )
    expected = [("M", 0, 0, 2, 10.0), ("M", 1, 2, 1, 10.0), ("M", 3, 3, 1, 10.0)]
    assert_rows_equal(prediction_grid(df, cells=4), expected)


def test_find_inconsistent_metrics(spark):
    counts = {
        "confirmed": 300,
        "deaths": 10,
        "recovered": 0,
        "confirmed_last_week": 200,
    }
    consistent = {
        "active": 290,
        "week_change": 100,
        "deaths_per_100_cases": 3.33,
        "deaths_per_100_recovered": math.inf,
    }
    inconsistent = {
        "active": 291,
        "deaths_per_100_cases": 3.34,
        "week_pct_increase": 49.0,
    }
    rows = [
        {"country": "Alba", **counts, **consistent},
        {"country": "Bel", **counts, **consistent, **inconsistent},
    ]
    expected = [
        ("Bel", "active", 291.0, 290.0),
        ("Bel", "deaths_per_100_cases", 3.34, 10 / 3),
        ("Bel", "week_pct_increase", 49.0, 50.0),
    ]
    assert_rows_equal(
        snapshot.find_inconsistent_metrics(
            make_table_df(spark, "country_totals", rows)
        ),
        expected,
    )


def test_top_per_region_deduplicates_countries(spark):
    values = [
        ("N", "Cor", 9),
        ("N", "Cor", 8),
        ("N", "Bel", 5),
        ("N", "Alba", 5),
        (None, "Dun", 1),
        ("S", "Eir", None),
    ]
    df = create_small_dataframe(
        spark, values, "who_region string, country string, deaths long"
    )
    expected = [
        ("N", "deaths", 1, "Cor", 9.0),
        ("N", "deaths", 2, "Alba", 5.0),
        (None, "deaths", 1, "Dun", 1.0),
    ]
    assert_rows_equal(snapshot.top_per_region(df, metrics=["deaths"], k=2), expected)


def test_best_model_selection_distinguishes_tiny_error_differences(spark):
    errors = {"Linear Regression": 1_000_000.000004, "Random Forest": 1_000_000.000001}
    values = [
        (model, "North", actual, actual + error)
        for model, error in errors.items()
        for actual in (0.0, 8.0)
    ]
    df = create_small_dataframe(
        spark, values, "model string, state string, actual double, prediction double"
    )
    assert_rows_equal(
        diagnostics.best_models(diagnostics.deterministic_model_metrics(df)),
        [("Random Forest",) * 2],
    )
    per_state = diagnostics.best_model_per_group(df, "state")
    assert per_state.where("is_best").first().model == "Random Forest"
