"""Tests for reporting job outputs and the restart behavior of the two-stage model study."""

import pandas as pd
import pytest

from epitally.jobs import (
    model_comparison,
    model_diagnostics,
    model_study,
    snapshot_report,
)
from epitally.plans import training
from epitally.plans.shared_sql import COMPARISON_ROWS
from epitally.sources.predictions import MissingPredictionsError
from tests import made_up
from tests.made_up import PREDICTION_HEADER, SNAPSHOT_HEADER
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    query_to_pandas,
    rewrite_with_same_size,
    crash_on_call,
    write_file,
)

SNAPSHOT_REPORT = """\
Data Analysis Report
============================================================
Most confirmed: Bel, Upper (9007199254740993 cases)
Most deaths: Côte 𠮷 (2 deaths)
Highest fatality: Côte 𠮷 (66.67%)
============================================================
Weekly change: 97
Largest change: Bel, Upper (100)
Mean increase: 14.29%
Top regions:
North: 100
n/a: -3
============================================================
Mean deaths/100: 0.02
Mean recovered/100: n/a
Highest fatality: Côte 𠮷 (66.67%)
Highest recovery: n/a
============================================================
"""

MODEL_REPORT = """\
MODEL PERFORMANCE REPORT
==================================================

Model: Linear Regression
R2 Score: 0.000000
RMSE: 2.000000
--------------------------------------------------

Model: Random Forest
R2 Score: 0.750000
RMSE: 1.000000
--------------------------------------------------

Model: Cross Validation
R2 Score: n/a
RMSE: 0.500000
--------------------------------------------------

Highest R2: Random Forest
Lowest RMSE: Cross Validation
"""


def read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")))


def test_snapshot_report_overwrites_existing_report(spark, tmp_path):
    # Synthetic country data: rows with too few or too many fields, a bad value, a truncated file.
    lines = [
        '"Bel, Upper",9007199254740993,1,,,,,,,,,700,100,14.29,North',
        "Côte 𠮷,3,2,n/a,,,,,,,,6,-3,inf,",
        "X,9",
        "," * 30_000,
    ]
    write_file(tmp_path / "in" / "snapshot.csv", SNAPSHOT_HEADER, *lines)
    write_file(tmp_path / "in" / "cut.csv", SNAPSHOT_HEADER[:20])
    source_path = str(tmp_path / "in")
    report_path = tmp_path / "out" / snapshot_report.REPORT_FILE
    write_file(report_path, "an earlier report " * 500)
    for _ in range(2):
        snapshot_report.run(spark, source_path, str(report_path.parent))
        assert report_path.read_text("utf-8") == SNAPSHOT_REPORT


def test_diagnostics_write_report_and_chart_tables(spark, tmp_path):
    write_file(tmp_path / "predictions_lr" / "a.csv", PREDICTION_HEADER, "0,2", "4,2")
    write_file(tmp_path / "predictions_rf" / "a.csv", PREDICTION_HEADER, "0,1", "4,5")
    write_file(
        tmp_path / "predictions_cv" / "a.csv", PREDICTION_HEADER, "4,4.5", "0,NaN"
    )
    made_up.write_part_file(tmp_path, "county_daily", [made_up.report(1)], 0)
    output_dir = tmp_path / "out"
    summary_df = model_diagnostics.run(spark, str(tmp_path), str(output_dir))

    assert (output_dir / model_diagnostics.REPORT_FILE).read_text(
        "utf-8"
    ) == MODEL_REPORT
    assert (
        list(read_csv_folder(output_dir / model_diagnostics.METRICS_FOLDER).columns)
        == summary_df.columns
    )
    points = read_csv_folder(output_dir / model_diagnostics.SCATTER_FOLDER).groupby(
        "model"
    )
    assert list(points.size()) == [1, 2, 2] and list(points.line_end.max()) == [
        4.5,
        4,
        5,
    ]
    bins = read_csv_folder(output_dir / model_diagnostics.DENSITY_FOLDER)
    areas = (bins.density * (bins.bin_high - bins.bin_low)).groupby(bins.model).sum()
    assert len(bins) == 90 and list(areas) == pytest.approx([1, 1, 1])


def test_model_without_valid_predictions_is_reported_but_not_ranked_best(
    spark, tmp_path
):
    for suffix, line in {"lr": "1,", "rf": "1,2", "cv": "1,3"}.items():
        write_file(
            tmp_path / f"predictions_{suffix}" / "a.csv", PREDICTION_HEADER, line
        )
    expected = [
        ("Linear Regression", 0, None, None, None, None, False, False),
        ("Random Forest", 1, 1.0, None, 1.0, 1.0, False, True),
        ("Cross Validation", 1, 2.0, None, 2.0, 2.0, False, False),
    ]
    assert_rows_equal(
        model_diagnostics.run(spark, str(tmp_path), str(tmp_path / "out")), expected
    )
    assert "RMSE: n/a" in (tmp_path / "out" / model_diagnostics.REPORT_FILE).read_text()


def test_study_selects_no_best_model_for_empty_input(spark, empty_dir):
    result_df = training.compare_then_diagnose(spark, empty_dir).drop("model")
    assert_rows_equal(result_df, [(0, 0, None, None, None, None, False)] * 3)


def test_diagnostics_raise_without_writing_if_model_predictions_are_missing(
    spark, tmp_path
):
    for suffix in ("lr", "rf"):
        write_file(
            tmp_path / f"predictions_{suffix}" / "a.csv", PREDICTION_HEADER, "1,2"
        )
    write_file(tmp_path / "predictions_cv" / "a.csv")
    with pytest.raises(MissingPredictionsError, match="for Cross Validation at"):
        model_diagnostics.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_study_evaluates_all_models_on_same_test_set(spark, tiny_dir):
    metrics = (
        training.compare_then_diagnose(spark, tiny_dir).toPandas().set_index("model")
    )
    assert set(metrics.n_kept) == {
        len(query_to_pandas(tiny_dir, f"SELECT 1 FROM {COMPARISON_ROWS}"))
    }
    assert metrics.n_test.nunique() == 1
    assert (metrics.n_test / metrics.n_kept).between(0.17, 0.23).all()
    assert (metrics.rmse >= metrics.mean_residual.abs()).all()
    assert (metrics.r2.drop("Random Forest") > 0.99).all() and metrics.r2[
        "Random Forest"
    ] > 0.5
    assert list(metrics.index[metrics.best_rmse]) == [metrics.rmse.idxmin()]


class TestRestart:
    @pytest.fixture
    def run_study(self, spark, tmp_path):
        """Return a callable that reruns a study that crashed between export and diagnostics."""
        reports = [made_up.report(n, deaths=n, confirmed=30 * n) for n in range(60)]
        source_path = made_up.write_part_file(tmp_path, "county_daily", reports[:-1], 0)
        made_up.write_part_file(tmp_path, "county_daily", [made_up.report(59)], 9)

        def run():
            return model_study.run(spark, source_path, str(tmp_path / "out"))

        with crash_on_call(model_diagnostics, "run", 1), pytest.raises(SimulatedCrash):
            run()
        return run

    def test_skips_retraining_when_export_is_complete(self, run_study):
        with crash_on_call(model_comparison, "run", 1):
            assert_rows_equal(run_study().select("n_kept"), [(60,)] * 3)

    @pytest.mark.parametrize("lost", ["_SUCCESS", "*.csv"])
    def test_retrains_when_export_is_incomplete(self, run_study, tmp_path, lost):
        next((tmp_path / "out" / "predictions_rf").glob(lost)).unlink()
        with crash_on_call(model_comparison, "run", 1), pytest.raises(SimulatedCrash):
            run_study()

    def test_retrains_when_input_file_is_rewritten_with_same_size(
        self, run_study, tmp_path
    ):
        part_file = tmp_path / "county_daily.parquet" / "part-9.parquet"
        rewrite_with_same_size(
            part_file, "county_daily", [made_up.report(59, confirmed=200)]
        )
        with crash_on_call(model_comparison, "run", 1), pytest.raises(SimulatedCrash):
            run_study()

    def test_retrains_when_input_file_is_added(self, run_study, tmp_path):
        made_up.write_part_file(tmp_path, "county_daily", [made_up.report(99)], 1)
        assert_rows_equal(run_study().select("n_kept"), [(61,)] * 3)
