"""Evaluate exported predictions for accuracy and bias, and write the chart data and report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from epitally.execution import (
    cached,
    run_concurrently,
    materialize,
    create_small_dataframe,
)
from epitally.operators import diagnostics
from epitally.operators.predictions import filter_finite_predictions
from epitally.sources.csv_files import write_csv
from epitally.sources.predictions import MODEL_FOLDERS, read_all_predictions
from epitally.sources.reports import write_report
from epitally.storage import join_path

REPORT_FILE = "model_report.txt"
SCATTER_FOLDER = "actual_vs_predicted"
DENSITY_FOLDER = "residual_density"
METRICS_FOLDER = "model_metrics"


def run(
    spark: SparkSession,
    source: str,
    output: str,
    folders: Mapping[str, str] = MODEL_FOLDERS,
) -> DataFrame:
    """Run diagnostics on the predictions at ``source`` and return one summary row per model.

    Writes the text report and three small CSV tables of chart data to ``output``. The job fails
    before writing anything if a model in ``folders`` has no data files, or only empty ones. A model
    whose files contain no valid records is reported with 0 rows.
    """
    predictions = filter_finite_predictions(
        read_all_predictions(spark, source, folders, probe=False)
    )
    with cached(predictions.select("model", "actual", "prediction")) as cached_df:
        evaluator = diagnostics.ModelDiagnostics(cached_df)
        metrics = evaluator.metrics
        evaluated_models = (
            metrics.where(F.col("model").isin(*folders)).select("model").collect()
        )
        if missing_models := [
            model for model in folders if (model,) not in evaluated_models
        ]:
            # Validate input files only when a model has no metrics. This raises if it has no input.
            read_all_predictions(spark, source, folders)
            zero_counts = [(model, 0) for model in missing_models]
            placeholder_df = create_small_dataframe(
                spark, zero_counts, "model string, n_rows long"
            )
            metrics = metrics.unionByName(placeholder_df, allowMissingColumns=True)
        best_models = diagnostics.best_models(metrics).first()
        flagged_metrics = diagnostics.flag_best_models(metrics, best_models)
        write_actions = [
            lambda: _write_summary(flagged_metrics, evaluator, output),
            lambda: write_csv(
                evaluator.scatter_sample(), join_path(output, SCATTER_FOLDER)
            ),
            lambda: write_csv(
                evaluator.residual_histogram(), join_path(output, DENSITY_FOLDER)
            ),
            lambda: write_model_report(metrics, best_models, output),
        ]
        summary, *_ = run_concurrently(spark, write_actions)
    return summary


def _write_summary(
    metrics: DataFrame, evaluator: diagnostics.ModelDiagnostics, output: str
) -> DataFrame:
    columns = [
        "n_rows",
        "rmse",
        "r2",
        "mean_residual",
        "median_residual",
        "best_r2",
        "best_rmse",
    ]
    summary = metrics.join(evaluator.medians(), "model", "left").select(
        "model", *columns
    )
    summary = materialize(summary)
    write_csv(summary, join_path(output, METRICS_FOLDER))
    return summary


def write_model_report(metrics: DataFrame, best_models: Row, output: str) -> DataFrame:
    """Write a text report of the model metrics to ``output`` and return its lines."""
    lines = diagnostics.report_lines(metrics, best_models)
    write_report(lines, join_path(output, REPORT_FILE))
    return lines
