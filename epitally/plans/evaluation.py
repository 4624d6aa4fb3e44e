"""Queries that evaluate models from their predictions."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from epitally.execution import materialize
from epitally.functions.errors import magnitude_band
from epitally.jobs import model_diagnostics
from epitally.operators import diagnostics, predictions
from epitally.operators.head_to_head import compare_models_pairwise
from epitally.operators.histograms import prediction_grid
from epitally.operators.places import AREA
from epitally.operators.ranking import with_row_number
from epitally.sources.tables import read_table, table_path
from epitally.storage import scratch_dir


def _read_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def diagnose_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and chart tables for three prediction folders, and summarise each model."""
    input_path = table_path(data_dir, "prediction_files")
    return model_diagnostics.run(
        spark, input_path, scratch_dir(spark, "model_diagnostics")
    )


def _compute_metrics_and_best_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Row]:
    metrics = diagnostics.deterministic_model_metrics(
        _read_model_predictions(spark, data_dir)
    )
    metrics = materialize(metrics.select("model", "n_rows", "rmse", "r2"))
    return metrics, diagnostics.best_models(metrics).first()


def model_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model performance report as a text file, and return its lines."""
    output_dir = scratch_dir(spark, "model_report")
    lines = model_diagnostics.write_model_report(
        *_compute_metrics_and_best_models(spark, data_dir), output_dir
    )
    return with_row_number(lines, ["position"], "line_no").select(
        F.col("line_no").cast("int"), "line"
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE and R2, and flag the best model for each metric."""
    return diagnostics.flag_best_models(
        *_compute_metrics_and_best_models(spark, data_dir)
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's first ten finite predictions, with state and county, for inspection."""
    predictions_df = _read_model_predictions(spark, data_dir).select(
        "model", "row_id", *AREA, "actual", "prediction"
    )
    return predictions.preview_per_model(
        predictions.filter_finite_predictions(predictions_df)
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's bias as the mean and exact median of its residuals."""
    return diagnostics.residual_summary(_read_model_predictions(spark, data_dir))


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each model's residuals."""
    return diagnostics.residual_quantiles(_read_model_predictions(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin density histogram of each model's residuals."""
    return diagnostics.residual_histogram(_read_model_predictions(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 500 random points per model for an actual-versus-predicted scatter plot."""
    point_columns = ["row_id", "actual", "prediction"]
    sample = diagnostics.scatter_sample(
        _read_model_predictions(spark, data_dir).select("model", *point_columns)
    )
    return sample.select(
        "model",
        "draw",
        "n_rows",
        *point_columns,
        "sample_rmse",
        "sample_r2",
        "line_end"
    )


def actual_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30 by 30 histogram of actual versus predicted values for each model."""
    return prediction_grid(
        predictions.filter_finite_predictions(_read_model_predictions(spark, data_dir))
    )


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ten largest absolute errors, with state and county."""
    detail_columns = ["row_id", *AREA, "actual", "prediction"]
    predictions_df = _read_model_predictions(spark, data_dir).select(
        "model", *detail_columns
    )
    top_errors = predictions.largest_errors(predictions_df, ["row_id"], by=["model"])
    return top_errors.select("model", "place", *detail_columns, "abs_error")


def predicted_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten areas by mean predicted cases."""
    hotspots = predictions.hotspots(
        _read_model_predictions(spark, data_dir), by=["model"]
    )
    return hotspots.select("model", "place", *AREA, "n_rows", "avg_predicted")


def hotspot_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted ranks for the actual top ten areas, and its top-ten hit rate."""
    return predictions.rank_actual_hotspots(_read_model_predictions(spark, data_dir))


def state_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R2 per state and model, and flag the best model in each state."""
    metrics = diagnostics.best_model_per_group(
        _read_model_predictions(spark, data_dir), "state"
    )
    return metrics.select("state", "model", "n_rows", "rmse", "r2", "is_best")


def metrics_by_case_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model errors by magnitude of the actual count, since large counts dominate RMSE."""
    group_columns = ["model", magnitude_band("actual").alias("band")]
    metrics = diagnostics.model_metrics(
        _read_model_predictions(spark, data_dir), group_columns
    )
    return metrics.select(
        "model", "band", "n_rows", "mean_residual", "mean_abs_error", "rmse"
    )


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins, ties and RMSE for each pair of models on the rows that both scored."""
    return compare_models_pairwise(_read_model_predictions(spark, data_dir))
