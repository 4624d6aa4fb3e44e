"""Model accuracy and bias diagnostics. Rows without a finite actual and prediction are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from epitally.execution import coalesce_for_sketches, materialize
from epitally.functions import errors
from epitally.functions.columns import ColumnOrName, alias_columns
from epitally.functions.numeric import unordered_checksum
from epitally.operators.histograms import (
    DEFAULT_BINS,
    count_in_bins,
    histogram,
    value_range,
)
from epitally.operators.lookup import Lookup
from epitally.operators.predictions import (
    MODEL_ORDER,
    filter_finite_predictions,
    model_order,
    with_errors,
)
from epitally.operators.quantiles import (
    approx_quantiles,
    mean_and_median,
    median_bounds,
)
from epitally.operators.sampling import (
    DEFAULT_SEED,
    sample_by_lowest_key,
    sample_per_group,
    with_sampling_key,
)

BY_MODEL = ("model",)
SCATTER_POINTS = 500

_REPORT_WIDTH = 50
_UNDEFINED_TEXT = "n/a"


def model_metrics(
    predictions: DataFrame,
    by: Sequence[ColumnOrName] = BY_MODEL,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute accuracy metrics per group, plus any aggregates in ``also``. Supports streaming."""
    agg_exprs = alias_columns(
        n_rows=F.count("*"),
        rmse=errors.rmse(),
        r2=errors.r2(),
        mean_residual=F.avg(errors.residual()),
        mean_abs_error=F.avg(errors.absolute_error()),
    )
    return filter_finite_predictions(predictions).groupBy(*by).agg(*agg_exprs, *also)


def deterministic_model_metrics(
    predictions: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute :func:`model_metrics` that are safe to compare exactly, overall or per group.

    Floating-point sums depend on row order, so models with identical errors are matched by
    checksum and assigned identical metrics. No tolerance is applied: any other difference counts,
    however small.
    """
    checksums = alias_columns(
        errors=unordered_checksum(errors.absolute_error()),
        actuals=unordered_checksum("actual"),
    )
    metrics = model_metrics(predictions, [*by, "model"], [*also, *checksums])
    canonical_metrics = {
        "rmse": F.min("rmse").over(Window.partitionBy(*by, "errors")),
        "r2": F.max("r2").over(Window.partitionBy(*by, "errors", "actuals")),
    }
    return metrics.withColumns(canonical_metrics).drop("errors", "actuals")


def _model_with_lowest(score: Column, order: Sequence[str] = MODEL_ORDER) -> Column:
    sort_key = F.struct(score, model_order(order))
    return F.min_by("model", F.when(score.isNotNull(), sort_key))


def best_models(metrics: DataFrame, order: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """Return one row naming the models with the highest R2 and lowest RMSE; ``order`` breaks ties."""
    return metrics.agg(
        _model_with_lowest(-F.col("r2"), order).alias("best_r2"),
        _model_with_lowest(F.col("rmse"), order).alias("best_rmse"),
    )


def flag_best_models(metrics: DataFrame, best_row: Row) -> DataFrame:
    """Add the ``best_r2`` and ``best_rmse`` flags from the row returned by :func:`best_models`."""
    return metrics.withColumns(
        {
            flag: F.col("model").eqNullSafe(model)
            for flag, model in best_row.asDict().items()
        }
    )


def best_model_per_group(predictions: DataFrame, by: str) -> DataFrame:
    """Compute metrics per group and model, flagging each group's lowest RMSE with ``is_best``."""
    best_model = _model_with_lowest(F.col("rmse")).over(Window.partitionBy(by))
    return deterministic_model_metrics(predictions, [by]).withColumn(
        "is_best", F.col("model") == best_model
    )


def residual_summary(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Measure bias as the mean and exact median of the residuals."""
    summary = mean_and_median(
        with_errors(filter_finite_predictions(predictions)), by, "residual"
    )
    return summary.withColumnsRenamed(
        {"mean": "mean_residual", "median": "median_residual"}
    )


def residual_quantiles(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Approximate residual percentiles in one pass; the exact median needs several."""
    return approx_quantiles(
        with_errors(filter_finite_predictions(predictions)), by, "residual", percentiles
    )


def residual_histogram(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute the residual histogram for each model's error distribution chart."""
    return histogram(
        with_errors(filter_finite_predictions(predictions)), by, "residual", bins
    )


def scatter_sample(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    n: int = SCATTER_POINTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample points for the actual-versus-predicted chart and add the metrics for its caption.

    ``sample_rmse``, ``sample_r2`` and ``line_end`` are computed from the sampled points only.
    """
    return _with_captions(
        sample_per_group(filter_finite_predictions(predictions), by, n, seed), by
    )


def _with_captions(sampled_df: DataFrame, by: Sequence[str]) -> DataFrame:
    points = F.collect_list(F.struct(*sampled_df.drop(*by).columns))
    caption_metrics = {
        "sample_rmse": errors.rmse(),
        "sample_r2": errors.r2(),
        "line_end": errors.identity_line_extent(),
    }
    samples = sampled_df.groupBy(*by).agg(
        *alias_columns(points=points, **caption_metrics)
    )
    return samples.select(*by, F.inline("points"), *caption_metrics)


class ModelDiagnostics:
    """Diagnostics for a set of models that share one initial aggregation of the predictions."""

    def __init__(self, predictions: DataFrame):
        self._rows = with_errors(
            filter_finite_predictions(predictions).select(
                "model", "actual", "prediction"
            )
        )
        bounds_exprs = [median_bounds("residual"), value_range("residual")]
        profile = materialize(
            deterministic_model_metrics(
                coalesce_for_sketches(self._rows), also=bounds_exprs
            )
        )
        self._profile = Lookup(
            profile.select("model", "n_rows", "middle", "range"), BY_MODEL
        )
        metrics = profile.drop("middle", "range")
        # Coalesce a small result to one partition so that ranking and sorting avoid a shuffle.
        self.metrics = metrics.coalesce(1) if self._profile.is_small else metrics

    def medians(self) -> DataFrame:
        summary = mean_and_median(self._rows, BY_MODEL, "residual", self._profile)
        return summary.select("model", F.col("median").alias("median_residual"))

    def scatter_sample(
        self, n: int = SCATTER_POINTS, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        sampled_df = sample_by_lowest_key(
            self._profile.join(with_sampling_key(self._rows, seed)), BY_MODEL, n
        )
        return _with_captions(
            sampled_df.select("model", "actual", "prediction", "n_rows", "draw"),
            BY_MODEL,
        )

    def residual_histogram(self, bins: int = DEFAULT_BINS) -> DataFrame:
        return count_in_bins(self._profile.join(self._rows), BY_MODEL, "residual", bins)


def report_lines(metrics: DataFrame, best_row: Row) -> DataFrame:
    """Build the performance report with one row per ``line`` and a ``position`` sort key."""

    def format_line(label: str, text: Column) -> Column:
        return F.concat(F.lit(f"{label}: "), F.coalesce(text, F.lit(_UNDEFINED_TEXT)))

    def format_metric(name: str) -> Column:
        # Round first so that a tiny negative value is not formatted as negative zero.
        return F.when(
            F.col(name).isNotNull(), F.format_string("%.6f", F.round(name, 6))
        )

    header_lines = [
        F.lit("MODEL PERFORMANCE REPORT"),
        F.lit("=" * _REPORT_WIDTH),
        F.lit(""),
    ]
    model_lines = [
        format_line("Model", F.col("model")),
        format_line("R2 Score", format_metric("r2")),
        format_line("RMSE", format_metric("rmse")),
        F.lit("-" * _REPORT_WIDTH),
        F.lit(""),
    ]
    footer_lines = [
        format_line("Highest R2", F.lit(best_row.best_r2)),
        format_line("Lowest RMSE", F.lit(best_row.best_rmse)),
    ]

    def build_section(df: DataFrame, section: int, lines: list[Column]) -> DataFrame:
        lines_df = df.select(
            "model", F.posexplode(F.array(*lines)).alias("offset", "line")
        )
        position = F.struct(
            *alias_columns(section=F.lit(section), model=model_order(), offset="offset")
        )
        return lines_df.select(position.alias("position"), "line")

    single_row_df = metrics.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("model")
    )
    header = build_section(single_row_df, 0, header_lines)
    footer = build_section(single_row_df, 2, footer_lines)
    return header.union(build_section(metrics, 1, model_lines)).union(footer)
