"""Train three models on the same split, evaluate them and export their test predictions."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.execution import run_concurrently, materialize
from epitally.models.comparison import (
    ComparisonSettings,
    CandidateModels,
    fit_candidate_models,
    prediction_column,
    add_model_predictions,
    split_reports,
)
from epitally.operators.diagnostics import model_metrics
from epitally.operators.predictions import (
    project_predictions,
    tag_model,
    union_prediction_sets,
)
from epitally.operators.sampling import TEST, TRAIN, in_split
from epitally.sources.counties import read_county_reports
from epitally.sources.predictions import MODEL_FOLDERS, write_predictions
from epitally.storage import join_path, write_json

METRICS_FILE = "test_metrics.json"

_log = logging.getLogger(__name__)

Metrics = dict[str, dict[str, float | None]]


@dataclass(frozen=True)
class ComparisonResult:
    """Fitted models, the ``n_kept`` valid reports (with test rows scored), and test metrics."""

    models: CandidateModels
    scored: DataFrame
    n_kept: int
    metrics: Metrics


def run(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ComparisonSettings = ComparisonSettings(),
) -> ComparisonResult:
    """Compare the models on the county reports at ``source`` (Parquet or CSV).

    Writes one prediction directory per model and a JSON file of test R2 and RMSE to ``output``.
    The source is read once, and the test rows are scored once.
    """
    df = split_reports(
        read_county_reports(spark, source, settings.rule.required), settings
    )
    required_cols = dict.fromkeys(
        ["report_id", "side", *settings.features, settings.label]
    )
    df = materialize(df.select(*required_cols))
    train = df.where(in_split(TRAIN))
    models = fit_candidate_models(train, settings)
    test = materialize(add_model_predictions(df.where(in_split(TEST)), models))

    sets = {
        model: project_predictions(test, [], settings.label, prediction_column(model))
        for model in models
    }
    exports = [
        partial(write_predictions, sets[model], join_path(output, folder))
        for model, folder in MODEL_FOLDERS.items()
    ]
    metrics, n_valid, *_ = run_concurrently(
        spark, [partial(_measure, sets), df.count, *exports]
    )

    write_json(spark, join_path(output, METRICS_FILE), metrics)
    _log.info("Test metrics: %s", metrics)
    return ComparisonResult(
        models, test.unionByName(train, allowMissingColumns=True), n_valid, metrics
    )


def _measure(sets: Mapping[str, DataFrame]) -> Metrics:
    predictions = union_prediction_sets(
        tag_model(df, model) for model, df in sets.items()
    )
    metrics_by_model = {row.model: row for row in model_metrics(predictions).collect()}
    return {
        model: {
            name: metrics_by_model[model][name] for name in ("n_rows", "r2", "rmse")
        }
        for model in sets
        if model in metrics_by_model
    }
