"""Run the case-count jobs on Spark. Inputs are CSV with a header (file or directory) or Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from epitally.jobs import (
    cleaned_models,
    county_updates,
    hotspot_model,
    loading,
    model_comparison,
    model_diagnostics,
    model_study,
    snapshot_report,
    state_model,
)
from epitally.models import comparison, state_forest
from epitally.plans.catalog import QUERIES
from epitally.session import build_session
from epitally.sources.csv_files import MissingColumnsError
from epitally.sources.predictions import MissingPredictionsError
from epitally.sources.tables import is_parquet, write_table
from epitally.storage import join_path
from epitally.streaming import counties, monitors
from epitally.streaming.runtime import stream_csv_files, stream_table

# Streaming jobs whose only input is a stream, each paired with the name of its input schema.
_TRACKERS = {
    "county-latest": ("county_daily", counties.track_newest_totals),
    "state-features": ("county_daily", counties.track_state_features),
    "state-daily-totals": ("county_daily", counties.track_daily_totals),
    "regions": ("country_totals", monitors.track_regions),
    "model-metrics": ("model_predictions", monitors.track_model_metrics),
    "hotspots": ("model_predictions", monitors.track_hotspots),
}

# Errors caused by missing or malformed input. Users only need the message, not a traceback.
_INPUT_ERRORS = (
    AnalysisException,
    MissingColumnsError,
    MissingPredictionsError,
    counties.InsufficientHistoryError,
)

# CLI options, keyed by the parameter names of the command functions.
_OPTIONS = {
    "source": ("--input", {"required": True, "help": "location to read"}),
    "output": ("--output", {"required": True, "help": "folder to write into"}),
    "model_dir": ("--model", {"required": True, "help": "folder of the saved model"}),
    "data_dir": (
        "--data",
        {"required": True, "help": "folder of <table>.parquet tables"},
    ),
    "save_to": (
        "--output",
        {"help": "folder to store the result in, instead of showing it"},
    ),
    "batches": ("--batches", {"type": int, "default": county_updates.DEFAULT_BATCHES}),
    "interval": (
        "--every",
        {"help": "keep polling, e.g. '5 minutes'; else catch up and stop"},
    ),
    "leak": (
        "--leak-label",
        {"action": "store_true", "help": "let the features hold the label"},
    ),
    "tracker": ("--table", {"required": True, "choices": list(_TRACKERS)}),
    "name": (
        "--name",
        {"required": True, "choices": sorted(QUERIES), "metavar": "QUERY"},
    ),
}


def _run_report(spark: SparkSession, source: str, output: str) -> None:
    """Write the situation report for a country snapshot."""
    snapshot_report.run(spark, source, output).facts.show(truncate=40)


def _load_snapshot(spark: SparkSession, source: str, output: str) -> None:
    """Load snapshot CSV files into a typed table."""
    print(f"Stored {loading.load_snapshot(spark, source, output).count()} rows")


def _load_counties(spark: SparkSession, source: str, output: str) -> None:
    """Load county CSV files into a typed table, quarantining malformed lines."""
    result = loading.load_counties(spark, source, output)
    print(
        f"Stored {result.reports.count()} reports and {result.malformed.count()} malformed lines"
    )


def _clean_counties(spark: SparkSession, source: str, output: str) -> None:
    """Write the cleaned county CSV that the model commands read."""
    loading.export_clean_counties(spark, source, output)


def _export_predictions(spark: SparkSession, source: str, output: str) -> None:
    """Export a predictions table as one CSV directory per model."""
    loading.export_predictions(spark, source, output)


def _upsert(spark: SparkSession, source: str, output: str, batches: int) -> None:
    """Upsert county reports into the table of current counts."""
    county_updates.upsert_county_days(spark, source, output, batches)


def _refresh_features(
    spark: SparkSession, source: str, output: str, batches: int
) -> None:
    """Update the stored state features with new and revised county reports."""
    county_updates.refresh_state_features(spark, source, output, batches)


def _get_comparison_settings(leak: bool) -> comparison.ComparisonSettings:
    return comparison.WITH_LEAKED_LABEL if leak else comparison.ComparisonSettings()


def _compare_models(spark: SparkSession, source: str, output: str, leak: bool) -> None:
    """Train three models on one split, print their test metrics and export their predictions."""
    result = model_comparison.run(spark, source, output, _get_comparison_settings(leak))
    for model, metrics in result.metrics.items():
        print(f"{model}: R2 {metrics['r2']}, RMSE {metrics['rmse']}")


def _run_diagnostics(spark: SparkSession, source: str, output: str) -> None:
    """Write the model report and chart tables for exported predictions."""
    model_diagnostics.run(spark, source, output).show(truncate=40)


def _run_study(spark: SparkSession, source: str, output: str, leak: bool) -> None:
    """Run model comparison and diagnostics, skipping training if the export is up to date."""
    model_study.run(spark, source, output, _get_comparison_settings(leak)).show(
        truncate=40
    )


def _get_forest_settings(leak: bool) -> state_forest.StateForestSettings:
    return (
        state_forest.WITH_LEAKED_LABEL if leak else state_forest.StateForestSettings()
    )


def _run_state_model(spark: SparkSession, source: str, leak: bool) -> None:
    """Fit the state random forest; show its test metrics, ten predictions and largest errors."""
    state_model.run(spark, source, _get_forest_settings(leak)).show()


def _clean_and_train(spark: SparkSession, source: str, output: str, leak: bool) -> None:
    """Write the cleaned county CSV, fit the state and hotspot models on it and show the results."""
    cleaned_models.run(spark, source, output, _get_forest_settings(leak)).show()


def _run_hotspot_model(spark: SparkSession, source: str) -> None:
    """Fit the hotspot model; show its test error, ten predictions and the top-ranked areas."""
    hotspot_model.run(spark, source).show()


def _train(spark: SparkSession, source: str, model_dir: str) -> None:
    """Fit the hotspot model on all valid reports and save it."""
    hotspot_model.train_and_save(spark, source, model_dir)


def _estimate(spark: SparkSession, source: str, model_dir: str, output: str) -> None:
    """Estimate the missing case counts of county reports with a saved hotspot model."""
    estimates = hotspot_model.estimate_missing_counts(spark, source, model_dir)
    write_table(estimates, join_path(output, "estimates.parquet"))


def _ingest(
    spark: SparkSession, source: str, output: str, interval: str | None
) -> None:
    """Append valid reports from county CSV files to a table as the files arrive."""
    if is_parquet(spark, source):
        files = stream_table(spark, source, "county_files")
    else:
        files = stream_csv_files(spark, source)
    counties.ingest_files(files, output, interval).query.awaitTermination()


def _track(
    spark: SparkSession, tracker: str, source: str, output: str, interval: str | None
) -> None:
    """Update a summary table as Parquet files arrive."""
    schema_name, job = _TRACKERS[tracker]
    job(
        stream_table(spark, source, schema_name), output, interval
    ).query.awaitTermination()


def _score(spark: SparkSession, source: str, output: str, interval: str | None) -> None:
    """Score recent county reports as they arrive, using a ridge model fitted on earlier reports."""
    reports = stream_table(spark, source, "county_daily")
    history_df = spark.read.parquet(source)
    counties.score_reports(
        reports, history_df, output, interval
    ).query.awaitTermination()


def _run_query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None
) -> None:
    """Run a named query against a data directory."""
    result = QUERIES[name](spark, data_dir)
    if save_to is None:
        result.show(truncate=40)
    else:
        write_table(result, join_path(save_to, f"{name}.parquet"))


def _list_queries() -> None:
    """List the named queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name}: {inspect.getdoc(query)}")


_COMMANDS: dict[str, Callable[..., None]] = {
    "report": _run_report,
    "load-snapshot": _load_snapshot,
    "load-counties": _load_counties,
    "clean-counties": _clean_counties,
    "export-predictions": _export_predictions,
    "upsert": _upsert,
    "refresh-features": _refresh_features,
    "compare": _compare_models,
    "diagnose": _run_diagnostics,
    "study": _run_study,
    "state-model": _run_state_model,
    "hotspots": _run_hotspot_model,
    "clean-and-model": _clean_and_train,
    "train": _train,
    "estimate": _estimate,
    "ingest": _ingest,
    "track": _track,
    "score": _score,
    "query": _run_query,
    "queries": _list_queries,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters:
            if parameter != "spark":
                flag, settings = _OPTIONS[parameter]
                subparser.add_argument(flag, dest=parameter, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("command")
    command = _COMMANDS[name]
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = build_session(f"epitally {name}")
    try:
        command(**arguments)
    except _INPUT_ERRORS as error:
        raise SystemExit(f"epitally {name}: {error}") from error
