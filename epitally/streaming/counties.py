"""Streaming jobs for county files and reports."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from epitally.functions.errors import residual
from epitally.functions.rates import fatality_rate
from epitally.models.linear import LINEAR_FEATURES, LinearModel, fit_linear
from epitally.operators.cleaning import COMPARISON_RULE, LINEAR_RULE
from epitally.operators.predictions import project_predictions
from epitally.operators.sampling import is_history, last_history_day
from epitally.operators.timeline import RECENCY_ORDER, select_timeline_reports
from epitally.sources.counties import parse_county_lines
from epitally.sources.county_stores import StateDailyTotals, StateFeatures
from epitally.sources.csv_files import (
    FILE_COLUMNS,
    CsvFiles,
    explode_file_lines,
    is_file_table,
)
from epitally.sources.schemas import COUNTY_CSV
from epitally.storage import join_path, exists, read_json, write_json
from epitally.streaming.runtime import (
    RunningJob,
    append_parsed_files,
    append_to_table,
    for_each_batch,
    upsert_to_table,
)

MODEL_FILE = "ridge_model.json"

_SCORING_RULE = LINEAR_RULE.requiring("report_date")


def ingest_files(
    files: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Append the complete, non-negative reports from incoming CSV files to a table.

    ``files`` is a stream of file table rows or file paths.
    """

    def parse_valid_reports(lines: DataFrame) -> DataFrame:
        reports = COMPARISON_RULE.apply(parse_county_lines(lines))
        return reports.select(
            "file_id", "line_no", *(field.name for field in COUNTY_CSV)
        )

    def parse_files(paths: list[str]) -> DataFrame:
        return parse_valid_reports(
            CsvFiles(files.sparkSession, paths, COUNTY_CSV).lines()
        )

    if is_file_table(files):
        return append_to_table(
            parse_valid_reports(explode_file_lines(files, FILE_COLUMNS)),
            output,
            interval,
        )
    return append_parsed_files(files, parse_files, output, interval)


def track_newest_totals(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain the latest totals per county. Late reports for earlier dates have no effect.

    The stored table holds all required state, so nothing is duplicated in the streaming state store.
    """
    valid_reports = select_timeline_reports(
        reports, ["state", "county", "confirmed", "deaths"]
    )
    reports_with_rate = valid_reports.withColumn("fatality_rate", fatality_rate())
    return upsert_to_table(
        reports_with_rate, ["county_uid"], RECENCY_ORDER, output, interval
    )


def track_state_features(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain per-state features, deduplicating reports no matter how late a duplicate arrives.

    Deduplication uses a stored table rather than streaming state, which would grow without bound
    and send all duplicates of a report to the same task.
    """
    store = StateFeatures(reports.sparkSession, output, keep_revised=True)
    query = for_each_batch(store.usable(reports), store.apply, output, interval)
    return RunningJob(query, store.table.read)


def track_daily_totals(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain daily totals per state, with revisions replacing previously reported values."""
    store = StateDailyTotals(reports.sparkSession, output)
    query = for_each_batch(store.usable(reports), store.apply, output, interval)
    return RunningJob(query, store.table.read)


def score_reports(
    reports: DataFrame, archive: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Score recent reports with a ridge model and append the case count predictions and residuals.

    The model is fitted once on ``archive``, excluding its last two weeks, and saved in ``output`` so
    scores are consistent across restarts. Only reports dated after the training cutoff are scored.
    """
    model, cutoff_day = _load_or_fit_model(archive, join_path(output, MODEL_FILE))
    recent_reports = _SCORING_RULE.apply(reports).where(~is_history(cutoff_day))
    predictions = project_predictions(
        model.transform(recent_reports), ["report_id"], "confirmed"
    )
    return append_to_table(
        predictions.withColumn("residual", residual()), output, interval
    )


class InsufficientHistoryError(ValueError):
    """Raised when the archive has too little history to fit a model."""


def _load_or_fit_model(archive: DataFrame, path: str) -> tuple[LinearModel, int]:
    spark = archive.sparkSession
    if not exists(spark, path):
        valid_reports = _SCORING_RULE.apply(archive)
        cutoff_day = last_history_day(valid_reports)
        model = fit_linear(
            valid_reports.where(is_history(cutoff_day)), LINEAR_FEATURES, "confirmed"
        )
        if model.intercept is None:
            raise InsufficientHistoryError("No usable report is old enough to train on")
        write_json(
            spark, path, {"model": asdict(model), "last_history_day": cutoff_day}
        )
    saved = read_json(spark, path)
    return LinearModel(**saved["model"]), saved["last_history_day"]
