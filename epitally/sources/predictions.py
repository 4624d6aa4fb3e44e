"""Prediction folders: one folder of ``Confirmed,prediction`` CSV files per model."""

from collections.abc import Iterable, Mapping
from functools import partial
from itertools import compress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.execution import run_concurrently
from epitally.functions.columns import translate
from epitally.operators.lookup import Lookup
from epitally.operators.predictions import MODEL_CODES, tag_model, union_prediction_sets
from epitally.sources.csv_files import (
    DATA_FILE_SUFFIX,
    MissingColumnsError,
    explode_file_lines,
    has_expected_field_count,
    is_file_table,
    read_csv,
    read_exported_csv,
    with_typed_columns,
    write_csv,
)
from epitally.sources.schemas import PREDICTION_CSV
from epitally.sources.tables import cast_to_layout, is_parquet
from epitally.storage import join_path, exists

MODEL_FOLDERS = {model: f"predictions_{code}" for model, code in MODEL_CODES.items()}

_MODEL_LIST = "_models"


class MissingPredictionsError(ValueError):
    """Raised when a model required for the comparison has no readable predictions."""

    def __init__(self, models: Iterable[str], location: str | None = None):
        location_suffix = f" at {location}" if location else ""
        super().__init__(
            f"No readable predictions for {', '.join(models)}{location_suffix}"
        )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Overwrite one model's folder with the ``actual`` and ``prediction`` columns."""
    write_csv(predictions, path, PREDICTION_CSV)


def read_predictions(spark: SparkSession, path: str, model: str) -> DataFrame:
    """Read one model's predictions from a folder of ``.csv`` files or a single file of any name."""
    try:
        return tag_model(read_csv(spark, path, PREDICTION_CSV), model)
    except (AnalysisException, MissingColumnsError) as error:
        raise MissingPredictionsError([model], path) from error


def parse_prediction_files(
    files: DataFrame, folders: Mapping[str, str] = MODEL_FOLDERS, probe: bool = True
) -> DataFrame:
    """Parse all models' predictions from a file table, ignoring markers, checksums and other folders.

    If ``probe`` is set, first check that every model has at least one data file.
    """
    is_data_file = F.col("file_name").endswith(DATA_FILE_SUFFIX) & (
        F.col("content") != ""
    )
    data_files = files.where(F.col("folder").isin(*folders.values()) & is_data_file)

    def has_no_data_files(folder: str) -> bool:
        return data_files.where(F.col("folder") == folder).isEmpty()

    checks = (
        [partial(has_no_data_files, name) for name in folders.values()] if probe else []
    )
    if missing_models := list(
        compress(folders, run_concurrently(files.sparkSession, checks))
    ):
        raise MissingPredictionsError(missing_models)
    model = translate("folder", {folder: model for model, folder in folders.items()})
    lines = explode_file_lines(data_files.withColumn("model", model), ["model"])
    return with_typed_columns(
        lines.where(has_expected_field_count(PREDICTION_CSV)).select("model", "fields"),
        PREDICTION_CSV,
    )


def read_all_predictions(
    spark: SparkSession,
    location: str,
    folders: Mapping[str, str] = MODEL_FOLDERS,
    probe: bool = True,
) -> DataFrame:
    """Read ``model``, ``actual`` and ``prediction`` for all models.

    ``location`` is either a folder containing each model's input under its name in ``folders``, with
    an optional ``.csv`` suffix, or a Parquet table (a typed table or a file table).
    """

    def resolve_input_path(folder: str) -> str:
        path = join_path(location, folder)
        csv_path = path + DATA_FILE_SUFFIX
        return csv_path if not exists(spark, path) and exists(spark, csv_path) else path

    input_paths = {
        model: resolve_input_path(folder) for model, folder in folders.items()
    }
    if any(exists(spark, path) for path in input_paths.values()) or not is_parquet(
        spark, location
    ):
        readers = [
            partial(read_predictions, spark, path, model)
            for model, path in input_paths.items()
        ]
        return union_prediction_sets(run_concurrently(spark, readers))
    df = spark.read.parquet(location)
    if is_file_table(df):
        return parse_prediction_files(df, folders, probe)
    return cast_to_layout(df, PREDICTION_CSV)


def export_by_model(predictions: DataFrame, path: str) -> None:
    """Overwrite an export with one CSV partition per model, writing all partitions in one pass."""
    with_folder = predictions.withColumn("folder", _folder_name(F.col("model")))
    write_csv(with_folder, path, PREDICTION_CSV, partition_by=["folder"])
    models = predictions.select("model").distinct()
    manifest = models.withColumn("folder", _folder_name(F.col("model")))
    manifest.write.parquet(join_path(path, _MODEL_LIST))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`export_by_model`. Fails on an incomplete export, which has no manifest."""
    predictions = read_exported_csv(
        spark, path, PREDICTION_CSV, partition_by=["folder"]
    )
    manifest = spark.read.schema("model string, folder string").parquet(
        join_path(path, _MODEL_LIST, "*")
    )
    return (
        Lookup(manifest, ["folder"])
        .join(predictions)
        .select("model", "actual", "prediction")
    )


def _folder_name(model: Column) -> Column:
    """Build a folder name that is unique per model name and safe on any file system."""
    slug = F.substring(F.regexp_replace(F.lower(model), "[^a-z0-9]+", "_"), 1, 40)
    digest = F.substring(F.sha2(model, 256), 1, 32)
    generated_name = F.concat_ws("_", F.lit("predictions"), slug, digest)
    return F.coalesce(translate(model, MODEL_FOLDERS), generated_name)
