"""Run model comparison and diagnostics as two stages that share only the prediction folders.

Training is the expensive stage. Once all its folders are written, it writes a manifest recording
its input, its settings and those folders. A later run retrains unless all three still match, so
diagnostics never read a partially written folder or a stale one from another run.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.jobs import model_comparison, model_diagnostics
from epitally.models.comparison import ComparisonSettings
from epitally.sources.csv_files import SUCCESS_MARKER
from epitally.sources.listing import fingerprint
from epitally.sources.predictions import MODEL_FOLDERS
from epitally.storage import join_path, exists, read_json, write_json

EXPORT_MANIFEST_FILE = "export_receipt.json"

_log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ComparisonSettings = ComparisonSettings(),
) -> DataFrame:
    """Train if needed, then return the diagnostics with the usable report count as ``n_kept``."""
    n_kept = _ensure_export(spark, source, output, settings)
    diagnostics_df = model_diagnostics.run(spark, output, output)
    return diagnostics_df.withColumn("n_kept", F.lit(n_kept).cast("bigint"))


def _ensure_export(
    spark: SparkSession, source: str, output: str, settings: ComparisonSettings
) -> int:
    manifest_path = join_path(output, EXPORT_MANIFEST_FILE)
    run_inputs = {
        "source": source,
        "edition": fingerprint(spark, source),
        "settings": repr(settings),
    }
    if exists(spark, manifest_path):
        manifest = read_json(spark, manifest_path)
        if manifest["order"] == run_inputs and manifest[
            "folders"
        ] == _fingerprint_completed_folders(spark, output):
            _log.info("The predictions in %s are up to date; skipping training", output)
            return manifest["n_kept"]

    n_kept = model_comparison.run(spark, source, output, settings).n_kept
    fingerprints = _fingerprint_completed_folders(spark, output)
    if len(fingerprints) == len(MODEL_FOLDERS):
        write_json(
            spark,
            manifest_path,
            {"order": run_inputs, "folders": fingerprints, "n_kept": n_kept},
        )
    return n_kept


def _fingerprint_completed_folders(spark: SparkSession, output: str) -> dict[str, str]:
    return {
        folder: fingerprint(spark, join_path(output, folder))
        for folder in MODEL_FOLDERS.values()
        if exists(spark, join_path(output, folder, SUCCESS_MARKER))
    }
