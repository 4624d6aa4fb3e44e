"""Tests that streaming jobs match batch results across micro-batches, restarts and crashes."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from epitally.plans import streams_sql
from epitally.sources import stored_table
from epitally.sources.tables import read_table
from epitally.streaming import counties, monitors
from epitally.streaming.runtime import stream_csv_files, stream_table
from tests import made_up
from tests.made_up import COUNTY_HEADER, report
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    make_table_df,
    rows_written_to,
    crash_on_call,
    write_file,
)

JOBS = {
    "ingest": (counties.ingest_files, "county_files", streams_sql.STREAM_COUNTY_INGEST),
    "features": (
        counties.track_state_features,
        "county_daily",
        f"SELECT * RENAME (n_reports AS n_rows) FROM ({streams_sql.STREAM_STATE_FEATURES})",
    ),
    "newest": (
        counties.track_newest_totals,
        "county_daily",
        streams_sql.STREAM_COUNTY_LATEST,
    ),
    "totals": (
        counties.track_daily_totals,
        "county_daily",
        streams_sql.STREAM_STATE_DAILY_TOTALS,
    ),
    "regions": (
        monitors.track_regions,
        "country_totals",
        streams_sql.STREAM_REGION_SUMMARY,
    ),
    "metrics": (
        monitors.track_model_metrics,
        "model_predictions",
        streams_sql.STREAM_MODEL_METRICS,
    ),
    "hotspots": (
        monitors.track_hotspots,
        "model_predictions",
        streams_sql.STREAM_PREDICTED_HOTSPOTS,
    ),
}


def assert_table_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert_rows_equal(df.select(expected.columns), expected.fetchall())


def remove_last_batch_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    last_commit = max(
        Path(output_dir, "checkpoint", "commits").glob("[0-9]*"),
        key=lambda f: int(f.name),
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_late_files_and_replay(
    spark, awkward_dir, tmp_path, name
):
    job, table, sql = JOBS[name]
    rows = made_up.make_edge_case_tables()[table]
    output_dir = str(tmp_path / "out")

    source = made_up.write_part_file(tmp_path, table, rows[0::3], 0)
    made_up.write_part_file(tmp_path, table, rows[1::3], 1)
    job(stream_table(spark, source, table, files_per_batch=1), output_dir).result()
    remove_last_batch_commit(output_dir)

    made_up.write_part_file(tmp_path, table, rows[2::3], 2)
    os.utime(Path(source, "part-2.parquet"), (10**9, 10**9))
    resumed = job(stream_table(spark, source, table, files_per_batch=1), output_dir)
    assert_table_matches_sql(resumed.result(), sql, awkward_dir)
    assert [progress.batchId for progress in resumed.query.recentProgress] == [1, 2]


@pytest.mark.parametrize(
    ("name", "failing_write"), [("totals", 4), ("hotspots", 2), ("newest", 2)]
)
def test_recovers_from_mid_batch_crash_without_data_loss(
    spark, awkward_dir, tmp_path, name, failing_write
):
    job, table, sql = JOBS[name]
    stream = stream_table(
        spark, f"{awkward_dir}/{table}.parquet", table, files_per_batch=1
    )
    with crash_on_call(stored_table, "write_json", failing_write):
        with pytest.raises(StreamingQueryException):
            job(stream, str(tmp_path)).result()
    assert_table_matches_sql(job(stream, str(tmp_path)).result(), sql, awkward_dir)


def test_top_hotspot_is_replaced_when_its_mean_prediction_drops(spark, tmp_path):
    def get_top_county_after_batch(part, predictions):
        rows = [
            {
                "row_id": n,
                "model": "M",
                "state": "North",
                "county": county,
                "prediction": value,
            }
            for n, (county, value) in enumerate(predictions, 10 * part)
        ]
        source = made_up.write_part_file(tmp_path, "model_predictions", rows, part)
        stream = stream_table(spark, source, "model_predictions")
        return (
            monitors.track_hotspots(stream, str(tmp_path / "out"))
            .result()
            .first()
            .county
        )

    assert get_top_county_after_batch(0, [("Elm", 9.0), ("Oak", 6.0)]) == "Elm"
    assert get_top_county_after_batch(1, [("Elm", 1.0)]) == "Oak"


@pytest.mark.parametrize(("name", "n_written"), [("newest", 1), ("hotspots", 2)])
def test_single_row_update_rewrites_only_affected_rows(
    spark, tmp_path, name, n_written
):
    job, table, _ = JOBS[name]
    prediction_fields = {"row_id": 1, "model": "M", "prediction": 2.0}
    rows = [
        report(n, county_uid=n, state=f"S{n % 20}", county=f"C{n}", **prediction_fields)
        for n in range(200)
    ]
    for part, batch_rows in enumerate([rows, rows[:1]]):
        source = made_up.write_part_file(tmp_path, table, batch_rows, part)
        with rows_written_to(tmp_path / "out") as counts:
            job(stream_table(spark, source, table), str(tmp_path / "out")).result()
    assert sum(counts) == n_written


def test_csv_ingestion_is_exactly_once_despite_replay_and_truncated_header(
    spark, tmp_path
):
    def ingest_available_files():
        files = stream_csv_files(spark, str(tmp_path / "in"), files_per_batch=1)
        return counties.ingest_files(files, str(tmp_path / "out")).result()

    write_file(
        tmp_path / "in" / "a [1].csv",
        COUNTY_HEADER,
        "7,Elm,North,Alba,1.5,2.5,2024-03-01,40,2",
    )
    ingest_available_files()
    remove_last_batch_commit(tmp_path / "out")
    # Simulate an input file truncated mid-header.
    write_file(tmp_path / "in" / "cut.csv", COUNTY_HEADER[:9])
    assert_rows_equal(
        ingest_available_files().select("line_no", "confirmed"), [(2, 40)]
    )


def test_scoring_reuses_model_after_restart(spark, awkward_dir, tmp_path):
    rows = made_up.make_edge_case_tables()["county_daily"]
    output_dir = str(tmp_path / "out")
    source = made_up.write_part_file(tmp_path, "county_daily", rows[0::2], 0)
    stream = stream_table(spark, source, "county_daily")
    counties.score_reports(
        stream, read_table(spark, awkward_dir, "county_daily"), output_dir
    ).result()
    remove_last_batch_commit(output_dir)

    made_up.write_part_file(tmp_path, "county_daily", rows[1::2], 1)
    other_archive = make_table_df(spark, "county_daily", [report(1), report(2, day=99)])
    scored = counties.score_reports(stream, other_archive, output_dir).result()
    assert_table_matches_sql(scored, streams_sql.STREAM_RIDGE_SCORING, awkward_dir)


def test_scoring_raises_on_insufficient_history(spark, tmp_path):
    source = made_up.write_part_file(
        tmp_path, "county_daily", [report(1), report(2, day=13)], 0
    )
    stream = stream_table(spark, source, "county_daily")
    archive = spark.read.parquet(source)
    with pytest.raises(counties.InsufficientHistoryError):
        counties.score_reports(stream, archive, str(tmp_path / "out"))


def test_polling_job_ingests_new_csv_files(spark, tmp_path):
    def write_csv_atomically(name, confirmed):
        line = f"7,Elm,North,Alba,1.5,2.5,2024-03-01,{confirmed},2"
        temp_file = write_file(tmp_path / "in" / f"{name}.tmp", COUNTY_HEADER, line)
        os.rename(temp_file, tmp_path / "in" / name)

    write_csv_atomically("a.csv", 40)
    files = stream_csv_files(spark, str(tmp_path / "in"))
    job = counties.ingest_files(
        files, str(tmp_path / "out"), interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        write_csv_atomically("b.csv", -1)
        write_csv_atomically("c.csv", 41)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_rows_equal(job.read().select("line_no", "confirmed"), [(2, 40), (2, 41)])


def test_job_preserves_session_config(spark, tiny_dir, tmp_path):
    original_conf = spark.conf.getAll
    stream = stream_table(spark, f"{tiny_dir}/country_totals.parquet", "country_totals")
    monitors.track_regions(stream, str(tmp_path)).result()
    assert spark.conf.getAll == original_conf
