"""Tests for stored tables: batch order, replays, crash recovery, incremental writes and cleanup."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from epitally.jobs import county_updates
from epitally.plans.counties_sql import COUNTY_DAILY_UPSERT, STATE_FEATURES_REFRESH
from epitally.sources import stored_table
from epitally.sources.county_stores import (
    CurrentReports,
    StateDailyTotals,
    StateFeatures,
)
from epitally.sources.stored_table import MAX_LOOSE_FOLDERS, StoredTable
from epitally.sources.tables import table_path
from tests import made_up
from tests.made_up import report
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    make_table_df,
    rewrite_with_same_size,
    rows_written_to,
    crash_on_call,
)

UPSERT_COLUMNS = (
    "county_uid report_date report_id county state confirmed deaths".split()
)


def batch(spark, *reports):
    return make_table_df(spark, "county_daily", list(reports))


def test_apply_batches_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    reports = made_up.make_edge_case_tables()["county_daily"]
    random.Random(0).shuffle(reports)
    rows_by_batch = {
        "c": reports[900:],
        "none": [],
        "a": reports[:900],
        "c again": reports[900:],
    }
    batches = {name: batch(spark, *rows) for name, rows in rows_by_batch.items()}
    daily_df = county_updates.apply_batches(
        CurrentReports(spark, str(tmp_path / "days")), batches
    )
    assert_matches_sql(
        daily_df.select(UPSERT_COLUMNS), COUNTY_DAILY_UPSERT, awkward_dir
    )
    features_df = county_updates.apply_batches(
        StateFeatures(spark, str(tmp_path / "states")), batches
    )
    assert_matches_sql(features_df, STATE_FEATURES_REFRESH, awkward_dir)


def test_revised_report_is_reaggregated_under_new_state(spark, tmp_path):
    store = StateFeatures(spark, str(tmp_path))
    store.apply(batch(spark, report(1, state="Wrong", lat=1e300)))
    store.apply(batch(spark, report(2, hour=5, state="Right", confirmed=7)))
    assert_rows_equal(store.table.read(), [("Right", 1, 7, 3, 7.0, 3.0, 10.1, 20.7)])


@pytest.mark.parametrize("failing_write", [4, 5, 6])
def test_refresh_resumes_after_crash(spark, awkward_dir, tmp_path, failing_write):
    source_path = table_path(awkward_dir, "county_daily")
    with crash_on_call(stored_table, "write_json", failing_write), pytest.raises(
        SimulatedCrash
    ):
        county_updates.refresh_state_features(spark, source_path, str(tmp_path))
    assert StateFeatures(spark, str(tmp_path)).table.read().count() > 0
    resumed_df = county_updates.refresh_state_features(
        spark, source_path, str(tmp_path)
    )
    assert_matches_sql(resumed_df, STATE_FEATURES_REFRESH, awkward_dir)


def test_upsert_resumes_from_first_uncommitted_batch(spark, awkward_dir, tmp_path):
    source_path = table_path(awkward_dir, "county_daily")
    with crash_on_call(stored_table, "write_json", 3), pytest.raises(SimulatedCrash):
        county_updates.upsert_county_days(spark, source_path, str(tmp_path))
    with crash_on_call(CurrentReports, "apply", 2):
        resumed_df = county_updates.upsert_county_days(
            spark, source_path, str(tmp_path)
        )
    assert_matches_sql(
        resumed_df.select(UPSERT_COLUMNS), COUNTY_DAILY_UPSERT, awkward_dir
    )


def test_upsert_merges_only_new_source_files(spark, tmp_path):
    reports = [report(1), report(2, day=9)]
    source_path = made_up.write_part_file(tmp_path, "county_daily", reports, 0)
    output_dir = tmp_path / "out"
    county_updates.upsert_county_days(spark, source_path, str(output_dir))
    made_up.write_part_file(tmp_path, "county_daily", [report(3, hour=1)], "[1] 50%")
    with rows_written_to(output_dir / "table") as row_counts:
        stored_df = county_updates.upsert_county_days(
            spark, source_path, str(output_dir)
        )
        county_updates.upsert_county_days(spark, source_path, str(output_dir))
    assert sum(row_counts) == 1
    assert_rows_equal(stored_df.select("report_id"), [(2,), (3,)])


def test_upsert_merges_partition_file_rewritten_with_same_size(spark, tmp_path):
    source_path = tmp_path / "source"
    output_dir = str(tmp_path / "out")
    written_dir = made_up.write_part_file(
        source_path, "county_daily", [report(1, confirmed=200)], 0
    )
    Path(written_dir).rename(source_path / "day=1")
    county_updates.upsert_county_days(spark, str(source_path), output_dir, 1)
    rewrite_with_same_size(
        source_path / "day=1" / "part-0.parquet",
        "county_daily",
        [report(1, confirmed=100)],
    )
    assert (
        county_updates.upsert_county_days(spark, str(source_path), output_dir, 1)
        .first()
        .confirmed
        == 100
    )


@pytest.mark.parametrize(
    ("kind", "n_written"),
    [(CurrentReports, 2), (StateDailyTotals, 4), (StateFeatures, 6)],
)
def test_small_late_batch_writes_only_changed_rows(spark, tmp_path, kind, n_written):
    history = [
        report(n, n // 50, county_uid=n % 50, state=f"State {n % 10}")
        for n in range(2000)
    ]
    store = kind(spark, str(tmp_path))
    store.apply(batch(spark, *history))
    revisions = [
        history[n] | {"report_id": 5000 + n, "confirmed": 7} for n in (3, 1001)
    ]
    with rows_written_to(tmp_path) as row_counts:
        store.apply(batch(spark, *revisions))
    assert sum(row_counts) == n_written


def test_reader_sees_commits_made_after_first_read(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    writer = StoredTable(spark, str(tmp_path))
    for n_rows in (2, 4):
        writer.upsert(spark.range(n_rows - 1), ["id"])
        writer.upsert(spark.range(n_rows), ["id"])
        assert reader.read().count() == n_rows


def test_failed_upsert_leaves_last_committed_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(spark.range(5), ["id"])
    failing_df = spark.range(5, 50).where(F.assert_true(F.col("id") < 49).isNull())
    with pytest.raises(PySparkException):
        table.upsert(failing_df, ["id"], batch="doomed")
    assert_rows_equal(StoredTable(spark, str(tmp_path)).read(), spark.range(5))
    assert not table.has_batch("doomed")


def test_writer_compacts_small_folders_and_deletes_only_its_own(spark, tmp_path):
    def make_numbered_df(start, end, number):
        return spark.range(start, end, numPartitions=1).withColumn(
            "number", F.lit(number)
        )

    previous_writer = StoredTable(spark, str(tmp_path))
    previous_writer.upsert(make_numbered_df(0, 100_000, 0), ["id"])
    previous_writer.upsert(make_numbered_df(3, 4, 0), ["id"], deleting=True)
    table = StoredTable(spark, str(tmp_path))
    n_upserts = MAX_LOOSE_FOLDERS + 2
    with rows_written_to(tmp_path) as row_counts:
        for number in range(1, n_upserts + 1):
            table.upsert(make_numbered_df(0, 2, number), ["id"])
    assert_rows_equal(
        table.read().where("id < 5"), [(0, n_upserts), (1, n_upserts), (2, 0), (4, 0)]
    )
    versions = sorted(
        int(folder.name[1:].split("-")[0]) for folder in tmp_path.glob("v*")
    )
    assert versions == [1, 2, 10, 10, 11, 12] and max(row_counts) == 3


def test_reading_uninitialized_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        StoredTable(spark, str(tmp_path)).read()
