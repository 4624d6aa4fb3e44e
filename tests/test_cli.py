"""End-to-end CLI tests, from synthetic CSV input to reports."""

import random

import pytest

from epitally.cli import main
from epitally.plans.catalog import QUERIES
from tests.made_up import COUNTY_HEADER
from tests.support import write_file

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def deliveries(tmp_path):
    rng = random.Random(0)
    lines = [
        f"{n},County {n % 7},State {n % 80},Alba,{n % 80},5,2024-01-01,"
        f"{n * 30 + rng.randrange(9)},{n}"
        for n in range(400)
    ]
    write_file(tmp_path / "in" / "day.csv", COUNTY_HEADER, *lines, "cut,short")
    return tmp_path / "in"


def parse_row_counts(stdout):
    """Return the row count of each table printed to stdout."""
    tables = [table.splitlines() for table in stdout.strip().split("\n\n")]
    return [sum(line.startswith("|") for line in lines) - 1 for lines in tables]


def test_clean_compare_and_diagnose(run, deliveries, tmp_path):
    run("clean-counties", "--input", deliveries, "--output", tmp_path)
    cleaned_dir = tmp_path / "counties_cleaned"
    stdout = run(
        "compare", "--input", cleaned_dir, "--output", tmp_path, "--leak-label"
    )
    assert "Linear Regression: R2 0.9999" in stdout and stdout.count("RMSE") == 3
    assert parse_row_counts(
        run("diagnose", "--input", tmp_path, "--output", tmp_path)
    ) == [3]
    assert (
        "Lowest RMSE: Cross Validation" in (tmp_path / "model_report.txt").read_text()
    )


@pytest.mark.parametrize("command", ["state-model", "hotspots"])
def test_model_commands_print_metrics_predictions_and_top_ten(run, deliveries, command):
    assert parse_row_counts(run(command, "--input", deliveries)) == [1, 10, 10]


def test_batch_and_streaming_ingestion(spark, run, deliveries, tmp_path):
    stdout = run("load-counties", "--input", deliveries, "--output", tmp_path)
    assert stdout == "Stored 400 reports and 1 malformed lines\n"
    run("ingest", "--input", deliveries, "--output", tmp_path / "stream")
    assert spark.read.parquet(str(tmp_path / "stream" / "table")).count() == 400


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        (["report"], "snapshot_files", "snapshot_report.txt"),
        (["report"], "country_totals", "snapshot_report.txt"),
        (["load-snapshot"], "snapshot_files", "snapshot.parquet"),
        (["export-predictions"], "model_predictions", "prediction_export"),
        (["upsert", "--batches", "1"], "county_daily", "table"),
        (["refresh-features", "--batches", "1"], "county_daily", "table"),
        (["track", "--table", "regions"], "country_totals", "table"),
        (["score"], "county_daily", "ridge_model.json"),
    ],
)
def test_commands_accept_parquet_input(
    run, tiny_dir, tmp_path, command, table, written
):
    run(*command, "--input", f"{tiny_dir}/{table}.parquet", "--output", tmp_path)
    assert (tmp_path / written).exists()


def test_named_queries_can_be_listed_printed_and_saved(run, tiny_dir, tmp_path):
    assert [line.split(": ")[0] for line in run("queries").splitlines()] == sorted(
        QUERIES
    )
    assert parse_row_counts(
        run("query", "--name", "country_leaders", "--data", tiny_dir)
    ) == [6]
    run("query", "--name", "country_leaders", "--data", tiny_dir, "--output", tmp_path)
    assert (tmp_path / "country_leaders.parquet" / "_SUCCESS").exists()


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(
        SystemExit, match="No readable predictions for Linear Regression"
    ):
        run("diagnose", "--input", tmp_path / "nowhere", "--output", tmp_path)
