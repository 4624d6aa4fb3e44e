"""Tests for reading and writing files on disk. Malformed lines and unrelated files are synthetic."""

import math
from datetime import date
from unittest import mock

import pytest

from epitally.execution import create_small_dataframe
from epitally.jobs import loading
from epitally.sources import predictions
from epitally.sources.counties import parse_county_files, read_county_reports
from epitally.sources.csv_files import (
    CsvFiles,
    MissingColumnsError,
    read_csv,
    read_exported_csv,
    write_csv,
)
from epitally.sources.schemas import COUNTY_CSV, COUNTY_EXPORT_CSV, PREDICTION_CSV
from epitally.sources.snapshots import parse_snapshot_files, read_snapshot
from tests import made_up
from tests.made_up import COUNTY_HEADER, PREDICTION_HEADER, SNAPSHOT_HEADER
from tests.support import assert_rows_equal, make_table_df, write_file

VALID_LINE = '7,"Elm, Upper",North,Alba,1.5,-2.5,2024-03-01,40,2'
VALID_REPORT = (7, "Elm, Upper", "North", "Alba", 1.5, -2.5, date(2024, 3, 1), 40, 2)


def write_csv_files(files, output_dir):
    for file in files:
        write_file(output_dir / f"{file['file_id']}.csv", file["content"])
    return str(output_dir)


def test_snapshot_files_on_disk_match_file_table(spark, tmp_path):
    files = made_up.make_edge_case_tables()["snapshot_files"]
    expected_df = parse_snapshot_files(make_table_df(spark, "snapshot_files", files))
    assert_rows_equal(
        read_snapshot(spark, write_csv_files(files, tmp_path)),
        expected_df.drop("file_id", "line_no"),
    )


def test_county_files_on_disk_match_file_table(spark, tmp_path):
    files = made_up.make_edge_case_tables()["county_files"]
    columns = [field.name for field in COUNTY_EXPORT_CSV]
    table_path = made_up.write_part_file(tmp_path, "county_files", files, 0)
    csv_df = read_county_reports(spark, write_csv_files(files, tmp_path / "csv"))
    assert_rows_equal(
        csv_df.select(columns), read_county_reports(spark, table_path).select(columns)
    )
    assert csv_df.count() == len(csv_df.select("deaths").collect()) > 100


def test_schema_inference_preserves_headers_and_parses_lowercase_inf(spark, tmp_path):
    path = write_file(
        tmp_path / "s.txt", "Country/Region,1 week % increase", "Alba,inf", "Bel,2.5"
    )
    df = read_csv(spark, path)
    assert df.dtypes == [("Country/Region", "string"), ("1 week % increase", "double")]
    assert_rows_equal(df, [("Alba", math.inf), ("Bel", 2.5)])


def test_resolves_columns_by_header_and_ignores_extra_columns(spark, tmp_path):
    header = "Deaths,iso.2,Confirmed,Long_,Lat,Province_State,Date"
    lines = ["2,AL,40.0,-2.5,1.5,North,3/1/24"] * 2 + [
        "2,AL,40.0,-2.5,1.5,North,3/2/24"
    ]
    path = write_file(tmp_path / "wide.csv", header, *lines)
    columns = ["state", "lat", "lon", "confirmed", "deaths"]
    reports_df = read_county_reports(spark, path, columns)
    assert_rows_equal(reports_df.select(columns), [("North", 1.5, -2.5, 40, 2)] * 3)
    assert reports_df.select("report_id").distinct().count() == 2
    with pytest.raises(MissingColumnsError, match="Admin2, Country_Region"):
        read_county_reports(spark, path)


def test_parquet_string_counts_are_cast_to_schema_types(spark, tmp_path):
    df = create_small_dataframe(
        spark, [("Alba", "12.7"), ("Bel", "n/a")], "country string, deaths string"
    )
    df.write.parquet(str(tmp_path / "table"))
    assert_rows_equal(
        read_snapshot(spark, str(tmp_path / "table")), [("Alba", 12), ("Bel", None)]
    )


def test_column_order_is_resolved_per_file(spark, tmp_path):
    write_file(tmp_path / "a.csv", COUNTY_HEADER, VALID_LINE)
    swapped_lines = (
        COUNTY_HEADER.replace("Lat,Long_", "Long_,Lat"),
        VALID_LINE.replace("1.5,-2.5", "-2.5,1.5"),
    )
    write_file(tmp_path / "b.csv", *swapped_lines)
    assert_rows_equal(read_csv(spark, str(tmp_path), COUNTY_CSV), [VALID_REPORT] * 2)


def test_file_with_invalid_header_is_quarantined_and_logged(spark, tmp_path, caplog):
    write_file(tmp_path / "in" / "a cut.csv", COUNTY_HEADER[:15])
    write_file(
        tmp_path / "in" / "b.csv", COUNTY_HEADER.replace("Deaths", "Births"), VALID_LINE
    )
    write_file(tmp_path / "in" / "c.csv", COUNTY_HEADER, "," * 30_000, VALID_LINE)
    result = loading.load_counties(spark, str(tmp_path / "in"), str(tmp_path))
    assert_rows_equal(result.reports.drop("file_id"), [(3, *VALID_REPORT)])
    assert sorted(row.malformed_file[-5:] for row in result.malformed.collect()) == [
        "b.csv",
        "c.csv",
    ]
    assert "cut.csv, whose header lacks Province_State" in caplog.text
    assert "b.csv, whose header lacks Deaths" in caplog.text


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    return session


def test_large_file_is_split_into_partitions_and_preserves_line_numbers(
    small_splits, tmp_path
):
    lines = [f"{line_no},0" if line_no % 7 else "" for line_no in range(2, 9000)]
    path = write_file(
        tmp_path / "big.csv", "\ufeff" + PREDICTION_HEADER, *lines, ending="\r\n"
    )
    lines_df = CsvFiles(small_splits, path, PREDICTION_CSV).lines()
    assert lines_df.rdd.getNumPartitions() > 4
    expected = [
        (line_no, [str(line_no), "0"]) for line_no in range(2, 9000) if line_no % 7
    ]
    assert_rows_equal(lines_df.select("line_no", "fields"), expected)


def test_numeric_export_is_read_in_multiple_partitions(small_splits, tmp_path):
    df = small_splits.range(9000, numPartitions=1).selectExpr(
        "id AS actual", "id AS prediction"
    )
    write_csv(df, str(tmp_path), PREDICTION_CSV)
    exported_df = read_exported_csv(small_splits, str(tmp_path), PREDICTION_CSV)
    assert exported_df.rdd.getNumPartitions() > 4 and len(exported_df.collect()) == 9000


def test_single_partition_multiline_export_is_read_intact_in_parallel(
    small_splits, tmp_path
):
    # This synthetic name has an embedded newline, which must not become a file split boundary.
    report_df = make_table_df(
        small_splits, "county_daily", [made_up.report(1, county="Elm\nUpper")]
    )
    ids_df = small_splits.range(250_000).toDF("report_id")
    df = ids_df.crossJoin(report_df.drop("report_id")).coalesce(1)
    write_csv(df, str(tmp_path), COUNTY_EXPORT_CSV)
    exported_df = read_exported_csv(small_splits, str(tmp_path), COUNTY_EXPORT_CSV)
    result_pdf = exported_df.selectExpr(
        "report_id", "county", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(result_pdf.report_id) == list(range(250_000)) and set(
        result_pdf.county
    ) == {"Elm\nUpper"}
    assert result_pdf.task.value_counts().max() <= 100_000


def test_malformed_lines_are_quarantined_with_source_file_and_line_number(
    spark, tmp_path
):
    write_file(
        tmp_path / "in" / "day.csv",
        COUNTY_HEADER,
        "",
        "7,Elm",
        VALID_LINE,
        ending="\r\n",
    )
    write_file(tmp_path / "in" / "day.csv.tmp", COUNTY_HEADER, VALID_LINE)
    result = loading.load_counties(spark, str(tmp_path / "in"), str(tmp_path))
    assert_rows_equal(result.reports.drop("file_id"), [(4, *VALID_REPORT)])
    [malformed_row] = result.malformed.collect()
    assert (malformed_row.line_no, malformed_row.malformed_text) == (3, "7,Elm")
    assert malformed_row.malformed_file.endswith("/day.csv")
    cleaned_df = loading.export_clean_counties(
        spark, str(tmp_path / loading.COUNTY_LINES_TABLE), str(tmp_path)
    )
    assert_rows_equal(cleaned_df.dropna().drop("report_id"), [VALID_REPORT])


def test_only_first_line_is_treated_as_header(spark):
    files = [{"file_id": 1, "file_name": "x.csv", "content": f"\n{COUNTY_HEADER}\n"}]
    parsed_df = parse_county_files(make_table_df(spark, "county_files", files))
    assert_rows_equal(
        parsed_df.select("line_no", "county", "confirmed"), [(2, "Admin2", None)]
    )


def test_loaded_snapshot_table_matches_source_csv(spark, tmp_path):
    source_path = write_file(
        tmp_path / "s.csv", SNAPSHOT_HEADER, "Alba," + "1," * 13 + "North"
    )
    loading.load_snapshot(spark, source_path, str(tmp_path))
    stored_df = read_snapshot(spark, str(tmp_path / loading.SNAPSHOT_TABLE))
    assert_rows_equal(
        stored_df.drop("file_id", "line_no"), read_snapshot(spark, source_path)
    )


def test_cleaned_export_round_trips_all_values(spark, tmp_path):
    # Synthetic names, each covering a CSV writer or reader edge case.
    names = [
        *made_up.NAMES[:-1],
        " ",
        '"',
        '""',
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\tx",
        "\ufeffx",
    ]
    names += ["a\x00b", "\x00", "\uffff", "\u2028", "Admin2", "x" * 30_000]
    latitudes = [math.nan, None, math.inf, -math.inf, 5e-324, 0.1 + 0.2, 1e23]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    reports = [
        made_up.report(
            n,
            county=name,
            lat=latitudes[n % 7],
            report_date=dates[n % 4],
            deaths=-(2**63),
        )
        for n, name in enumerate(names)
    ]
    source_path = made_up.write_part_file(tmp_path, "county_daily", reports, 0)
    exported_df = loading.export_clean_counties(spark, source_path, str(tmp_path))
    expected = [
        tuple(report[name] for name in exported_df.columns) for report in reports
    ]
    assert repr(sorted(map(tuple, exported_df.collect()))) == repr(expected)

    export_dir = str(tmp_path / loading.CLEAN_COUNTIES_FOLDER)
    assert_rows_equal(
        loading.export_clean_counties(spark, export_dir, str(tmp_path / "again")),
        expected,
    )
    with pytest.raises(ValueError, match="would destroy the input"):
        loading.export_clean_counties(spark, export_dir, str(tmp_path))


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    def run_export(name, rows):
        source_path = made_up.write_part_file(
            tmp_path / name, "model_predictions", rows, 0
        )
        return loading.export_predictions(spark, source_path, str(tmp_path / "out"))

    unrelated_file = tmp_path / "out" / "notes.txt"
    write_file(unrelated_file, "keep me")
    run_export("first", [{"row_id": 1, "model": "Retired", "actual": 1.0}])
    rows = [
        {"row_id": 1, "model": model} for model in ("Random Forest", "../up", "../UP")
    ]
    assert_rows_equal(
        run_export("second", rows), [(row["model"], None, None) for row in rows]
    )

    files = list((tmp_path / "out").rglob("*.csv"))
    assert len({file.parent for file in files}) == 3 and unrelated_file.exists()
    assert {file.read_text() for file in files} == {f"{PREDICTION_HEADER}\n,\n"}


def test_reads_predictions_from_directories_or_single_files(spark, tmp_path):
    write_file(
        tmp_path / "predictions_lr" / "part-0.csv",
        PREDICTION_HEADER,
        "1,2",
        "3",
        "4,NaN",
    )
    write_file(tmp_path / "predictions_lr" / "part-1.csv")
    write_file(
        tmp_path / "predictions_lr" / "part-2.csv", PREDICTION_HEADER, '"5,6', "7,8"
    )
    write_file(tmp_path / "predictions_lr" / "part-3.csv.tmp", PREDICTION_HEADER, "9,9")
    write_file(tmp_path / "predictions_lr" / "_SUCCESS")
    write_file(tmp_path / "predictions_rf.csv", PREDICTION_HEADER, "1,3", ending="\r\n")
    write_file(tmp_path / "predictions_cv.csv" / "part-0.csv", PREDICTION_HEADER, "1,4")
    expected = [
        ("Linear Regression", *pair) for pair in [(1.0, 2.0), (4.0, None), (7.0, 8.0)]
    ]
    expected += [("Random Forest", 1.0, 3.0), ("Cross Validation", 1.0, 4.0)]
    # Simulate a sibling Parquet table appearing first in the directory listing.
    with mock.patch.object(predictions, "is_parquet", return_value=True):
        assert_rows_equal(
            predictions.read_all_predictions(spark, str(tmp_path)), expected
        )


@pytest.mark.parametrize("names", [[], ["_SUCCESS"], ["empty.csv"]])
def test_missing_predictions_error_includes_model_name(spark, tmp_path, names):
    for name in names:
        write_file(tmp_path / "folder" / name)
    with pytest.raises(predictions.MissingPredictionsError, match="Random Forest"):
        predictions.read_predictions(spark, str(tmp_path / "folder"), "Random Forest")


def test_file_table_missing_predictions_error_includes_model_name(spark):
    files = made_up.make_empty_tables()["prediction_files"]
    files[1]["content"] = ""
    with pytest.raises(predictions.MissingPredictionsError, match="for Random Forest$"):
        predictions.parse_prediction_files(
            make_table_df(spark, "prediction_files", files)
        )
