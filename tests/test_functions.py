"""Tests for column expressions, using hand-computed values and exact Python arithmetic."""

import csv
import io
import math
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.functions import dates, errors, numeric, parsing, rates
from tests.support import assert_rows_equal

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_function_results(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_to_bigint_truncates_fractions_and_returns_null_on_overflow(spark):
    expected = {
        " 42 ": 42,
        "-12.7": -12,
        "1.20E+03": 1200,
        "0.00123e5": 123,
        "-.5": 0,
        "0." + "9" * 40: 0,
        "0" * 30 + "7": 7,
        "9007199254740993.5": 9007199254740993,
        "9223372036854775807.99": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9223372036854775808": None,
        "1e-99999999999": 0,
        "0e99999999999": 0,
        "1e99999999999": None,
    }
    assert_function_results(spark, parsing.to_bigint, expected)


def test_malformed_numbers_parse_to_null(spark):
    # Synthetic values that are deliberately unparseable.
    invalid_values = ["", " ", "n/a", "NaN", "Infinity", "1,234", "5%"]
    invalid_values += ["1d", "2f", "0x1p3", "1e", "7\n", "\u0663"]
    for parser in (parsing.to_bigint, parsing.to_double, parsing.to_ratio):
        assert_function_results(spark, parser, dict.fromkeys([*invalid_values, None]))


def test_only_to_ratio_accepts_infinity(spark):
    assert_function_results(
        spark, parsing.to_ratio, {"inf": math.inf, "1e999": None, " 2.5": 2.5}
    )
    assert_function_results(
        spark, parsing.to_double, {"inf": None, "1e999": None, "-25e-1": -2.5}
    )


def test_to_date_accepts_only_valid_full_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09T00",
        "0000-01-01",
        "2024",
    ]
    assert_function_results(
        spark,
        parsing.to_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_value_class_infers_type(spark):
    expected = {
        "  ": "empty",
        "-2147483648": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        " 1e3 ": "double",
        "NaN": "double",
        "nan": "text",
    }
    assert_function_results(spark, parsing.value_class, expected)


@few_examples
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,21}(\.[0-9]{0,25})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_to_bigint_matches_python_decimal(spark, numeric_strings):
    truncated = {text: int(Decimal(text)) for text in numeric_strings}
    expected = {
        text: n if -(2**63) <= n < 2**63 else None for text, n in truncated.items()
    }
    assert_function_results(spark, parsing.to_bigint, expected)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a", \\#é\U00020bb7', max_size=6), min_size=1), min_size=20
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, parsing.csv_fields, buffer.getvalue().splitlines()) == records
    )


def test_field_count_matches_csv_reader_on_malformed_quoting(spark):
    # Deliberately truncated or malformed lines.
    lines = ['1,"Port, Up', '1,O"Brien,2', '"a"b,c', '"' + 'x""' * 50_000 + '",1']
    field_counts = [
        len(fields) for fields in evaluate(spark, parsing.csv_fields, lines)
    ]
    assert field_counts == [len(next(csv.reader([line]))) for line in lines]


def test_fatality_rate_is_zero_without_cases_and_null_for_null_deaths(spark):
    rows = [(1, 0), (1, -1), (1, None), (None, 10), (30, 20)]
    df = create_small_dataframe(spark, rows, "deaths bigint, confirmed bigint")
    assert [row[0] for row in df.select(rates.fatality_rate()).collect()] == [
        0,
        0,
        0,
        None,
        150,
    ]


def test_mean_rate_pooled_rate_and_mean_in_hundreds_differ(spark):
    df = create_small_dataframe(
        spark, [(1, 10), (10, 1000), (None, 50)], "deaths bigint, confirmed bigint"
    )
    metrics_df = df.agg(
        F.avg(rates.fatality_rate()),
        rates.pooled_rate("deaths"),
        rates.mean_in_hundreds("deaths"),
    )
    assert_rows_equal(metrics_df, [(5.5, 1100 / 1010, 0.06)])


def test_total_change_includes_negative_corrections_without_overflow(spark):
    changes = [2**63 - 1, 2**63 - 1, -3]
    assert evaluate(spark, rates.total_change, changes, "bigint") == [sum(changes)]


def test_mean_growth_rounds_half_up_regardless_of_row_order(spark):
    values = [0.1, 0.2, 0.3, 3.42, math.inf, math.nan]
    for ordered_values in (values, values[::-1]):
        assert evaluate(spark, rates.mean_growth, ordered_values, "double") == [1.01]


def test_steady_mean_is_exact_for_constant_input(spark):
    assert evaluate(spark, numeric.steady_mean, [0.1] * 3, "double") == [0.1]


def test_magnitude_bands(spark):
    expected = {-50.0: 0, 0.99: 0, 1.0: 1, 999.0: 3, 1000.0: 4}
    expected |= {1e15 - 0.125: 15, 1e15: 16, 1e22: 23}
    assert_function_results(spark, errors.magnitude_band, expected, "double")


def test_undefined_metrics_are_null(spark):
    def compute_metrics(rows):
        df = create_small_dataframe(spark, rows, "actual double, prediction double")
        return df.agg(errors.rmse(), errors.r2())

    assert_rows_equal(compute_metrics([]), [(None, None)])
    assert_rows_equal(compute_metrics([(0.1, 2.1)] * 7 + [(5.0, None)]), [(2.0, None)])
    assert_rows_equal(compute_metrics([(0.0, 2.0), (2.0, 0.0)]), [(2.0, -3.0)])


def test_weeks_start_on_monday_and_days_at_utc_midnight(spark):
    expected_weeks = {
        date(2024, 1, 7): date(2024, 1, 1),
        date(1969, 12, 31): date(1969, 12, 29),
    }
    assert_function_results(spark, dates.week_start, expected_weeks, "date")
    expected_dates = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999_999: date(1970, 1, 1),
    }
    assert_function_results(
        spark,
        lambda micros: dates.utc_date(F.timestamp_micros(micros)),
        expected_dates,
        "bigint",
    )
