"""Helpers for building inputs and comparing results."""

import importlib
import importlib.util
import itertools
import math
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq

from epitally.plans.catalog import QUERIES
from epitally.sources.schemas import TABLE_SCHEMAS
from tests.made_up import make_arrow_table

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_reference_sql(query_name):
    """Return the reference SQL for a named query, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, float(f"{round(value, 7):.7g}"))
        return (0, 0) if value is None else (2, value)

    return [value_key(value) for value in row]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types)), (
            df.dtypes,
            expected_types,
        )
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def query_to_pandas(data_dir, sql):
    """Run DuckDB SQL over a data directory and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def rewrite_with_same_size(path, table_name, rows):
    """Overwrite a Parquet file, advance its modification time and assert its size is unchanged."""
    original_stat = path.stat()
    pq.write_table(make_arrow_table(table_name, rows), path)
    os.utime(path, (original_stat.st_atime, original_stat.st_mtime + 1))
    assert path.stat().st_size == original_stat.st_size


@contextmanager
def rows_written_to(folder):
    """Yield a list that is populated on exit with the row count of each new Parquet file."""
    existing_files = set(folder.rglob("part-*.parquet"))
    row_counts = []
    yield row_counts
    row_counts += [
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("part-*.parquet")) - existing_files
    ]


def write_file(path, *lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(ending.join(lines).encode())
    return str(path)


def root_mean_square(values):
    return math.sqrt((values**2).mean())


def r_squared(actual, prediction):
    return (
        1 - ((prediction - actual) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    )


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def crash_on_call(target, attribute, call_number):
    """Patch a function to raise :class:`SimulatedCrash` on call ``call_number`` (1-based)."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, wrapper)
