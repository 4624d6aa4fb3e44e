"""Helpers for building column expressions."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, in order, for ``select``, ``agg`` or a struct."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def translate(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up a value in a small literal map, returning null if the key is missing."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), as_column(value))
