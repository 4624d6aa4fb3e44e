"""Strict parsing of CSV text. Invalid values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# How the source data represents a ratio with a zero denominator.
INFINITY_TEXT = "inf"

# The types that can be inferred for a field, from narrowest to widest.
VALUE_CLASSES = ("empty", "int", "bigint", "double", "text")

_FIELD_AFTER_COMMA = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BIGINT_DIGITS = 19


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, stripping enclosing quotes.

    Unlike ``from_csv``, this preserves the line's actual field count.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    plain_fields = F.split(line, ",")
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def to_name(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.when(text != "", text)


def to_double(text: Column) -> Column:
    """Parse a finite double, allowing a sign, an exponent and surrounding spaces."""
    # x % inf is x when finite and NaN on overflow, so the check needs one cast instead of three.
    finite = F.nanvl(text.try_cast("double") % math.inf, F.lit(None))
    return F.when(text.rlike(_DECIMAL), finite)


def to_ratio(text: Column) -> Column:
    """Parse a ratio like :func:`to_double`, but also accept :data:`INFINITY_TEXT`."""
    return F.when(F.trim(text) == INFINITY_TEXT, math.inf).otherwise(to_double(text))


def to_bigint(text: Column) -> Column:
    """Parse a number as a bigint, truncating any fraction. Return null on 64-bit overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL), _extract_integer_part(text)
    )


def _extract_integer_part(number: Column) -> Column:
    """Extract the integer part with string operations, as a cast could lose precision or round."""
    mantissa = F.regexp_extract(number, r"[0-9.]+", 0)
    digits = F.regexp_replace(mantissa, r"\A[0.]+|\.", "")
    fraction = F.regexp_extract(number, r"\.([0-9]*)", 1)
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1).try_cast("double")
    width = F.length(digits) - F.length(fraction) + F.coalesce(exponent, F.lit(0))
    sign = F.regexp_extract(number, r"\A *(-?)", 1)
    integer_part = F.concat(sign, F.rpad(digits, width.cast("int"), "0")).try_cast(
        "bigint"
    )
    return F.when((digits == "") | (width <= 0), 0).when(
        width <= _BIGINT_DIGITS, integer_part
    )


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def value_class(text: Column) -> Column:
    """Infer the narrowest matching type in :data:`VALUE_CLASSES`, ignoring surrounding spaces."""
    text = F.trim(text)
    bigint_value = text.try_cast("bigint")
    integer_type = (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), "int")
        .when(bigint_value.isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(text.rlike(_INTEGER), integer_type)
        .when(text.rlike(_DECIMAL) | text.isin(INFINITY_TEXT, "NaN"), "double")
        .otherwise("text")
    )
