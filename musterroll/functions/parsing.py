"""Strict parsers for text file fields. Malformed values become null and never raise an error.

Spark's built-in casts also accept tabs around a number, 'NaN' and '1d', and its CSV reader accepts
digits of any script but no padding. Join keys must parse consistently across sources, so every
number goes through these functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    try_make_timestamp_ntz,
    when,
)
from pyspark.sql.types import DataType, StructType

from musterroll.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_OFFSET = r":[0-9.]+ ?([+-](0[0-9]|1[0-7])(:?[0-5][0-9])?) *\z"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Candidate types for schema inference, from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer: an optional sign and ASCII digits, ignoring surrounding spaces."""
    return when(text.rlike(_INTEGER), text.try_cast(INT))


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer in the `to_int` format, so '007' and ' 7' yield the same key."""
    return when(text.rlike(_INTEGER), text.try_cast(LONG))


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional fraction and exponent."""
    number = text.try_cast(DOUBLE)
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def to_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return when(text != "", text)


def to_date(text: Column) -> Column:
    """Parse an ISO date, ignoring any time component."""
    return text.try_cast(DATE)


def to_time(text: Column) -> Column:
    """Parse an ISO timestamp as UTC, converting it if it ends in an offset such as '-05:00'."""
    local_ts = text.try_cast(TIME)
    offset = regexp_extract(text, _OFFSET, 1)
    utc_ts = convert_timezone(offset, lit("UTC"), local_ts)
    return when(offset == "", local_ts).otherwise(utc_ts)


_PARSERS = {
    INT: to_int,
    LONG: to_long,
    DOUBLE: to_double,
    TEXT: to_text,
    DATE: to_date,
    TIME: to_time,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    return _PARSERS[data_type](text)


def parse_fields(schema: StructType) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that parses each string column to its type in ``schema``."""
    return {field.name: parse_as(col(field.name), field.dataType) for field in schema}


def type_step(text: Column) -> Column:
    """Return the `TYPE_WIDENING_ORDER` index of the narrowest type that fits, or null if blank."""
    number = text.try_cast(LONG)
    integer_index = when(number.between(-(2**31), 2**31 - 1), 0).when(
        number.isNotNull(), 1
    )
    return (
        when(text.rlike(_INTEGER), integer_index.otherwise(2))
        .when(text.rlike(_DECIMAL), 2)
        .when(trim(text) != "", 3)
    )


def calendar_date(yyyymmdd: Column) -> Column:
    """Convert an eight-digit yyyyMMdd integer to a date, or null if it is not a valid date."""
    year = floor(yyyymmdd / 10_000)
    month = floor(yyyymmdd / 100) % 100
    day = yyyymmdd % 100
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(year.between(1000, 9999), midnight.cast(DATE))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, treating stray quotes as literal characters.

    Unlike ``from_csv``, this handles any number of fields. Most lines have no quotes and use
    a plain split, which is much faster.
    """

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), inner).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    unquoted_fields = transform(raw_fields, unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))
