"""Parse string columns into typed values.

Spark's casts are too permissive for exports (they accept ``2025-1-1``, ``1d`` and ``Infinity``), so
strings are validated against a regex first. Malformed input returns null, or raises in strict mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

# Common null markers in CSV exports. Note that "NA" is also Namibia's country code.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Timestamp output format, with microsecond precision and UTC offset.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"([T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)
_MINUTE_PRECISION_PATTERN = r"\A *\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?![:\d])"


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~text.isin(*tokens), text)


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    text = F.trim(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional decimal point and exponent."""
    text = F.trim(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_timestamp(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 date with an optional time and offset, truncated to microseconds.

    Formats may vary by row. The offset defaults to UTC and the time to midnight. ``other_formats``
    are fallback Spark datetime patterns for non-ISO values and must not include an offset.
    """
    text = F.trim(text)
    length = F.octet_length(text)
    offset = F.substring(text, -6, 6)

    def parse_utc(naive_timestamp: Column) -> Column:
        return F.concat(naive_timestamp, F.lit("Z")).try_cast("timestamp")

    offset_adjusted = parse_utc(F.left(text, length - 6)) - offset.try_cast(
        "interval hour to minute"
    )
    fallbacks = [
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X"))
        for pattern in other_formats
    ]
    return (
        F.when(~text.rlike(_TIMESTAMP_PATTERN), F.coalesce(*fallbacks, F.lit(None)))
        .when(
            length == len("YYYY-MM-DD"), parse_utc(F.concat(text, F.lit("T00:00:00")))
        )
        .when(F.substring(text, -6, 1).isin("+", "-"), offset_adjusted)
        .otherwise(parse_utc(F.replace(text, F.lit("Z"))))
    )


def is_unparseable(text: Column, value: Column) -> Column:
    """Return true if the input is non-null but the parsed value is null."""
    return text.isNotNull() & value.isNull()


def add_missing_seconds(text: Column) -> Column:
    """Add ``:00`` seconds to a minute-precision ISO 8601 timestamp, e.g. ``2025-01-01T10:30Z``."""
    return F.regexp_replace(text, _MINUTE_PRECISION_PATTERN, "$0:00")


def parse_as(
    text: Column,
    data_type: DataType,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> Column:
    """Parse a string column as ``data_type``. With ``strict``, malformed input fails the job."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        value = parse_integer(text, data_type)
    elif isinstance(data_type, DoubleType):
        value = parse_decimal(text)
    elif isinstance(data_type, TimestampType):
        value = parse_timestamp(text, time_formats)
    else:
        value = text.try_cast(data_type)
    if not strict:
        return value
    error_message = F.format_string(
        f"Cannot read '%s' as {data_type.simpleString()}", text
    )
    return F.when(text.isNotNull(), F.coalesce(value, F.raise_error(error_message)))
