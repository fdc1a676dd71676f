"""Strict parsers for trimmed text. Invalid input becomes null, regardless of the session's ANSI mode or time zone.

Values are validated with a regex before casting, because Spark's casts are too lenient and are slow on invalid input.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_replace,
    str_to_map,
    substring_index,
    when,
)

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ISO_LOCAL_TIMESTAMP = rf"{_DATE}[ T]{_TIME}(?:\.\d{{1,6}})?"
_JAVASCRIPT_TIMESTAMP = rf"(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:{'|'.join(_MONTHS)}) \d\d {_YEAR} {_TIME} GMT[+-]\d{{4}}"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts `12.0`, which some tools write for nullable integer columns, but not `12.5`."""
    return when(
        _matches_fully(text, r"[+-]?\d++(?:\.0*+)?"), substring_index(text, ".", 1)
    ).try_cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = when(
        _matches_fully(text, r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"), text
    ).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, ignoring case."""
    return when(_matches_fully(text, "(?i)true|false"), text.try_cast("boolean"))


def strip_parenthesized_text(text: Column | str) -> Column:
    """Remove each span from `(` to the next `)`. Text from an unclosed `(` onward is kept without being rescanned."""
    return regexp_replace(text, r"(?s)\([^)]*+\)|(\(.*)", "$1")


def parse_instant(text: Column) -> Column:
    """Parse an ISO date or timestamp, or a JavaScript timestamp such as `Tue Mar 05 2024 10:00:00 GMT-0500`.

    Values without an offset are treated as UTC. Each format is normalized to ISO with an explicit offset, so a
    single cast handles calendar validation.
    """
    month_numbers = str_to_map(
        lit(",".join(f"{name}:{number}" for number, name in enumerate(_MONTHS, 1)))
    )
    iso_date = concat_ws(
        "-", text.substr(12, 4), month_numbers[text.substr(5, 3)], text.substr(9, 2)
    )
    offset = concat_ws(":", text.substr(29, 3), text.substr(32, 2))
    return (
        when(
            _matches_fully(text, _JAVASCRIPT_TIMESTAMP),
            concat(iso_date, lit("T"), text.substr(17, 8), offset),
        )
        .when(_matches_fully(text, _ISO_LOCAL_TIMESTAMP), concat(text, lit("Z")))
        .when(_matches_fully(text, rf"{_ISO_LOCAL_TIMESTAMP}(?:Z|[+-]\d\d:\d\d)"), text)
        .when(_matches_fully(text, _DATE), concat(text, lit("T00:00:00Z")))
        .try_cast("timestamp_ltz")
    )
