"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), _MICROS_PER_DAY).cast("int")
    )
