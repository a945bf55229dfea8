"""Exact integer arithmetic for aligning positions and timestamps to fixed intervals."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_micros,
    try_multiply,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def floor_to(value: Column, step: int) -> Column:
    """Round the value down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round the value up to the nearest multiple of ``step``."""
    return value + pmod(-value, lit(step))


def integer_divide(value: Column, divisor: int) -> Column:
    """Divide and truncate towards zero, avoiding the cast to double that ``/`` performs."""
    return call_function("div", value, lit(divisor))


def from_epoch_millis(millis: Column) -> Column:
    """Convert external epoch milliseconds to a timestamp. Overflow returns null instead of failing the query."""
    return timestamp_micros(try_multiply(millis, lit(1000)))
