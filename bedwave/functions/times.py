"""Timestamp arithmetic in integer microseconds.

Monitor timestamps have no time zone. ``timestamp_diff`` and ``date_trunc`` apply the session time
zone, which shifts timestamps that fall in a daylight-saving gap; interval arithmetic does not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def interval_micros(interval: str) -> Column:
    """Convert a day-time interval, given as a column name or SQL expression, to microseconds."""
    return F.expr(f"({interval}) div {_MICROSECOND}")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the signed difference ``end_col - start_col`` in microseconds.

    The result is null if either column is null or the difference overflows 64 bits.
    """
    return interval_micros(f"try_subtract(`{end_col}`, `{start_col}`)")


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return interval_micros(f"`{timestamp_col}` - {_EPOCH}")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + micros * F.expr(_MICROSECOND)


def floor_to(micros: Column, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``."""
    return micros - F.pmod(micros, F.lit(step))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def sample_offset(position: Column, n_samples: Column, span: Column) -> Column:
    """Return a sample's time offset within its message, assuming even spacing across the span.

    Dividing the span first avoids overflow for a long burst with erroneous timestamps.
    """
    steps = n_samples - 1
    offset = position * integer_divide(span, steps) + integer_divide(
        position * (span % steps), steps
    )
    return F.when(steps > 0, offset).otherwise(0)
