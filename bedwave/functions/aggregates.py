"""Aggregates that handle null, NaN or empty input differently from Spark's built-ins."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum over the rows that match ``where``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def widen_micros(micros: Column | str) -> Column:
    """Cast microseconds to ``decimal(38, 0)`` so that sums do not overflow."""
    return (F.col(micros) if isinstance(micros, str) else micros).cast("decimal(38, 0)")


def partial_sum_us(duration_us: Column | str, where: Column | None = None) -> Column:
    """Sum microseconds like :func:`sum_or_zero`, as an exact decimal for further aggregation."""
    return sum_or_zero(widen_micros(duration_us), where)


def try_sum_us(duration_us: Column | str, where: Column | None = None) -> Column:
    """Sum microseconds like :func:`sum_or_zero`, returning null (unknown) on 64-bit overflow.

    A few thousand messages from one monitor whose clock was never set are enough to overflow.
    """
    return partial_sum_us(duration_us, where).try_cast("bigint")


def sum_of_totals(
    col_name: str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum :func:`try_sum_us` results, returning null if any is null or the sum overflows."""
    subtotal = F.when(
        F.lit(True) if where is None else where, F.col(col_name)
    ).otherwise(0)
    n_nulls = F.count_if(subtotal.isNull())
    total = F.sum(widen_micros(subtotal))
    if over is not None:
        n_nulls = n_nulls.over(over)
        total = total.over(over)
    return F.when(n_nulls == 0, F.coalesce(total, F.lit(0)).try_cast("bigint"))


def collect_sorted_set(col_name: str) -> Column:
    """Collect the distinct values in ascending order. Null is included and sorts first."""
    return F.sort_array(F.collect_set(F.struct(col_name))[col_name])


def union_sorted_sets(col_name: str) -> Column:
    """Return the sorted union of arrays produced by :func:`collect_sorted_set`."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name))))


def max_ignore_nan(col_name: str) -> Column:
    """Return the maximum, ignoring NaN unless every non-null value is NaN."""
    return F.coalesce(
        F.max(F.when(~F.isnan(col_name), F.col(col_name))), F.max(col_name)
    )
