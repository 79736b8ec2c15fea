"""Row-wise operations on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum the elements in array order; null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean, or null if the array is empty or contains a null."""
    return F.try_divide(array_sum(values), F.array_size(values))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its size is even."""
    size = F.array_size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) / 2
        + F.get(values, F.shiftright(size, 1)) / 2
    )


def adjacent_differences(values: Column) -> Column:
    """Return each element minus the previous one. The array must not be empty."""
    length = F.array_size(values) - 1
    curr_values = F.slice(values, 2, length)
    prev_values = F.slice(values, 1, length)
    return F.zip_with(curr_values, prev_values, lambda curr, prev: curr - prev)


def members(values: Column | str) -> Column:
    """Return the distinct non-null elements."""
    return F.array_distinct(F.array_compact(values))
