"""Split files and encounters into fixed row or time blocks to limit the data per task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.functions.times import floor_to, integer_divide

# Row numbers are unique within a file, so a block of a file holds at most this many messages.
ROWS_PER_BLOCK = 131_072

CLOCK_BLOCK = "block_start_us"


def row_block_id() -> Column:
    """Return a message's block ID within its file. IDs increase with ``row_index``."""
    return integer_divide(F.col("row_index"), F.lit(ROWS_PER_BLOCK))


def explode_time_blocks(
    df: DataFrame, first_us: Column, last_us: Column, width: int
) -> DataFrame:
    """Replicate each row into every time block from ``first_us`` to ``last_us``.

    Pass the time range in which a row can affect other rows. A window partitioned by encounter
    and ``CLOCK_BLOCK`` then includes all neighbours of rows that satisfy :func:`is_primary_block`.
    """
    block_starts = F.sequence(
        floor_to(first_us, width), floor_to(last_us, width), F.lit(width)
    )
    return df.withColumn(CLOCK_BLOCK, F.explode(block_starts))


def is_primary_block(time_us: Column, width: int) -> Column:
    """Check whether this copy of the row is in the block that contains its timestamp."""
    return floor_to(time_us, width) == F.col(CLOCK_BLOCK)
