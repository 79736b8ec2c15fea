"""Clustering keys for sorting stored tables, so small batches can skip unrelated data.

A locality is a non-null integer clustering key shared by rows that are usually read together.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedwave.functions.paths import file_date

Locality = Callable[[], Column]

_BUCKETS_PER_DAY = 64


def by_encounter() -> Column:
    """Cluster by a hash of ``csn``."""
    return F.xxhash64("csn")


def by_encounter_day() -> Column:
    """Cluster by the day starting at ``day_us``, with encounters hashed into buckets."""
    return F.col("day_us") + F.pmod(by_encounter(), F.lit(_BUCKETS_PER_DAY))


def by_file_date() -> Column:
    """Cluster by the date in ``file_path``, or by a hash of the path if it has no date."""
    return F.coalesce(
        F.unix_date(file_date(F.col("file_path"))), F.xxhash64("file_path")
    )
