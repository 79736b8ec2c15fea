"""Helpers for sizing partitions and tuning parallelism."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from bedwave.sources.storage import get_input_bytes, estimate_row_groups

# Rows expand to at least ten times their on-disk size in a sort, so limit the input per task.
BYTES_PER_TASK = 8 * 1024 * 1024


def num_partitions_by_size(df: DataFrame) -> int:
    """Return the on-disk input size divided by ``BYTES_PER_TASK``, rounded up."""
    return -(-get_input_bytes(df) // BYTES_PER_TASK)


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured shuffle partition count, raised to fit the cores or input size."""
    spark = df.sparkSession
    configured = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = configured or spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(configured),
        spark.sparkContext.defaultParallelism,
        num_partitions_by_size(df),
    )


def is_large(df: DataFrame) -> bool:
    """Check whether the input is too large for one task per core.

    Sorting such input needs :func:`num_shuffle_partitions`. By default, Spark coalesces
    partitions by their compressed size, down to one per core.
    """
    return num_partitions_by_size(df) > df.sparkSession.sparkContext.defaultParallelism


def ensure_min_parallelism(table: DataFrame, key: str) -> DataFrame:
    """Repartition a freshly read table by ``key`` if it has fewer partitions than there are cores.

    This is only worthwhile before work that costs far more per byte than a shuffle.
    """
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(n_cores, key)
        if table.rdd.getNumPartitions() < n_cores
        else table
    )


def _num_input_partitions(table: DataFrame) -> int:
    # A DataFrame caches its input splits, so create a new one to pick up the current config.
    return table.select("*").rdd.getNumPartitions()


@contextmanager
def finer_tasks(table: DataFrame, times: int) -> Iterator[None]:
    """Temporarily multiply the table's input and shuffle partition counts by ``times``."""
    conf = table.sparkSession.conf
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    defaults = {
        f"{coalesce_prefix}.initialPartitionNum": conf.get(
            "spark.sql.shuffle.partitions"
        ),
        f"{coalesce_prefix}.minPartitionNum": n_cores,
    }
    base_counts = {
        name: int(conf.get(name, None) or default) for name, default in defaults.items()
    }
    base_counts["spark.sql.files.minPartitionNum"] = _num_input_partitions(table)
    original_conf = {name: conf.get(name, None) for name in base_counts}
    try:
        for name, n_partitions in base_counts.items():
            conf.set(name, times * n_partitions)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def max_split_factor(table: DataFrame) -> int:
    """Return the largest effective ``times`` for :func:`finer_tasks`; row groups can't be split."""
    n_row_groups = estimate_row_groups(table)
    n_partitions = _num_input_partitions(table) if n_row_groups else 0
    if not 0 < 2 * n_partitions <= n_row_groups:
        return 1
    with finer_tasks(table, n_row_groups // n_partitions):
        return min(n_row_groups, _num_input_partitions(table)) // n_partitions or 1
