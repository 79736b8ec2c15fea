"""Tests that sort parallelism scales with input size, even with a low shuffle partition setting."""

import pytest
from pyspark.sql import functions as F

from bedwave.distributed import tasks
from bedwave.distributed.ordering import SLICE_COL, with_running_aggregates
from bedwave.queries.catalog import QUERIES
from bedwave.sources.storage import materialize
from bedwave.sources.tables import load
from tests.support import assert_rows, at, message, add_row_index, write_tables

N_MESSAGES = 4000
N_TASKS = 100


@pytest.fixture
def large_dir(tmp_path, monkeypatch) -> str:
    """Write one long encounter and lower the task size so the table needs ``N_TASKS`` tasks."""
    messages = add_row_index(
        message(f"{second},{second + 1}", second, room_bed=f"R{second // 1000 % 2}")
        for second in range(N_MESSAGES)
    )
    data_dir = write_tables(tmp_path, wave_messages=messages)
    size_bytes = (tmp_path / "wave_messages.parquet").stat().st_size
    monkeypatch.setattr(tasks, "BYTES_PER_TASK", size_bytes // N_TASKS)
    return data_dir


def max_group_size(df, key) -> int:
    return (
        df.select(key.alias("key"))
        .groupBy("key")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_resampling_large_input_uses_many_partitions(spark, large_dir):
    grid_df = QUERIES["resample_icp_trace"](spark, large_dir)
    assert grid_df.rdd.getNumPartitions() >= N_TASKS
    expected = [(at(step / 4), step / 4) for step in range(4 * N_MESSAGES + 1)]
    assert_rows(grid_df, expected, "grid_time", "sample_value")


@pytest.mark.parametrize("is_materialized", [False, True])
def test_slice_and_partition_sizes_stay_bounded_for_large_input(
    spark, large_dir, is_materialized
):
    messages_df = load(spark, large_dir, "wave_messages")
    messages_df = materialize(messages_df) if is_materialized else messages_df
    counts_df = with_running_aggregates(
        messages_df, ["csn"], ["neuron_time"], sums={"n_before": F.lit(1)}
    )
    counts_df = materialize(counts_df)
    assert max_group_size(counts_df, F.col(SLICE_COL)) <= 3 * N_MESSAGES / N_TASKS
    assert max_group_size(counts_df, F.spark_partition_id()) <= 3 * N_MESSAGES / N_TASKS
    assert_rows(
        counts_df, [(at(n), n) for n in range(N_MESSAGES)], "neuron_time", "n_before"
    )


def test_bed_stays_are_not_split_at_slice_boundaries(spark, large_dir):
    stays_df = QUERIES["encounter_bed_stays"](spark, large_dir)
    expected = [
        (n + 1, f"R{n % 2}", at(1000 * n), at(1000 * n + 999), 1000) for n in range(4)
    ]
    assert_rows(
        stays_df,
        expected,
        "stay_no",
        "room_bed",
        "first_time",
        "last_time",
        "n_messages",
    )
