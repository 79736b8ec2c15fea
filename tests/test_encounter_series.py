"""Tests for exported encounter traces: row contents, in-file sort order and partition sizes."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bedwave.operators import traces
from bedwave.plans.traces import export_encounter_traces
from bedwave.queries.traces import cohort_encounter_traces
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    message,
    make_messages_df,
    add_row_index,
    settings,
    write_tables,
)


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_output_files_are_sorted_by_encounter_and_sample_index(spark, tmp_path, joins):
    reversed_messages = (message("1,2,3", -n, csn=str(n % 100)) for n in range(1000))
    messages_df = make_messages_df(spark, reversed_messages)
    with settings(spark, joins):
        export_encounter_traces(messages_df, messages_df.select("csn"), str(tmp_path))
    tables = map(pq.read_table, tmp_path.glob("bucket=*/part-*"))
    rows_per_file = [
        [(row["csn"], row["sample_index"]) for row in table.to_pylist()]
        for table in tables
    ]
    assert sum(map(len, rows_per_file)) == 3000
    assert all(rows == sorted(rows) for rows in rows_per_file)


def test_long_encounter_is_split_across_partitions_in_one_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(traces, "SAMPLES_PER_TASK", 200)
    messages_df = make_messages_df(
        spark, (message(f"{2 * n},{2 * n + 1}", n) for n in range(4000))
    )
    with settings(spark, NO_BROADCAST_CONF):
        traces_df = traces.build_encounter_traces(messages_df)
        traces_df.explain("formatted")
        partition_sizes_df = (
            traces_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] <= 400
        assert_rows(
            traces_df, [(n, n) for n in range(8000)], "sample_index", "sample_value"
        )
    assert (
        len(re.findall(r"\) Exchange\nInput .*sample_data#", capsys.readouterr().out))
        == 1
    )


def test_drops_unusable_messages_and_preserves_exact_duplicates(spark, tmp_path):
    # The malformed sample strings are synthetic.
    messages = add_row_index(
        [
            message("3,4", 5),
            message("1,2", 0),
            message("9", 0),
            message(None, 1),
            message("", 2),
            message("9,x", 3),
            message("9", None),
            message("9", 4, csn=None),
            message("5", 0, csn=""),
        ]
    )
    cohort = [{"csn": csn} for csn in ("A", "A", "", None, "absent")]
    data_dir = write_tables(
        tmp_path, wave_messages=messages + messages[:1], cohort_encounters=cohort
    )
    expected = [("", 0, 5), ("A", 0, 1), ("A", 1, 2), *[("A", 2, 3), ("A", 3, 4)] * 2]
    traces_df = cohort_encounter_traces(spark, data_dir)
    assert_rows(traces_df, expected, "csn", "sample_index", "sample_value")


def test_empty_input_returns_no_traces(spark, empty_dir):
    assert cohort_encounter_traces(spark, empty_dir).isEmpty()
