"""Data skew tests: a hot key's rows are spread across partitions even without broadcast joins."""

import pytest
from pyspark.sql import functions as F

from bedwave.operators.batches import resolve_paths
from bedwave.operators.cohort import link_encounters
from bedwave.plans import scan
from bedwave.sources.store import BatchStore
from tests.support import (
    NO_BROADCAST_CONF,
    as_if_large,
    assert_rows,
    make_messages_df,
    settings,
)

N_ROWS = 4000


@pytest.fixture(autouse=True)
def no_broadcasts(spark, many_slices):
    with as_if_large(spark), settings(spark, NO_BROADCAST_CONF):
        yield


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_large_encounter_group_does_not_cause_skew(spark):
    recordings = spark.range(N_ROWS).selectExpr(
        "string(id) AS file_path", "array('', string(id)) AS csn"
    )
    linked = link_encounters(recordings)
    assert_rows(linked.drop("csn").distinct(), [("", N_ROWS + 1, N_ROWS)])
    assert max_partition_fraction(linked) < 0.25


def test_repeated_file_name_does_not_cause_skew(spark):
    stored_paths = spark.range(N_ROWS).selectExpr(
        "id AS batch_id", "'w.parquet' AS file_path"
    )
    full_paths = spark.range(N_ROWS).selectExpr(
        "'/' || id || '/w.parquet' AS file_path"
    )
    resolved = resolve_paths(stored_paths, full_paths)
    assert_rows(resolved, [("/0/w.parquet", N_ROWS)] * N_ROWS, "file_path", "n_matches")
    assert max_partition_fraction(resolved) < 0.25


def test_file_batch_is_spread_across_partitions(spark, tmp_path, monkeypatch):
    original_scan, max_fractions = scan.scan_files, []

    def spy_scan_files(files, *args):
        max_fractions.append(max_partition_fraction(files))
        return original_scan(files, *args)

    monkeypatch.setattr(scan, "scan_files", spy_scan_files)
    files = spark.range(N_ROWS).selectExpr("string(id) AS file_path")
    store = BatchStore(spark, str(tmp_path))
    _, errors = scan.scan_in_batches(
        files, store, N_ROWS // 2, make_messages_df(spark, [])
    )
    assert errors.count() == N_ROWS
    assert len(max_fractions) == 2 and max(max_fractions) < 0.4
