"""Tests that scan batches share passes over the message table but are committed individually."""

import pyarrow.parquet as pq
import pytest

from bedwave.distributed.tasks import finer_tasks, max_split_factor
from bedwave.plans import scan
from bedwave.schemas import MESSAGES
from bedwave.sources.store import Batch, BatchStore
from bedwave.sources.tables import read_parquet
from tests.support import (
    make_arrow_table,
    assert_rows,
    make_df,
    message,
    make_messages_df,
    add_row_index,
)

PATHS = list("abcdefg")
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture
def messages(spark, tmp_path):
    """Read eight part files as one partition. Each has a message for every path except the last."""
    table_dir = tmp_path / "messages [50%]"
    table_dir.mkdir()
    for part in range(8):
        # The malformed sample text is synthetic test data.
        rows = [
            message("x" if path == "c" else "10", part, file_path=path, row_index=part)
            for path in PATHS[:-1]
        ]
        pq.write_table(make_arrow_table(MESSAGES, rows), table_dir / f"{part}.parquet")
    spark.conf.set(MIN_PARTITIONS_KEY, 1)
    yield read_parquet(spark, MESSAGES, str(table_dir))
    spark.conf.unset(MIN_PARTITIONS_KEY)


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, f"{tmp_path}/store")


@pytest.fixture
def passes(store, monkeypatch):
    """Record the committed batch, file and input partition counts at the start of each pass."""
    original_scan_files = scan.scan_files
    pass_stats = []

    def scan_files_spy(files, messages, rules):
        pass_stats.append(
            (store.count(), files.count(), messages.select("*").rdd.getNumPartitions())
        )
        return original_scan_files(files, messages, rules)

    monkeypatch.setattr(scan, "scan_files", scan_files_spy)
    return pass_stats


def listed(spark, paths):
    return make_df(
        spark, {"file_path": "string"}, [{"file_path": path} for path in paths]
    )


def test_seven_batches_run_in_three_passes_with_scaled_parallelism(
    spark, messages, store, passes
):
    summary_df, errors_df = scan.scan_in_batches(
        listed(spark, PATHS), store, 1, messages
    )
    assert passes == [(0, 1, 1), (1, 2, 2), (3, 4, 4)] and store.count() == 7
    assert_rows(
        summary_df, [(path, 8_000_000) for path in "abdef"], "file_path", "icp_time_us"
    )
    assert_rows(
        errors_df,
        [("c", "bad_sample"), ("g", "missing_file")],
        "file_path",
        "error_code",
    )


def test_interrupted_pass_preserves_committed_batches(
    spark, messages, store, passes, monkeypatch
):
    files_df = listed(spark, "abd")
    original_write = Batch.write

    def write_or_interrupt(batch, table, rows):
        if batch.number == 2 and table.name == "errors":
            raise KeyboardInterrupt
        return original_write(batch, table, rows)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Batch, "write", write_or_interrupt)
        scan.scan_in_batches(files_df, store, 1, messages)
    assert_rows(scan.read_scan(store).summary, [("a",), ("b",)], "file_path")

    summary_df, _ = scan.scan_in_batches(files_df, store, 1, messages)
    assert passes[-1] == (2, 1, 1)
    assert_rows(summary_df, [("a",), ("b",), ("d",)], "file_path")


def test_null_empty_and_duplicate_paths_yield_one_row_per_batch(spark, messages, store):
    files_df = listed(spark, [None, None, None, None, "", "a", "a", "b", "b"])
    summary_df, errors_df = scan.scan_in_batches(files_df, store, 3, messages)
    assert_rows(summary_df, [("a",), ("a",), ("b",)], "file_path")
    assert_rows(errors_df, [(None,), (None,), ("",)], "file_path")


def test_split_factor_is_capped_by_row_group_count(spark, messages, tmp_path):
    pq.write_table(
        make_arrow_table(MESSAGES, add_row_index([message()])), tmp_path / "one.parquet"
    )
    # The corrupt file is synthetic test data.
    (tmp_path / "damaged.parquet").write_text("no footer here")
    (tmp_path / "no_parts").mkdir()
    assert max_split_factor(messages) == 8
    for name in ("one.parquet", "damaged.parquet", "no_parts"):
        assert (
            max_split_factor(read_parquet(spark, MESSAGES, f"{tmp_path}/{name}")) == 1
        )
    assert max_split_factor(make_messages_df(spark, [message()])) == 1


def test_session_conf_is_restored_after_failed_pass(spark, messages):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), finer_tasks(messages, 2):
        raise OSError
    assert spark.conf.getAll == original_conf
