"""Tests for safe table overwrites, legacy schema compatibility and the batch store."""

from datetime import UTC, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bedwave.plans.batches import merge_errors, merge_summaries
from bedwave.schemas import SUMMARY
from bedwave.sources import store as store_module
from bedwave.sources.cohort import read_cohort
from bedwave.sources.storage import get_shared_dir
from bedwave.sources.store import BatchStore, Table
from bedwave.sources.summaries import LEGACY_SUMMARY_NAMES, read_summary
from bedwave.sources.tables import write_table
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_table,
    make_df,
    settings,
    make_summary_row,
)

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}
LOG = Table("log", KEY_VALUE_SCHEMA)
STATE = Table("state", KEY_VALUE_SCHEMA, keys=("key",))


def make_key_value_df(spark, *rows):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [dict(zip(KEY_VALUE_SCHEMA, row)) for row in rows]
    )


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_write_table_overwrites_unless_plan_reads_from_target(spark, tmp_path):
    target = str(tmp_path / "a+b [1] 5%" / "table")
    write_table(make_key_value_df(spark, ("old", 1)), target)
    stored_df = write_table(make_key_value_df(spark, ("new", 2)), target)
    for overlapping_path in (
        target,
        f"file://{target}/",
        f"{target}/../table",
        str(tmp_path),
    ):
        with pytest.raises(ValueError, match="would damage"):
            write_table(stored_df.distinct(), overlapping_path)
    assert_rows(write_table(stored_df, f"{target}2"), [("new", 2)])
    assert_rows(stored_df, [("new", 2)])


def test_write_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    (tmp_path / "notes.txt").write_text("keep me")
    assert (
        write_table(
            make_key_value_df(spark, ("a", 1)), f"{tmp_path}/unfinished"
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="not a table"):
        write_table(make_key_value_df(spark, ("a", 1)), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_merges_legacy_and_current_summary_files(spark, tmp_path):
    row = make_summary_row(csn=["7001"], bed=[None], channel_means=[float("nan")])
    current_table = make_arrow_table(SUMMARY, [row])
    legacy_values = {"csn": [7001], "icp_time_us": timedelta(seconds=5)}
    legacy_table = pa.Table.from_pylist(
        [row | legacy_values | {"end_time": row["end_time"].replace(tzinfo=UTC)}]
    )
    legacy_table = legacy_table.rename_columns(
        {new: old for new, (old,) in LEGACY_SUMMARY_NAMES.items()}
    )
    paths = [str(tmp_path / name) for name in ("current", "older")]
    pq.write_table(current_table, paths[0])
    pq.write_table(legacy_table, paths[1])
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        merged_df = merge_summaries(spark, [*paths, paths[0]], str(tmp_path / "merged"))
    assert_same_table(merged_df, make_arrow_table(SUMMARY, [row] * 3))
    with pytest.raises(ValueError, match="would damage"):
        merge_summaries(
            spark, [str(tmp_path / "merged")], str(tmp_path / "merged" / "inside")
        )


def test_rejects_summary_with_missing_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SUMMARY, [make_summary_row()]).drop_columns("room"),
        tmp_path / "short",
    )
    with pytest.raises(ValueError, match="lacks the column room"):
        read_summary(spark, str(tmp_path / "short"))


def test_rejects_batch_when_one_part_file_is_missing_columns(spark, tmp_path):
    full_table = make_arrow_table(SUMMARY, [make_summary_row()])
    pq.write_table(full_table, tmp_path / "part-0.parquet")
    pq.write_table(
        full_table.drop_columns(["verdict", "icp_time_us"]), tmp_path / "part-1.parquet"
    )
    with pytest.raises(ValueError, match="part-1.parquet lacks the column icp_time_us"):
        read_summary(spark, str(tmp_path))


def test_merges_legacy_error_files(spark, tmp_path):
    for name in ("err", "error"):
        pq.write_table(pa.table({"file": [name], name: ["lost"]}), tmp_path / name)
    merged_df = merge_errors(
        spark, [f"{tmp_path}/err", f"{tmp_path}/error"], f"{tmp_path}/all"
    )
    assert_rows(
        merged_df, [("err", "unreadable", "lost"), ("error", "unreadable", "lost")]
    )


def test_reads_cohort_from_json_list_or_table(spark, tmp_path):
    assert_rows(
        read_cohort(spark, ' ["A,B", 7001, " 07", null]'),
        zip(["A,B", "7001", " 07", None]),
    )
    assert read_cohort(spark, "[]").isEmpty()
    pq.write_table(pa.table({"csn": [7001]}), tmp_path / "cohort")
    assert_rows(read_cohort(spark, str(tmp_path / "cohort")), [("7001",)])
    with pytest.raises(ValueError, match="not an encounter id"):
        read_cohort(spark, "[7001.0]")


@pytest.mark.parametrize("merge_every", [2, 16])
def test_upserts_and_deletes_rows_by_key(spark, tmp_path, monkeypatch, merge_every):
    monkeypatch.setattr(store_module, "MERGE_EVERY", merge_every)
    store = BatchStore(spark, str(tmp_path))
    steps = [
        (
            [("a", 1), ("a", 2), ("b", 3), (None, 4)],
            [],
            [("a", 1), ("a", 2), ("b", 3), (None, 4)],
        ),
        ([("a", 5)], ["a", "b"], [("a", 5), (None, 4)]),
        ([("c", 6)], [None], [("a", 5), ("c", 6)]),
        ([("b", 7)], [], [("a", 5), ("b", 7), ("c", 6)]),
        ([], ["a"], [("b", 7), ("c", 6)]),
        ([], [], [("b", 7), ("c", 6)]),
    ]
    for rows, deleted_keys, expected in steps:
        with store.new_batch() as batch:
            assert_rows(
                batch.write(
                    STATE,
                    make_key_value_df(spark, *rows),
                    make_key_value_df(spark, *zip(deleted_keys)),
                ),
                rows,
            )
        assert_rows(store.read(STATE), expected)


def test_interrupted_batch_is_not_visible_to_readers(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), store.new_batch() as batch:
        batch.write(LOG, make_key_value_df(spark, ("half", 1)))
        raise KeyboardInterrupt
    assert store.read(LOG).isEmpty()
    with store.new_batch() as batch:
        batch.write(LOG, make_key_value_df(spark, ("whole", 2)))
    assert_rows(store.read(LOG), [("whole", 2)])


def test_detects_concurrent_writer(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="another job"
    ), store.new_batch(), store.new_batch():
        pass
    assert store.count() == 1
