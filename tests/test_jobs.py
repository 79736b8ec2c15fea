"""Tests for jobs that write tables: restart recovery, idempotency and outputs."""

import logging
from functools import partial

import pytest
from pyspark.sql import functions as F

from bedwave.domain import Lead
from bedwave.operators.cohort import first_recording, nth_last_recording
from bedwave.operators.traces import get_keyed_recordings
from bedwave.plans import scan as scan_jobs
from bedwave.plans.batches import upsert_runs, write_deduplicated
from bedwave.plans.quarantine import quarantine
from bedwave.plans.study import Study, refresh_study
from bedwave.plans.traces import (
    NUM_SERIES_BUCKETS,
    export_encounter_traces,
    select_cohort_traces,
    read_encounter_trace,
    write_traces,
)
from bedwave.queries import batches_sql, scan, scan_sql
from bedwave.schemas import MESSAGES, STORED_SUMMARIES
from bedwave.sources.cohort import read_cohort
from bedwave.sources.store import Batch, BatchStore
from bedwave.sources.summaries import read_errors, read_summary
from bedwave.sources.tables import load, table_path
from tests.support import (
    assert_rows,
    assert_same_table,
    make_df,
    message,
    make_messages_df,
    collect_sorted_rows,
    run_sql,
    make_summary_row,
)


def test_interrupted_scan_resumes_without_loss_or_duplicates(
    spark, untidy_dir, tmp_path, monkeypatch
):
    files = scan_jobs.list_scan_files(
        spark, scan.get_manifest_csv_path(spark, untidy_dir)
    )
    messages = load(spark, untidy_dir, "wave_messages")
    store = BatchStore(spark, str(tmp_path))
    original_write = Batch.write
    original_scan = scan_jobs.scan_files
    scanned_counts = []

    def write_until_interrupted(batch, table, df):
        if batch.number and table.name == "errors":
            raise KeyboardInterrupt
        return original_write(batch, table, df)

    def spy_scan_files(batch_files, *args):
        scanned_counts.append(batch_files.count())
        return original_scan(batch_files, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Batch, "write", write_until_interrupted)
        scan_jobs.scan_in_batches(files, store, 20, messages)
    assert scan_jobs.read_completed_files(store).count() == 20

    monkeypatch.setattr(scan_jobs, "scan_files", spy_scan_files)
    for _ in range(2):
        summary, errors = scan_jobs.scan_in_batches(files, store, 20, messages)
        assert scanned_counts == [files.count() - 20]
        assert_same_table(summary, run_sql(scan_sql.SCAN_EXPORTS, untidy_dir))
        assert_same_table(
            errors.drop("error_detail"), run_sql(scan_sql.SCAN_ERROR_CODES, untidy_dir)
        )


def test_retry_is_written_as_next_batch(spark, untidy_dir, tmp_path):
    outcomes = scan.retry_failed_files(spark, untidy_dir, str(tmp_path))
    summary = read_summary(spark, f"{tmp_path}/batch-8/summary")
    recovered = collect_sorted_rows(
        outcomes.filter("n_recordings > 0"), "file_path", "n_recordings"
    )
    assert recovered == collect_sorted_rows(summary.groupBy("file_path").count()) != []
    failed = collect_sorted_rows(
        outcomes.filter("outcome != 'recovered'"), "file_path", "outcome"
    )
    errors = read_errors(spark, f"{tmp_path}/batch-8/errors")
    assert failed == collect_sorted_rows(errors, "file_path", "error_code") != []


def test_upsert_is_order_independent_and_idempotent(spark, untidy_dir, tmp_path):
    runs = load(spark, untidy_dir, "stored_summaries")
    store = BatchStore(spark, str(tmp_path))
    for batch_ids in ([4], [5, 1], [2, 3, 4]):
        table = upsert_runs(store, runs.filter(F.col("batch_id").isin(batch_ids)))
    assert_same_table(table, run_sql(batches_sql.UPSERT_SUMMARIES, untidy_dir))


def test_deduplication_logs_removed_row_count(spark, tmp_path, caplog):
    duplicate = make_summary_row(channel_means=[float("nan"), None], start_time=None)
    df = make_df(
        spark,
        STORED_SUMMARIES,
        [duplicate, duplicate, duplicate | {"batch_id": 2}, make_summary_row()],
    )
    with caplog.at_level(logging.INFO, "bedwave"):
        write_deduplicated(
            write_deduplicated(df, f"{tmp_path}/once"), f"{tmp_path}/twice"
        )
    assert caplog.messages == ["removed 2 of 4 rows", "removed 0 of 2 rows"]


def test_refresh_is_idempotent(spark, untidy_dir, tmp_path):
    study = Study(
        folder=str(tmp_path),
        manifest=scan.get_manifest_csv_path(spark, untidy_dir),
        cohort='["E0", "E1"]',
        earlier_batches=(table_path(untidy_dir, "stored_summaries"),),
        messages=table_path(untidy_dir, "wave_messages"),
    )
    paths = (*study.batch, study.merged, study.report, study.cohort_rows)
    refresh_study(spark, study, ["scan"])
    assert [entry.name for entry in tmp_path.iterdir()] == ["batch"]
    refresh_study(spark, study, ["cohort", "report", "merge"])
    snapshots = [collect_sorted_rows(spark.read.parquet(path)) for path in paths]
    refresh_study(spark, study)
    for path, rows in zip(paths, snapshots):
        assert rows
        assert_rows(spark.read.parquet(path), rows)


def test_refresh_refuses_to_overwrite_earlier_batch(spark, tmp_path):
    study = Study(
        str(tmp_path), "sheet.csv", "[]", earlier_batches=(f"{tmp_path}/batch/summary",)
    )
    with pytest.raises(ValueError, match="would damage"):
        refresh_study(spark, study)


def test_each_message_is_either_clean_or_quarantined(spark, untidy_dir, tmp_path):
    messages = load(spark, untidy_dir, "wave_messages")
    clean, rejected = quarantine(messages, str(tmp_path))
    assert_same_table(clean.union(rejected.select(*MESSAGES)), messages)
    assert spark.read.parquet(f"{tmp_path}/status=clean").count() == clean.count() > 0


def test_trace_recording_and_lead_are_configurable(spark, tmp_path):
    bursts = [
        message("1,2", start=0, file_path="first"),
        message("3", start=1, file_path="first", channel_id="5"),
        message("4.5", start=10, file_path="second", data_type="int"),
        message("5", start=11, file_path="second", channel_id="5"),
        message("6", start=20, file_path="third"),
    ]
    messages = make_messages_df(spark, bursts)
    recordings = get_keyed_recordings(messages)
    cohort = read_cohort(spark, '["A"]')

    def export(**options):
        selected = select_cohort_traces(
            recordings, cohort, messages=messages, **options
        )
        return write_traces(selected, str(tmp_path))

    assert_rows(
        export(pick=first_recording).samples,
        [("A", "first", 0, 1), ("A", "first", 1, 2)],
    )
    assert_rows(
        export(pick=partial(nth_last_recording, n=1)).samples, [("A", "third", 0, 6)]
    )
    assert_rows(export(lead=Lead("51920", "5")).samples, [("A", "second", 0, 5)])

    # The second file is valid because its recording has mixed data types, but the selected lead
    # on its own fails to parse as int.
    samples, errors = export()
    assert samples.isEmpty()
    assert_rows(errors, [("second", "bad_sample")], "file_path", "error_code")


def test_encounter_lookup_reads_single_file(spark, tmp_path):
    encounters = ["", " 07", "A/B=é"]
    messages = make_messages_df(
        spark, (message(str(n), csn=csn) for n, csn in enumerate(encounters))
    )
    export_encounter_traces(messages, messages.select("csn"), str(tmp_path))
    for value, csn in enumerate(encounters):
        series = read_encounter_trace(spark, str(tmp_path), csn)
        assert len(series.inputFiles()) == 1
        assert_rows(series, [(csn, 0, value)], "csn", "sample_index", "sample_value")
    assert read_encounter_trace(spark, str(tmp_path), "unknown").isEmpty()


def test_encounter_partition_count_is_bounded(spark, tmp_path):
    messages = make_messages_df(
        spark, (message(str(n), csn=str(n)) for n in range(300))
    )
    export_encounter_traces(messages, messages.select("csn"), str(tmp_path))
    assert len(list(tmp_path.glob("*=*"))) <= NUM_SERIES_BUCKETS
    assert_rows(
        read_encounter_trace(spark, str(tmp_path), "42"), [(42,)], "sample_value"
    )
