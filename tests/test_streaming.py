"""Tests for the state streaming jobs persist after each delivery, restarting the job each time."""

import os
import time
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bedwave.schemas import MESSAGES, STORED_SUMMARIES
from bedwave.sources.cohort import read_cohort
from bedwave.sources.storage import Location, materialize
from bedwave.sources.store import BatchStore
from bedwave.streaming.exports import (
    InboxScan,
    LiveCohortTotals,
    LiveScan,
    MessageIngest,
)
from bedwave.streaming.jobs import read_parquet_stream, watch_exports
from bedwave.streaming.patients import PerfusionMinutes, PressureAlerts
from bedwave.streaming.wards import BedBoard, MonitoringSessions
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    make_export_table,
    message,
    make_messages_df,
    to_parquet_bytes,
    make_summary_row,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a landing file, runs a job and returns its result."""
    landing_dir = tmp_path / "landing"
    delivered_rows = []
    landing_dir.mkdir()

    def write_and_run(job, rows, schema=MESSAGES, n_streams=1):
        if rows:
            rows = [
                {"row_index": len(delivered_rows) + n, **row}
                for n, row in enumerate(rows)
            ]
            pq.write_table(
                make_arrow_table(schema, rows),
                landing_dir / f"{len(delivered_rows)}.parquet",
            )
            delivered_rows.extend(rows)
        streams = [
            read_parquet_stream(spark, schema, str(landing_dir))
            for _ in range(n_streams)
        ]
        job.start(*streams).awaitTermination()
        return job.result()

    return write_and_run


def backdate_file(path) -> None:
    a_month_ago = time.time() - 30 * SECONDS_PER_DAY
    os.utime(path, (a_month_ago, a_month_ago))


def test_late_file_with_old_mtime_is_counted_once(spark, tmp_path, deliver):
    job = BedBoard(spark, f"{tmp_path}/job")
    late_path = tmp_path / "landing" / "late.parquet"
    deliver(job, [message()])
    pq.write_table(make_arrow_table(MESSAGES, [message(row_index=9)]), late_path)
    backdate_file(late_path)
    for _ in range(2):
        assert_rows(deliver(job, []), [(2,)], "n_messages")


def test_reports_outcomes_for_backdated_and_empty_exports(spark, tmp_path):
    job = InboxScan(spark, f"{tmp_path}/job")
    landing_dir = tmp_path / "a+b é 5%"
    expected = []
    landing_dir.mkdir()
    export_bytes = to_parquet_bytes(make_export_table([message()]))
    for name, content in (("new", export_bytes), ("old", export_bytes), ("empty", b"")):
        (path := landing_dir / f"{name}.parquet").write_bytes(content)
        if name == "old":
            backdate_file(path)
        job.start(watch_exports(spark, str(landing_dir))).awaitTermination()
        expected.append((str(path), "summarized" if content else "unreadable"))
    assert_rows(job.result(), expected, "file_path", "outcome")


def test_drops_only_exact_duplicates(spark, tmp_path, deliver):
    job = MessageIngest(spark, f"{tmp_path}/job")
    originals = [message("1,2"), message(start=None, bed=None, room_bed="")]
    assert deliver(job, originals * 2).count() == 2
    near_duplicates = [
        message("1, 2"),
        message("1,2", start=0.000001),
        message("1,2", file_path="other"),
        message(start=None, bed="", room_bed=None),
    ]
    assert deliver(job, originals + near_duplicates).count() == 6


def test_new_messages_update_recording_verdict_and_errors(spark, tmp_path, deliver):
    job = LiveScan(spark, f"{tmp_path}/job")
    steps = [
        (message("10", data_type="int"), [(1, "pass", 1_000_000)], []),
        (message("50", data_type="int"), [(2, "mean_crit_unmet", 0)], []),
        (message("1.5", data_type="int"), [], ["bad_sample"]),
        (message("2", data_type="float"), [(4, "pass", 4_000_000)], []),
    ]
    for new_message, expected, error_codes in steps:
        assert_rows(
            deliver(job, [new_message]),
            expected,
            "n_messages",
            "verdict",
            "icp_time_us",
        )
        assert_rows(job.faulty_files(), zip(error_codes), "error_code")


def test_mean_at_range_boundary_is_valid_across_batches(spark, tmp_path, deliver):
    job = LiveScan(spark, f"{tmp_path}/job")
    orders = list(permutations([22.4, 23.8, 23.6, 30.2]))
    for batch_slice in (slice(3), slice(3, 4)):
        rows = [
            message(str(x), file_path=str(order))
            for order in orders
            for x in order[batch_slice]
        ]
        summary_df = deliver(job, rows)
    assert_rows(summary_df, [("pass", 4_000_000)] * 24, "verdict", "icp_time_us")


def test_rescan_reassigns_recording_to_another_encounter(spark, tmp_path, deliver):
    job = LiveCohortTotals(spark, f"{tmp_path}/job", read_cohort(spark, '["A", "B"]'))
    for batch_id, csn, expected_csn in ((2, "A", "A"), (3, "B", "B"), (1, "A", "B")):
        totals_df = deliver(
            job, [make_summary_row(batch_id=batch_id, csn=[csn])] * 2, STORED_SUMMARIES
        )
        assert_rows(totals_df, [(expected_csn, 1, 1, 5_000_000, at(10))])


def test_late_message_merges_two_sessions(spark, tmp_path, deliver):
    job = MonitoringSessions(spark, f"{tmp_path}/job")
    initial_sessions = [("A", at(start), at(start), 1) for start in (0, 120, 500)]
    assert_rows(
        deliver(job, [message(start=start) for start in (0, 120, 500)]),
        initial_sessions,
    )
    assert_rows(
        deliver(job, [message(start=60)]),
        [("A", at(0), at(120), 3), initial_sessions[2]],
    )


def test_late_readings_correct_an_alert(spark, tmp_path, deliver):
    job = PressureAlerts(spark, f"{tmp_path}/job")
    pressures = [10, 60, 26, 27, 21, 30]
    alerts_df = deliver(
        job, [message(str(pressure), start=n) for n, pressure in enumerate(pressures)]
    )
    assert_rows(alerts_df, [("A", at(3), None, 3, 30)])
    assert_rows(
        deliver(job, [message("20", start=900)]), [("A", at(3), at(900), 3, 30)]
    )

    # A duplicate whose file path sorts first supersedes the second high reading.
    assert_rows(deliver(job, [message("25", start=2, file_path="/A")]), [])


def test_perfusion_waits_for_lagging_stream(spark, tmp_path, deliver):
    job = PerfusionMinutes(spark, f"{tmp_path}/job")
    assert deliver(job, [message("10"), message("20", start=59)], n_streams=2).isEmpty()
    late_messages = [
        message("90", start=5, wave_id="40310", channel_id="1"),
        message("70"),
    ]
    assert_rows(
        deliver(job, late_messages, n_streams=2), [("A", at(0), 2, 1, 15, 90, 75)]
    )


def test_polling_job_results_are_readable_while_running(spark, tmp_path):
    job = BedBoard(spark, f"{tmp_path}/job")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = job.start(
        read_parquet_stream(spark, MESSAGES, str(landing_dir)), every="200 milliseconds"
    )
    try:
        for pressure in (10, 20):
            rows = [message(str(pressure), start=pressure, row_index=pressure)]
            pq.write_table(make_arrow_table(MESSAGES, rows), tmp_path / "next")
            (tmp_path / "next").rename(landing_dir / f"{pressure}.parquet")
            query.processAllAvailable()
            assert_rows(job.result(), [(pressure,)], "last_mean")
    finally:
        query.stop()


@pytest.mark.parametrize("is_published", [False, True])
def test_failure_during_commit_does_not_double_count(
    spark, tmp_path, deliver, is_published
):
    job = BedBoard(spark, f"{tmp_path}/job")
    original_make_marker = Location.make_marker
    deliver(job, [message("10", start=5)])

    def fail_on_commit(marker):
        if is_published:
            original_make_marker(marker)
        raise OSError("the job was stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "make_marker", fail_on_commit)
        deliver(job, [message("30", start=5)])
    bed_status_df = deliver(job, [message("12", start=1)])
    assert_rows(
        bed_status_df,
        [(at(5), 30, False, 3)],
        "last_time",
        "last_mean",
        "in_range",
        "n_messages",
    )


def run_micro_batch(job, prepared_df) -> None:
    """Run one micro-batch without the overhead of starting a streaming query."""
    with job.store.new_batch() as batch:
        job.apply(prepared_df, batch)


@pytest.fixture
def reads(monkeypatch) -> list[tuple[int, int]]:
    """Record the file and row counts for each read of the stored message means."""
    original_current = BatchStore.current
    read_stats = []

    def current_spy(store, table, *args):
        df = original_current(store, table, *args)
        if table.name == "means":
            read_stats.append((len(df.inputFiles()), df.count()))
        return df

    monkeypatch.setattr(BatchStore, "current", current_spy)
    return read_stats


def test_batch_reads_stay_bounded_as_history_grows(spark, tmp_path, reads):
    job = PerfusionMinutes(spark, str(tmp_path))
    rows = [message("20", start=30, file_path="38")]
    for day in range(41):
        rows.append(message("10", day * SECONDS_PER_DAY, file_path=str(day)))
        rows.append(
            rows[-1] | {"sample_data": "90", "wave_id": "40310", "channel_id": "1"}
        )
    means_df = materialize(
        job.prepare(*[make_messages_df(spark, rows)] * 2).coalesce(1)
    )
    for day in range(41):
        run_micro_batch(job, means_df.filter(f"file_path = '{day}'"))
    n_files, n_rows = zip(*reads)
    assert n_rows == (*[2] * 38, 5, 2, 2) and max(n_files[8:]) <= max(n_files[:8]) + 4
    assert_rows(job.result(), [(75,), *[(80,)] * 40], "perfusion")


def test_very_late_reading_recomputes_alerts_only_for_affected_range(
    spark, tmp_path, reads
):
    job = PressureAlerts(spark, str(tmp_path))
    pressures = {
        day * SECONDS_PER_DAY + n: pressure
        for day in range(30)
        for n, pressure in enumerate([10, 30, 30])
    }
    pressures |= {5 * SECONDS_PER_DAY: 22, 6 * SECONDS_PER_DAY: 22}
    batches = [
        pressures,
        {4 * SECONDS_PER_DAY + 9: 30, 29 * SECONDS_PER_DAY + 9: 40},
        {6 * SECONDS_PER_DAY + 0.5: 15},
    ]
    for batch in batches:
        rows = [message(str(pressure), start) for start, pressure in batch.items()]
        run_micro_batch(job, job.prepare(make_messages_df(spark, rows)))
    expected = [
        (at(4 * SECONDS_PER_DAY + 9), at(6 * SECONDS_PER_DAY + 0.5), 5),
        (at(29 * SECONDS_PER_DAY + 9), None, 1),
    ]
    assert_rows(job.result(), expected, "raised_at", "cleared_at", "n_readings")
    # The second batch reads days 3 to 7 and 28 to 29; the third reads days 4 to 6.
    assert [n_rows for _, n_rows in reads] == [90, 23, 14]
