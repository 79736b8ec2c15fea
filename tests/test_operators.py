"""Edge-case tests for operators, with hand-computed expected results."""

import math

import pytest

from bedwave.domain import ARTERIAL_LEAD, ICP_LEAD
from bedwave.functions.times import SECOND
from bedwave.operators import (
    acquisition,
    batches,
    beds,
    cohort,
    perfusion,
    pressure,
    quality,
    traces,
)
from bedwave.operators.messages import filter_numeric_messages, extract_readings
from bedwave.operators.reports import build_qualification_report
from bedwave.operators.statistics import compute_clipped_means
from bedwave.operators.summary import with_coverage
from bedwave.schemas import SUMMARY
from bedwave.sources.cohort import read_cohort
from tests.support import (
    assert_rows,
    at,
    make_df,
    message,
    make_messages_df,
    make_summary_row,
)

pytestmark = pytest.mark.usefixtures("many_slices")


def make_summary_df(spark, *rows):
    return make_df(spark, SUMMARY, list(rows))


def make_readings_df(spark, messages):
    return extract_readings(make_messages_df(spark, messages), ICP_LEAD, ARTERIAL_LEAD)


def test_duplicate_detection_is_null_and_nan_safe(spark):
    duplicate = make_summary_row(channel_means=[math.nan, None], end_time=None)
    unique = make_summary_row()
    summary = make_summary_df(spark, duplicate, duplicate, duplicate, unique)
    assert batches.dedup_rows(summary).count() == 2
    assert_rows(batches.find_duplicate_rows(summary), [(3,)] * 3, "n_copies")
    assert_rows(batches.count_duplicates(summary), [(4, 2, 1)])
    differences = batches.diff_summaries(summary, make_summary_df(spark, duplicate))
    assert_rows(
        differences, [("left", 2, False), ("left", 1, True)], *differences.columns[-3:]
    )


def test_path_resolution_requires_matching_basename(spark):
    full_paths = make_df(
        spark,
        {"file_path": "string"},
        [{"file_path": p} for p in ("/b/w", "/xa/w", "/aw")],
    )
    expected = [
        ("w", "/b/w", 2),
        ("a/w", "/xa/w", 1),
        ("W", "W", 0),
        ("/x/b/w", "/x/b/w", 0),
    ]
    resolved = batches.resolve_paths(
        make_summary_df(spark, *(make_summary_row(file_path=r[0]) for r in expected)),
        full_paths,
    )
    assert_rows(resolved, expected, "stored_path", "file_path", "n_matches")


def test_shared_recording_is_excluded_from_cohort_but_reported_for_both_encounters(
    spark,
):
    summary = make_summary_df(
        spark,
        make_summary_row(csn=["A", "B"]),
        make_summary_row(csn=[None, "A"], end_time=at(0)),
    )
    cohort_recordings = cohort.filter_cohort(
        summary, read_cohort(spark, '["A", "A", "B"]')
    )
    assert_rows(with_coverage(cohort_recordings), [("A", None)], "csn", "coverage")
    assert cohort.nth_last_recording(cohort_recordings).isEmpty()
    assert_rows(build_qualification_report(summary), [(2, 2, 2, ["ICU"])])


def test_trace_sample_order_and_timestamps(spark):
    messages = make_messages_df(
        spark, [message("30", 5), message("10,10,10,10", 3, 2), message("0, 10", 2)]
    )
    values = [0, 10, 10, 10, 10, 10, 30]
    assert_rows(
        traces.build_file_traces(messages).samples,
        enumerate(values),
        "sample_index",
        "sample_value",
    )
    times = map(at, [2, 3, 3, 3.666666, 4.333333, 5, 5])
    assert_rows(
        traces.explode_timed_samples(messages),
        zip(times, values),
        "sample_time",
        "sample_value",
    )


def test_last_sample_time_is_exact_for_long_burst_with_extreme_span(spark):
    extreme_span_s = -1900 * 365 * 86400
    samples = traces.explode_timed_samples(
        make_messages_df(spark, [message("1" + ",1" * 9000, span=extreme_span_s)])
    )
    assert_rows(
        samples.filter("sample_pos = 9000"), [(at(extreme_span_s),)], "sample_time"
    )


def test_resampling_interpolates_gaps_up_to_one_second(spark):
    bursts = [
        message("0,4", -1.5),
        message("8,8", 0.5, 0.25),
        message("2,6", 1.750001, 0.249999),
    ]
    expected = [(at(-1.5 + n / 4), min(n, 8)) for n in range(10)] + [(at(2), 6)]
    assert_rows(
        pressure.resample(make_readings_df(spark, bursts)),
        expected,
        "grid_time",
        "sample_value",
    )


def test_matches_nearest_arterial_reading_across_block_boundary(spark):
    arterial = [
        message(str(90 + t), t, wave_id="40310", channel_id="1") for t in (-2, 4)
    ]
    paired = perfusion.pair_nearest(
        make_readings_df(spark, arterial + [message(start=t) for t in (1, 2, 9, 9.1)])
    )
    expected = [(at(1), 78), (at(2), 84), (at(9), 84), (at(9.1), None)]
    assert_rows(paired, expected, "neuron_time", "perfusion")


def test_episode_requires_30_seconds_without_long_gap(spark):
    levels = {0: 26, 10: 30, 20: 26, 30: 26, 31: 25, 40: 26, 50: 26, 60.5: 26, 70: 26}
    episodes = pressure.detect_high_pressure_episodes(
        make_readings_df(spark, (message(str(v), t) for t, v in levels.items()))
    )
    assert_rows(episodes, [("A", at(0), at(30), 30 * SECOND, 4, 27, 30)])


def test_wall_clock_time_counts_overlaps_once(spark):
    spans = [(0, 10), (0, 10), (1, 1), (3, 1), (9, 3), (20, 1), (30, -1)]
    wall_clock = acquisition.compute_wall_clock_time(
        make_messages_df(spark, (message("1", *s) for s in spans))
    )
    assert_rows(wall_clock, [("A", 26 * SECOND, 13 * SECOND, at(0), at(21))])


def test_flat_run_spans_messages(spark):
    bursts = ["1,5,5", "5", "junk", "5,5.0", "5,2,2", "70,70"]
    metrics = quality.compute_signal_quality(
        make_messages_df(spark, (message(b, t) for t, b in enumerate(bursts)))
    )
    assert_rows(
        metrics, [(5, 2, 1, 6)], "n_messages", "n_flat", "n_spiked", "longest_flat_run"
    )


def test_counts_bed_occupancy_overlaps_without_enumerating_pairs(spark):
    messages = [
        message(start=start + offset, csn=csn, file_path=f"{csn}{start}")
        for csn in "AB"
        for start in range(200)
        for offset in (0, 1000)
    ]
    overlap_us = sum(1000 - abs(a - b) for a in range(200) for b in range(200)) * SECOND
    conflicts = beds.find_bed_conflicts(make_messages_df(spark, messages))
    assert_rows(
        conflicts, [("A", "B", 200 * 200, overlap_us, at(0))], *conflicts.columns[3:]
    )


def test_clipping_iterates_until_convergence(spark):
    messages = make_messages_df(
        spark, (message(str(mean)) for mean in [10] * 20 + [40, 900])
    )
    clipped = compute_clipped_means(filter_numeric_messages(messages))
    assert_rows(
        clipped, [(22, 1140 / 22, 2, 20, 10, False, True)], *clipped.columns[2:]
    )
