"""Tests for the scan rules against hand-computed expected results."""

import math
import random
from datetime import datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from bedwave.domain import PressureRange, ScanRules
from bedwave.operators.channels import qualifying_messages
from bedwave.operators.cohort import (
    compute_cohort_totals,
    encounter_timeline,
    with_encounter_key,
)
from bedwave.operators.reports import (
    companion_labels,
    rank_locations,
    compute_weekly_trend,
)
from bedwave.operators.summary import (
    with_file_outcomes,
    find_errors,
    compute_run_counts,
    summarize,
    with_coverage,
)
from bedwave.schemas import SUMMARY
from tests.support import (
    START,
    as_if_large,
    assert_rows,
    at,
    make_df,
    message,
    make_messages_df,
    collect_sorted_rows,
    make_summary_row,
)

CHANNEL_ARRAY_COLUMNS = [
    f"channel_{name}" for name in ("ids", "means", "medians", "mins", "maxs", "rows")
]


@pytest.fixture(scope="module")
def example(spark):
    bursts = [
        ("ECG", "1", "100,102", 0, 1),
        ("P", "1", "80,100", 1, 1),
        ("P", "2", "0, 10", 2, 1),
        ("P", "2", "10,10,10,10", 3, 2),
        ("P", "2", "30", 5, 1),
        ("P", "3", "25,25", 2, 1),
        ("ECG", "1", "98,100", 9, 1),
    ]
    return make_messages_df(
        spark,
        (
            message(*burst, wave_label=label, channel_id=channel, data_type="int")
            for label, channel, *burst in bursts
        ),
    )


def make_file_messages_df(spark, files: dict[str, list[dict]]):
    return make_messages_df(
        spark,
        (msg | {"file_path": path} for path, msgs in files.items() for msg in msgs),
    )


def test_summary_matches_hand_computed_example(example):
    scan = summarize(example)
    assert dict(scan.summary.dtypes) == SUMMARY
    pressure_stats = (
        [2, 3, 1],
        [15, 25, 90],
        [10, 25, 90],
        [5, 25, 90],
        [30, 25, 90],
        [3, 1, 1],
    )
    ecg_stats = ([1], [100], [100], [99], [101], [2])
    assert_rows(
        with_coverage(scan.summary),
        [
            ("P", "pass", 5_000_000, 0.5, *pressure_stats),
            ("ECG", "mean_crit_unmet", 0, 0, *ecg_stats),
        ],
        *["wave_label", "verdict", "icp_time_us", "coverage", *CHANNEL_ARRAY_COLUMNS],
    )
    assert_rows(compute_run_counts(scan), [(2, 0, 0)])


def test_file_time_range_includes_unselected_labels(example):
    summary_df = summarize(
        example, ScanRules(("P", "absent"), PressureRange(80, 90))
    ).summary
    columns = ["wave_label", "start_time", "end_time", "icp_time_us"]
    assert_rows(summary_df, [("P", at(0), at(10), 1_000_000)], *columns)


def test_summarizes_edge_case_recordings(spark):
    nan = math.nan
    files = {
        "null data": [message(None), message("4")],
        "only null data": [message(None)],
        "nan": [message("NaN"), message("4"), message("6")],
        "only nan": [message("nan")],
        "equal means": [
            message("4", channel_id=channel) for channel in ("10", "2", "02", "02")
        ],
        "no channel id": [message("4", channel_id=None)],
        "reversed": [message("0", span=-3), message("0"), message("0", start=None)],
    }
    second_us, unmet = 1_000_000, "mean_crit_unmet"
    expected = [
        ("null data", "pass", 2 * second_us, [2], [4], [4], [4], [4], [2]),
        ("only null data", unmet, 0, [2], [None], [None], [None], [None], [1]),
        ("nan", unmet, 0, [2], [nan], [6], [4], [6], [3]),
        ("only nan", unmet, 0, [2], [nan], [nan], [nan], [nan], [1]),
        ("equal means", "pass", 4 * second_us, [2, 2, 10], *[[4, 4, 4]] * 4, [2, 1, 1]),
        ("no channel id", "pass", 0, [None], [4], [4], [4], [4], [1]),
        ("reversed", "pass", -2 * second_us, [2], [0], [0], [0], [0], [3]),
    ]
    summary_df = summarize(make_file_messages_df(spark, files)).summary
    assert_rows(
        summary_df,
        expected,
        "file_path",
        "verdict",
        "icp_time_us",
        *CHANNEL_ARRAY_COLUMNS,
    )


def test_string_arrays_sort_nulls_first(spark):
    beds = ["é", None, "B1", "b", "B1", "😀", "\uff5e"]
    messages = [
        message(bed=bed, channel_id=str(n % 2), csn=None) for n, bed in enumerate(beds)
    ]
    summary_df = summarize(make_messages_df(spark, messages)).summary
    assert_rows(
        summary_df, [([None, "B1", "b", "é", "\uff5e", "😀"], [None])], "bed", "csn"
    )


def test_invalid_file_is_rejected_entirely_with_its_first_error(spark):
    # The malformed values in these messages are synthetic test data.
    files = {
        "fraction": [message("1.5", data_type="int"), message(wave_label="ECG")],
        "mixed types": [
            message("1.5", data_type="int"),
            message(channel_id="3", data_type="huge"),
        ],
        "null and int": [message("1.5", data_type="int"), message(data_type=None)],
        "unknown": [message("x", data_type="double", channel_id="A")],
        "no type": [message(data_type=None)],
        "junk": [message("1,2,", wave_label="ECG"), message(channel_id="A")],
        "letter": [message(channel_id="A")],
        "unlabelled junk": [message(), message("x", wave_label=None, channel_id="A")],
    }
    expected_errors = {
        "fraction": "bad_sample",
        "unknown": "unknown_type",
        "no type": "unknown_type",
        "junk": "bad_sample",
        "letter": "bad_channel_id",
        "gone": "missing_file",
    }
    messages_df = make_file_messages_df(spark, files)
    files_df = make_df(
        spark, {"file_path": "string"}, [{"file_path": p} for p in [*files, "gone"]]
    )
    scan = summarize(messages_df, files=files_df)
    assert_rows(scan.errors, expected_errors.items(), "file_path", "error_code")
    assert_rows(scan.summary, zip(files.keys() - expected_errors.keys()), "file_path")
    assert collect_sorted_rows(
        find_errors(messages_df, files=files_df)
    ) == collect_sorted_rows(scan.errors)


def test_only_selected_labels_are_validated_or_required(spark):
    files = {
        "junk elsewhere": [
            message(wave_label="P"),
            message("x", wave_label="ECG", channel_id="A"),
        ],
        "no pressure": [message(wave_label="ECG")],
    }
    for is_required, expected_errors in (
        (False, []),
        (True, [("no pressure", "missing_label")]),
    ):
        scan = summarize(
            make_file_messages_df(spark, files),
            ScanRules(("P",), require_labels=is_required),
        )
        assert_rows(scan.summary, [("junk elsewhere", "P")], "file_path", "wave_label")
        assert_rows(scan.errors, expected_errors, "file_path", "error_code")


def test_extreme_timestamps_do_not_fail_scan(spark):
    unset_clock_rows = [message(neuron_time=datetime(1, 1, 1))] * 200
    messages_df = make_file_messages_df(
        spark, {"unset": unset_clock_rows, "garbled": [message()], "good": [message()]}
    )
    far_future_sql = "TIMESTAMP_NTZ '+290000-01-01 00:00:00'"
    corrupt_time = F.expr(
        f"if(file_path = 'garbled', {far_future_sql}, measurement_time)"
    )
    scan = summarize(messages_df.withColumn("measurement_time", corrupt_time))
    # The Gregorian calendar repeats every 400 years (146,097 days).
    far_future_us = (
        720 * 146_097 - (START - datetime(2000, 1, 1)).days
    ) * 86_400_000_000
    expected = [("unset", None), ("garbled", far_future_us), ("good", 1_000_000)]
    assert_rows(scan.summary, expected, "file_path", "icp_time_us")
    outcomes_df = with_file_outcomes(scan.summary.select("file_path"), scan)
    assert_rows(outcomes_df, expected, "file_path", "icp_time_us")
    assert_rows(compute_run_counts(scan), [(3, 0, 1)])
    assert_rows(
        compute_cohort_totals(with_encounter_key(scan.summary)),
        [(None,)],
        "total_icp_time_us",
    )


def test_reports_return_null_on_duration_overflow(spark):
    durations_us = [2**63 - 1, 5, -10]
    rows = [
        make_summary_row(icp_time_us=us, start_time=at(n * 604_800))
        for n, us in enumerate(durations_us)
    ]
    summary_df = make_df(spark, SUMMARY, rows)
    for running_totals_df in (
        encounter_timeline(with_encounter_key(summary_df)),
        compute_weekly_trend(summary_df),
    ):
        assert_rows(
            running_totals_df, zip([2**63 - 1, None, 2**63 - 6]), "running_icp_time_us"
        )
    for report in (rank_locations, companion_labels):
        assert_rows(report(summary_df), [(2**63 - 6,)], "icp_time_us")
        assert_rows(
            report(summary_df.filter("icp_time_us > 0")), [(None,)], "icp_time_us"
        )


def test_summary_is_identical_after_repartitioning(spark):
    rng = random.Random(5)
    messages_df = make_messages_df(
        spark, (message(f"{rng.uniform(0, 30)},0.1,7") for _ in range(600))
    )
    shuffled_df = messages_df.repartition(7, "sample_data")
    with as_if_large(spark):
        assert collect_sorted_rows(
            summarize(messages_df).summary
        ) == collect_sorted_rows(summarize(shuffled_df).summary)


def test_mean_at_range_boundary_is_valid_in_any_order(spark):
    orders = permutations(["22.4", "23.8", "23.6", "30.2"])
    messages_df = make_file_messages_df(
        spark, {" ".join(order): list(map(message, order)) for order in orders}
    )
    assert_rows(
        summarize(messages_df).summary,
        [("pass", 4_000_000)] * 24,
        "verdict",
        "icp_time_us",
    )
    assert qualifying_messages(messages_df).count() == 96


def test_extreme_means_retain_precision(spark):
    verdict_by_mean = {
        "-1e-30": "mean_crit_unmet",
        "1e-30": "pass",
        "1e300": "mean_crit_unmet",
    }
    summary_df = summarize(
        make_file_messages_df(
            spark, {mean: [message(mean)] for mean in verdict_by_mean}
        )
    ).summary
    actual = collect_sorted_rows(summary_df, "file_path", "verdict", "channel_means")
    assert actual == [
        (mean, verdict, [float(mean)]) for mean, verdict in verdict_by_mean.items()
    ]
