"""Test the named queries on a small dataset against manually calculated expected values."""

from datetime import date

import pytest

from bedwave.domain import PRESSURE_LABEL
from bedwave.functions.times import SECOND
from bedwave.queries.catalog import QUERIES
from tests.support import assert_rows, at, message, make_summary_row, write_tables

GOOD, FAULTY, GONE = (
    f"/Volumes/{name}-2025-05-02.parquet" for name in ("good", "faulty", "gone")
)
ARTERIAL = {"wave_id": "40310", "channel_id": "1"}

# Channel 2 of the valid file has message means of 10, 40, 10 and 0, which average 15.
VALID_ROWS = {
    0: message("8,12", start=10, span=2),
    5: message("40", start=0, span=1),
    6: message("10", start=10, span=2, data_type="int"),
    7: message("0", start=40, span=3, room_bed="R2"),
    8: message(None, start=None),
    9: message("90", start=11, span=-1, **ARTERIAL),
    20: message("1,NaN", start=43, wave_label="ECG", wave_id="7"),
    21: message("2", start=25, wave_label="ECG", wave_id="7"),
}
INVALID_ROWS = {
    0: message("5", csn="B", data_type="int"),
    1: message("5.5", start=1, csn="B", data_type="int"),
}


def make_manifest_row(path: str, label: str, count: int | None) -> dict:
    windows_path = path.replace("/Volumes", "W:").replace("/", "\\")
    return {"file_path": windows_path, "wave_label": label, "label_count": count}


def make_error_row(batch_id: int, path: str, detail: str | None) -> dict:
    error_fields = {"error_code": "unreadable", "error_detail": detail}
    return {"batch_id": batch_id, "file_path": path, **error_fields}


def review(review_id: int, path: str, is_icp: bool | None) -> dict:
    channel_key = {"file_path": path, "wave_label": PRESSURE_LABEL, "channel_id": "2"}
    return {
        "review_id": review_id,
        "reviewed_at": at(review_id),
        "is_icp": is_icp,
        **channel_key,
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    two_weeks_seconds = 14 * 86_400
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        wave_messages=[
            row | {"file_path": path, "row_index": index}
            for path, rows in ((GOOD, VALID_ROWS), (FAULTY, INVALID_ROWS))
            for index, row in rows.items()
        ],
        wave_manifest=[
            *[make_manifest_row(GOOD, PRESSURE_LABEL, 6)] * 2,
            make_manifest_row(GOOD, "ECG", 3),
            make_manifest_row(GOOD, "CO2", 1),
            make_manifest_row(GONE, "ECG", None),
            make_manifest_row("/Volumes/undated", "ECG", 1),
        ],
        stored_summaries=[
            *[
                make_summary_row(
                    batch_id=2,
                    file_path=GOOD,
                    start_time=at(two_weeks_seconds),
                    icp_time_us=7,
                )
            ]
            * 2,
            make_summary_row(file_path="b", icp_time_us=5),
            make_summary_row(file_path="a", icp_time_us=0, verdict="mean_crit_unmet"),
            make_summary_row(file_path="c", icp_time_us=1, start_time=None),
            make_summary_row(file_path="shared", icp_time_us=100, csn=["A", "B"]),
        ],
        stored_errors=[
            make_error_row(1, GOOD, "z"),
            make_error_row(1, GOOD, "y"),
            make_error_row(3, GONE, None),
        ],
        cohort_encounters=[{"csn": "A"}, {"csn": "A"}, {"csn": None}],
        channel_reviews=[
            review(1, GOOD, True),
            review(2, GOOD, None),
            review(3, FAULTY, False),
        ],
    )
    return lambda query_name: QUERIES[query_name](spark, data_dir)


def test_order_messages(run):
    ranks = [
        (0, 3, 1),
        (5, 2, 2),
        (6, 4, 3),
        (7, 7, 4),
        (8, 1, 5),
        (9, 5, 6),
        (20, 8, 7),
    ]
    expected = [
        (row_index, time_rank, arrival_rank, arrival_rank - time_rank)
        for row_index, time_rank, arrival_rank in [*ranks, (21, 6, 8)]
    ]
    ordered_df = run("order_messages").filter(f"file_path = '{GOOD}'")
    assert_rows(
        ordered_df, expected, "row_index", "time_rank", "arrival_rank", "displacement"
    )


def test_encounter_timeline(run):
    expected = [(1, "c", 1), (2, "a", 1), (3, "b", 6), (4, GOOD, 13)]
    assert_rows(
        run("encounter_timeline"),
        expected,
        "seq_no",
        "file_path",
        "running_icp_time_us",
    )


def test_qualifying_messages(run):
    expected = [(GOOD, row_index) for row_index in (0, 5, 6, 7, 8)]
    assert_rows(run("qualifying_messages"), expected, "file_path", "row_index")


def test_resolve_sample_types(run):
    expected = [
        (GOOD, PRESSURE_LABEL, ["float", "int"], "float", True, 6, 0),
        (GOOD, "ECG", ["float"], "float", True, 2, 0),
        (FAULTY, PRESSURE_LABEL, ["int"], "int", True, 2, 1),
    ]
    assert_rows(run("resolve_sample_types"), expected)


def test_manifest_reconciliation(run):
    expected = [
        (GOOD, PRESSURE_LABEL, 2, 6, 6, "match"),
        (GOOD, "ECG", 1, 3, 2, "count_differs"),
        (GOOD, "CO2", 1, 1, 0, "label_absent"),
        (FAULTY, PRESSURE_LABEL, 0, None, 2, "unlisted"),
        (GONE, "ECG", 1, None, 0, "file_absent"),
        ("/Volumes/undated", "ECG", 1, 1, 0, "file_absent"),
    ]
    assert_rows(run("manifest_reconciliation"), expected)


def test_salvage_faulty_exports(run):
    assert_rows(
        run("salvage_faulty_exports"), [(FAULTY, "bad_sample", 1, 1, 1, SECOND)]
    )


def test_scan_backlog(run):
    file_date = date(2025, 5, 2)
    expected = [
        (GOOD, file_date, True, 2, "summarized"),
        (GONE, file_date, False, 3, "failed"),
    ]
    expected.append(("/Volumes/undated", None, False, None, "undated"))
    assert_rows(run("scan_backlog"), expected)


def test_merge_error_batches(run):
    expected = [(GOOD, 2, 1, 1, "y", True), (GONE, 1, 3, 3, None, False)]
    assert_rows(run("merge_error_batches").drop("error_code"), expected)


def test_threshold_sweep(run):
    ranges = [(low, high) for low in (-5, 0, 5) for high in range(15, 45, 5)]
    assert_rows(
        run("threshold_sweep"), [(*bounds, 1, 1, 1, 8 * SECOND) for bounds in ranges]
    )


def test_site_acquisition_rollup(run):
    totals = (5, 1, 1, 8 * SECOND)
    expected = [
        (0, None, None, None, *totals),
        (1, "NORTH", None, None, *totals),
        (2, "NORTH", "ICU", None, *totals),
        (3, "NORTH", "ICU", "R1", 4, 1, 1, 5 * SECOND),
        (3, "NORTH", "ICU", "R2", 1, 1, 1, 3 * SECOND),
    ]
    assert_rows(run("site_acquisition_rollup"), expected)


def test_timestamp_audit(run):
    expected = [
        (GOOD, PRESSURE_LABEL, "2", 5, 1, 0, 1, 1, 10 * SECOND),
        (GOOD, PRESSURE_LABEL, "1", 1, 0, 1, 0, 0, 0),
        (GOOD, "ECG", "2", 2, 0, 0, 0, 1, 18 * SECOND),
        (FAULTY, PRESSURE_LABEL, "2", 2, 0, 0, 0, 0, 0),
    ]
    assert_rows(run("timestamp_audit"), expected)


def test_encounter_bed_stays(run):
    stays_df = (
        run("encounter_bed_stays")
        .filter("csn = 'A'")
        .drop("csn", "facility", "point_of_care")
    )
    expected = [(1, "R1", 0, 25, 5), (2, "R2", 40, 40, 1), (3, "R1", 43, 43, 1)]
    assert_rows(
        stays_df,
        [
            (stay_no, bed, at(start), at(end), count)
            for stay_no, bed, start, end, count in expected
        ],
    )


def test_daily_pressure_burden(run):
    # Excluding the resent message leaves 10 mmHg for 2 s, 40 for 1 s and 0 for 3 s.
    expected = ("A", date(2025, 5, 2), 1, 0, 5 * SECOND, SECOND, 10, 15 / 3600)
    assert_rows(run("daily_pressure_burden"), [expected])


def test_weekly_acquisition_trend(run):
    expected = [
        (date(2025, 4, 28), 3, 2, 105, 105, 105),
        (date(2025, 5, 12), 1, 1, 7, 7, 112),
    ]
    assert_rows(run("weekly_acquisition_trend").drop("point_of_care"), expected)


def test_fit_site_thresholds(run):
    # A level of 15 is labeled ICP and a level of 5 is not, so the lower bound must exceed 5.
    assert_rows(run("fit_site_thresholds"), [("NORTH", 2, 6, 25, 2, 1)])


def test_stream_unit_activity(run):
    expected = [("NORTH", "ICU", at(-900 * i), 7, 7, 5, 9 * SECOND) for i in range(4)]
    assert_rows(run("stream_unit_activity"), expected)


def test_cohort_signal_extract(run):
    # A 9 s gap stays within one period, while a 28 s gap starts a new one. The ECG message at
    # 25 s falls in the longer gap and is excluded.
    first_period = (at(0), at(12))
    second_period = (at(40), at(43))
    expected = [(row_index, *first_period) for row_index in (0, 5, 6, 9)] + [
        (row_index, *second_period) for row_index in (7, 20)
    ]
    assert_rows(
        run("cohort_signal_extract"),
        expected,
        "row_index",
        "period_start",
        "period_end",
    )


def test_pressure_reactivity(spark, tmp_path):
    # ICP falls as arterial pressure rises across twelve 10-second buckets.
    rows = [message(str(20 - i), 10 * i, row_index=i) for i in range(12)]
    rows += [
        message(str(80 + 2 * i), 10 * i, row_index=20 + i, **ARTERIAL)
        for i in range(12)
    ]
    result_df = QUERIES["pressure_reactivity"](
        spark, write_tables(tmp_path, wave_messages=rows)
    )
    assert_rows(result_df, [("A", at(110), 12, -1)])
