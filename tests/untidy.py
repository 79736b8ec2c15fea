"""Generate small, random, fully synthetic tables with far more quality issues than real data.

A third of the messages belong to one file and encounter. Timestamps can be duplicated, out of
order, null, in a daylight-saving gap or before 1970. Samples are multiples of 0.25 and each
message's sample count is a power of two, so means are exact and hit the pressure range boundaries.
"""

import math
import random
from datetime import datetime, timedelta

from bedwave.domain import PRESSURE_LABEL
from tests.support import make_export_table, message, to_parquet_bytes, make_summary_row

_SIGNALS = [
    (PRESSURE_LABEL, "51920", "2"),
    (PRESSURE_LABEL, "51920", "2"),
    (PRESSURE_LABEL, "51920", "2"),
    ("ART", "40310", "1"),
    ("ART", "40310", "1"),
]
_RARE_SIGNALS = [
    (PRESSURE_LABEL, "51920", "02"),
    (PRESSURE_LABEL, "51921", "10"),
    (PRESSURE_LABEL, None, None),
    (PRESSURE_LABEL + " ", "51920", "2"),
    ('CO₂, "side"', "40903", "-1"),
    (None, "51920", "2"),
]
_START_TIMES = [
    datetime(2025, 6, 30, 23, 55),
    datetime(2025, 3, 9, 1, 59),
    datetime(1969, 12, 31, 23, 59),
]

# Invalid or borderline field values. Each affected file applies one entry to a few of its messages.
_DIRTY_OVERRIDES = [
    {},
    {"sample_data": "1,2,"},
    {"sample_data": "1d"},
    {"sample_data": "-nan, 3"},
    {"sample_data": "+Infinity,1e400"},
    {"sample_data": "\u00a07\t,+7\r\n"},
    {"sample_data": "1.25e1,.5,9.,4"},
    {"channel_id": "A"},
    {"channel_id": " 2"},
    {"data_type": None},
    {"data_type": "int8", "sample_data": "128,-128"},
]


def _path(file_index: int) -> str:
    folder = ["ward", "RÉA, [bay 2] 5%"][file_index % 2]
    month = "04" if file_index == 5 else "5"
    return f"/Volumes/{folder}/w-{file_index}-2025-{month}-{file_index + 2:02d}.parquet"


def _make_file_messages(
    rng: random.Random, file_index: int, message_count: int
) -> list[dict]:
    timestamp = _START_TIMES[file_index % 4 % 3] + timedelta(
        seconds=30 * rng.randrange(6)
    )
    data_type = {3: "int", 12: "double", 13: "int16"}.get(file_index, "float")
    pressure_level = 10
    room = "R1"
    row_index = 0
    messages = []
    for _ in range(message_count):
        timestamp += timedelta(
            seconds=rng.choices([0, 1, 2, 5, 10, 60, 61], [9, 20, 30, 4, 2, 1, 1])[0]
        )
        if rng.random() < 0.04:
            pressure_level = rng.choice([-3, 0, 10, 20, 22, 25, 26, 31, 31, 31])
        if rng.random() < 0.03:
            room = rng.choice(["R1", "R2"])
        label, wave_id, channel_id = rng.choice(
            _SIGNALS if rng.random() < 0.85 else _RARE_SIGNALS
        )
        baseline = pressure_level + (70 if label == "ART" or rng.random() < 0.02 else 0)
        jitter = rng.choice([0, 0, 3])
        samples = [
            baseline + rng.randint(-jitter, jitter)
            for _ in range(rng.choice([1, 2, 4, 16, 32]))
        ]
        if data_type == "float" and jitter:
            samples = [sample + rng.randrange(4) / 4 for sample in samples]
        start_time = timestamp - timedelta(
            seconds=rng.choices([0, 7, 7200], [60, 3, 1])[0]
        )
        duration_seconds = rng.choices(
            [2, 1.5, 0, -1, 40, 9000], [60, 10, 2, 2, 1, 0.2]
        )[0]
        row_index += rng.choice([1, 1, 1, 3, 200])
        row = message(
            ", ".join(map(str, samples)),
            file_path=_path(file_index),
            row_index=row_index,
            wave_label=label,
            wave_id=wave_id,
            channel_id=channel_id,
            csn=f"E{file_index % 6}" if file_index != 8 or rng.random() < 0.7 else "E0",
            room_bed=room,
            point_of_care=["ICU", "icu "][file_index % 7 == 6],
            neuron_time=start_time,
            measurement_time=start_time + timedelta(seconds=duration_seconds),
            data_type=data_type,
        )
        if rng.random() < 0.1:
            nullable_columns = [
                "csn",
                "facility",
                "room_bed",
                "neuron_time",
                "measurement_time",
            ]
            row[
                rng.choice(
                    [
                        *nullable_columns,
                        "sample_data",
                        "point_of_care",
                        "device_attributes",
                    ]
                )
            ] = None
        if rng.random() < 0.05:
            row |= (
                _DIRTY_OVERRIDES[file_index % len(_DIRTY_OVERRIDES)]
                if file_index > 6
                else {}
            )
        messages.append(row)
    return messages


def _make_summary_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(260):
        file_index = rng.randrange(60)
        linked_csns = (
            [f"E{file_index}", f"E{file_index + 1}"] if file_index % 25 else [None]
        )
        means = [
            rng.choice([None, math.nan, 0.0, 25.0, 7.5, 9.25, 90.0]) for _ in range(3)
        ]
        start_time = rng.choice(
            [None, *(datetime(2025, 1, 5) + timedelta(days=d) for d in range(40))]
        )
        row = make_summary_row(
            batch_id=rng.randrange(1, 6),
            scan_mode=rng.choice(["parallel", "parallel", "sequential", "manual"]),
            csn=rng.choice(
                [linked_csns, linked_csns, ["E0"], ["E0"], [None, "E1"], []]
            ),
            file_path=rng.choice(
                [
                    _path(file_index),
                    _path(file_index),
                    _path(file_index)[rng.choice([5, 14]) :],
                ]
            ),
            wave_label=rng.choice([PRESSURE_LABEL, PRESSURE_LABEL, "ART", "ECG"]),
            start_time=start_time,
            end_time=rng.choice([None, start_time, datetime(2025, 2, 1)]),
            icp_time_us=rng.choice([0, 1, 1, -5, 10**9]),
            point_of_care=rng.choice(
                [["ICU"], ["ICU"], [None, "OR"], ["ICU", "OR", "ICU"], ["É"], []]
            ),
            channel_ids=rng.choice([[2], [None, 2, 2], [1, 10], []]),
            channel_means=means,
            channel_medians=[
                rng.choice([math.nan, None, rng.randrange(50) / 4]) for _ in means[1:]
            ],
            verdict=rng.choice(["pass", "pass", "mean_crit_unmet"]),
        )
        rows.append(row)
        while rng.random() < 0.3:
            rescan_overrides = {
                "batch_id": rng.randrange(1, 6),
                "scan_mode": "sequential",
            }
            rows.append(row | rng.choice([{}, rescan_overrides]))
    return rows


def _make_manifest_rows(rng: random.Random, messages: list[dict]) -> list[dict]:
    paths = [
        None,
        "",
        "W:\\w-2025-02-30.parquet",
        "w-2025-05-09-copy.parquet",
        "002025-006-01",
    ]
    paths += ["w:\\zip of W:\\W:\\w-2025-05-01.parquet", "w-0-5-5"]
    paths += ["W:\\spare\\w-2-2025-5-04.parquet"]
    for file_index in range(1, 27):
        paths += [
            _path(file_index),
            _path(file_index - 1).replace("/Volumes", "W:").replace("/", "\\"),
        ]
    rows = []
    for path in paths:
        for label in rng.choices(
            [PRESSURE_LABEL, PRESSURE_LABEL, "ART", 'CO₂, "side"', None], k=2
        ):
            actual_count = sum(
                m["file_path"] == path and m["wave_label"] == label for m in messages
            )
            label_count = rng.choice(
                [actual_count, actual_count, actual_count + 1, None]
            )
            rows.append(
                {"wave_label": label, "label_count": label_count, "file_path": path}
            )
    return rows


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    messages_per_file = [
        _make_file_messages(rng, file_index, 70 if file_index else 750)
        for file_index in range(22)
    ]
    messages_per_file.append(
        [message(file_path=_path(22), row_index=0, wave_label=None)]
    )
    messages = [row for rows in messages_per_file for row in rows]
    rng.shuffle(messages)
    errors = [
        {
            "batch_id": rng.randrange(1, 8),
            "file_path": rng.choice([_path(rng.randrange(24)), "gone.parquet"]),
            "error_code": rng.choice(["missing_file", "unreadable", "bad_sample"]),
            "error_detail": rng.choice([None, "drive\nlost", "a"]),
        }
        for _ in range(90)
    ]
    reviews = [
        {
            "review_id": review_id,
            "file_path": _path(rng.randrange(24)),
            "wave_label": rng.choice([PRESSURE_LABEL, PRESSURE_LABEL, "ART"]),
            "channel_id": rng.choice(["2", "02", "10"]),
            "reviewed_at": datetime(2025, rng.choice([6, 7]), 1),
            "is_icp": rng.choice([True, False, None]),
        }
        for review_id in range(120)
    ]
    unsummarized_paths = {_path(file_index) for file_index in (2, 7, 12, 22, 23)}
    return {
        "wave_messages": messages,
        "wave_manifest": _make_manifest_rows(rng, messages),
        "inbox_files": [
            {
                "file_path": rows[0]["file_path"],
                "file_bytes": to_parquet_bytes(make_export_table(rows)),
            }
            for rows in messages_per_file
        ],
        "stored_summaries": [
            r
            for r in _make_summary_rows(rng)
            if r["file_path"] not in unsummarized_paths
        ],
        "stored_errors": errors,
        "cohort_encounters": [
            {"csn": csn}
            for csn in ["E0", "E0", "E1", "E4", " E2", "E0,E2", "E3,E4", "", None, "X"]
        ],
        "channel_reviews": reviews,
    }
