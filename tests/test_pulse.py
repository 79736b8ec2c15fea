"""Tests that synthetic pulses are detected regardless of how the trace is split."""

import math

import pytest

from bedwave.domain import ICP_LEAD
from bedwave.functions.times import SECOND
from bedwave.operators import pulse
from bedwave.operators.messages import select_lead_messages, extract_readings
from bedwave.queries import pressure
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    message,
    make_messages_df,
    settings,
)

SAMPLE_INTERVAL_S = 0.064
BEAT_SAMPLES = [10, 13, 18, 15, 16, 13, 14, 12, 11, 10.5, 10.25, 10.1]


def split_into_messages(
    samples: list[float], start: float = 0, chunk_size: int = 32, **overrides
) -> list[dict]:
    chunks = [
        (offset, samples[offset : offset + chunk_size])
        for offset in range(0, len(samples), chunk_size)
    ]
    return [
        message(
            ",".join(map(str, chunk)),
            start + offset * SAMPLE_INTERVAL_S,
            (len(chunk) - 1) * SAMPLE_INTERVAL_S,
            **overrides,
        )
        for offset, chunk in chunks
    ]


def beats_of(spark, messages):
    return pulse.compute_pulse_morphology(
        extract_readings(make_messages_df(spark, messages), ICP_LEAD)
    )


def test_spectrum_detects_sine_regardless_of_dc_offset(spark):
    def make_sine(cycles: int, level: float) -> str:
        return ",".join(
            str(level + 3 * math.sin(2 * math.pi * cycles * n / 20)) for n in range(20)
        )

    messages = [
        message(make_sine(3, 10), start=0, span=1.9),
        message(make_sine(3, 90), start=2, span=1.9),
        message(make_sine(6, 10), start=4, span=1.9),
        message(make_sine(7, 10), start=6, span=1.9),
        message(make_sine(3, 10), start=8, span=0),
        message(make_sine(3, 10), start=8, span=1.9),
        message("1,9,1,9", start=10),
    ]
    spectrum = pulse.compute_pulse_spectrum(
        select_lead_messages(make_messages_df(spark, messages), ICP_LEAD)
    )
    assert_rows(
        spectrum, [("A", at(0), 1.5, 3), ("A", at(2), 1.5, 3), ("A", at(4), 3, 3)]
    )


def test_detects_beats_across_messages_files_and_blocks(spark):
    messages = split_into_messages([10.1, *BEAT_SAMPLES * 41], start=-15)
    messages = [row | {"file_path": str(n % 2)} for n, row in enumerate(messages)]
    morphology = (
        768_000,
        12,
        10,
        18,
        sum(BEAT_SAMPLES) / 12,
        3,
        [8, 6, 4],
        [128_000, 256_000, 384_000],
        0.75,
    )
    expected = [
        ("A", at(-15 + (1 + 12 * n) * SAMPLE_INTERVAL_S), *morphology)
        for n in range(40)
    ]
    assert_rows(beats_of(spark, (messages + messages[:5])[::-1]), expected)


@pytest.mark.parametrize("step", [0.16, 0.25])
def test_detects_beats_at_low_sample_rates(spark, step):
    samples = [
        10 + 4 * math.sin(2 * math.pi * n * step) for n in range(round(100 / step))
    ]
    beats = beats_of(
        spark, [message(",".join(map(str, samples)), span=(len(samples) - 1) * step)]
    )
    assert 97 <= beats.count() <= 100


def test_reports_all_peaks_per_beat(spark):
    ringing = [10, 20, 17, 19, 16, 18, 15, 17, 14, 16, 12, 11]
    beats = beats_of(spark, split_into_messages(ringing * 5))
    assert_rows(beats, [(5, [10, 9, 8, 7, 6])] * 4, "n_peaks", "peak_heights")


def test_detects_no_beats_across_gaps_or_in_nonpulsatile_signals(spark):
    messages = split_into_messages(BEAT_SAMPLES * 4) + split_into_messages(
        BEAT_SAMPLES * 4, start=48 * SAMPLE_INTERVAL_S + 0.5
    )
    messages += split_into_messages([0] * 200, csn="flat") + split_into_messages(
        [5, 5.25] * 100, csn="noise"
    )
    messages += [
        message("1", csn="lone"),
        message("1,9,1,9", span=10**8, csn="slipped"),
    ]
    assert_rows(beats_of(spark, messages), [("A", 768_000)] * 6, "csn", "duration_us")


@pytest.mark.parametrize("folder", ["sample", "untidy"])
def test_beats_are_independent_of_block_size(
    spark, data_root, untidy_dir, monkeypatch, folder
):
    data_dir = untidy_dir if folder == "untidy" else f"{data_root}/sf0.001"
    expected = pressure.pulse_morphology(spark, data_dir).toArrow()
    assert expected.num_rows > 0
    monkeypatch.setattr(pulse, "_BLOCK_US", 7 * SECOND)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_same_table(pressure.pulse_morphology(spark, data_dir), expected)
