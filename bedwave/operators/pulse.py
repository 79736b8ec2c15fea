"""Pulse analysis of the pressure signal: per-burst spectrum and per-beat morphology.

Spark has no FFT or peak detection, so both steps run in NumPy, on one batch of bursts or on a
few minutes of one encounter at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.blocks import CLOCK_BLOCK, explode_time_blocks
from bedwave.functions.times import MINUTE, SECOND, from_micros
from bedwave.operators.messages import dedup_messages
from bedwave.schemas import to_ddl

# Heart-rate band of 42 to 180 bpm, in decihertz so that the bounds are exact.
_BAND_DECIHERTZ = (7, 30)
_MIN_BURST_SAMPLES = 16
_MIN_AMPLITUDE = 0.001
_AMPLITUDE_TIE = 0.000001

# Beat detection thresholds: duration bounds and minimum upstroke in mmHg.
_SHORTEST_BEAT_US = 300_000
_LONGEST_BEAT_US = 2 * SECOND
_LEAST_PULSE = 1.0

# Jitter tolerance: exceeding the burst's sampling interval by more than this counts as a gap.
_JITTER_US = 90_000

# Noise thresholds: a fraction of the steepest rise for upstrokes, and a fraction of the pulse
# amplitude for peaks.
_LEAST_STEEPNESS = 0.15
_LEAST_PEAK_HEIGHT = 0.3

_BLOCK_US = 15 * MINUTE
_MARGIN_US = 3 * _LONGEST_BEAT_US
_TICK_US = 1000

_BEAT = {
    "csn": "string",
    "start_us": "bigint",
    "duration_us": "bigint",
    "n_samples": "bigint",
    "diastolic": "double",
    "systolic": "double",
    "mean_level": "double",
    "n_peaks": "bigint",
    "peak_heights": "array<double>",
    "peak_delays_us": "array<bigint>",
}


def _find_dominant_pulse(samples: pa.Array, span_us: pa.Array) -> pa.Array:
    """Return each burst's dominant frequency in the heart-rate band and its amplitude."""
    values = samples.flatten().to_numpy()
    spans = span_us.to_numpy().astype(float)
    sizes = samples.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    frequency_hz = np.zeros(len(sizes))
    amplitude = np.zeros(len(sizes))
    is_usable = (sizes >= _MIN_BURST_SAMPLES) & (spans > 0)
    for n in np.unique(sizes[is_usable]):
        rows = np.flatnonzero(is_usable & (sizes == n))
        k = np.arange(1, (n + 1) // 2)
        spectrum = (
            2
            / n
            * np.abs(np.fft.rfft(values[offsets[rows, None] + np.arange(n)])[:, k])
        )
        cycles = k * (n - 1.0) * SECOND
        time = n * spans[rows, None]
        low, high = _BAND_DECIHERTZ
        spectrum[(10 * cycles < low * time) | (10 * cycles > high * time)] = 0
        amplitude[rows] = spectrum.max(axis=1)
        peak_bin = (spectrum >= amplitude[rows, None] - _AMPLITUDE_TIE).argmax(axis=1)
        frequency_hz[rows] = cycles[peak_bin] / time[:, 0]
    return pa.StructArray.from_arrays(
        [frequency_hz, amplitude], ["pulse_hz", "pulse_amplitude"]
    )


def compute_pulse_spectrum(lead: DataFrame) -> DataFrame:
    """Compute the pulse frequency and amplitude of each reading with a detectable pulse.

    Takes a lead's messages, including resends. Deduplication runs after the FFT to avoid
    shuffling the samples.
    """
    dominant_pulse_udf = F.arrow_udf(
        _find_dominant_pulse, "pulse_hz double, pulse_amplitude double"
    )
    readings = dedup_messages(
        lead.withColumn("pulse", dominant_pulse_udf("samples", F.zeroifnull("span_us")))
    )
    pulsatile = readings.filter(F.col("pulse.pulse_amplitude") > _MIN_AMPLITUDE)
    return pulsatile.select("csn", "neuron_time", "pulse.*")


def _build_time_series(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Average burst samples per millisecond and return times, values and sampling intervals.

    Batches are aggregated incrementally, so memory use depends on the block length rather than
    on the number of overlapping bursts.
    """
    ticks, totals = np.empty(0, np.int64), np.empty((3, 0))
    for batch in batches:
        sizes = batch["samples"].value_lengths().to_numpy()
        position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start, span = (
            np.repeat(batch[name].to_numpy(), sizes) for name in ("time_us", "span_us")
        )
        n_intervals = np.repeat(sizes - 1, sizes)
        times = start + position * span // n_intervals
        ticks, tick_idx = np.unique(
            np.append(ticks, times // _TICK_US), return_inverse=True
        )
        increments = (
            batch["samples"].flatten().to_numpy(),
            span / n_intervals,
            np.ones(len(times)),
        )
        totals = [
            np.bincount(tick_idx, np.append(*pair)) for pair in zip(totals, increments)
        ]
    value_sums, interval_sums, counts = totals
    return ticks * _TICK_US, value_sums / counts, interval_sums / counts


def _rolling_max(times: np.ndarray, values: np.ndarray, radius_us: int) -> np.ndarray:
    """Return the maximum value within ``radius_us`` on either side of each point."""
    window_start = np.searchsorted(times, times - radius_us)
    window_end = np.searchsorted(times, times + radius_us, side="right")
    return np.maximum.reduceat(
        np.append(values, 0), np.column_stack([window_start, window_end]).ravel()
    )[::2]


def _find_beat_onsets(
    times: np.ndarray, values: np.ndarray, is_contiguous: np.ndarray
) -> np.ndarray:
    """Return the indices of beat onsets: the starts of the largest continuous upstrokes.

    An upstroke starts a beat if none within the minimum beat duration is larger and none within a
    second is twice as large, which suppresses a beat's secondary peaks. Detection is local, so the
    result doesn't depend on block boundaries.
    """
    delta = np.where(is_contiguous, np.diff(values, prepend=values[0]), 0)
    max_delta = np.maximum(_rolling_max(times, delta, _SHORTEST_BEAT_US), 0)
    is_rising = delta > _LEAST_STEEPNESS * max_delta
    rise_start = np.maximum.accumulate(np.where(is_rising, 0, np.arange(len(values))))
    rise = np.where(times - times[rise_start] <= SECOND, values - values[rise_start], 0)
    is_upstroke_peak = (
        (rise >= _LEAST_PULSE)
        & (rise == _rolling_max(times, rise, _SHORTEST_BEAT_US))
        & (2 * rise > _rolling_max(times, rise, SECOND))
    )
    return np.unique(rise_start[is_upstroke_peak])


def _find_peaks(values: np.ndarray, onsets: np.ndarray) -> np.ndarray:
    """Return the indices of local maxima that meet the relative height threshold for their beat."""
    change_idx = np.flatnonzero(np.diff(values))
    is_rising = np.diff(values)[change_idx] > 0
    maxima = change_idx[:-1][is_rising[:-1] & ~is_rising[1:]] + 1
    beat_idx = np.searchsorted(onsets, maxima) - 1
    maxima = maxima[beat_idx >= 0]
    beat_idx = beat_idx[beat_idx >= 0]
    amplitude = np.maximum.reduceat(values, onsets) - values[onsets]
    return maxima[
        values[maxima] - values[onsets][beat_idx]
        >= _LEAST_PEAK_HEIGHT * amplitude[beat_idx]
    ]


def _extract_beats(
    key: tuple[pa.Scalar, ...], bursts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the beats that start within one time block of one encounter."""
    block_start, csn = key
    times, values, intervals = _build_time_series(bursts)
    is_contiguous = np.append(
        False, np.diff(times) <= np.maximum(intervals[:-1], intervals[1:]) + _JITTER_US
    )
    onsets = _find_beat_onsets(times, values, is_contiguous)
    start, end = onsets[:-1], onsets[1:]
    if not len(start):
        return
    peaks = _find_peaks(values, onsets)
    peak_offsets = np.searchsorted(peaks, onsets)
    peak_onsets = onsets[np.searchsorted(onsets, peaks) - 1]
    n_peaks = np.diff(peak_offsets)

    duration = times[end] - times[start]
    beats = {
        "csn": pa.repeat(csn, len(start)),
        "start_us": times[start],
        "duration_us": duration,
        "n_samples": end - start,
        "diastolic": values[start],
        "systolic": np.maximum.reduceat(values, onsets)[:-1],
        "mean_level": np.add.reduceat(values, onsets)[:-1] / (end - start),
        "n_peaks": n_peaks,
        "peak_heights": pa.ListArray.from_arrays(
            peak_offsets, values[peaks] - values[peak_onsets]
        ),
        "peak_delays_us": pa.ListArray.from_arrays(
            peak_offsets, times[peaks] - times[peak_onsets]
        ),
    }

    segment_ids = np.cumsum(~is_contiguous)
    block_offset_us = times[start] - block_start.as_py()
    is_beat = (
        (segment_ids[start] == segment_ids[end])
        & (n_peaks > 0)
        & (duration >= _SHORTEST_BEAT_US)
    )
    is_beat &= (
        (duration <= _LONGEST_BEAT_US)
        & (block_offset_us >= 0)
        & (block_offset_us < _BLOCK_US)
    )
    yield pa.record_batch(beats).filter(pa.array(is_beat))


def compute_pulse_morphology(readings: DataFrame) -> DataFrame:
    """Return one row per heartbeat of each encounter, with all its peaks.

    A beat runs from one upstroke onset to the next and may span message boundaries, but never a
    gap. Peaks are in time order, with heights and delays relative to the onset. In a well-resolved
    ICP pulse the first three are the percussion, tidal and dicrotic waves, and a ``p2_p1_ratio``
    above 1 suggests reduced intracranial compliance.
    """
    start, span = F.col("time_us"), F.col("span_us")
    n_intervals = F.col("n_samples").cast("bigint") - 1
    # Even the longest beat needs two sampling intervals: one rising and one falling.
    can_resolve_beat = span.between(1, n_intervals * (_LONGEST_BEAT_US // 2))
    bursts = readings.filter(can_resolve_beat).select("csn", start, span, "samples")
    blocks = explode_time_blocks(
        bursts, start - _MARGIN_US, start + span + _MARGIN_US, _BLOCK_US
    )
    beats = blocks.groupBy(CLOCK_BLOCK, "csn").applyInArrow(
        _extract_beats, to_ddl(_BEAT)
    )
    return beats.select(
        "csn",
        from_micros(F.col("start_us")).alias("beat_start"),
        *(name for name in _BEAT if name not in ("csn", "start_us")),
        F.try_divide(F.get("peak_heights", 1), F.get("peak_heights", 0)).alias(
            "p2_p1_ratio"
        ),
    )
