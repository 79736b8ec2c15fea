"""Per-encounter pressure time series queries over ICP and arterial lead readings."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.domain import ARTERIAL_LEAD, ICP_LEAD
from bedwave.operators import perfusion, pressure, pulse
from bedwave.operators.cohort import filter_cohort_messages
from bedwave.operators.messages import select_lead_messages, extract_readings
from bedwave.sources.tables import load


def _load_icp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_readings(load(spark, data_dir, "wave_messages"), ICP_LEAD)


def _load_icp_and_arterial_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_readings(
        load(spark, data_dir, "wave_messages"), ICP_LEAD, ARTERIAL_LEAD
    )


def icp_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each encounter's ICP by minute and add a five-minute moving average."""
    return pressure.compute_minute_trend(_load_icp_readings(spark, data_dir))


def resample_icp_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each encounter's ICP to a 250 ms grid, interpolating only across short gaps."""
    return pressure.resample(_load_icp_readings(spark, data_dir))


def high_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes where an encounter's ICP stays above 25 mmHg for at least 30 seconds."""
    return pressure.detect_high_pressure_episodes(_load_icp_readings(spark, data_dir))


def daily_pressure_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ICP burden for each cohort encounter.

    Includes the time below, within and above the range, and the pressure dose above it.
    """
    messages = load(spark, data_dir, "wave_messages")
    cohort_messages = filter_cohort_messages(
        messages, load(spark, data_dir, "cohort_encounters")
    )
    return pressure.compute_daily_burden(extract_readings(cohort_messages, ICP_LEAD))


def perfusion_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cerebral perfusion pressure: the nearest arterial reading minus each ICP reading."""
    return perfusion.pair_nearest(_load_icp_and_arterial_readings(spark, data_dir))


def pressure_reactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute rolling correlation between ICP and arterial pressure."""
    return perfusion.reactivity(_load_icp_and_arterial_readings(spark, data_dir))


def pulse_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each burst's pulse frequency and amplitude to check whether the line is active."""
    return pulse.compute_pulse_spectrum(
        select_lead_messages(load(spark, data_dir, "wave_messages"), ICP_LEAD)
    )


def pulse_morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each encounter's ICP trace into heartbeats and detect the peaks of each beat."""
    return pulse.compute_pulse_morphology(_load_icp_readings(spark, data_dir))
