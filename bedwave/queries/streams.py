"""Streaming queries. Each replays input tables through a job and returns its stored result."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.domain import ARTERIAL_LEAD, ICP_LEAD
from bedwave.operators.messages import select_channel
from bedwave.sources.storage import new_shared_subdir
from bedwave.sources.tables import load
from bedwave.streaming.exports import (
    InboxScan,
    LiveCohortTotals,
    LiveScan,
    MessageIngest,
)
from bedwave.streaming.patients import PerfusionMinutes, PressureAlerts
from bedwave.streaming.replay import replay
from bedwave.streaming.wards import BedBoard, MonitoringSessions, UnitActivity


def stream_inbox_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each raw export file exactly once as it arrives."""
    job = InboxScan(spark, new_shared_subdir(spark, "stream"))
    return replay(job, load(spark, data_dir, "inbox_files"))


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously ingest messages into a single table, dropping exact duplicates."""
    job = MessageIngest(spark, new_shared_subdir(spark, "stream"))
    return replay(job, load(spark, data_dir, "wave_messages"))


def stream_scan_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each recording's verdict and ICP time as messages are appended to its export."""
    job = LiveScan(spark, new_shared_subdir(spark, "stream"))
    return replay(job, load(spark, data_dir, "wave_messages"))


def stream_cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cohort totals as new scan summaries arrive."""
    cohort = load(spark, data_dir, "cohort_encounters")
    job = LiveCohortTotals(spark, new_shared_subdir(spark, "stream"), cohort)
    return replay(job, load(spark, data_dir, "stored_summaries"))


def stream_unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pressure data volume per unit over a one-hour window sliding every 15 minutes."""
    job = UnitActivity(spark, new_shared_subdir(spark, "stream"))
    return replay(job, load(spark, data_dir, "wave_messages"))


def stream_monitoring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ICP messages per encounter to find when monitoring starts and stops."""
    job = MonitoringSessions(spark, new_shared_subdir(spark, "stream"))
    return replay(job, load(spark, data_dir, "wave_messages"))


def stream_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts on sustained high pressure and clear them when the pressure drops."""
    job = PressureAlerts(spark, new_shared_subdir(spark, "stream"))
    return replay(job, load(spark, data_dir, "wave_messages"))


def stream_perfusion_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute perfusion pressure by encounter and minute from separate ICP and arterial streams."""
    messages = load(spark, data_dir, "wave_messages")
    job = PerfusionMinutes(spark, new_shared_subdir(spark, "stream"))
    return replay(
        job, select_channel(messages, ICP_LEAD), select_channel(messages, ARTERIAL_LEAD)
    )


def stream_bed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table with the latest ICP message for each bed."""
    job = BedBoard(spark, new_shared_subdir(spark, "stream"))
    return replay(job, load(spark, data_dir, "wave_messages"))
