"""Pressure data acquisition metrics by location, encounter and device."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.operators import acquisition, beds
from bedwave.operators.channels import qualifying_messages
from bedwave.sources.tables import load


def icp_time_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ICP time under the scan's channel-level range check and a message-level check."""
    return acquisition.compute_icp_time_by_message(
        load(spark, data_dir, "wave_messages")
    )


def icp_wall_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wall-clock monitoring time per encounter.

    Overlapping channels, files and retransmissions are counted once.
    """
    return acquisition.compute_wall_clock_time(
        qualifying_messages(load(spark, data_dir, "wave_messages"))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scan's yield across pressure ranges, so that a site can tune its thresholds."""
    return acquisition.sweep_thresholds(load(spark, data_dir, "wave_messages"))


def site_acquisition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ICP time by bed, with subtotals per unit and facility."""
    return acquisition.rollup_by_site(load(spark, data_dir, "wave_messages"))


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and when each device sent data, and how much of it was unusable."""
    return acquisition.build_device_inventory(load(spark, data_dir, "wave_messages"))


def data_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data size, sample count and recorded time per facility, label and day."""
    return acquisition.compute_daily_volume(load(spark, data_dir, "wave_messages"))


def encounter_bed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's sequence of stays across beds and units."""
    return beds.compute_bed_stays(load(spark, data_dir, "wave_messages"))


def bed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beds with overlapping encounters, a sign of waveforms assigned to the wrong patient."""
    return beds.find_bed_conflicts(load(spark, data_dir, "wave_messages"))
