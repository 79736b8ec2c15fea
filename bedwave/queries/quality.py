"""Data quality queries for messages, timestamps and signals."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.operators import messages, quality
from bedwave.plans.quarantine import quarantine, salvage
from bedwave.sources.storage import resolve_output_path
from bedwave.sources.tables import load


def quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with rejection reasons so the rest of each file stays usable."""
    output_path = resolve_output_path(spark, out_dir, "messages")
    rejected = quarantine(load(spark, data_dir, "wave_messages"), output_path).rejected
    return rejected.select(
        "file_path", "row_index", "reasons", "first_bad_pos", "first_bad_token"
    )


def salvage_faulty_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each faulty export's recording counts and ICP time after dropping invalid messages."""
    return salvage(
        load(spark, data_dir, "wave_messages"),
        resolve_output_path(spark, out_dir, "salvage"),
    )


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each export's messages by time and compute their displacement from arrival order."""
    return messages.order_messages(load(spark, data_dir, "wave_messages"))


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, reversed, duplicate and out-of-order timestamps per channel."""
    return quality.audit_timestamps(load(spark, data_dir, "wave_messages"))


def recording_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's continuous recording segments and the gaps between them."""
    return quality.find_recording_segments(load(spark, data_dir, "wave_messages"))


def signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flatlines and spikes per pressure channel, which a range check on the mean misses."""
    return quality.compute_signal_quality(load(spark, data_dir, "wave_messages"))
