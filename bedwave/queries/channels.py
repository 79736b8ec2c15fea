"""Queries for message decoding and channel statistics."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.domain import CHANNEL_KEYS, RECORDING_KEYS
from bedwave.functions.conditions import is_pressure
from bedwave.operators import channels, messages, statistics
from bedwave.sources.storage import resolve_output_path
from bedwave.sources.tables import load, write_table


def _load_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.select_labels(load(spark, data_dir, "wave_messages"))


def resolve_sample_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the sample type used to decode each recording and count nonconforming messages."""
    checked = messages.with_sample_checks(
        messages.decode_samples(_load_labelled_messages(spark, data_dir))
    )
    return channels.resolve_sample_type(checked, RECORDING_KEYS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the samples of all valid exports to numbers, adding each message's mean and span."""
    decoded = messages.decode_samples(
        channels.sound_messages(_load_labelled_messages(spark, data_dir))
    )
    return messages.with_message_mean(messages.with_message_span(decoded)).select(
        "file_path",
        "row_index",
        "wave_label",
        "channel_id",
        "samples",
        "message_mean",
        "span_us",
    )


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message means per channel for valid exports and flag channels in the ICP range."""
    stats = channels.compute_channel_stats(
        channels.with_message_metrics(_load_labelled_messages(spark, data_dir))
    )
    return channels.filter_valid_files(channels.validate_aggregates(stats)).select(
        *CHANNEL_KEYS,
        "n_messages",
        "channel_mean",
        "channel_median",
        "channel_min",
        "channel_max",
        "is_valid",
    )


def qualifying_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all messages from channels that qualify as ICP to a dataset for downstream studies."""
    target = resolve_output_path(spark, out_dir, "messages")
    return write_table(
        channels.qualifying_messages(_load_labelled_messages(spark, data_dir)), target
    )


def sample_level_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample-level channel statistics, including mean of message medians, min and max."""
    return statistics.compute_sample_level_stats(
        messages.filter_numeric_messages(_load_labelled_messages(spark, data_dir))
    )


def approx_channel_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's median and tail quantiles in a single pass with bounded memory."""
    return statistics.estimate_channel_quantiles(
        messages.filter_numeric_messages(_load_labelled_messages(spark, data_dir))
    )


def approx_unit_pressure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ICP sample quantiles per unit, to compare sites and detect calibration drift."""
    icp_messages = messages.select_channel(load(spark, data_dir, "wave_messages"))
    return statistics.estimate_unit_quantiles(
        messages.filter_numeric_messages(icp_messages)
    )


def clipped_channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pressure channel means with outlier bursts excluded.

    Shows where artifacts changed the result of a channel's range check.
    """
    pressure_messages = load(spark, data_dir, "wave_messages").filter(is_pressure())
    return statistics.compute_clipped_means(
        messages.filter_numeric_messages(pressure_messages)
    )
