"""Extract all waveforms recorded during the ICP monitoring periods of a cohort's encounters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.blocks import CLOCK_BLOCK, explode_time_blocks, row_block_id
from bedwave.distributed.intervals import merge_intervals
from bedwave.distributed.joins import join_lookup
from bedwave.domain import PRESSURE_CHANNEL_KEYS
from bedwave.functions.conditions import has_label, is_pressure
from bedwave.functions.times import DAY, SECOND, floor_to, from_micros, to_micros
from bedwave.operators.channels import (
    counts_as_icp,
    validate_aggregates,
    with_message_metrics,
    aggregate_channels,
)
from bedwave.operators.cohort import filter_cohort_messages
from bedwave.operators.manifest import prefilter_by_files
from bedwave.operators.messages import decode_samples
from bedwave.sources.storage import materialize

MAX_GAP_US = 10 * SECOND


def find_monitoring_periods(
    messages: DataFrame, channels: DataFrame, max_gap_us: int
) -> DataFrame:
    """Merge each encounter's intervals on the given pressure channels, splitting at longer gaps."""
    intervals = messages.filter(is_pressure()).select(
        *PRESSURE_CHANNEL_KEYS,
        "row_index",
        "csn",
        to_micros("neuron_time").alias("start_us"),
        to_micros("measurement_time").alias("end_us"),
        F.lit(1).alias("n_messages"),
    )
    nonempty_intervals = intervals.filter("end_us > start_us")
    valid_intervals = join_lookup(
        nonempty_intervals, channels, PRESSURE_CHANNEL_KEYS, "left_semi", row_block_id()
    )
    return merge_intervals(valid_intervals, ["csn"], max_gap_us).select(
        "csn", "start_us", "end_us"
    )


def extract_monitored_signals(
    messages: DataFrame, cohort: DataFrame, max_gap_us: int = MAX_GAP_US
) -> DataFrame:
    """Return labelled cohort messages from valid files that start within a monitoring period.

    Only files containing cohort messages are validated. Periods are bucketed by each day they
    overlap, so a message joins to its encounter's periods for that day rather than the whole stay.
    """
    cohort_messages = filter_cohort_messages(messages.filter(has_label()), cohort)
    files = materialize(cohort_messages.select("file_path").distinct())
    validated = validate_aggregates(
        aggregate_channels(with_message_metrics(prefilter_by_files(messages, files)))
    )
    validated = materialize(validated)
    invalid_files = validated.filter("fault IS NOT NULL").select("file_path").distinct()
    icp_channels = validated.filter(F.isnull("fault") & is_pressure() & counts_as_icp())
    icp_channels = icp_channels.select(*PRESSURE_CHANNEL_KEYS).distinct()

    start = F.col("start_us")
    end = F.col("end_us")
    time = to_micros("neuron_time")
    periods = explode_time_blocks(
        find_monitoring_periods(cohort_messages, icp_channels, max_gap_us),
        start,
        end,
        DAY,
    )
    valid_messages = join_lookup(
        cohort_messages, invalid_files, ["file_path"], "left_anti", row_block_id()
    )
    bucketed = valid_messages.withColumn(CLOCK_BLOCK, floor_to(time, DAY))
    salt = row_block_id()
    joined = join_lookup(
        bucketed, materialize(periods), ["csn", CLOCK_BLOCK], "inner", salt
    )
    return decode_samples(joined.filter(time.between(start, end))).select(
        "csn",
        from_micros(start).alias("period_start"),
        from_micros(end).alias("period_end"),
        *("file_path", "row_index", "wave_label", "wave_id", "channel_id"),
        *("neuron_time", "measurement_time", "samples"),
    )
