"""Data quality checks for invalid messages, unreliable timestamps, gaps, flatlines and spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.intervals import merge_intervals
from bedwave.distributed.joins import join_lookup, join_null_safe
from bedwave.distributed.ordering import (
    SLICE_COL,
    exact_medians,
    find_runs,
    assign_range_slices,
    number_runs,
    with_sliced_running_aggregates,
)
from bedwave.domain import CHANNEL_KEYS, PRESSURE_CHANNEL_KEYS, TIME_ORDER
from bedwave.functions.arrays import adjacent_differences
from bedwave.functions.conditions import is_pressure
from bedwave.functions.samples import (
    channel_number,
    first_invalid_position,
    is_known_type,
    tokens,
)
from bedwave.functions.times import SECOND, from_micros, micros_between, to_micros
from bedwave.operators.messages import (
    decode_samples,
    filter_numeric_messages,
    select_labels,
    with_sample_checks,
)
from bedwave.sources.storage import materialize


def with_rejection_reasons(messages: DataFrame) -> DataFrame:
    """Validate each message independently against its declared data type.

    Adds an array of rejection ``reasons``, which is null for a valid message, and the position
    and text of the first invalid token.
    """
    sample_data = F.col("sample_data")
    data_type = F.col("data_type")
    start = F.col("neuron_time")
    end = F.col("measurement_time")
    rejection_rules = {
        "no_label": F.col("wave_label").isNull(),
        "bad_channel_id": channel_number(F.col("channel_id")).isNull(),
        "unknown_type": ~is_known_type(data_type),
        "no_samples": sample_data.isNull(),
        "bad_sample": F.col("breaks_own_type"),
        "no_time": start.isNull() | end.isNull(),
        "negative_span": end < start,
    }
    reasons_csv = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rejection_rules.items())
    )
    reasons = F.split(F.nullif(reasons_csv, F.lit("")), ",")
    position = F.when(
        F.col("breaks_own_type"), first_invalid_position(sample_data, data_type)
    ).cast("int")
    validated = with_sample_checks(decode_samples(messages)).select(
        *messages.columns, reasons.alias("reasons"), position.alias("first_bad_pos")
    )
    token = F.when(
        F.col("first_bad_pos").isNotNull(), F.get(tokens(sample_data), "first_bad_pos")
    )
    return validated.withColumn("first_bad_token", token)


def audit_timestamps(messages: DataFrame) -> DataFrame:
    """Count messages with missing, reversed, duplicate and late timestamps per channel.

    A message is late if one that arrived before it has a later timestamp.
    """
    start = F.col("neuron_time")
    end = F.col("measurement_time")
    blocks = select_labels(messages).select(
        *CHANNEL_KEYS, "row_index", start, end, row_block_id().alias(SLICE_COL)
    )
    with_latest = with_sliced_running_aggregates(
        blocks, CHANNEL_KEYS, ["row_index"], maxima={"latest": start}
    )
    lateness = F.greatest(micros_between("neuron_time", "latest"), F.lit(0))
    return with_latest.groupBy(*CHANNEL_KEYS).agg(
        F.count("*").alias("n_messages"),
        F.count_if(start.isNull() | end.isNull()).alias("n_missing"),
        F.count_if(end < start).alias("n_reversed"),
        (F.count(start) - F.count_distinct(start)).alias("n_repeated"),
        F.count_if(start < F.col("latest")).alias("n_late"),
        F.max(lateness).alias("max_lateness_us"),
    )


def find_recording_segments(
    messages: DataFrame, max_gap_us: int = 10 * SECOND
) -> DataFrame:
    """Find each channel's continuous recording segments and the gap preceding each one."""
    valid_spans = select_labels(messages).filter("measurement_time >= neuron_time")
    intervals = valid_spans.select(
        *CHANNEL_KEYS,
        to_micros("neuron_time").alias("start_us"),
        to_micros("measurement_time").alias("end_us"),
        F.lit(1).alias("n_messages"),
    )
    segments = merge_intervals(intervals, CHANNEL_KEYS, max_gap_us)
    return number_runs(segments, CHANNEL_KEYS, "segment_no").select(
        *CHANNEL_KEYS,
        "segment_no",
        from_micros(F.col("start_us")).alias("start_time"),
        from_micros(F.col("end_us")).alias("end_time"),
        "n_messages",
        "gap_before_us",
    )


def _with_flatline_runs(numeric_messages: DataFrame) -> DataFrame:
    """Summarize the runs of equal samples in each burst.

    ``longest`` is the maximum run length. ``ends`` holds the first run and, if there is more than
    one, the last, since these may continue into adjacent bursts.
    """
    run_boundaries = F.expr("""filter(
            sequence(0, size(samples)),
            i -> NOT get(samples, i) <=> get(samples, i - 1))""")
    with_lengths = numeric_messages.withColumn("borders", run_boundaries).withColumn(
        "lengths", adjacent_differences(F.col("borders"))
    )
    edge_runs = F.expr("""slice(
            array(
                struct(0 AS side, samples[0] AS level, lengths[0] AS length),
                struct(
                    1 AS side,
                    element_at(samples, -1) AS level,
                    element_at(lengths, -1) AS length)),
            1, size(lengths))""")
    return with_lengths.withColumns(
        {
            "ends": edge_runs,
            "longest": F.array_max("lengths"),
            "is_flat": F.expr("size(lengths) = 1 AND size(samples) > 1"),
        }
    )


def compute_signal_quality(messages: DataFrame, spike_height: float = 50) -> DataFrame:
    """Compute flatline and spike counts and the longest run of equal samples per pressure channel.

    A burst counts as a spike if its mean is more than ``spike_height`` above the channel's median.
    """
    keys = PRESSURE_CHANNEL_KEYS
    pressure = messages.filter(is_pressure()).select(*keys, *TIME_ORDER, "sample_data")
    bursts = _with_flatline_runs(
        filter_numeric_messages(assign_range_slices(pressure, keys, TIME_ORDER))
    )
    bursts = materialize(bursts.drop("sample_data", "samples", "borders", "lengths"))

    merged_runs = find_runs(
        bursts.select(SLICE_COL, *keys, *TIME_ORDER, "longest", F.inline("ends")),
        keys,
        [*TIME_ORDER, "side"],
        continues=lambda previous: (F.col("side") == 0)
        & (previous("level") == F.col("level")),
        merges={"side": F.max, "level": F.min, "length": F.sum, "longest": F.max},
        keep=F.col("length") > F.col("longest"),
    )
    cross_burst_max = merged_runs.groupBy(*keys).agg(
        F.max("length").alias("longest_across")
    )

    medians = materialize(exact_medians(bursts, keys, "message_mean", "median"))
    with_medians = join_lookup(bursts, medians, keys, "inner", F.col(SLICE_COL))
    channel_stats = with_medians.groupBy(*keys).agg(
        F.count("*").alias("n_messages"),
        F.avg("message_mean").alias("mean_level"),
        F.count_if("is_flat").alias("n_flat"),
        F.count_if(F.col("message_mean") - F.col("median") > spike_height).alias(
            "n_spiked"
        ),
        F.max("longest").alias("longest_within"),
    )
    length_cols = ("longest_within", "longest_across")
    channels = join_null_safe(channel_stats, cross_burst_max, keys, "left")
    return channels.withColumn("longest_flat_run", F.greatest(*length_cols)).drop(
        *length_cols
    )
