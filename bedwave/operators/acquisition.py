"""Acquisition metrics: recorded time and data volume by counting method, site and device."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.ordering import with_running_aggregates
from bedwave.domain import BED_KEYS, PRESSURE_CHANNEL_KEYS
from bedwave.functions.aggregates import partial_sum_us, sum_or_zero, try_sum_us
from bedwave.functions.conditions import in_range, is_pressure
from bedwave.functions.samples import is_numeric, token_count
from bedwave.functions.times import from_micros, to_micros
from bedwave.operators.channels import counts_as_icp, aggregate_valid_files
from bedwave.operators.messages import decode_samples, with_message_span


def compute_icp_time_by_message(messages: DataFrame) -> DataFrame:
    """Compute ICP time per pressure recording, applying the range test by channel, message and both."""
    message_in_range = in_range(F.col("message_mean"))
    extra_aggs = [
        F.count_if(message_in_range).alias("n_in_range"),
        partial_sum_us("span_us", where=message_in_range).alias("in_range_us"),
    ]
    channel_stats = aggregate_valid_files(messages, extra=extra_aggs).filter(
        is_pressure()
    )
    return channel_stats.groupBy("file_path").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_in_range").alias("n_in_range"),
        try_sum_us("span_us", where=counts_as_icp()).alias("by_channel_us"),
        try_sum_us("in_range_us").alias("by_message_us"),
        try_sum_us("in_range_us", where=counts_as_icp()).alias("by_both_us"),
    )


def compute_wall_clock_time(messages: DataFrame) -> DataFrame:
    """Compute each encounter's summed message spans and wall-clock coverage (overlaps counted once)."""
    spans = with_message_span(messages).filter("csn IS NOT NULL AND span_us > 0")
    spans_by_start = spans.groupBy(
        "csn", to_micros("neuron_time").alias("start_us")
    ).agg(
        partial_sum_us("span_us").alias("summed_us"),
        F.max("span_us").alias("longest_us"),
    )
    end = F.col("start_us") + F.col("longest_us")
    with_max_end = with_running_aggregates(
        spans_by_start, ["csn"], ["start_us"], maxima={"reach": end}
    )
    newly_covered = F.greatest(end - F.greatest("start_us", "reach"), F.lit(0))
    return with_max_end.groupBy("csn").agg(
        try_sum_us("summed_us").alias("summed_us"),
        F.sum(newly_covered).alias("covered_us"),
        from_micros(F.min("start_us")).alias("first_time"),
        from_micros(F.max(end)).alias("last_time"),
    )


def candidate_ranges(low_bounds: Sequence[int], high_bounds: Sequence[int]) -> Column:
    """Return a generator column that emits one row per ``low_bound`` and ``high_bound`` combination."""
    pairs = ", ".join(
        f"({low:d}, {high:d})" for low, high in product(low_bounds, high_bounds)
    )
    return F.inline(F.expr(f"array({pairs})")).alias("low_bound", "high_bound")


def sweep_thresholds(
    messages: DataFrame,
    low_bounds: Sequence[int] = (-5, 0, 5),
    high_bounds: Sequence[int] = (15, 20, 25, 30, 35, 40),
) -> DataFrame:
    """Compute qualifying counts and ICP time for each candidate range in one pass over the samples."""
    ranges = candidate_ranges(low_bounds, high_bounds)
    bound_cols = ["low_bound", "high_bound"]
    channel_stats = aggregate_valid_files(messages, by=["csn"]).filter(is_pressure())
    row_number = F.row_number().over(
        Window.partitionBy(*PRESSURE_CHANNEL_KEYS).orderBy("csn")
    )
    qualifies = F.col("channel_mean").between(F.col("low_bound"), F.col("high_bound"))
    candidates = channel_stats.withColumn("tally_no", row_number).select("*", ranges)
    recordings = candidates.groupBy("file_path", *bound_cols).agg(
        F.count_if(qualifies & (F.col("tally_no") == 1)).alias("n_channels"),
        partial_sum_us("span_us", qualifies & F.col("channel_id").isNotNull()).alias(
            "icp_time_us"
        ),
        F.collect_set("csn").alias("encounters"),
    )
    qualifying = recordings.filter("n_channels > 0").select(
        "*", F.posexplode_outer("encounters").alias("member_no", "csn")
    )
    all_ranges = messages.sparkSession.range(1).select(ranges)
    is_first_row = F.zeroifnull("member_no") == 0
    combined = qualifying.unionByName(all_ranges, allowMissingColumns=True)
    return combined.groupBy(bound_cols).agg(
        sum_or_zero("n_channels", where=is_first_row).alias("n_channels"),
        F.count(F.when(is_first_row, F.col("file_path"))).alias("n_recordings"),
        F.count_distinct("csn").alias("n_encounters"),
        try_sum_us("icp_time_us", where=is_first_row).alias("icp_time_us"),
    )


def rollup_by_site(messages: DataFrame) -> DataFrame:
    """Roll up ICP time by each message's bed, with unit and facility subtotals and a grand total."""
    channel_stats = aggregate_valid_files(messages, by=[*BED_KEYS, "csn"]).filter(
        is_pressure() & counts_as_icp()
    )
    depth = (len(BED_KEYS) - F.bit_count(F.grouping_id())).cast("int")
    metrics = {
        "n_messages": F.sum("n_messages"),
        "n_files": F.count_distinct("file_path"),
        "n_encounters": F.count_distinct("csn"),
        "icp_time_us": try_sum_us("span_us"),
    }
    site_totals = channel_stats.rollup(*BED_KEYS).agg(
        depth.alias("place_depth"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return site_totals.select("place_depth", *BED_KEYS, *metrics)


def build_device_inventory(messages: DataFrame) -> DataFrame:
    """Summarize each device's locations, active period and message counts, including unusable ones."""
    partial_stats = decode_samples(messages).groupBy(
        "device_attributes", "file_path", "csn", "point_of_care"
    )
    partial_stats = partial_stats.agg(
        F.count("*").alias("n_messages"),
        F.count_if(is_pressure()).alias("n_pressure"),
        F.count_if(~is_numeric(F.col("samples"))).alias("n_unusable"),
        F.min("neuron_time").alias("first_time"),
        F.max("neuron_time").alias("last_time"),
    )
    return partial_stats.groupBy("device_attributes").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_messages", "n_pressure", "n_unusable")
        ),
        F.count_distinct("file_path").alias("n_files"),
        F.count_distinct("csn").alias("n_encounters"),
        F.sort_array(F.collect_set("point_of_care")).alias("points_of_care"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def compute_daily_volume(messages: DataFrame) -> DataFrame:
    """Aggregate messages, sample points, bytes and recorded time per facility, label and day."""
    day = F.col("neuron_time").cast("date").alias("message_date")
    with_sizes = with_message_span(messages).withColumn(
        "n_points", token_count(F.col("sample_data"))
    )
    return with_sizes.groupBy("facility", "wave_label", day).agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("file_path").alias("n_files"),
        F.sum("n_points").alias("n_points"),
        sum_or_zero(F.octet_length("sample_data")).alias("n_bytes"),
        try_sum_us(F.greatest("span_us", F.lit(0))).alias("recorded_us"),
        F.max("n_points").alias("longest_burst"),
    )
