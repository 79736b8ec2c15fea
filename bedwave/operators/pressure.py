"""Time-series analysis of intracranial pressure per encounter: trends, episodes, alerts and burden.

The operators take the readings of one lead, from :func:`bedwave.operators.messages.extract_readings`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.blocks import (
    CLOCK_BLOCK,
    is_primary_block,
    explode_time_blocks,
)
from bedwave.distributed.joins import join_lookup
from bedwave.distributed.ordering import (
    SLICE_COL,
    find_runs,
    assign_range_slices,
    with_running_aggregates,
)
from bedwave.distributed.tasks import is_large, num_shuffle_partitions
from bedwave.domain import ICP_RANGE, PressureRange
from bedwave.functions.aggregates import sum_or_zero, try_sum_us
from bedwave.functions.conditions import in_range
from bedwave.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    from_micros,
    sample_offset,
)
from bedwave.sources.storage import materialize


def compute_minute_trend(readings: DataFrame, moving_minutes: int = 5) -> DataFrame:
    """Aggregate samples per clock minute, with a moving average over the last ``moving_minutes``."""
    n_samples = F.col("n_samples")
    minute = F.col("minute_us")
    minute_stats = readings.groupBy(
        "csn", floor_to(F.col("time_us"), MINUTE).alias("minute_us")
    ).agg(
        F.count("*").alias("n_readings"),
        F.sum(n_samples).alias("n_samples"),
        (F.sum(F.col("message_mean") * n_samples) / F.sum(n_samples)).alias(
            "mean_value"
        ),
        F.min("sample_min").alias("min_value"),
        F.max("sample_max").alias("max_value"),
    )
    lookback_us = (moving_minutes - 1) * MINUTE
    window = (
        Window.partitionBy(CLOCK_BLOCK, "csn")
        .orderBy(minute)
        .rangeBetween(-lookback_us, 0)
    )
    blocks = explode_time_blocks(minute_stats, minute, minute + lookback_us, HOUR)
    smoothed = blocks.withColumn("moving_mean", F.avg("mean_value").over(window))
    return smoothed.filter(is_primary_block(minute, HOUR)).select(
        "csn",
        from_micros(minute).alias("minute_start"),
        *minute_stats.columns[2:],
        "moving_mean",
    )


def _explode_samples_by_block(
    readings: DataFrame, margin_us: int, block_us: int
) -> DataFrame:
    """Explode readings into timestamped samples per time block, including up to ``margin_us`` after it.

    Messages are shuffled whole and exploded in the task that needs them. The exploded rows are far
    larger than the shuffle size suggests, so the partition count is based on the input size.
    """
    start = F.col("time_us")
    span = F.col("span_us")
    n_samples = F.col("n_samples")

    def get_blocks_between(first_us: Column, last_us: Column) -> Column:
        first_block = floor_to(first_us - margin_us, block_us)
        last_block = floor_to(last_us, block_us)
        return F.sequence(first_block, last_block, F.lit(block_us))

    def get_sample_blocks(_: Column, position: Column) -> Column:
        time = start + sample_offset(position, n_samples, span)
        return get_blocks_between(time, time)

    # A clock error can make a message span years; replicate it only to blocks where it has samples.
    sparse_blocks = F.array_distinct(
        F.flatten(F.transform("samples", get_sample_blocks))
    )
    blocks = F.when(
        span <= block_us, get_blocks_between(start, start + span)
    ).otherwise(sparse_blocks)
    replicated = readings.withColumn(CLOCK_BLOCK, F.explode(blocks))
    partition_args = (
        [num_shuffle_partitions(replicated)] if is_large(replicated) else []
    )
    samples = replicated.repartition(*partition_args, CLOCK_BLOCK, "csn").select(
        "*", F.posexplode("samples")
    )
    time = (start + sample_offset(F.col("pos"), n_samples, span)).alias("point_us")
    points = samples.select(CLOCK_BLOCK, "csn", time, F.col("col").alias("value"))
    return points.filter(
        (F.col("point_us") - F.col(CLOCK_BLOCK)).between(0, block_us + margin_us)
    )


def resample(
    readings: DataFrame, step_us: int = 250_000, max_gap_us: int = SECOND
) -> DataFrame:
    """Resample onto a regular time grid, interpolating linearly across gaps of at most ``max_gap_us``.

    Samples with the same timestamp are averaged. Nothing is extrapolated.
    """
    block_us = 5 * MINUTE
    valid_readings = readings.filter("span_us > 0 AND n_samples > 1")
    points = _explode_samples_by_block(valid_readings, max_gap_us, block_us)
    window = Window.partitionBy(CLOCK_BLOCK, "csn").orderBy("point_us")
    averaged = points.withColumn(
        "value", F.avg("value").over(window.rangeBetween(0, 0))
    )
    segments = averaged.withColumns(
        {
            "next_us": F.lead("point_us").over(window),
            "next": F.lead("value").over(window),
        }
    )

    # Each point covers the grid from its own timestamp (inclusive) to the next point's (exclusive),
    # so when points share a timestamp, only the last one emits rows.
    time = F.col("point_us")
    gap = F.col("next_us") - F.col("point_us")
    grid_start = floor_to(time + (step_us - 1), step_us)
    grid_end = F.when(gap <= max_gap_us, F.col("next_us") - 1).otherwise(time)
    grid = segments.filter(
        is_primary_block(time, block_us) & (grid_start <= grid_end)
    ).withColumn("grid_us", F.explode(F.sequence(grid_start, grid_end, F.lit(step_us))))
    elapsed = F.col("grid_us") - time
    value = F.col("value")
    interpolated = value + (F.col("next") - value) * elapsed / gap
    return grid.select(
        "csn",
        from_micros(F.col("grid_us")).alias("grid_time"),
        F.when(elapsed == 0, value).otherwise(interpolated).alias("sample_value"),
    )


def detect_high_pressure_episodes(
    readings: DataFrame,
    threshold: float = ICP_RANGE.high,
    max_gap_us: int = 10 * SECOND,
    min_duration_us: int = 30 * SECOND,
) -> DataFrame:
    """Find runs above the threshold lasting at least ``min_duration_us``, with no gap over ``max_gap_us``."""
    mean = F.col("message_mean")
    time = F.col("time_us")
    sliced = assign_range_slices(readings.select("csn", time, mean), ["csn"], [time])
    initial_runs = sliced.withColumns(
        {
            "is_high": mean > threshold,
            "last_us": time,
            "n_readings": F.lit(1),
            "level_total": mean,
            "peak_level": mean,
        }
    )
    duration = F.col("last_us") - time
    runs = find_runs(
        initial_runs,
        ["csn"],
        ["time_us"],
        continues=lambda previous: (
            (previous("is_high") == F.col("is_high"))
            & (time - previous("last_us") <= max_gap_us)
        ),
        merges={
            "is_high": F.max,
            "time_us": F.min,
            "last_us": F.max,
            "n_readings": F.sum,
            "level_total": F.sum,
            "peak_level": F.max,
        },
        keep=F.col("is_high") & (duration >= min_duration_us),
    )
    return runs.select(
        "csn",
        from_micros(time).alias("start_time"),
        from_micros(F.col("last_us")).alias("end_time"),
        duration.alias("duration_us"),
        "n_readings",
        (F.col("level_total") / F.col("n_readings")).alias("mean_level"),
        "peak_level",
    )


def detect_pressure_alerts(
    readings: DataFrame, raise_above: float, clear_at: float, n_consecutive: int
) -> DataFrame:
    """Detect alerts that are raised after ``n_consecutive`` high readings and cleared at the next low one.

    A low reading always clears any open alert. Each session (``spell``) ends with a low reading, so
    it contains at most one alert and no state has to be carried between readings.
    """
    mean = F.col("message_mean")
    time = F.col("time_us")
    is_high = mean > raise_above
    is_low = mean <= clear_at
    counters = {"spell": is_low.cast("int"), "streak": (~is_high).cast("int")}
    sessionized = materialize(
        with_running_aggregates(
            readings.select("csn", time, mean), ["csn"], ["time_us"], sums=counters
        )
    )
    row_number = F.row_number().over(Window.partitionBy("streak", "csn").orderBy(time))
    triggers = (
        sessionized.filter(is_high)
        .withColumn("place", row_number)
        .filter(F.col("place") == n_consecutive)
    )
    alert_starts = materialize(
        triggers.groupBy("csn", "spell").agg(F.min(time).alias("raised_us"))
    )
    session_readings = join_lookup(
        sessionized, alert_starts, ["csn", "spell"], "inner", F.col(SLICE_COL)
    )
    alert_readings = session_readings.filter(time >= F.col("raised_us"))
    return alert_readings.groupBy(
        "csn", from_micros(F.col("raised_us")).alias("raised_at")
    ).agg(
        from_micros(F.max(F.when(is_low, time))).alias("cleared_at"),
        F.count_if(~is_low).alias("n_readings"),
        F.max(mean).alias("peak_level"),
    )


def compute_daily_burden(
    readings: DataFrame, normal_range: PressureRange = ICP_RANGE
) -> DataFrame:
    """Compute the time below, within and above the range, and the dose above it, per encounter and day."""
    mean = F.col("message_mean")
    span = F.col("span_us")
    is_above = mean > normal_range.high
    day = F.col("neuron_time").cast("date").alias("reading_date")
    metrics = {
        "below_us": try_sum_us(span, where=mean < normal_range.low),
        "in_range_us": try_sum_us(span, where=in_range(mean, normal_range)),
        "above_us": try_sum_us(span, where=is_above),
        "weighted_mean": F.sum(mean * span) / F.sum(span.cast("double")),
        "dose_mmhg_hours": sum_or_zero(
            (mean - normal_range.high) * span / HOUR, where=is_above
        ),
    }
    daily = readings.filter(span > 0).groupBy("csn", day)
    daily = daily.agg(*(expr.alias(name) for name, expr in metrics.items()))
    first_day = F.min("reading_date").over(Window.partitionBy("csn"))
    day_no = (F.datediff("reading_date", first_day) + 1).alias("day_no")
    return daily.select("csn", "reading_date", day_no, *metrics)
