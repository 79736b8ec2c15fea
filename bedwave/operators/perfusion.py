"""Compare intracranial and arterial pressure. The operators take readings from both leads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.blocks import (
    CLOCK_BLOCK,
    is_primary_block,
    explode_time_blocks,
)
from bedwave.domain import ARTERIAL_LEAD, ICP_LEAD
from bedwave.functions.conditions import is_lead
from bedwave.functions.times import HOUR, MINUTE, SECOND, floor_to, from_micros

# Correlation is not meaningful if a lead's mean pressure varies by less than this, in mmHg.
_MIN_VARIATION = 0.01


def pair_nearest(readings: DataFrame, tolerance_us: int = 5 * SECOND) -> DataFrame:
    """As-of join each ICP reading to its encounter's nearest arterial reading; ties use the earlier one.

    Both leads are sorted together within time blocks, which avoids generating candidate pairs.
    """
    time = F.col("time_us")
    is_arterial = F.col("is_arterial")
    flagged = readings.select(
        "csn", time, "message_mean", is_lead(ARTERIAL_LEAD).alias("is_arterial")
    )
    margin_us = F.when(is_arterial, tolerance_us).otherwise(0)
    blocks = explode_time_blocks(
        flagged, time - margin_us, time + margin_us, 5 * MINUTE
    )

    window = Window.partitionBy(CLOCK_BLOCK, "csn").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_arterial = F.last(
        F.when(is_arterial, F.struct(time, "message_mean")), ignorenulls=True
    )
    with_neighbors = blocks.withColumns(
        {
            "before": last_arterial.over(window.orderBy(time, ~is_arterial)),
            "after": last_arterial.over(window.orderBy(time.desc(), is_arterial)),
        }
    )
    gap_before = time - F.col("before.time_us")
    gap_after = F.col("after.time_us") - time
    nearest = F.when(
        gap_before <= F.least(gap_after, F.lit(tolerance_us)), F.col("before")
    ).when(gap_after <= tolerance_us, F.col("after"))
    paired = with_neighbors.filter(~is_arterial).withColumn("partner", nearest)
    return paired.select(
        "csn",
        from_micros(time).alias("neuron_time"),
        F.col("message_mean").alias("icp_mean"),
        from_micros(F.col("partner.time_us")).alias("arterial_time"),
        F.col("partner.message_mean").alias("arterial_mean"),
        (F.col("partner.message_mean") - F.col("message_mean")).alias("perfusion"),
    )


def pair_levels_by_window(readings: DataFrame, slot_us: int) -> DataFrame:
    """Average each lead per encounter and tumbling window (slot), keeping slots that have both leads."""
    agg_exprs = []
    for name, lead in (("icp", ICP_LEAD), ("arterial", ARTERIAL_LEAD)):
        mean = F.when(is_lead(lead), F.col("message_mean"))
        agg_exprs += [
            F.count(mean).alias(f"n_{name}"),
            F.avg(mean).alias(f"{name}_level"),
        ]
    slots = readings.groupBy(
        "csn", floor_to(F.col("time_us"), slot_us).alias("slot_us")
    )
    return slots.agg(*agg_exprs).filter("n_icp > 0 AND n_arterial > 0")


def compute_perfusion_by_minute(readings: DataFrame) -> DataFrame:
    """Compute mean arterial minus mean intracranial pressure per encounter and clock minute."""
    return pair_levels_by_window(readings, MINUTE).select(
        "csn",
        from_micros(F.col("slot_us")).alias("minute_start"),
        "n_icp",
        "n_arterial",
        "icp_level",
        "arterial_level",
        (F.col("arterial_level") - F.col("icp_level")).alias("perfusion"),
    )


def reactivity(
    readings: DataFrame,
    slot_us: int = 10 * SECOND,
    n_slots: int = 30,
    min_slots: int = 12,
) -> DataFrame:
    """Compute the rolling Pearson correlation of the leads' means over the last ``n_slots`` time slots."""
    slot = F.col("slot_us")
    lookback_us = (n_slots - 1) * slot_us
    blocks = explode_time_blocks(
        pair_levels_by_window(readings, slot_us), slot, slot + lookback_us, HOUR
    )
    window = (
        Window.partitionBy(CLOCK_BLOCK, "csn")
        .orderBy(slot)
        .rangeBetween(-lookback_us, 0)
    )

    level_cols = ("icp_level", "arterial_level")
    variation = F.least(
        *(F.max(name).over(window) - F.min(name).over(window) for name in level_cols)
    )
    icp_stddev, arterial_stddev = (
        F.stddev_pop(name).over(window) for name in level_cols
    )
    correlation = F.try_divide(
        F.covar_pop(*level_cols).over(window), icp_stddev * arterial_stddev
    )
    correlated = blocks.withColumns(
        {
            "n_slots": F.count("*").over(window),
            "reactivity": F.when(variation >= _MIN_VARIATION, correlation),
        }
    )
    valid_slots = correlated.filter(
        is_primary_block(slot, HOUR) & (F.col("n_slots") >= min_slots)
    )
    return valid_slots.select(
        "csn", from_micros(slot).alias("slot_start"), "n_slots", "reactivity"
    )
