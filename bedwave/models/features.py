"""Burst features, training labels and the train/test split shared by the models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.domain import PRESSURE_CHANNEL_KEYS
from bedwave.functions.arrays import adjacent_differences
from bedwave.functions.conditions import is_pressure
from bedwave.functions.times import SECOND
from bedwave.operators.messages import filter_numeric_messages, with_message_span

# Models are trained on data available before this date and tested on the rest.
TEST_START_DATE = date(2025, 7, 1)


def data_split(timestamp: Column, test_start: date) -> Column:
    """Return ``train`` before ``test_start``, ``test`` on or after it, and null for a null timestamp."""
    is_test = timestamp >= F.lit(test_start.isoformat()).cast("timestamp_ntz")
    return F.when(is_test, "test").when(~is_test, "train")


def clip_value(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, replacing null and NaN with 0."""
    filled = F.nanvl(F.coalesce(value, F.lit(0.0)), F.lit(0.0))
    return F.least(F.greatest(filled, F.lit(-limit)), F.lit(limit))


def extract_pressure_features(messages: DataFrame) -> DataFrame:
    """Filter to numeric pressure messages and apply :func:`with_shape_features`."""
    return with_shape_features(filter_numeric_messages(messages.filter(is_pressure())))


def with_shape_features(decoded: DataFrame) -> DataFrame:
    """Add waveform shape features to decoded messages that already have ``message_mean``.

    Adds ``pulse_size`` (peak-to-peak amplitude), the ``mean_step`` and ``steepest_step`` between
    adjacent samples, ``rise_share`` (the steepest rise over the sum of the steepest rise and
    fall), ``fullness`` (the min-max normalized mean) and ``swings_per_second`` (total variation
    per second, in units of pulse size).
    """
    bursts = with_message_span(decoded)
    min_sample = F.array_min("samples")
    n_steps = F.array_size("steps")
    total_variation = F.aggregate(
        "steps", F.lit(0.0), lambda acc, step: acc + F.abs(step)
    )
    bursts = bursts.withColumn(
        "steps", adjacent_differences(F.col("samples"))
    ).withColumns(
        {"pulse_size": F.array_max("samples") - min_sample, "travel": total_variation}
    )
    max_rise = F.array_max("steps")
    max_fall = -F.array_min("steps")
    pulse_size = F.col("pulse_size")
    return bursts.withColumns(
        {
            "mean_step": F.try_divide("travel", n_steps),
            "steepest_step": F.greatest(max_rise, max_fall, F.lit(0.0)),
            "rise_share": F.try_divide(max_rise, max_rise + max_fall),
            "fullness": F.try_divide(F.col("message_mean") - min_sample, pulse_size),
            "swings_per_second": F.try_divide(
                F.col("travel") * SECOND, pulse_size * F.abs("span_us")
            ),
        }
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each pressure channel's latest labelled review, breaking ties by highest ``review_id``."""
    labelled = reviews.filter(is_pressure() & F.col("is_icp").isNotNull())
    latest = F.max(F.struct("reviewed_at", "review_id", "is_icp")).alias("review")
    latest_reviews = labelled.groupBy(*PRESSURE_CHANNEL_KEYS).agg(latest)
    return latest_reviews.select(
        *PRESSURE_CHANNEL_KEYS, "review.reviewed_at", "review.is_icp"
    )
