"""Tuning the pressure range to each facility's reviewed channels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.domain import ICP_RANGE, PRESSURE_CHANNEL_KEYS
from bedwave.functions.aggregates import sum_or_zero
from bedwave.functions.conditions import is_pressure
from bedwave.models.features import get_latest_reviews
from bedwave.operators.acquisition import candidate_ranges
from bedwave.operators.messages import filter_numeric_messages


def fit_thresholds(
    messages: DataFrame,
    reviews: DataFrame,
    low_bounds: Sequence[int] = range(-10, 11),
    high_bounds: Sequence[int] = range(15, 46),
) -> DataFrame:
    """Grid-search the integer bounds that agree with the most reviews in each facility.

    Ties go to the range nearest the default. With integer bounds only the floor and ceiling of
    a level matter, so candidates are evaluated on a small histogram per facility.
    """
    numeric_messages = filter_numeric_messages(messages.filter(is_pressure()))
    channels = numeric_messages.groupBy(*PRESSURE_CHANNEL_KEYS).agg(
        F.avg("message_mean").alias("level"), F.min("facility").alias("facility")
    )
    reviewed = channels.dropna(subset="facility").join(
        get_latest_reviews(reviews), list(PRESSURE_CHANNEL_KEYS)
    )
    clip_min = min(*low_bounds, ICP_RANGE.low) - 1
    clip_max = max(*high_bounds, ICP_RANGE.high) + 1
    level = F.least(F.greatest("level", F.lit(clip_min)), F.lit(clip_max))
    bins = [F.floor(level).alias("floor"), F.ceil(level).alias("ceiling")]
    histogram = reviewed.groupBy("facility", "is_icp", *bins).count()

    def count_agreements(low: Column | float, high: Column | float) -> Column:
        is_in_range = (F.col("floor") >= low) & (F.col("ceiling") <= high)
        return sum_or_zero("count", where=is_in_range == F.col("is_icp"))

    low = F.col("low_bound")
    high = F.col("high_bound")
    candidates = histogram.select(
        "*", candidate_ranges(low_bounds, high_bounds)
    ).groupBy("facility", low, high)
    candidates = candidates.agg(
        F.sum("count").alias("n_channels"),
        count_agreements(low, high).alias("n_agree"),
        count_agreements(*ICP_RANGE).alias("n_agree_default"),
    )
    distance = F.abs(low - ICP_RANGE.low) + F.abs(high - ICP_RANGE.high)
    metrics = F.struct("n_channels", low, high, "n_agree", "n_agree_default")
    best = F.min_by(metrics, F.struct(-F.col("n_agree"), distance, low, high))
    return (
        candidates.groupBy("facility")
        .agg(best.alias("best"))
        .select("facility", "best.*")
    )
