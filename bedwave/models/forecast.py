"""Forecasting an encounter's pressure for the next minute from the three minutes before it."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.blocks import (
    CLOCK_BLOCK,
    is_primary_block,
    explode_time_blocks,
)
from bedwave.functions.times import HOUR, MINUTE, SECOND, floor_to, from_micros
from bedwave.models.features import TEST_START_DATE, clip_value, data_split

_HISTORY_MINUTES = 3

# Default threshold, in mmHg, above which a pressure change is treated as an artifact.
MAX_PRESSURE_CHANGE = 40.0


def build_forecast_examples(
    readings: DataFrame,
    test_start: date = TEST_START_DATE,
    max_change: float = MAX_PRESSURE_CHANGE,
) -> DataFrame:
    """Build one example per encounter and minute with readings in that minute and the previous three.

    ``past`` holds lag features as offsets from ``baseline_level``, the mean level of the previous
    three minutes. The per-minute medians are robust to flushes, and the median of the final
    seconds detects level shifts early. Offsets are clipped to ``[-max_change, max_change]``.
    """
    mean = F.col("message_mean")
    minute = F.col("minute_us")
    second = F.pmod("time_us", F.lit(MINUTE)) / SECOND
    minute_stats = readings.groupBy(
        "csn", floor_to(F.col("time_us"), MINUTE).alias("minute_us")
    ).agg(
        F.avg(mean).alias("level"),
        F.percentile_approx(mean, 0.5).alias("median"),
        F.percentile_approx(F.when(second >= 48, mean), 0.5).alias("closing"),
    )
    window = Window.partitionBy(CLOCK_BLOCK, "csn").orderBy(minute)
    lags = range(1, _HISTORY_MINUTES + 1)
    lagged_levels = [F.lag("level", n).over(window) for n in lags]
    lagged_medians = [F.lag("median", n).over(window) for n in lags]
    lagged_closing = F.lag(F.coalesce("closing", "median")).over(window)
    baseline = sum(lagged_levels) / _HISTORY_MINUTES
    lag_features = [
        clip_value(value - baseline, max_change)
        for value in (lagged_closing, *lagged_medians)
    ]
    examples = explode_time_blocks(
        minute_stats, minute, minute + _HISTORY_MINUTES * MINUTE, HOUR
    ).withColumns(
        {
            "has_history": F.lag(minute, _HISTORY_MINUTES).over(window)
            == minute - _HISTORY_MINUTES * MINUTE,
            "baseline_level": baseline,
            "past": F.array(*lag_features),
        }
    )
    return examples.filter(
        is_primary_block(minute, HOUR) & F.col("has_history")
    ).select(
        "csn",
        from_micros(minute).alias("minute_start"),
        data_split(from_micros(minute), test_start).alias("data_split"),
        F.col("level").alias("actual_level"),
        "baseline_level",
        "past",
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("past")))


def fit_forecaster(
    examples: DataFrame, max_change: float = MAX_PRESSURE_CHANGE
) -> LinearRegressionModel | None:
    """Fit a ridge regression for the change from baseline; return ``None`` without ``train`` rows.

    Labels are clipped to ``[-max_change, max_change]`` to limit the influence of artifacts.
    """
    change = clip_value(F.col("actual_level") - F.col("baseline_level"), max_change)
    train = _with_features(examples.filter("data_split = 'train'")).withColumn(
        "label", change
    )
    if train.isEmpty():
        return None
    return LinearRegression(solver="normal", regParam=0.01).fit(train)


def forecast(examples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add ``forecast_level``, falling back to the baseline if there is no model."""
    level = F.col("baseline_level")
    passthrough_cols = [name for name in examples.columns if name != "past"]
    if model is not None:
        examples, level = model.transform(_with_features(examples)), level + F.col(
            "prediction"
        )
    return examples.select(*passthrough_cols, level.alias("forecast_level"))
