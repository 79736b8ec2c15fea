"""Channel and unit statistics: sample-level aggregates, quantiles and sigma-clipped means."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.joins import join_lookup
from bedwave.domain import CHANNEL_KEYS, PRESSURE_CHANNEL_KEYS, UNIT_KEYS
from bedwave.functions.arrays import sorted_median
from bedwave.functions.conditions import in_range
from bedwave.operators.batches import union_batches
from bedwave.sources.storage import materialize

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500


def _quantiles(column: str, *percents: int) -> list[Column]:
    estimates = F.percentile_approx(
        column, [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    return [estimates[i].alias(f"p{percent:02d}") for i, percent in enumerate(percents)]


def compute_sample_level_stats(numeric_messages: DataFrame) -> DataFrame:
    """Compute each channel's mean of message medians and its sample mean, minimum and maximum."""
    bursts = numeric_messages.withColumns(
        {"sorted": F.sort_array("samples"), "n": F.array_size("samples")}
    )
    bursts = bursts.withColumn("median", sorted_median(F.col("sorted")))
    return bursts.groupBy(*CHANNEL_KEYS).agg(
        F.count("*").alias("n_messages"),
        F.sum("n").alias("n_samples"),
        F.avg("median").alias("mean_of_medians"),
        (F.sum(F.col("message_mean") * F.col("n")) / F.sum("n")).alias("pooled_mean"),
        F.min(F.array_min("samples")).alias("sample_min"),
        F.max(F.array_max("samples")).alias("sample_max"),
    )


def estimate_channel_quantiles(numeric_messages: DataFrame) -> DataFrame:
    """Estimate the p05, p50 and p95 of each channel's message means in bounded memory."""
    return numeric_messages.groupBy(*CHANNEL_KEYS).agg(
        F.count("*").alias("n_messages"), *_quantiles("message_mean", 5, 50, 95)
    )


def estimate_unit_quantiles(numeric_messages: DataFrame) -> DataFrame:
    """Compute the exact minimum and maximum and approximate quantiles of each unit's samples."""
    samples = numeric_messages.select(*UNIT_KEYS, F.explode("samples").alias("sample"))
    return samples.groupBy(*UNIT_KEYS).agg(
        F.count("*").alias("n_samples"),
        F.min("sample").alias("min_value"),
        F.max("sample").alias("max_value"),
        *_quantiles("sample", 5, 25, 50, 75, 95),
    )


def _clip_once(blocks: DataFrame, n_sigma: float) -> DataFrame:
    """Aggregate the means between ``low`` and ``high``, then tighten those bounds."""
    means = blocks.withColumn("mean", F.explode("means")).filter(
        "mean BETWEEN low AND high"
    )
    channel_stats = means.groupBy(*PRESSURE_CHANNEL_KEYS).agg(
        F.coalesce(F.first("n_messages"), F.count("*")).alias("n_messages"),
        F.coalesce(F.first("raw_mean"), F.avg("mean")).alias("raw_mean"),
        F.count("*").alias("n_kept"),
        F.avg("mean").alias("clipped_mean"),
        (n_sigma * F.stddev_pop("mean") + 0.000001).alias("reach"),
        F.min("mean").alias("least"),
        F.max("mean").alias("greatest"),
    )
    with_bounds = channel_stats.withColumns(
        {
            "low": F.expr("greatest(least, nanvl(clipped_mean - reach, least))"),
            "high": F.expr("least(greatest, clipped_mean + reach)"),
        }
    )
    return with_bounds.withColumn(
        "is_settled", F.expr("low = least AND high = greatest")
    )


def compute_clipped_means(numeric_messages: DataFrame, n_sigma: float = 3) -> DataFrame:
    """Compute each pressure channel's mean after iterative sigma clipping of its message means.

    The retained values always form a range, so only two bounds are carried between iterations.
    Each iteration explodes the means of only those channels that haven't converged.
    """
    if n_sigma < 1:
        raise ValueError("clipping at less than one deviation could drop every message")
    blocks = numeric_messages.groupBy(
        *PRESSURE_CHANNEL_KEYS, row_block_id().alias("block")
    )
    blocks = materialize(blocks.agg(F.collect_list("message_mean").alias("means")))
    raw_stat_cols = {
        "n_messages": F.lit(None).cast("bigint"),
        "raw_mean": F.lit(None).cast("double"),
    }
    bounded_blocks = blocks.withColumns(
        {"low": F.lit(-math.inf), "high": F.lit(math.inf), **raw_stat_cols}
    )

    converged = []
    while True:
        channels = materialize(_clip_once(bounded_blocks, n_sigma))
        converged.append(
            channels.filter("is_settled").withColumn("n_rounds", F.lit(len(converged)))
        )
        bounds = channels.filter("NOT is_settled").select(
            *PRESSURE_CHANNEL_KEYS, "low", "high", *raw_stat_cols
        )
        if bounds.isEmpty():
            break
        bounded_blocks = join_lookup(
            blocks, bounds, PRESSURE_CHANNEL_KEYS, "inner", F.col("block")
        )

    return union_batches(*converged).select(
        *PRESSURE_CHANNEL_KEYS,
        "n_messages",
        "raw_mean",
        "n_rounds",
        "n_kept",
        "clipped_mean",
        in_range(F.col("raw_mean")).alias("raw_valid"),
        in_range(F.col("clipped_mean")).alias("clipped_valid"),
    )
