"""Unsupervised artifact scoring for pressure bursts, without fixed pressure thresholds.

Arterial, venous and intracranial lines share one label, so magnitude features are centred per
channel. Liveliness (mean step over pulse size) is compared across all channels to detect lines
that are flat throughout. Each feature's baseline is fitted on bursts with a non-zero pulse size.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.joins import join_lookup
from bedwave.domain import PRESSURE_CHANNEL_KEYS
from bedwave.functions.conditions import is_pressure
from bedwave.functions.samples import has_non_numeric_token, is_numeric
from bedwave.models.features import clip_value, with_shape_features
from bedwave.operators.messages import decode_samples, with_message_mean
from bedwave.sources.storage import materialize

# Burst features, scaled so that differences are comparable across line types.
_MAGNITUDE_EXPRS = {
    "level": "asinh(message_mean / 25)",
    "pulse": "log1p(pulse_size)",
    "step": "log1p(steepest_step)",
}
_FEATURE_EXPRS = {
    **_MAGNITUDE_EXPRS,
    "liveliness": "ln(0.01 + nvl(try_divide(mean_step, pulse_size), 0))",
}

# The baseline covers the central 95% of bursts, including real pressure surges, which are common.
_BASELINE_QUANTILES = [0.025, 0.5, 0.975]

# Prevents tiny changes in a near-constant feature from being flagged as artifacts.
_MIN_SPREAD = 0.1


class FeatureBaseline(NamedTuple):
    """A feature's median (``middle``) and the spread of normal bursts around it (``reach``)."""

    middle: float
    reach: float


def extract_artifact_features(messages: DataFrame) -> DataFrame:
    """Compute features for each pressure burst, centring magnitudes on the channel medians.

    Bursts with missing, non-numeric or non-finite samples get a ``defect`` and null features.
    """
    samples = F.col("samples")
    defect = (
        F.when(samples.isNull(), "no_samples")
        .when(has_non_numeric_token(samples), "junk_sample")
        .when(~is_numeric(samples), "non_finite_sample")
    )
    shape_features = with_shape_features(
        with_message_mean(decode_samples(messages.filter(is_pressure())))
    )
    feature_cols = [
        F.when(F.isnull("defect"), clip_value(F.expr(expr), 1e3)).alias(name)
        for name, expr in _FEATURE_EXPRS.items()
    ]
    passthrough_cols = [
        *PRESSURE_CHANNEL_KEYS,
        "row_index",
        "neuron_time",
        "message_mean",
        "pulse_size",
        "defect",
    ]
    bursts = materialize(
        shape_features.withColumn("defect", defect).select(
            *passthrough_cols, *feature_cols
        )
    )
    medians = [
        F.percentile_approx(name, 0.5, 200).alias(f"usual_{name}")
        for name in _MAGNITUDE_EXPRS
    ]
    channel_medians = materialize(bursts.groupBy(*PRESSURE_CHANNEL_KEYS).agg(*medians))
    joined = join_lookup(
        bursts, channel_medians, PRESSURE_CHANNEL_KEYS, "inner", row_block_id()
    )
    return joined.withColumns(
        {name: F.expr(f"{name} - usual_{name}") for name in _MAGNITUDE_EXPRS}
    )


def fit_baselines(features: DataFrame) -> dict[str, FeatureBaseline]:
    """Fit a baseline for each feature, using quantiles for robustness to rare artifacts."""
    quantiles = [
        F.percentile_approx(name, _BASELINE_QUANTILES) for name in _FEATURE_EXPRS
    ]
    baselines = {}
    for name, values in zip(
        _FEATURE_EXPRS, features.filter("pulse_size > 0").agg(*quantiles).first()
    ):
        low, median, high = values or (0.0, 0.0, 0.0)
        baselines[name] = FeatureBaseline(
            median, max(high - median, median - low, _MIN_SPREAD)
        )
    return baselines


def score_bursts(
    features: DataFrame, baselines: dict[str, FeatureBaseline], threshold: float = 3
) -> DataFrame:
    """Compute each burst's ``artifact_score``, its spread-scaled distance from the baseline medians.

    ``main_cause`` names an artifact's most deviant feature and its direction. A flush shows as a
    high level, zeroing and a dead cable as a low pulse or liveliness, and a loose contact as a
    high pulse or step. Bursts with a defect score infinity and report the defect as the cause.
    """
    deviations = {
        name: (F.col(name) - median) / spread
        for name, (median, spread) in baselines.items()
    }
    score = F.coalesce(
        F.sqrt(sum(dev * dev for dev in deviations.values())), F.lit(math.inf)
    )
    causes = [
        F.struct(
            F.abs(deviation).alias("distance"),
            F.when(deviation < 0, f"low_{name}")
            .otherwise(f"high_{name}")
            .alias("cause"),
        )
        for name, deviation in deviations.items()
    ]
    cause = F.coalesce("defect", F.greatest(*causes)["cause"])
    return features.select(
        "file_path",
        "row_index",
        "channel_id",
        "neuron_time",
        "message_mean",
        "pulse_size",
        score.alias("artifact_score"),
        (score > threshold).alias("is_artifact"),
        F.when(score > threshold, cause).alias("main_cause"),
    )
