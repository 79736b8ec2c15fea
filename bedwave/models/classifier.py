"""Classifier that separates true ICP from venous and flat lines that also pass the range test."""

from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.domain import PRESSURE_CHANNEL_KEYS
from bedwave.functions.conditions import in_range
from bedwave.models.features import (
    TEST_START_DATE,
    clip_value,
    data_split,
    get_latest_reviews,
    extract_pressure_features,
)

_SHAPE_FEATURES = (
    "message_mean",
    "pulse_size",
    "rise_share",
    "fullness",
    "swings_per_second",
    "try_divide(steepest_step, pulse_size)",
)


def build_labelled_channels(
    messages: DataFrame, reviews: DataFrame, test_start: date = TEST_START_DATE
) -> DataFrame:
    """Return each pressure channel's ``shape`` features, review label and range-rule prediction.

    ``shape`` holds the median of each burst feature, which is robust to flushes and zeroing.
    """
    bursts = extract_pressure_features(messages.filter(F.col("channel_id").isNotNull()))
    medians = [
        clip_value(F.percentile_approx(F.expr(feature), 0.5, 100), 1e6)
        for feature in _SHAPE_FEATURES
    ]
    channels = bursts.groupBy(*PRESSURE_CHANNEL_KEYS).agg(
        in_range(F.avg("message_mean")).alias("rule_icp"),
        F.array(*medians).alias("shape"),
    )
    split = F.coalesce(
        data_split(F.col("reviewed_at"), test_start), F.lit("unreviewed")
    )
    labelled = channels.join(
        get_latest_reviews(reviews), list(PRESSURE_CHANNEL_KEYS), "left"
    )
    return labelled.select(
        *PRESSURE_CHANNEL_KEYS, split.alias("data_split"), "is_icp", "rule_icp", "shape"
    )


def _with_features(channels: DataFrame) -> DataFrame:
    return channels.withColumn("features", array_to_vector(F.col("shape")))


def fit_classifier(channels: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a random forest on the ``train`` split, or return ``None`` if either class is missing."""
    examples = _with_features(channels.filter("data_split = 'train'")).select(
        "features", F.col("is_icp").cast("double").alias("label")
    )
    if examples.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(
        numTrees=48, maxDepth=6, minInstancesPerNode=2, seed=7
    )
    return forest.fit(examples)


def score_channels(
    channels: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Add ``icp_score`` and ``predicted_icp``. Without a model every score is 0.5."""
    if model is None:
        scored, score = channels, F.lit(0.5)
    else:
        scored = model.transform(_with_features(channels))
        score = vector_to_array(F.col("probability"))[1]
    passthrough_cols = [name for name in channels.columns if name != "shape"]
    return scored.select(
        *passthrough_cols,
        score.alias("icp_score"),
        (score >= 0.5).alias("predicted_icp")
    )
