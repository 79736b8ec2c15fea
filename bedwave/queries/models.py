"""Queries that fit models on the pressure channels and apply them."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.models.clusters import compute_channel_features, cluster_channels
from bedwave.models.forecast import MAX_PRESSURE_CHANGE
from bedwave.models.thresholds import fit_thresholds
from bedwave.plans import training
from bedwave.sources.storage import materialize, resolve_output_path
from bedwave.sources.tables import load


def icp_channel_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on reviewed channels and score each pressure channel's ICP probability."""
    return training.classify_channels(
        load(spark, data_dir, "wave_messages"),
        load(spark, data_dir, "channel_reviews"),
        resolve_output_path(spark, out_dir, "classifier"),
    )


def fit_site_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pressure thresholds that best match each facility's channel reviews."""
    return fit_thresholds(
        load(spark, data_dir, "wave_messages"), load(spark, data_dir, "channel_reviews")
    )


def pressure_channel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pressure channels to five clusters by level and pulse size to identify line types."""
    return cluster_channels(
        materialize(compute_channel_features(load(spark, data_dir, "wave_messages")))
    )


def icp_forecast(
    spark: SparkSession, data_dir: str, greatest_change: float = MAX_PRESSURE_CHANGE
) -> DataFrame:
    """Forecast each encounter's ICP one minute ahead and return predicted and actual values."""
    messages = load(spark, data_dir, "wave_messages")
    return training.forecast_minutes(messages, greatest_change=greatest_change)


def artifact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per pressure burst to detect flushes, zeroing and loose cables."""
    return training.find_artifacts(load(spark, data_dir, "wave_messages"))
