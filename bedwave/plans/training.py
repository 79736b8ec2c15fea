"""Model training and scoring jobs."""

from datetime import date

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame

from bedwave.domain import ICP_LEAD
from bedwave.models.artifacts import (
    extract_artifact_features,
    fit_baselines,
    score_bursts,
)
from bedwave.models.classifier import (
    fit_classifier,
    build_labelled_channels,
    score_channels,
)
from bedwave.models.features import TEST_START_DATE
from bedwave.models.forecast import (
    MAX_PRESSURE_CHANGE,
    fit_forecaster,
    forecast,
    build_forecast_examples,
)
from bedwave.operators.messages import extract_readings
from bedwave.sources.storage import Location, materialize


def classify_channels(
    messages: DataFrame,
    reviews: DataFrame,
    model_path: str,
    test_start: date = TEST_START_DATE,
) -> DataFrame:
    """Train on reviews before ``test_start`` and score every channel with the saved model.

    ``model_path`` must not exist yet, so that a model in use is never overwritten.
    """
    if Location(messages.sparkSession, model_path).exists():
        raise ValueError(f"there is a model at {model_path} already")
    channels = materialize(build_labelled_channels(messages, reviews, test_start))
    model = fit_classifier(channels)
    if model is not None:
        model.save(model_path)
        model = RandomForestClassificationModel.load(model_path)
    return score_channels(channels, model)


def forecast_minutes(
    messages: DataFrame,
    test_start: date = TEST_START_DATE,
    greatest_change: float = MAX_PRESSURE_CHANGE,
) -> DataFrame:
    """Train on minutes before ``test_start`` and forecast every minute that has prior readings.

    Pressure changes passed to the model are limited to ``greatest_change`` mmHg; pass infinity to
    disable the limit.
    """
    examples = build_forecast_examples(
        extract_readings(messages, ICP_LEAD), test_start, greatest_change
    )
    examples = materialize(examples)
    return forecast(examples, fit_forecaster(examples, greatest_change))


def find_artifacts(messages: DataFrame) -> DataFrame:
    """Fit baselines for normal pressure bursts and score every burst against them."""
    features = extract_artifact_features(messages)
    return score_bursts(features, fit_baselines(features))
