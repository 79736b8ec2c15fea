"""Tests for the models: deterministic outputs, held-out accuracy and data leakage."""

import math
import random

import pytest
from pyspark.sql import functions as F

from bedwave.functions.conditions import is_pressure
from bedwave.models.clusters import cluster_channels
from bedwave.operators.messages import filter_numeric_messages
from bedwave.plans.training import classify_channels, find_artifacts, forecast_minutes
from bedwave.queries import models, models_sql
from bedwave.sources.tables import load
from tests.support import (
    assert_rows,
    assert_same_table,
    make_df,
    message,
    make_messages_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def assert_exact_columns_match(result, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_table(result.select(expected.column_names), expected)


def test_classifier_outperforms_range_rule_on_test_split(spark, large_dir):
    scored = models.icp_channel_classifier(spark, large_dir)
    assert_exact_columns_match(scored, models_sql.CHANNEL_LABELS, large_dir)
    assert all(0 <= score <= 1 for (score,) in collect_sorted_rows(scored, "icp_score"))
    held_out = scored.filter("data_split = 'test'")
    accuracy_exprs = [
        f"avg(int({prediction_col} = is_icp))"
        for prediction_col in ("predicted_icp", "rule_icp")
    ]
    model_accuracy, rule_accuracy = held_out.selectExpr(accuracy_exprs).first()
    assert model_accuracy > 0.9 > rule_accuracy


def test_classifier_has_no_test_label_leakage(spark, untidy_dir, tmp_path):
    messages, reviews = (
        load(spark, untidy_dir, name) for name in ("wave_messages", "channel_reviews")
    )
    flipped_reviews = reviews.withColumn(
        "is_icp", F.expr("is_icp != (month(reviewed_at) = 7)")
    )
    scored = classify_channels(messages, reviews, f"{tmp_path}/a")
    assert_exact_columns_match(scored, models_sql.CHANNEL_LABELS, untidy_dir)
    assert_same_table(
        classify_channels(messages, flipped_reviews, f"{tmp_path}/b").drop("is_icp"),
        scored.drop("is_icp"),
    )
    single_class_scored = classify_channels(
        messages, reviews.filter("is_icp"), f"{tmp_path}/c"
    )
    assert set(
        collect_sorted_rows(single_class_scored, "icp_score", "predicted_icp")
    ) == {(0.5, True)}


def test_forecast_outperforms_baseline_on_test_split(spark, large_dir):
    forecast = models.icp_forecast(spark, large_dir)
    assert_exact_columns_match(forecast, models_sql.FORECAST_BASELINES, large_dir)
    mae_exprs = [
        f"avg(abs({name}_level - actual_level))" for name in ("forecast", "baseline")
    ]
    model_mae, baseline_mae = (
        forecast.filter("data_split = 'test'").selectExpr(mae_exprs).first()
    )
    assert model_mae < 0.75 * baseline_mae


def test_forecast_has_no_leakage_from_target_or_later_minutes(spark, untidy_dir):
    messages = load(spark, untidy_dir, "wave_messages")
    cutoff = "TIMESTAMP_NTZ '2025-07-01 00:02:00'"
    forecast = forecast_minutes(messages)
    assert_exact_columns_match(forecast, models_sql.FORECAST_BASELINES, untidy_dir)
    perturbed_samples = F.expr(
        f"if(neuron_time >= {cutoff}, sample_data || ',300', sample_data)"
    )
    perturbed_forecast = forecast_minutes(
        messages.withColumn("sample_data", perturbed_samples)
    )
    expected, actual = (
        df.filter(f"minute_start <= {cutoff}").drop("actual_level")
        for df in (forecast, perturbed_forecast)
    )
    assert not expected.filter(f"minute_start = {cutoff}").isEmpty()
    assert_same_table(actual, expected)


@pytest.mark.parametrize("days_later, split", [(0, "train"), (90, "test")])
def test_forecast_handles_zero_or_one_training_example(spark, days_later, split):
    levels = [10, 12, 17, 13]
    messages = [
        message(str(v), start=86400 * days_later + 60 * n) for n, v in enumerate(levels)
    ]
    forecast = forecast_minutes(make_messages_df(spark, messages))
    assert_rows(
        forecast, [(split, 13, 13)], "data_split", "baseline_level", "forecast_level"
    )


def assert_clustering(result) -> None:
    rows = collect_sorted_rows(
        result, "cluster_no", "centre_level", "centre_pulse", "mean_level", "pulse_size"
    )
    centroids = {row[0]: row[1:3] for row in rows}
    assert list(centroids) == list(range(min(5, len({row[3:] for row in rows}))))
    assert list(centroids.values()) == sorted(centroids.values())
    for cluster_no, centroid in centroids.items():
        points = [row[3:] for row in rows if row[0] == cluster_no]
        assert centroid == pytest.approx(
            [sum(axis) / len(points) for axis in zip(*points)]
        )
    n_misassigned = sum(
        math.dist(row[3:], row[1:3])
        > min(math.dist(row[3:], c) for c in centroids.values()) + 1e-9
        for row in rows
    )
    assert n_misassigned <= 0.01 * len(rows)


def test_channel_clusters(spark, data_root, untidy_dir):
    for data_dir in (f"{data_root}/sf0.01", untidy_dir):
        clustered = models.pressure_channel_clusters(spark, data_dir)
        assert_exact_columns_match(clustered, models_sql.CHANNEL_POINTS, data_dir)
        assert_clustering(clustered)


@pytest.mark.parametrize(
    "levels", [[3] * 4, [1, 1, 2, 9], [0] * 500 + [1e-9, 2e-9, 3e-9, 4e-9, 5e-9, 1e9]]
)
def test_clustering_handles_few_or_nearly_equal_points(spark, levels):
    points = [{"mean_level": level, "pulse_size": 0} for level in levels]
    assert_clustering(
        cluster_channels(make_df(spark, dict.fromkeys(points[0], "double"), points))
    )


def test_flags_injected_artifacts_but_not_real_surges(spark):
    rng = random.Random(8)

    def make_burst(level: float, amplitude: float) -> list[float]:
        phase = rng.uniform(0, 7)
        return [
            level + amplitude * math.sin(phase + n / 2) + rng.gauss(0, 0.1)
            for n in range(32)
        ]

    channel_params = {"1": (90, 20), "2": (12, 3), "3": (6, 2)}
    normal = [
        (channel_id, make_burst(*params))
        for channel_id, params in channel_params.items()
        for _ in range(300)
    ]
    normal += [("2", make_burst(33, 3.5)) for _ in range(60)]
    injected = [
        ("2", make_burst(250, 3), {"high_level"}),
        ("2", [0] * 32, {"low_pulse", "low_liveliness"}),
        ("1", make_burst(90, 20)[:30] + [-40, 320], {"high_step", "high_pulse"}),
        *[("4", [-40] * 32, {"low_liveliness"})] * 80,
    ]
    messages = [
        message(",".join(map(str, row[1])), channel_id=row[0])
        for row in injected + normal
    ]
    defects = {None: "no_samples", "7,NaN": "non_finite_sample", "7,x": "junk_sample"}
    scored = find_artifacts(
        make_messages_df(spark, [*messages, *map(message, defects)])
    )
    assert scored.count() == len(messages) + len(defects)
    flagged = collect_sorted_rows(
        scored.filter("is_artifact"), "row_index", "main_cause"
    )
    injected_causes = flagged[: -len(defects)]
    defect_causes = flagged[-len(defects) :]
    assert defect_causes == list(enumerate(defects.values(), len(messages)))
    assert [index for index, _ in injected_causes] == list(range(len(injected)))
    assert all(cause in injected[index][2] for index, cause in injected_causes)


def test_all_bursts_are_scored_and_numeric_bursts_have_finite_scores(spark, untidy_dir):
    bursts = load(spark, untidy_dir, "wave_messages").filter(is_pressure())
    scores = (
        models.artifact_scores(spark, untidy_dir)
        .toArrow()["artifact_score"]
        .to_pylist()
    )
    assert len(scores) == bursts.count() and min(scores) >= 0
    assert (
        sum(map(math.isfinite, scores))
        == filter_numeric_messages(bursts).count()
        > 1000
    )
