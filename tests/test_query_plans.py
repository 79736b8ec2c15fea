"""Tests for the physical plan properties that determine whether queries scale to large data."""

import re

import pytest

from bedwave.distributed import joins
from bedwave.operators.channels import qualifying_messages, sound_messages
from bedwave.operators.manifest import filter_by_files
from bedwave.operators.summary import find_errors, summarize
from bedwave.plans.scan import list_scan_files
from bedwave.queries.catalog import QUERIES
from bedwave.queries.scan import get_manifest_csv_path
from bedwave.sources.tables import load
from tests.support import (
    NO_BROADCAST_CONF,
    as_if_large,
    assert_same_table,
    recorded_checkpoints,
    settings,
)

SAMPLE_COLUMN_PATTERN = r"\b(samples|sample_data)#"


@pytest.fixture
def plan_of(spark, untidy_dir, capsys):
    """Return a function that lists a query's physical plan operators with their details."""

    def get_plan_operators(query) -> list[str]:
        df = QUERIES[query](spark, untidy_dir) if isinstance(query, str) else query
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain("formatted")
        return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]

    return get_plan_operators


def named(operators: list[str], name: str) -> list[str]:
    return [operator for operator in operators if re.match(rf"{name}\b", operator)]


@pytest.mark.parametrize(
    "query",
    [
        "icp_time_by_message",
        "site_acquisition_rollup",
        "icp_minute_trend",
        "perfusion_pressure",
    ],
)
def test_samples_are_parsed_once_in_the_jvm_and_never_shuffled(plan_of, query):
    operators = plan_of(query)
    assert len(named(operators, "Scan")) == 1
    assert "".join(operators).count("as array<double>") == 1
    assert "Python" not in "".join(operators)
    assert not re.search(SAMPLE_COLUMN_PATTERN, "".join(named(operators, "Exchange")))


@pytest.mark.parametrize("job", [summarize, find_errors])
def test_file_list_over_broadcast_limit_does_not_shuffle_samples(
    spark, untidy_dir, plan_of, job
):
    files_df = list_scan_files(spark, get_manifest_csv_path(spark, untidy_dir))
    with as_if_large(spark), settings(spark, NO_BROADCAST_CONF), recorded_checkpoints(
        spark
    ) as checkpoints:
        result = job(load(spark, untidy_dir, "wave_messages"), files=files_df)
        outputs = result if job is summarize else [result]
        operators = [
            operator for df in (*checkpoints, *outputs) for operator in plan_of(df)
        ]
    assert len(named(operators, "Scan parquet")) == 1
    assert not re.search(SAMPLE_COLUMN_PATTERN, "".join(named(operators, "Exchange")))


def test_scan_pushes_down_lead_filter_and_prunes_columns(plan_of):
    (scan,) = named(plan_of("icp_minute_trend"), "Scan")
    assert "EqualTo(wave_id,51920)" in scan and "EqualTo(channel_id,2)" in scan
    assert "device_attributes" not in scan


def test_scan_pushes_down_file_path_range_filter(spark, untidy_dir, plan_of):
    messages_df = load(spark, untidy_dir, "wave_messages")
    files_df = spark.range(2).selectExpr("string(id) AS file_path")
    (scan,) = named(plan_of(filter_by_files(messages_df, files_df)), "Scan")
    assert (
        "GreaterThanOrEqual(file_path,0)" in scan
        and "LessThanOrEqual(file_path,1)" in scan
    )


@pytest.mark.parametrize("query", ["decode_messages", "timed_samples"])
def test_queries_returning_all_samples_do_not_shuffle(plan_of, query):
    assert named(plan_of(query), "Exchange") == []


@pytest.mark.parametrize("operator", [qualifying_messages, sound_messages])
def test_paths_over_broadcast_limit_are_filtered_by_hash(
    spark, untidy_dir, plan_of, monkeypatch, operator
):
    messages_df = load(spark, untidy_dir, "wave_messages")
    expected_df = operator(messages_df)
    monkeypatch.setattr(
        joins, "measured_bytes", lambda lookup: joins.BROADCAST_BYTES + 1
    )
    filtered_df = operator(messages_df)
    assert named(plan_of(filtered_df), "Exchange") == []
    assert_same_table(filtered_df, expected_df)


@pytest.mark.parametrize(
    "query", ["perfusion_pressure", "encounter_recording_picks", "review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert any(
        "Partial" in limit for limit in named(plan_of(query), "WindowGroupLimit")
    )


@pytest.mark.parametrize("query", ["channel_traces", "trace_envelope"])
def test_bursts_are_shuffled_once_and_never_checkpointed(spark, plan_of, query):
    with settings(spark, NO_BROADCAST_CONF), recorded_checkpoints(spark) as checkpoints:
        operators = plan_of(query) + [
            operator for df in checkpoints for operator in plan_of(df)
        ]
    assert not any({"samples", "sample_data"} & set(df.columns) for df in checkpoints)
    assert (
        sum(
            bool(re.search(SAMPLE_COLUMN_PATTERN, exchange))
            for exchange in named(operators, "Exchange")
        )
        == 1
    )


def test_ordering_shuffles_messages_once_per_rank(spark, plan_of):
    with recorded_checkpoints(spark) as checkpoints:
        operators = plan_of("order_messages") + [
            op for df in checkpoints for op in plan_of(df)
        ]
    assert (
        sum("row_index#" in exchange for exchange in named(operators, "Exchange")) == 2
    )
