"""Scan messages into one summary row per recording and one error row per invalid file.

A recording is the set of messages with the same file and label.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.domain import MEAN_CRIT_UNMET, PASS, RECORDING_KEYS, ScanRules
from bedwave.functions.aggregates import sum_of_totals, try_sum_us
from bedwave.functions.conditions import is_passing
from bedwave.functions.samples import channel_number
from bedwave.functions.times import micros_between
from bedwave.operators.channels import (
    compute_channel_stats,
    counts_as_icp,
    build_file_errors,
    filter_valid_files,
    validate_aggregates,
    with_message_metrics,
    aggregate_channels,
)
from bedwave.operators.manifest import prefilter_by_files
from bedwave.schemas import SUMMARY
from bedwave.sources.storage import materialize

# Maps each string array column of the summary to its source message column.
_ATTRIBUTES = {
    "csn": "csn",
    "device_attribute": "device_attributes",
    "device_id": "wave_id",
    "point_of_care": "point_of_care",
    "facility": "facility",
    "room": "room_bed",
    "bed": "bed",
}

# Maps each per-channel array column of the summary to its source channel field.
_CHANNEL_LISTS = {
    "channel_ids": "number",
    "channel_means": "channel_mean",
    "channel_medians": "channel_median",
    "channel_mins": "channel_min",
    "channel_maxs": "channel_max",
    "channel_rows": "n_messages",
}


class Scan(NamedTuple):
    """The summary and error tables of a scan. No file appears in both."""

    summary: DataFrame
    errors: DataFrame


def collect_attribute_sets() -> list[Column]:
    """Return aggregates that collect a recording's distinct encounters, devices and locations."""
    attributes_sql = "flatten(collect_list(attributes))"
    return [
        F.expr(
            f"sort_array(array_distinct(flatten({attributes_sql}.{column}))) AS {name}"
        )
        for name, column in _ATTRIBUTES.items()
    ]


def file_span() -> list[Column]:
    """Return expressions for the file's start and end times over validated aggregates."""
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]


def collect_channel_lists() -> list[Column]:
    """Aggregate a recording's channels into six parallel arrays, sorted by mean and then ID."""
    channel = F.struct(
        "channel_mean",
        channel_number(F.col("channel_id")).alias("number"),
        "channel_id",
        "channel_median",
        "channel_min",
        "channel_max",
        "n_messages",
    )
    sorted_channels = F.sort_array(F.collect_list(channel))
    return [
        sorted_channels[field].alias(name) for name, field in _CHANNEL_LISTS.items()
    ]


def recording_verdict() -> Column:
    """Return the verdict over validated aggregates: a recording passes if any channel is valid."""
    return (
        F.when(F.bool_or("is_valid"), PASS).otherwise(MEAN_CRIT_UNMET).alias("verdict")
    )


def qualified_duration() -> Column:
    """Sum the message spans of valid channels over validated aggregates."""
    return try_sum_us("span_us", where=counts_as_icp()).alias("icp_time_us")


def _prepare_messages(
    messages: DataFrame, rules: ScanRules, files: DataFrame | None
) -> DataFrame:
    filtered = messages if files is None else prefilter_by_files(messages, files)
    return with_message_metrics(filtered, rules.labels)


def _validate_and_filter(
    aggregates: DataFrame, rules: ScanRules, files: DataFrame | None
) -> DataFrame:
    validated = validate_aggregates(aggregates, rules)
    return (
        validated if files is None else validated.join(files, "file_path", "left_semi")
    )


def summarize(
    messages: DataFrame, rules: ScanRules = ScanRules(), files: DataFrame | None = None
) -> Scan:
    """Summarize the messages in a single pass. Any validation error rejects the entire file.

    Args:
        messages: a message table, or the output of a reader in :mod:`bedwave.sources.exports`.
        files: the distinct files to scan (default: all). One without messages is a ``missing_file``.
            The list is joined to aggregates rather than messages to avoid shuffling samples.
    """
    channels = compute_channel_stats(
        _prepare_messages(messages, rules, files), list(_ATTRIBUTES.values())
    )
    recordings = _validate_and_filter(channels, rules, files).groupBy(
        *RECORDING_KEYS, "fault"
    )
    recordings = recordings.agg(
        *collect_attribute_sets(),
        *file_span(),
        *collect_channel_lists(),
        recording_verdict(),
        qualified_duration(),
    )
    recordings = materialize(recordings)
    return Scan(
        filter_valid_files(recordings).select(*SUMMARY),
        build_file_errors(recordings, files),
    )


def find_errors(
    messages: DataFrame, rules: ScanRules = ScanRules(), files: DataFrame | None = None
) -> DataFrame:
    """Return the error table of :func:`summarize` without computing medians or array columns."""
    aggregates = aggregate_channels(_prepare_messages(messages, rules, files))
    return build_file_errors(_validate_and_filter(aggregates, rules, files), files)


def with_coverage(summary: DataFrame) -> DataFrame:
    """Add ``file_span_us`` and ``coverage``, the ICP time as a fraction of that span.

    Coverage can exceed 1 when channels overlap. It is null for a null or zero span.
    """
    with_span = summary.withColumn(
        "file_span_us", micros_between("start_time", "end_time")
    )
    return with_span.withColumn("coverage", F.try_divide("icp_time_us", "file_span_us"))


def with_file_outcomes(files: DataFrame, scan: Scan) -> DataFrame:
    """Add each file's error code and scan metrics. Metrics are zero for files not in the scan."""
    results = scan.summary.select("file_path", "verdict", "icp_time_us").unionByName(
        scan.errors.select("file_path", "error_code"), allowMissingColumns=True
    )
    metrics = {
        "n_error_rows": F.count("error_code"),
        "n_recordings": F.count("verdict"),
        "n_passing": F.count_if(is_passing()),
        "icp_time_us": sum_of_totals("icp_time_us", where=F.col("verdict").isNotNull()),
    }
    outcomes = results.groupBy("file_path").agg(
        F.min("error_code").alias("error_code"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    zero_filled = {name: F.nvl2("n_recordings", name, F.lit(0)) for name in metrics}
    return files.join(outcomes, "file_path", "left").withColumns(zero_filled)


def compute_run_counts(scan: Scan) -> DataFrame:
    """Return a single row with the counts of summary rows, failed files and null ICP times."""
    flags = scan.summary.selectExpr(
        "true AS is_summary", "icp_time_us IS NULL AS is_unknown"
    )
    return flags.union(scan.errors.selectExpr("false", "false")).selectExpr(
        "count_if(is_summary) AS n_summary_rows",
        "count_if(NOT is_summary) AS n_failed_files",
        "count_if(is_unknown) AS n_unknown_times",
    )
