"""Queries that turn ICP lead samples into time series for plotting."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.domain import ICP_LEAD, Lead
from bedwave.operators import traces
from bedwave.operators.messages import select_channel
from bedwave.operators.signals import extract_monitored_signals
from bedwave.plans.traces import (
    export_encounter_traces,
    select_cohort_traces,
    plot_every_file,
    write_plots,
    write_traces,
)
from bedwave.sources.cohort import read_cohort
from bedwave.sources.storage import new_shared_subdir, resolve_output_path
from bedwave.sources.tables import load, table_path, write_table


def _load_icp_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_channel(load(spark, data_dir, "wave_messages"))


def channel_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICP lead of each export file as an indexed, time-ordered series of samples."""
    return traces.build_file_traces(_load_icp_lead(spark, data_dir)).samples.drop(
        "trace_length"
    )


def timed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one timestamped row per ICP sample."""
    return traces.explode_timed_samples(_load_icp_lead(spark, data_dir))


def trace_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each ICP trace to at most 500 points, preserving peaks and troughs."""
    return traces.trace_envelope(_load_icp_lead(spark, data_dir))


def _load_second_last_traces(spark: SparkSession, data_dir: str) -> traces.Traces:
    messages = load(spark, data_dir, "wave_messages")
    cohort = load(spark, data_dir, "cohort_encounters")
    return select_cohort_traces(
        traces.get_keyed_recordings(messages), cohort, messages=messages
    )


def cohort_trace_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ICP trace of each cohort encounter's second-last recording for review."""
    selected_traces = _load_second_last_traces(spark, data_dir)
    return write_traces(
        selected_traces, out_dir or new_shared_subdir(spark, "traces")
    ).samples


def cohort_trace_plots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plot the ICP trace of each cohort encounter's second-last recording as an SVG."""
    selected_traces = _load_second_last_traces(spark, data_dir)
    return write_plots(selected_traces, out_dir or new_shared_subdir(spark, "traces"))


def encounter_file_plots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encounters: str | None = None,
    lead: Lead = ICP_LEAD,
) -> DataFrame:
    """Plot every file's trace for each cohort encounter, for visual review of entire stays.

    ``encounters`` is a JSON list or a table path. It defaults to the cohort table in ``data_dir``.
    """
    messages = load(spark, data_dir, "wave_messages")
    return plot_every_file(
        traces.get_keyed_recordings(messages),
        read_cohort(spark, encounters or table_path(data_dir, "cohort_encounters")),
        resolve_output_path(spark, out_dir, "plots"),
        messages=messages,
        lead=lead,
    )


def cohort_signal_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all waveforms recorded during each cohort encounter's ICP monitoring periods."""
    messages = load(spark, data_dir, "wave_messages")
    cohort = load(spark, data_dir, "cohort_encounters")
    return write_table(
        extract_monitored_signals(messages, cohort),
        resolve_output_path(spark, out_dir, "signals"),
    )


def cohort_encounter_traces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each cohort encounter's ICP samples from all its files as a single series."""
    return export_encounter_traces(
        load(spark, data_dir, "wave_messages"),
        load(spark, data_dir, "cohort_encounters"),
        resolve_output_path(spark, out_dir, "encounters"),
    )
