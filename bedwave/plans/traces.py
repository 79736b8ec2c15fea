"""Jobs that export the pressure traces of a study's encounters for plotting and review."""

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.domain import ICP_LEAD, Lead
from bedwave.functions.conditions import is_lead
from bedwave.operators.cohort import (
    get_cohort_members,
    filter_cohort_messages,
    nth_last_recording,
    assign_plot_numbers,
)
from bedwave.operators.messages import select_channel
from bedwave.operators.plots import plot_traces
from bedwave.operators.traces import Traces, build_encounter_traces, build_file_traces
from bedwave.sources.exports import read_messages
from bedwave.sources.storage import Location, materialize
from bedwave.sources.tables import (
    validate_overwrite_targets,
    read_parquet,
    split_unsorted,
    write_table,
)

TRACE_KEYS = ("csn", "file_path")
NUM_SERIES_BUCKETS = 32

_SERIES_SCHEMA = {
    "csn": "string",
    "sample_index": "bigint",
    "file_path": "string",
    "neuron_time": "timestamp_ntz",
    "sample_value": "double",
}


def select_cohort_traces(
    recordings: DataFrame,
    cohort: DataFrame,
    *,
    messages: DataFrame | None = None,
    lead: Lead = ICP_LEAD,
    pick: Callable[[DataFrame], DataFrame] = nth_last_recording,
) -> Traces:
    """Select one recording per cohort encounter and build the trace of its file.

    Args:
        recordings: summary rows with their encounter key.
        messages: table containing the files' rows; if omitted, selected files are read directly.
        pick: recording selector, ``first_recording`` or ``nth_last_recording`` (default, ``n=2``).
    """
    selected_files = pick(recordings).select("csn", "file_path")
    selected_files = materialize(
        selected_files.join(get_cohort_members(cohort), "csn", "left_semi")
    )
    return _build_selected_traces(selected_files, messages, lead)


def _build_selected_traces(
    selected_files: DataFrame, messages: DataFrame | None, lead: Lead
) -> Traces:
    """Build a trace for each selected file, keyed by all columns of ``selected_files``."""
    if messages is None:
        lead_messages = read_messages(selected_files).filter(
            is_lead(lead) | F.col("error_code").isNotNull()
        )
        lead_messages = materialize(lead_messages)
    else:
        lead_messages = select_channel(messages, lead)
    selected_messages = join_lookup(
        lead_messages.drop("csn"),
        selected_files,
        ["file_path"],
        "inner",
        row_block_id(),
    )
    return build_file_traces(selected_messages, selected_files.columns)


def write_traces(traces: Traces, output_dir: str) -> Traces:
    """Write the samples to ``traces`` and the files without a trace to ``trace_errors``."""
    return Traces(
        write_table(traces.samples.drop("trace_length"), f"{output_dir}/traces"),
        write_table(traces.errors, f"{output_dir}/trace_errors"),
    )


def _write_svg_files(plots: DataFrame, target: str, *partition_cols: str) -> None:
    """Write one SVG file per row, partitioned by encounter and ``partition_cols``."""
    svg_rows = plots.select(
        F.url_encode("csn").alias("encounter"), *partition_cols, "svg"
    )
    # Unlike the text writer, the CSV writer supports a custom extension. The SVG needs no quoting.
    writer = svg_rows.write.partitionBy("encounter", *partition_cols).option(
        "extension", "svg"
    )
    writer.csv(target, mode="overwrite", sep="\t")


def write_plots(traces: Traces, output_dir: str) -> DataFrame:
    """Render each trace as an SVG file in its encounter's partition under ``plots``."""
    validate_overwrite_targets([f"{output_dir}/plots"], traces.samples)
    plots = (
        plot_traces(traces.samples, TRACE_KEYS)
        .dropna(subset="svg")
        .drop("trace_length")
    )
    plots = materialize(plots)
    _write_svg_files(plots, f"{output_dir}/plots")
    return plots


def plot_every_file(
    recordings: DataFrame,
    cohort: DataFrame,
    target: str,
    *,
    messages: DataFrame | None = None,
    lead: Lead = ICP_LEAD,
) -> DataFrame:
    """Plot every file of each cohort encounter, writing to ``encounter=CSN/plot_no=N``.

    Returns one row per encounter and file with the sample count, the minimum and maximum finite
    values, and the SVG in ``picture``. If there are no finite samples, the last three are null and
    no file is written. See :func:`select_cohort_traces` for the arguments.
    """
    validate_overwrite_targets([target], recordings, cohort, messages)
    start_times = materialize(recordings.select(*TRACE_KEYS, "start_time"))
    cohort_recordings = join_lookup(
        start_times,
        get_cohort_members(cohort),
        ["csn"],
        "left_semi",
        hash_salt("file_path"),
    )
    files = materialize(assign_plot_numbers(cohort_recordings))
    plots = materialize(
        plot_traces(
            _build_selected_traces(files, messages, lead).samples, files.columns
        )
    )
    _write_svg_files(plots.dropna(subset="svg"), target, "plot_no")
    return files.join(plots, files.columns, "left").select(
        *files.columns,
        F.zeroifnull("trace_length").alias("n_samples"),
        "min_value",
        "max_value",
        F.col("svg").alias("picture"),
    )


def export_encounter_traces(
    messages: DataFrame, cohort: DataFrame, target: str, lead: Lead = ICP_LEAD
) -> DataFrame:
    """Write each encounter's full time series, deduplicating retransmitted messages.

    Output is hash-partitioned by encounter into a fixed number of buckets, each with sorted files.
    """
    validate_overwrite_targets([target], messages, cohort)
    series = build_encounter_traces(filter_cohort_messages(messages, cohort), lead)
    bucketed = series.withColumn("bucket", F.crc32("csn") % NUM_SERIES_BUCKETS)
    # The samples are already ordered, so they can be written without another sort.
    with split_unsorted(messages.sparkSession, NUM_SERIES_BUCKETS):
        return write_table(bucketed, target, "bucket").drop("bucket")


def read_encounter_trace(spark: SparkSession, path: str, csn: str) -> DataFrame:
    """Read one encounter from :func:`export_encounter_traces` output, scanning only its bucket."""
    bucket_path = f"{path}/bucket={zlib.crc32(csn.encode()) % NUM_SERIES_BUCKETS}"
    existing_paths = [bucket_path] if Location(spark, bucket_path).exists() else []
    return read_parquet(spark, _SERIES_SCHEMA, *existing_paths).filter(
        F.col("csn") == csn
    )
