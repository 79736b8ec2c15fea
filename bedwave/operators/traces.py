"""Traces: the samples of one lead as an ordered series, with one row per sample.

Offsets are computed on rows without the sample payload. Each burst is then shuffled once, still
encoded as text, to join with its offset, and is only exploded after the join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.joins import join_lookup
from bedwave.distributed.ordering import with_running_aggregates
from bedwave.distributed.tasks import num_shuffle_partitions
from bedwave.domain import ICP_LEAD, RECORDING_KEYS, TIME_ORDER, Lead
from bedwave.functions.times import (
    from_micros,
    integer_divide,
    sample_offset,
    to_micros,
)
from bedwave.operators.channels import resolve_sample_type, aggregate_valid_files
from bedwave.operators.cohort import with_encounter_key
from bedwave.operators.messages import (
    decode_samples,
    filter_numeric_messages,
    extract_readings,
    select_channel,
    with_message_span,
    with_sample_checks,
)
from bedwave.operators.summary import file_span
from bedwave.schemas import ERRORS
from bedwave.sources.storage import materialize

# Encoded as text, this many samples use a few tens of megabytes in a task's sort.
SAMPLES_PER_TASK = 8_000_000


class Traces(NamedTuple):
    """Samples from files whose lead can be decoded, and one error row per remaining file."""

    samples: DataFrame
    errors: DataFrame


def find_undecodable_files(checked_messages: DataFrame) -> DataFrame:
    """Return an error row for each file whose messages cannot be decoded as a single type."""
    sample_types = resolve_sample_type(checked_messages, ["file_path"])
    failed = sample_types.filter("NOT is_known OR n_bad_messages > 0")
    return failed.select(
        "file_path",
        F.when(F.col("is_known"), "bad_sample")
        .otherwise("unknown_type")
        .alias("error_code"),
        F.format_string("the lead cannot be read as '%s'", "sample_type").alias(
            "error_detail"
        ),
    )


def _with_sample_count(decoded: DataFrame) -> DataFrame:
    """Replace the sample payload with ``n_samples`` and materialize the result."""
    with_counts = decoded.withColumn("n_samples", F.array_size("samples"))
    return materialize(with_counts.drop("sample_data", "samples"))


def _repartition_by_sample_count(
    bursts: DataFrame, sample_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition the bursts if the total sample count needs more partitions than the default."""
    n_samples = sample_counts.agg(F.sum("n_samples")).first()[0] or 0
    n_partitions = -(-n_samples // SAMPLES_PER_TASK)
    return (
        bursts.repartition(n_partitions, *keys)
        if n_partitions > num_shuffle_partitions(sample_counts)
        else bursts
    )


def flatten_trace(
    sample_counts: DataFrame,
    messages: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    in_order: bool = False,
) -> DataFrame:
    """Explode the messages listed with their ``n_samples`` in ``sample_counts`` into sample rows.

    ``sample_index`` is the zero-based position within each key, and ``trace_length`` is the key's
    sample count. With ``in_order``, each partition is sorted by keys and ``sample_index``. The sort
    runs before the explode, since bursts take a fraction of the space of their exploded rows.
    """
    size = F.col("n_samples")
    join_keys = list(dict.fromkeys([*keys, "file_path", "row_index"]))
    metadata = sample_counts.select(*dict.fromkeys([*join_keys, *order_by]), size)
    offsets = with_running_aggregates(
        metadata, keys, order_by, sums={"offset": size}, totals={"trace_length": size}
    )
    bursts = messages.select(*join_keys, "sample_data").join(offsets, join_keys)
    decoded = decode_samples(
        bursts.sortWithinPartitions(*keys, "offset") if in_order else bursts
    )
    samples = decoded.select(
        "*", F.posexplode("samples").alias("sample_pos", "sample_value")
    )
    return samples.withColumn("sample_index", F.col("offset") + F.col("sample_pos"))


def build_file_traces(lead: DataFrame, keys: Sequence[str] = ("file_path",)) -> Traces:
    """Build a time-ordered trace of one lead for each file, without deduplicating resends.

    Args:
        lead: the lead's messages, including any error rows from a raw export reader.
        keys: the columns that identify a trace; must include ``file_path``.
    """
    required_cols = [*keys, *TIME_ORDER, "data_type", "sample_data"]
    messages = lead.dropna(subset="row_index").select(required_cols)
    checked_messages = _with_sample_count(with_sample_checks(decode_samples(messages)))
    errors = find_undecodable_files(checked_messages)
    if "error_code" in lead.columns:
        read_errors = (
            lead.dropna(subset="error_code")
            .select(*ERRORS)
            .dropDuplicates(["file_path"])
        )
        errors = read_errors.union(errors.join(read_errors, "file_path", "left_anti"))
    errors = materialize(errors)
    invalid_files = errors.select("file_path")
    valid_messages = join_lookup(
        checked_messages, invalid_files, ["file_path"], "left_anti", row_block_id()
    )
    samples = flatten_trace(valid_messages, messages, keys, TIME_ORDER)
    return Traces(
        samples.select(*keys, "sample_index", "sample_value", "trace_length"), errors
    )


def explode_timed_samples(lead: DataFrame) -> DataFrame:
    """Explode samples, linearly interpolating timestamps between each message's start and end.

    Files whose lead cannot be decoded are excluded. The samples are never shuffled.
    """
    invalid_files = find_undecodable_files(
        with_sample_checks(decode_samples(lead))
    ).select("file_path")
    valid_messages = join_lookup(
        lead, materialize(invalid_files), ["file_path"], "left_anti", row_block_id()
    )
    bursts = with_message_span(decode_samples(valid_messages)).withColumns(
        {"start_us": to_micros("neuron_time"), "n_samples": F.array_size("samples")}
    )
    samples = bursts.select(
        "*", F.posexplode("samples").alias("sample_pos", "sample_value")
    )
    offset = sample_offset(F.col("sample_pos"), F.col("n_samples"), F.col("span_us"))
    sample_time = from_micros(F.col("start_us") + offset).alias("sample_time")
    return samples.select(
        "file_path", "row_index", "sample_pos", sample_time, "sample_value"
    )


def build_encounter_traces(messages: DataFrame, lead: Lead = ICP_LEAD) -> DataFrame:
    """Combine each encounter's readings of one lead into a single trace across files.

    Each partition is sorted by ``csn`` and ``sample_index``.
    """
    sample_counts = extract_readings(messages, lead).select(
        "csn", "file_path", *TIME_ORDER, "n_samples"
    )
    sample_counts = materialize(sample_counts)
    lead_messages = select_channel(messages, lead)
    # Partition by the keys of the offset join so the bursts are still shuffled only once.
    bursts = _repartition_by_sample_count(
        lead_messages, sample_counts, ["csn", "file_path", "row_index"]
    )
    samples = flatten_trace(sample_counts, bursts, ["csn"], TIME_ORDER, in_order=True)
    return samples.select(
        "csn", "sample_index", "file_path", "neuron_time", "sample_value"
    )


def compute_envelope(
    samples: DataFrame, keys: Sequence[str], n_points: int
) -> DataFrame:
    """Downsample each flattened trace to at most ``n_points`` buckets, preserving min and max."""
    bucket = integer_divide(
        F.col("sample_index") * n_points, F.col("trace_length")
    ).cast("int")
    return samples.groupBy(*keys, bucket.alias("bucket_no")).agg(
        F.min("sample_index").alias("first_index"),
        F.count("sample_value").alias("n_samples"),
        F.min("sample_value").alias("min_value"),
        F.max("sample_value").alias("max_value"),
        F.avg("sample_value").alias("mean_value"),
    )


def trace_envelope(lead: DataFrame, n_points: int = 500) -> DataFrame:
    """Apply :func:`compute_envelope` to each file's trace, skipping non-numeric messages."""
    keys = ["file_path"]
    messages = lead.select("file_path", *TIME_ORDER, "sample_data")
    samples = flatten_trace(
        _with_sample_count(filter_numeric_messages(messages)),
        messages,
        keys,
        TIME_ORDER,
    )
    return compute_envelope(samples, keys, n_points)


def get_keyed_recordings(messages: DataFrame) -> DataFrame:
    """Return recordings from valid files with the encounter key and file span used to select one."""
    recordings = aggregate_valid_files(messages, by=["csn"]).groupBy(*RECORDING_KEYS)
    encounters = F.sort_array(F.collect_set("csn")).alias("csn")
    return with_encounter_key(recordings.agg(encounters, *file_span()))
