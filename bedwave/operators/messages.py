"""Filter, decode and order messages. A message is one burst of samples on one channel."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.ordering import (
    SLICE_COL,
    with_global_index,
    with_sliced_running_aggregates,
)
from bedwave.domain import ICP_LEAD, TIME_ORDER, Lead
from bedwave.functions.arrays import array_mean
from bedwave.functions.conditions import has_label, is_lead
from bedwave.functions.samples import (
    violates_integer_type,
    has_non_numeric_token,
    is_numeric,
    parse_samples,
)
from bedwave.functions.times import micros_between, to_micros


def select_labels(messages: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Keep the messages with one of the given labels, or with any label if none are given."""
    return messages.filter(has_label(labels))


def select_channel(messages: DataFrame, lead: Lead = ICP_LEAD) -> DataFrame:
    """Keep the messages for one wave and channel, regardless of label."""
    return messages.filter(is_lead(lead))


def decode_samples(messages: DataFrame) -> DataFrame:
    """Add ``samples``: the sample text parsed as doubles, with null for each non-numeric token."""
    # The generator stops Spark from inlining the parse into every downstream filter on its result.
    return messages.withColumn(
        "samples", F.explode(F.array(parse_samples(F.col("sample_data"))))
    )


def with_sample_checks(decoded: DataFrame) -> DataFrame:
    """Flag whether a message's samples are invalid for its declared type, and invalid even as floats.

    Which flag applies depends on whether the message's group has mixed types. Keeping both
    defers that decision until after grouping, without a second pass over the samples.
    """
    samples = F.col("samples")
    has_invalid_integer = violates_integer_type(
        F.col("sample_data"), samples, F.col("data_type")
    )
    checked = decoded.withColumn("breaks_float", has_non_numeric_token(samples))
    return checked.withColumn(
        "breaks_own_type", F.col("breaks_float") | has_invalid_integer
    )


def with_message_mean(decoded: DataFrame) -> DataFrame:
    """Add ``message_mean``, which is null if there are no samples and NaN if any sample is NaN."""
    return decoded.withColumn("message_mean", array_mean(F.col("samples")))


def with_message_span(messages: DataFrame) -> DataFrame:
    """Add ``span_us``: the message's end time minus its start time, which may be negative."""
    return messages.withColumn(
        "span_us", micros_between("neuron_time", "measurement_time")
    )


def filter_numeric_messages(messages: DataFrame) -> DataFrame:
    """Keep messages containing only finite numbers, regardless of declared type, and add their mean."""
    return with_message_mean(
        decode_samples(messages).filter(is_numeric(F.col("samples")))
    )


def select_lead_messages(messages: DataFrame, *leads: Lead) -> DataFrame:
    """Return the leads' numeric messages that have an encounter and a timestamp, including duplicates.

    Per-message statistics are added here, so analyses that need no raw samples avoid shuffling them.
    """
    lead_messages = messages.filter(reduce(operator.or_, map(is_lead, leads)))
    non_null = lead_messages.filter("csn IS NOT NULL AND neuron_time IS NOT NULL")
    return with_message_span(filter_numeric_messages(non_null)).withColumns(
        {
            "time_us": to_micros("neuron_time"),
            "n_samples": F.array_size("samples"),
            "sample_min": F.array_min("samples"),
            "sample_max": F.array_max("samples"),
        }
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by lead, encounter and time, keeping the first by file and row.

    Spark applies the rank limit before the shuffle, so even many duplicates are cheap to drop.
    """
    dedup_window = Window.partitionBy("time_us", "csn", "wave_id", "channel_id")
    row_number = F.row_number().over(dedup_window.orderBy("file_path", "row_index"))
    return (
        messages.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")
    )


def extract_readings(messages: DataFrame, *leads: Lead) -> DataFrame:
    """Return one numeric message per lead, encounter and time, as input to the clinical analyses."""
    return dedup_messages(select_lead_messages(messages, *leads))


def order_messages(messages: DataFrame) -> DataFrame:
    """Rank each file's messages (1-based) by time and by arrival, and compute the rank difference."""
    order_by = ["file_path", *TIME_ORDER]
    indexed = with_global_index(
        messages.select(order_by), order_by, "place"
    ).withColumn(SLICE_COL, row_block_id())
    ranked = with_sliced_running_aggregates(
        indexed,
        ["file_path"],
        ["row_index"],
        sums={"arrived": F.lit(1)},
        minima={"first_place": F.col("place")},
    )
    return ranked.selectExpr(
        "file_path",
        "row_index",
        "neuron_time",
        "place - first_place + 1 AS time_rank",
        "arrived + 1 AS arrival_rank",
        "arrival_rank - time_rank AS displacement",
    )
