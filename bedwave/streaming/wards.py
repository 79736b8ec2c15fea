"""Streaming ward views: unit activity, the latest reading per bed, and monitoring sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.intervals import merge_intervals
from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.domain import BED_KEYS, UNIT_KEYS
from bedwave.functions.aggregates import try_sum_us
from bedwave.functions.conditions import in_range, is_pressure
from bedwave.functions.samples import is_numeric
from bedwave.functions.times import MINUTE, from_micros, to_micros
from bedwave.operators.messages import (
    decode_samples,
    filter_numeric_messages,
    select_channel,
    with_message_mean,
    with_message_span,
)
from bedwave.sources.localities import by_encounter
from bedwave.sources.storage import materialize
from bedwave.sources.store import Batch, Table
from bedwave.streaming.jobs import BatchStoreJob


class UnitActivity(BatchStoreJob):
    """Counts each unit's pressure messages in one-hour windows that slide every 15 minutes."""

    table = Table(
        "activity",
        {
            **dict.fromkeys(UNIT_KEYS, "string"),
            "window_start": "timestamp_ntz",
            **dict.fromkeys(
                ("n_messages", "n_numeric", "n_in_range", "in_range_us"), "bigint"
            ),
        },
        keys=(*UNIT_KEYS, "window_start"),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        filtered = messages.filter(is_pressure() & F.col("neuron_time").isNotNull())
        numeric = is_numeric(F.col("samples"))
        flagged = with_message_mean(
            with_message_span(decode_samples(filtered))
        ).withColumns(
            {
                "is_numeric": numeric,
                "is_in_range": numeric & in_range(F.col("message_mean")),
            }
        )
        windows = flagged.groupBy(
            *UNIT_KEYS, F.window("neuron_time", "1 hour", "15 minutes")
        ).agg(
            F.count("*").alias("n_messages"),
            F.count_if("is_numeric").alias("n_numeric"),
            F.count_if("is_in_range").alias("n_in_range"),
            try_sum_us("span_us", where=F.col("is_in_range")).alias("in_range_us"),
        )
        return windows.withColumn("window_start", F.col("window.start"))


class BedBoard(BatchStoreJob):
    """Tracks each bed's latest ICP message by event time, regardless of arrival order."""

    table = Table(
        "board",
        {
            **dict.fromkeys(BED_KEYS, "string"),
            "last_time": "timestamp_ntz",
            "csn": "string",
            "last_mean": "double",
            "in_range": "boolean",
            "n_messages": "bigint",
        },
        keys=BED_KEYS,
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        valid = filter_numeric_messages(
            select_channel(messages).dropna(subset=["neuron_time", *BED_KEYS])
        )
        message = F.struct(
            "neuron_time", "file_path", "row_index", "csn", "message_mean"
        )
        latest_by_bed = valid.groupBy(*BED_KEYS).agg(
            F.max(message).alias("latest"), F.count("*").alias("n_messages")
        )
        return latest_by_bed.withColumns(
            {
                "last_time": F.col("latest.neuron_time"),
                "csn": F.col("latest.csn"),
                "last_mean": F.col("latest.message_mean"),
                "in_range": in_range(F.col("latest.message_mean")),
            }
        )


class MonitoringSessions(BatchStoreJob):
    """Tracks when ICP monitoring starts and stops for each encounter.

    Spark's session windows cannot be updated without a watermark. Instead, each batch merges its
    messages with adjacent stored sessions, so a late message can still bridge two sessions.
    """

    max_pause_us = MINUTE
    table = Table(
        "sessions",
        {
            "csn": "string",
            "start_us": "bigint",
            "end_us": "bigint",
            "n_messages": "bigint",
        },
        keys=("csn", "start_us"),
        locality=by_encounter,
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        time_us = to_micros("neuron_time")
        valid = select_channel(messages).dropna(subset=["csn", "neuron_time"])
        return valid.select(
            "csn",
            time_us.alias("start_us"),
            time_us.alias("end_us"),
            F.lit(1).alias("n_messages"),
        )

    def apply(self, events: DataFrame, batch: Batch) -> None:
        time_bounds = events.groupBy("csn").agg(
            (F.min("start_us") - self.max_pause_us).alias("from_us"),
            (F.max("end_us") + self.max_pause_us).alias("to_us"),
        )
        time_bounds = materialize(time_bounds)
        existing = batch.before(self.table, near=time_bounds)
        matched = join_lookup(
            existing, time_bounds, ["csn"], "inner", hash_salt("start_us")
        )
        matched = matched.filter("end_us >= from_us AND start_us <= to_us").select(
            existing.columns
        )
        sessions = merge_intervals(
            matched.unionByName(events), ["csn"], self.max_pause_us
        )
        batch.write(self.table, sessions, replacing=matched)

    def result(self) -> DataFrame:
        return self.store.read(self.table).select(
            "csn",
            from_micros(F.col("start_us")).alias("session_start"),
            from_micros(F.col("end_us")).alias("last_time"),
            "n_messages",
        )
