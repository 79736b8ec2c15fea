"""Streaming pressure alerts and perfusion pressure, recomputed when late readings arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.joins import join_lookup
from bedwave.domain import ARTERIAL_LEAD, ICP_LEAD, ICP_RANGE, Lead
from bedwave.functions.times import DAY, HOUR, MINUTE, floor_to, to_micros
from bedwave.operators.messages import dedup_messages, select_lead_messages
from bedwave.operators.perfusion import compute_perfusion_by_minute
from bedwave.operators.pressure import detect_pressure_alerts
from bedwave.schemas import MESSAGES
from bedwave.sources.localities import by_encounter, by_encounter_day
from bedwave.sources.storage import materialize
from bedwave.sources.store import Batch, Table
from bedwave.streaming.jobs import BatchStoreJob

# The mean of every message so far, including duplicates: deduplication may select a late copy.
_MEANS_TABLE = Table(
    "means",
    {
        **{name: MESSAGES[name] for name in ("csn", "wave_id", "channel_id")},
        "day_us": "bigint",
        "time_us": "bigint",
        **{name: MESSAGES[name] for name in ("file_path", "row_index")},
        "message_mean": "double",
    },
    locality=by_encounter_day,
)


def _compute_message_means(messages: DataFrame, lead: Lead) -> DataFrame:
    means = select_lead_messages(messages, lead).withColumn(
        "day_us", floor_to(F.col("time_us"), DAY)
    )
    return means.select(*_MEANS_TABLE.schema)


class PressureAlerts(BatchStoreJob):
    """Raises an alert when an encounter's pressure stays high, and clears it when pressure drops.

    An alert never spans a low reading, so the job tracks the last low per encounter and day. Each
    batch recomputes only the affected days, extended to the nearest tracked lows on other days.
    """

    raise_above = ICP_RANGE.high
    clear_at = 20
    n_in_a_row = 3
    days = Table(
        "days",
        {"csn": "string", "day_us": "bigint", "last_low_us": "bigint"},
        keys=("csn", "day_us"),
        locality=by_encounter,
    )
    table = Table(
        "alerts",
        {
            "csn": "string",
            "raised_at": "timestamp_ntz",
            "cleared_at": "timestamp_ntz",
            "n_readings": "bigint",
            "peak_level": "double",
        },
        keys=("csn", "raised_at"),
        locality=by_encounter,
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _compute_message_means(messages, ICP_LEAD)

    def apply(self, means: DataFrame, batch: Batch) -> None:
        time = F.col("time_us")
        day_keys = list(self.days.keys)
        affected = batch.write(_MEANS_TABLE, means).select(day_keys).distinct()
        days = materialize(
            self._days_to_redo(affected, batch.before(self.days, near=affected))
        )

        def filter_to_recompute(df: DataFrame) -> DataFrame:
            joined = join_lookup(df, days, day_keys, "inner", floor_to(time, HOUR))
            return joined.filter("if(time_us <= last_low_us, redo_start, redo_end)")

        readings = dedup_messages(
            filter_to_recompute(batch.after(_MEANS_TABLE, near=days))
        )
        readings = materialize(
            readings.select(*day_keys, time, "message_mean", "is_touched")
        )
        alerts = detect_pressure_alerts(
            readings, self.raise_above, self.clear_at, self.n_in_a_row
        )
        existing = batch.before(self.table, near=days).withColumn(
            "time_us", to_micros("raised_at")
        )
        stale_alerts = filter_to_recompute(
            existing.withColumn("day_us", floor_to(time, DAY))
        )
        batch.write(self.table, alerts, replacing=stale_alerts)
        last_low = F.max(F.when(F.col("message_mean") <= self.clear_at, time)).alias(
            "last_low_us"
        )
        batch.write(
            self.days, readings.filter("is_touched").groupBy(day_keys).agg(last_low)
        )

    @staticmethod
    def _days_to_redo(affected: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the days to recompute, with flags for the parts up to and after the last low.

        The last low readings of unaffected days split an encounter into segments. Any segment
        containing an affected day is recomputed.
        """
        combined = affected.withColumn("is_touched", F.lit(True)).unionByName(
            existing, True
        )
        days = combined.groupBy("csn", "day_us").agg(
            (F.count("is_touched") > 0).alias("is_touched"),
            F.max("last_low_us").alias("last_low_us"),
        )
        is_boundary = F.expr("int(NOT is_touched AND last_low_us IS NOT NULL)")
        end_segment_id = F.sum(is_boundary).over(
            Window.partitionBy("csn").orderBy("day_us")
        )
        segments = days.withColumns(
            {"start": end_segment_id - is_boundary, "end": end_segment_id}
        )
        recompute_flags = {
            f"redo_{side}": F.bool_or("is_touched").over(
                Window.partitionBy("csn", side)
            )
            for side in ("start", "end")
        }
        return segments.withColumns(recompute_flags).filter("redo_start OR redo_end")


class PerfusionMinutes(BatchStoreJob):
    """Computes per-minute perfusion from ICP and arterial streams, either of which may lag."""

    table = Table(
        "perfusion",
        {
            "csn": "string",
            "minute_start": "timestamp_ntz",
            **dict.fromkeys(("n_icp", "n_arterial"), "bigint"),
            **dict.fromkeys(("icp_level", "arterial_level", "perfusion"), "double"),
        },
        keys=("csn", "minute_start"),
    )

    def prepare(self, icp: DataFrame, arterial: DataFrame) -> DataFrame:
        return _compute_message_means(icp, ICP_LEAD).union(
            _compute_message_means(arterial, ARTERIAL_LEAD)
        )

    def apply(self, means: DataFrame, batch: Batch) -> None:
        minute = floor_to(F.col("time_us"), MINUTE).alias("minute_us")
        affected = batch.write(_MEANS_TABLE, means).select("csn", "day_us", minute)
        snapshot = batch.after(_MEANS_TABLE, near=affected)
        readings = snapshot.select("*", minute).join(
            affected.distinct(), affected.columns, "left_semi"
        )
        batch.write(self.table, compute_perfusion_by_minute(dedup_messages(readings)))
