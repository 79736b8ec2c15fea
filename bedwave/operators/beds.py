"""Bed stays and occupancy conflicts, derived from message locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.intervals import overlapping_pairs
from bedwave.distributed.ordering import (
    find_runs,
    assign_range_slices,
    number_runs,
    with_running_aggregates,
)
from bedwave.domain import BED_KEYS
from bedwave.functions.times import from_micros, to_micros


def _filter_located_messages(messages: DataFrame) -> DataFrame:
    return messages.dropna(subset=["csn", "neuron_time", *BED_KEYS])


def compute_bed_stays(messages: DataFrame) -> DataFrame:
    """Sessionize each encounter into stays: maximal runs of consecutive messages from one bed."""
    order_cols = ["first_time", "file_path", "row_index"]
    locations = _filter_located_messages(messages).select(
        "csn",
        F.col("neuron_time").alias("first_time"),
        *order_cols[1:],
        F.struct(*BED_KEYS).alias("place"),
    )
    sliced = assign_range_slices(locations, ["csn"], order_cols)
    stays = find_runs(
        sliced.withColumns({"last_time": F.col("first_time"), "n_messages": F.lit(1)}),
        ["csn"],
        order_cols,
        continues=lambda previous: previous("place") == F.col("place"),
        merges={
            "place": F.first,
            "first_time": F.min,
            "last_time": F.max,
            "n_messages": F.sum,
        },
    )
    numbered = number_runs(stays, ["csn"], "stay_no")
    return numbered.select(
        "csn", "stay_no", "place.*", "first_time", "last_time", "n_messages"
    )


def _build_occupancy_intervals(messages: DataFrame) -> DataFrame:
    """Build disjoint intervals per bed and encounter, each with ``n_open`` active occupancies.

    ``n_new`` counts those that begin at the start of the interval. An occupancy is an encounter's
    time range in one bed, as recorded in one file.
    """
    keys = [*BED_KEYS, "csn"]
    bounds = [F.min("neuron_time").alias("came"), F.max("neuron_time").alias("went")]
    occupancies = (
        _filter_located_messages(messages).groupBy(*keys, "file_path").agg(*bounds)
    )
    events = [
        F.struct(to_micros(time_col).alias("time_us"), F.lit(delta).alias("change"))
        for time_col, delta in (("came", 1), ("went", -1))
    ]
    boundaries = occupancies.filter("came < went").select(
        *keys, F.inline(F.array(*events))
    )
    boundaries = boundaries.groupBy(*keys, "time_us").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("n_new")
    )
    running_counts = with_running_aggregates(
        boundaries,
        keys,
        ["time_us"],
        sums={"n_open": F.col("change")},
        maxima={"previous": F.struct("time_us", "n_new")},
    )
    return running_counts.filter("n_open > 0").selectExpr(
        *keys,
        "previous.time_us AS start_us",
        "time_us AS end_us",
        "n_open",
        "previous.n_new",
    )


def find_bed_conflicts(messages: DataFrame) -> DataFrame:
    """Find encounter pairs that overlap in the same bed, with the overlap count and total duration.

    Occupancy pairs are counted without enumerating them, by joining the intervals of different
    encounters and multiplying their active occupancy counts.
    """
    pairs = overlapping_pairs(
        _build_occupancy_intervals(messages), BED_KEYS, tie_break="csn"
    )
    # Count each occupancy pair once, in the interval where the later occupancy starts.
    n_new_conflicts = F.expr(
        """later.n_new * earlier.n_open
        + if(earlier.start_us = later.start_us, earlier.n_new * (later.n_open - later.n_new), 0)"""
    )
    overlap_us = F.least("earlier.end_us", "later.end_us") - F.col("later.start_us")
    return pairs.groupBy(
        *BED_KEYS,
        F.least("earlier.csn", "later.csn").alias("csn_a"),
        F.greatest("earlier.csn", "later.csn").alias("csn_b"),
    ).agg(
        F.sum(n_new_conflicts).alias("n_conflicts"),
        F.sum(overlap_us * F.col("earlier.n_open") * F.col("later.n_open")).alias(
            "overlap_us"
        ),
        from_micros(F.min("later.start_us")).alias("first_overlap"),
    )
