"""Merging and overlap detection for intervals bounded by ``start_us`` and ``end_us``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.ordering import find_runs, with_running_aggregates
from bedwave.functions.times import floor_to
from bedwave.sources.storage import materialize


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], max_gap_us: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_us`` apart.

    No interval may end before it starts. Each merged interval has the sum of ``n_messages`` and
    the gap since the previous merged interval, ``gap_before_us``.
    """
    # Intervals that start in the same gap-sized cell always merge, so pre-aggregate before sorting.
    cell = floor_to(F.col("start_us"), max_gap_us).alias("cell")
    cells_df = intervals_df.groupBy(*keys, cell).agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("n_messages").alias("n_messages"),
    )
    cells_df = with_running_aggregates(
        cells_df.drop("cell"), keys, ["start_us"], maxima={"reach": F.col("end_us")}
    )
    gap = F.col("start_us") - F.col("reach")
    is_run_start = F.coalesce(gap > max_gap_us, F.lit(True))
    return find_runs(
        cells_df.withColumns(
            {"is_apart": is_run_start, "gap_before_us": F.when(is_run_start, gap)}
        ),
        keys,
        ["start_us"],
        continues=lambda lag: ~F.col("is_apart"),
        merges={
            "start_us": F.min,
            "end_us": F.max,
            "n_messages": F.sum,
            "gap_before_us": F.max,
            "is_apart": F.max,
        },
    ).drop("is_apart")


def overlapping_pairs(
    intervals_df: DataFrame, keys: Sequence[str], tie_break: str
) -> DataFrame:
    """Return each overlapping pair of a key's intervals once, as structs ``earlier`` and ``later``.

    Keys must not be null and lengths must be positive. If two intervals start at the same time,
    the one with the smaller ``tie_break`` is ``earlier``.

    This is a binned range join over multiple grids. Each interval is indexed in the one or two
    cells it overlaps on a grid whose cell width is close to its length, and probes the cell that
    contains its start on every grid. Only nearby intervals are compared, regardless of how many
    the key has or how much their lengths vary.
    """
    interval_struct = F.struct(
        *(name for name in intervals_df.columns if name not in keys)
    )
    grid_level = F.expr("CAST(2 * ceil(log2(end_us - start_us) / 2) AS INT)")
    intervals_df = materialize(intervals_df.withColumn("grid", grid_level))
    # Cell widths are powers of four within 64 bits, so there are at most 32 grids.
    grid_levels = [row.grid for row in intervals_df.select("grid").distinct().collect()]

    covered_cells = F.expr(
        "sequence(shiftright(start_us, grid), shiftright(end_us - 1, grid))"
    )
    indexed_df = intervals_df.select(
        *keys,
        "grid",
        F.explode(covered_cells).alias("cell"),
        interval_struct.alias("earlier"),
    )
    probes_df = intervals_df.withColumn(
        "grid", F.explode(F.lit(grid_levels).cast("array<int>"))
    ).select(
        *keys,
        "grid",
        F.expr("shiftright(start_us, grid)").alias("cell"),
        interval_struct.alias("later"),
    )
    pairs_df = indexed_df.join(probes_df, [*keys, "grid", "cell"]).filter(
        f"(earlier.start_us, earlier.{tie_break}) < (later.start_us, later.{tie_break})"
        " AND later.start_us < earlier.end_us"
    )
    return pairs_df.select(*keys, "earlier", "later")
