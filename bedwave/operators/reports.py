"""Reports on the summary table: qualifying data overall and by location, week and channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.joins import join_null_safe
from bedwave.distributed.ordering import exact_medians, with_running_aggregates
from bedwave.functions.aggregates import sum_of_totals
from bedwave.functions.arrays import members
from bedwave.functions.conditions import in_range, is_passing, is_pressure
from bedwave.sources.storage import materialize

# An encounter sketch has 2 ** 14 registers: at most 16 kB, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _explode_points_of_care(summary: DataFrame) -> DataFrame:
    return summary.withColumn("point_of_care", F.explode(members("point_of_care")))


def _explode_encounters(df: DataFrame) -> DataFrame:
    """Outer-explode ``csn``. Filter sums on ``is_first`` to avoid double counting."""
    exploded = df.select("*", F.posexplode_outer("csn").alias("member_no", "encounter"))
    return exploded.withColumn("is_first", F.zeroifnull("member_no") == 0)


def count_qualifying_rows(summary: DataFrame) -> DataFrame:
    """Return a single row with the total and passing row counts."""
    return summary.agg(
        F.count("*").alias("n_rows"), F.count_if(is_passing()).alias("n_passing")
    )


def count_qualifying_encounters(summary: DataFrame) -> DataFrame:
    """Return the exact distinct count of encounters in passing rows, including shared rows."""
    encounters = summary.filter(is_passing()).select(F.explode("csn").alias("csn"))
    return encounters.agg(F.count_distinct("csn").alias("n_encounters"))


def get_qualifying_locations(summary: DataFrame) -> DataFrame:
    """Return the distinct points of care of the passing rows."""
    return (
        _explode_points_of_care(summary.filter(is_passing()))
        .select("point_of_care")
        .distinct()
    )


def build_qualification_report(summary: DataFrame) -> DataFrame:
    """Combine the row counts, encounter count and qualifying locations into a single row."""
    recordings = materialize(summary.select("verdict", "csn", "point_of_care"))
    locations = F.sort_array(F.collect_list("point_of_care"))
    return count_qualifying_rows(recordings).withColumns(
        {
            "n_encounters": count_qualifying_encounters(recordings).scalar(),
            "points_of_care": get_qualifying_locations(recordings)
            .agg(locations)
            .scalar(),
        }
    )


def rank_locations(summary: DataFrame) -> DataFrame:
    """Rank the points of care by the ICP time of their passing pressure recordings."""
    exploded = _explode_encounters(
        _explode_points_of_care(summary.filter(is_pressure()))
    )
    counts_as_passing = F.col("is_first") & is_passing()
    location_stats = exploded.groupBy("point_of_care").agg(
        F.count_if("is_first").alias("n_recordings"),
        F.count_if(counts_as_passing).alias("n_passing"),
        F.count_distinct(F.when(is_passing(), F.col("encounter"))).alias(
            "n_encounters"
        ),
        sum_of_totals("icp_time_us", where=counts_as_passing).alias("icp_time_us"),
    )
    location_stats = materialize(location_stats)
    tie_counts = location_stats.groupBy("icp_time_us").count()
    ranks = with_running_aggregates(
        tie_counts, [], [F.desc("icp_time_us")], sums={"n_ahead": F.col("count")}
    )
    return join_null_safe(location_stats, ranks, ["icp_time_us"], "inner").selectExpr(
        "point_of_care",
        "n_recordings",
        "n_passing",
        "n_passing / n_recordings AS pass_share",
        "n_encounters",
        "icp_time_us",
        "n_ahead + 1 AS yield_rank",
    )


def compute_weekly_trend(summary: DataFrame) -> DataFrame:
    """Aggregate pressure recordings by location and week, with ICP time change and running total."""
    recordings = _explode_points_of_care(
        summary.filter(is_pressure() & F.col("start_time").isNotNull())
    )
    day = F.col("start_time").cast("date")
    weekly_stats = recordings.groupBy(
        "point_of_care", F.date_sub(day, F.weekday(day)).alias("week_start")
    ).agg(
        F.count("*").alias("n_recordings"),
        F.count_if(is_passing()).alias("n_passing"),
        sum_of_totals("icp_time_us").alias("icp_time_us"),
    )
    window = Window.partitionBy("point_of_care").orderBy(F.unix_date("week_start"))
    previous_week_us = sum_of_totals("icp_time_us", over=window.rangeBetween(-7, -7))
    return weekly_stats.withColumns(
        {
            "change_us": F.try_subtract("icp_time_us", previous_week_us),
            "running_icp_time_us": sum_of_totals("icp_time_us", over=window),
        }
    )


def profile_channels(summary: DataFrame) -> DataFrame:
    """Count channels per label and channel number, and compute statistics for the valid ones."""
    exploded = summary.select(
        "*", F.posexplode("channel_ids").alias("place", "channel_id")
    )
    is_valid = in_range(F.get("channel_means", "place"))
    metrics = {
        name: F.when(is_valid, F.get(f"channel_{name}", "place"))
        for name in ("rows", "medians", "mins", "maxs")
    }
    keys = ["wave_label", "channel_id"]
    non_nan_metrics = [
        F.when(~F.isnan(metric), metric).alias(name) for name, metric in metrics.items()
    ]
    channels = materialize(
        exploded.select(*keys, is_valid.alias("is_valid"), *non_nan_metrics)
    )
    channel_stats = channels.groupBy(*keys).agg(
        F.count("*").alias("n_channels"),
        F.count_if("is_valid").alias("n_valid"),
        F.sum("rows").alias("valid_messages"),
        F.min("mins").alias("least_min"),
        F.max("maxs").alias("greatest_max"),
    )
    medians = exact_medians(channels, keys, "medians", "median_of_medians")
    return join_null_safe(channel_stats, medians, keys, "left").select(
        *keys,
        "n_channels",
        "n_valid",
        "valid_messages",
        "median_of_medians",
        "least_min",
        "greatest_max",
    )


def companion_labels(summary: DataFrame) -> DataFrame:
    """Count the files with ICP, grouped by the set of non-pressure labels they contain."""
    labels_by_file = summary.filter(~is_pressure()).groupBy("file_path")
    labels_by_file = labels_by_file.agg(
        F.sort_array(F.collect_set("wave_label")).alias("other_labels")
    )
    passing = _explode_encounters(summary.filter(is_pressure() & is_passing()))
    passing = passing.groupBy("file_path", "encounter").agg(
        sum_of_totals("icp_time_us", where=F.col("is_first")).alias("icp_time_us")
    )
    other_labels = F.coalesce("other_labels", F.array().cast("array<string>"))
    files = passing.join(labels_by_file, "file_path", "left")
    return files.groupBy(other_labels.alias("other_labels")).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count_distinct("encounter").alias("n_encounters"),
        sum_of_totals("icp_time_us").alias("icp_time_us"),
    )


def draw_review_sample(summary: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a uniform stratified sample of ``size`` pressure files per point of care and verdict.

    Files are ordered by a seeded hash, so the sample is independent of row order, and Spark keeps
    only the top ``size`` rows of each stratum before the shuffle.
    """
    stratum_keys = ["point_of_care", "verdict"]
    recordings = _explode_points_of_care(summary.filter(is_pressure()))
    files = recordings.select(*stratum_keys, "file_path").distinct()
    sort_hash = F.xxhash64(F.lit(seed), *stratum_keys, "file_path")
    draw_no = F.row_number().over(
        Window.partitionBy(stratum_keys).orderBy(sort_hash, "file_path")
    )
    sampled = files.withColumn("draw_no", draw_no).filter(F.col("draw_no") <= size)
    stratum_sizes = files.groupBy(stratum_keys).agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw_no", "stratum_size", "file_path"
    )


def build_encounter_sketches(summaries: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the passing encounters per run and point of care.

    A null point of care marks the rollup over all passing rows of the run.
    """
    locations = F.array_append(members("point_of_care"), F.lit(None).cast("string"))
    exploded = summaries.filter(is_passing()).withColumn(
        "point_of_care", F.explode(locations)
    )
    exploded = exploded.withColumn("csn", F.explode_outer("csn"))
    # Prefix the ID so empty strings are counted; the sketch would otherwise skip them like nulls.
    sketch = F.hll_sketch_agg(F.concat(F.lit("csn "), "csn"), _HLL_LG_CONFIG_K)
    return exploded.groupBy("batch_id", "point_of_care").agg(sketch.alias("digest"))


def estimate_encounters(sketches: DataFrame) -> DataFrame:
    """Merge sketches across runs to estimate encounter counts. Always includes the overall row."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("digest")).alias(
        "approx_encounters"
    )
    location = F.col("point_of_care")
    per_location = sketches.filter(location.isNotNull()).groupBy(location).agg(estimate)
    overall = sketches.filter(location.isNull()).agg(estimate)
    return per_location.unionByName(overall, allowMissingColumns=True)
