"""Summaries by patient encounter, and for the encounters in a study cohort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.components import connected_components
from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.distributed.ordering import with_running_aggregates
from bedwave.functions.aggregates import sum_of_totals, widen_micros
from bedwave.functions.arrays import members
from bedwave.functions.conditions import is_passing, is_pressure
from bedwave.sources.storage import materialize

# Sort order of recordings within an encounter. Null timestamps sort first.
_RECORDING_ORDER = ("start_time", "file_path", "wave_label")


def with_encounter_key(summary: DataFrame) -> DataFrame:
    """Replace the ``csn`` array with a comma-separated string of its non-null elements.

    A recording shared by two encounters gets the key ``A,B`` and matches neither individually.
    """
    return summary.withColumn("csn", F.array_join("csn", ","))


def get_cohort_members(cohort: DataFrame) -> DataFrame:
    """Return the distinct non-null ids from a manually maintained list, without trimming them."""
    return cohort.select("csn").dropna().distinct()


def filter_cohort_messages(messages: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep the messages whose own ``csn`` is in the cohort."""
    salt = F.xxhash64("file_path", row_block_id())
    return join_lookup(messages, get_cohort_members(cohort), ["csn"], "left_semi", salt)


def filter_cohort(summary: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep the summary rows whose encounter key is in the cohort, with that key as ``csn``."""
    keyed = with_encounter_key(summary)
    return join_lookup(
        keyed, get_cohort_members(cohort), ["csn"], "left_semi", hash_salt("file_path")
    )


def compute_cohort_totals(keyed: DataFrame) -> DataFrame:
    """Sum ICP time per encounter, and collect the file and points of care of each of its rows."""
    recording = F.struct(
        *_RECORDING_ORDER, F.array_join("point_of_care", ",").alias("places")
    )
    recordings = F.sort_array(F.collect_list(recording))
    return keyed.groupBy("csn").agg(
        recordings["file_path"].alias("files"),
        sum_of_totals("icp_time_us").alias("total_icp_time_us"),
        F.count("*").alias("n_rows"),
        recordings["places"].alias("point_of_care"),
    )


def compute_encounter_totals(keyed: DataFrame) -> DataFrame:
    """Aggregate counts, ICP time and first and last timestamps into a fixed-size row per encounter."""
    return keyed.groupBy("csn").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_passing()).alias("n_passing"),
        F.count_distinct("file_path").alias("n_files"),
        sum_of_totals("icp_time_us").alias("total_icp_time_us"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def encounter_timeline(keyed: DataFrame) -> DataFrame:
    """Number each encounter's rows by start time, and add a running total of ICP time."""
    order_by = [*_RECORDING_ORDER, "end_time", "icp_time_us", "verdict"]
    sums = {
        "n_earlier": F.lit(1),
        "earlier_us": widen_micros("icp_time_us"),
        "n_unknown": F.isnull("icp_time_us").cast("int"),
    }
    running_total_sql = (
        "if(n_unknown = 0, try_cast(earlier_us + icp_time_us AS BIGINT), NULL)"
    )
    return with_running_aggregates(
        keyed.select("csn", *order_by), ["csn"], order_by, sums=sums
    ).selectExpr(
        "csn",
        "n_earlier + 1 AS seq_no",
        "start_time",
        "end_time",
        "file_path",
        "wave_label",
        "verdict",
        "icp_time_us",
        f"{running_total_sql} AS running_icp_time_us",
    )


def _select_nth_recording(
    keyed: DataFrame, n: int, order_by: list[Column]
) -> DataFrame:
    # Spark limits each encounter to its top n rows before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("csn").orderBy(order_by))
    return (
        keyed.withColumn("place", row_number).filter(F.col("place") == n).drop("place")
    )


def first_recording(keyed: DataFrame) -> DataFrame:
    """Return the earliest row for each encounter."""
    return _select_nth_recording(
        keyed, 1, [F.asc_nulls_first(name) for name in _RECORDING_ORDER]
    )


def nth_last_recording(keyed: DataFrame, n: int = 2) -> DataFrame:
    """Return the ``n``-th row from the end for each encounter with at least ``n`` rows."""
    if n < 1:
        raise ValueError("recordings are counted from 1")
    return _select_nth_recording(
        keyed, n, [F.desc_nulls_last(name) for name in _RECORDING_ORDER]
    )


def assign_plot_numbers(keyed: DataFrame) -> DataFrame:
    """Assign a 1-based ``plot_no`` to each encounter's files, ordered by start time and then path."""
    files = keyed.groupBy("csn", "file_path").agg(
        F.min("start_time").alias("start_time")
    )
    ranked = with_running_aggregates(
        files, ["csn"], ["start_time", "file_path"], sums={"earlier": F.lit(1)}
    )
    return ranked.selectExpr("csn", "file_path", "earlier + 1 AS plot_no")


def select_recordings(keyed: DataFrame) -> DataFrame:
    """Return the files of the first and second-to-last rows for each non-empty encounter key."""
    with_csn = keyed.filter(F.col("csn") != "")
    counts = with_csn.groupBy("csn").agg(F.count("*").alias("n_rows"))
    first = first_recording(with_csn).selectExpr(
        "csn", "file_path AS first_file", "start_time AS first_start_time"
    )
    second_last = nth_last_recording(with_csn).selectExpr(
        "csn", "file_path AS second_last_file"
    )
    return counts.join(first, "csn").join(second_last, "csn", "left")


def find_data_gaps(summary: DataFrame, cohort: DataFrame) -> DataFrame:
    """Report whether each cohort member has its own ICP data and, if not, the reason."""
    exploded = summary.withColumn("encounters", members("csn")).select(
        F.explode("encounters").alias("csn"),
        is_pressure().alias("is_pressure"),
        (is_pressure() & is_passing()).alias("passes"),
        (F.array_size("encounters") > 1).alias("is_shared"),
    )
    counts = exploded.groupBy("csn").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_pressure").alias("n_pressure"),
        F.count_if("passes").alias("n_passing"),
        F.count_if(F.col("passes") & F.col("is_shared")).alias("n_passing_shared"),
    )
    status = (
        F.when(F.col("n_rows") == 0, "not_found")
        .when(F.col("n_pressure") == 0, "no_pressure")
        .when(F.col("n_passing") == 0, "none_passing")
        .when(F.col("n_passing_shared") == F.col("n_passing"), "shared_only")
        .otherwise("has_icp")
    )
    cohort_counts = get_cohort_members(cohort).join(counts, "csn", "left").fillna(0)
    return cohort_counts.withColumn("data_status", status)


def link_encounters(summary: DataFrame) -> DataFrame:
    """Find the connected components of encounters linked by shared files, and their sizes.

    Each encounter in a file gets a single edge to the file's minimum ``csn`` (its anchor), so the
    edge count is linear rather than quadratic in the number of encounters per file.
    """
    file_encounters = summary.select(
        "file_path", F.explode(members("csn")).alias("node")
    ).distinct()
    anchors = materialize(
        file_encounters.groupBy("file_path").agg(F.min("node").alias("other"))
    )
    pairs = join_lookup(
        file_encounters, anchors, ["file_path"], "inner", hash_salt("node")
    )
    edges = materialize(pairs.groupBy("node", "other").count())

    # Count each file only at its anchor, so it is counted exactly once in its component.
    file_count = F.sum(F.when(F.col("node") == F.col("other"), F.col("count"))).alias(
        "n_files"
    )
    encounters = edges.groupBy("node").agg(file_count)
    labelled = encounters.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("node").alias("group_csn"),
        F.count("*").alias("group_size"),
        F.sum("n_files").alias("group_files"),
    )
    joined = join_lookup(
        labelled,
        materialize(component_stats),
        ["component"],
        "inner",
        hash_salt("node"),
    )
    return joined.selectExpr("node AS csn", "group_csn", "group_size", "group_files")
