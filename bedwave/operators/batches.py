"""Combining, deduplicating, comparing and repairing the output of separate scan runs.

Summary rows are duplicates if they match on all summary columns. Array comparison is
order-sensitive, null equals null and NaN equals NaN.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.domain import RECORDING_KEYS
from bedwave.functions.aggregates import sum_or_zero
from bedwave.functions.paths import base_name
from bedwave.schemas import SUMMARY
from bedwave.sources.storage import materialize

# Errors caused by storage I/O rather than by the file's content.
IO_ERROR_CODES = ("missing_file", "unreadable")


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates. A missing column raises an error."""
    return reduce(DataFrame.unionByName, dfs)


def dedup_rows(summaries: DataFrame) -> DataFrame:
    """Return the distinct summaries, without the run metadata columns."""
    return summaries.select(*SUMMARY).distinct()


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """Return the distinct summaries from each recording's highest ``batch_id``."""
    deduplicated = summaries.groupBy(*SUMMARY).agg(F.max("batch_id").alias("batch_id"))
    batch_rank = F.rank().over(
        Window.partitionBy(*RECORDING_KEYS).orderBy(F.desc("batch_id"))
    )
    return (
        deduplicated.withColumn("age", batch_rank)
        .filter("age = 1")
        .select("batch_id", *SUMMARY)
    )


def _count_occurrences(summaries: DataFrame, *group_cols: str) -> DataFrame:
    return summaries.groupBy(*group_cols, *SUMMARY).agg(F.count("*").alias("n_copies"))


def count_duplicates(summaries: DataFrame, *group_cols: str) -> DataFrame:
    """Count total rows, rows that deduplication would remove, and rows that occur exactly once.

    Returns one row per group, or a single row for the whole table if ``group_cols`` is empty.
    """
    n_copies = F.col("n_copies")
    groups = _count_occurrences(summaries, *group_cols).groupBy(*group_cols)
    return groups.agg(
        sum_or_zero(n_copies).alias("n_rows"),
        sum_or_zero(n_copies - 1).alias("n_removed"),
        F.count_if(n_copies == 1).alias("n_once"),
    )


def find_duplicate_rows(summaries: DataFrame) -> DataFrame:
    """Return every occurrence of each duplicated summary, including the first, with ``n_copies``.

    Duplicates are counted by aggregation and joined back. A window would put all duplicates of a
    row in one task, whereas adaptive query execution splits a skewed join.
    """
    join_key = F.struct(*SUMMARY).alias("content")
    duplicates = (
        _count_occurrences(summaries)
        .filter("n_copies > 1")
        .select(join_key, "n_copies")
    )
    return summaries.select("*", join_key).join(duplicates, "content").drop("content")


def diff_summaries(
    left: DataFrame, right: DataFrame, side_names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the summaries whose row counts differ, where ``side`` has ``n_surplus`` extra rows."""
    sides = [
        df.select(*SUMMARY, F.lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    ]
    counts = union_batches(*sides).groupBy(*SUMMARY)
    counts = counts.agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )
    count_diff = F.col("n_left") - F.col("n_right")
    return counts.filter(count_diff != 0).select(
        *SUMMARY,
        F.when(count_diff > 0, side_names[0]).otherwise(side_names[1]).alias("side"),
        F.abs(count_diff).alias("n_surplus"),
        (F.least("n_left", "n_right") == 0).alias("is_one_sided"),
    )


def diff_scan_modes(summaries: DataFrame, modes: tuple[str, str]) -> DataFrame:
    """Compare two scan modes with :func:`diff_summaries`, using only files that both summarized."""
    left, right = (summaries.filter(F.col("scan_mode") == mode) for mode in modes)
    common_files = left.select("file_path").intersect(right.select("file_path"))
    left, right = (
        side.join(common_files, "file_path", "left_semi") for side in (left, right)
    )
    return diff_summaries(left, right, modes)


def resolve_paths(summaries: DataFrame, files: DataFrame) -> DataFrame:
    """Replace each truncated ``file_path`` with the lexicographically first full path ending in it.

    The base names must match. The original is kept as ``stored_path``, and ``n_matches`` counts
    the candidates. Each full path is expanded into suffixes of the lengths stored for its base
    name, so the suffix match is an equi-join even if one name occurs in many directories.
    """
    path = F.col("file_path")
    file_name = base_name(path).alias("name")
    lengths = summaries.groupBy(file_name).agg(
        F.collect_set(F.length(path)).alias("lengths")
    )
    full_paths = files.select(path, file_name).distinct()
    candidates = join_lookup(
        full_paths, materialize(lengths), ["name"], "inner", hash_salt("file_path")
    )
    suffix_lengths = candidates.select(path, F.explode("lengths").alias("length"))
    by_suffix = suffix_lengths.filter(F.col("length") <= F.length(path)).groupBy(
        F.right(path, F.col("length"))
    )
    matches = by_suffix.agg(F.min(path), F.count("*")).toDF(
        "file_path", "full_path", "n_matches"
    )
    salt = hash_salt(*summaries.columns)
    resolved = join_lookup(summaries, materialize(matches), ["file_path"], "left", salt)
    resolved = resolved.withColumns(
        {
            "file_path": F.coalesce("full_path", path),
            "stored_path": path,
            "n_matches": F.zeroifnull("n_matches"),
        }
    )
    return resolved.select(*summaries.columns, "stored_path", "n_matches")


def count_by_batch(summaries: DataFrame, errors: DataFrame) -> DataFrame:
    """Count rows, bad files and duplicates per run, and across all runs under a null ``batch_id``."""
    n_bad_files = F.count_distinct("file_path").alias("n_bad_files")
    partial_counts = [
        count_duplicates(summaries, "batch_id"),
        count_duplicates(summaries),
        errors.groupBy("batch_id").agg(n_bad_files),
        errors.agg(n_bad_files),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_counts
    )
    metric_cols = ("n_rows", "n_bad_files", "n_removed", "n_once")
    return combined.groupBy("batch_id").agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )


def build_error_history(errors: DataFrame, summaries: DataFrame) -> DataFrame:
    """Aggregate failures per file and error code, flagging those cleared by a later successful run."""
    per_run = errors.groupBy("file_path", "error_code", "batch_id").agg(
        F.count("*").alias("n_rows"), F.min("error_detail").alias("detail")
    )
    failures = per_run.groupBy("file_path", "error_code").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.max_by("detail", "batch_id").alias("last_detail"),
    )
    successes = summaries.groupBy("file_path").agg(
        F.max("batch_id").alias("last_success")
    )
    is_cleared = F.expr("coalesce(last_success > last_batch_id, false)")
    history = failures.join(successes, "file_path", "left")
    return history.withColumn("is_cleared", is_cleared).drop("last_success")


def find_files_to_retry(errors: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the files that hit an I/O error and were never summarized, with ``n_failed_runs``."""
    failures = errors.groupBy("file_path").agg(
        F.count_distinct("batch_id").alias("n_failed_runs"),
        F.bool_or(F.col("error_code").isin(*IO_ERROR_CODES)).alias("met_drive_trouble"),
    )
    io_failures = failures.filter("met_drive_trouble").drop("met_drive_trouble")
    return io_failures.join(
        summaries.select("file_path").distinct(), "file_path", "left_anti"
    )
