"""Maintenance queries for the summary and error tables written by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.operators import batches
from bedwave.operators.manifest import rewrite_paths
from bedwave.plans.batches import upsert_runs, write_deduplicated
from bedwave.sources.storage import resolve_output_path
from bedwave.sources.store import BatchStore
from bedwave.sources.tables import load, write_table


def merge_error_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the errors of all runs and flag the failures resolved by a later run."""
    target = resolve_output_path(spark, out_dir, "errors")
    errors = write_table(load(spark, data_dir, "stored_errors"), target)
    return batches.build_error_history(
        errors, load(spark, data_dir, "stored_summaries")
    )


def dedup_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate summary rows produced by overlapping runs."""
    summaries = load(spark, data_dir, "stored_summaries")
    return write_deduplicated(
        summaries, resolve_output_path(spark, out_dir, "deduplicated")
    )


def duplicate_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every copy of each duplicated summary row with its run, to trace its source."""
    summaries = load(spark, data_dir, "stored_summaries").drop("scan_mode")
    return write_table(
        batches.find_duplicate_rows(summaries),
        resolve_output_path(spark, out_dir, "duplicates"),
    )


def upsert_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert summaries into a stored table, so each rescan replaces its recording's earlier row.

    The older half of the runs is applied first, followed by the newer half.
    """
    runs = load(spark, data_dir, "stored_summaries")
    store = BatchStore(spark, resolve_output_path(spark, out_dir, "latest"))
    min_batch_id, max_batch_id = (
        runs.agg(F.min("batch_id"), F.max("batch_id")).fillna(0).first()
    )
    is_older = F.col("batch_id") <= (min_batch_id + max_batch_id) // 2
    upsert_runs(store, runs.filter(is_older))
    return upsert_runs(store, runs.filter(~is_older))


def repair_summary_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the truncated paths written by some runs with full paths from the manifest."""
    summaries = load(spark, data_dir, "stored_summaries").drop("scan_mode")
    files = rewrite_paths(load(spark, data_dir, "wave_manifest"))
    repaired = batches.resolve_paths(summaries, files)
    return write_table(repaired, resolve_output_path(spark, out_dir, "repaired"))


def compare_scan_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between full and trial runs, for files summarized by both."""
    summaries = load(spark, data_dir, "stored_summaries")
    return batches.diff_scan_modes(summaries, ("parallel", "sequential"))


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summary rows, failed files and duplicates, per run and overall."""
    return batches.count_by_batch(
        load(spark, data_dir, "stored_summaries"),
        load(spark, data_dir, "stored_errors"),
    )
