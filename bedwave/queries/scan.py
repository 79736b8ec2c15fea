"""Queries that select and scan export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.distributed.tasks import ensure_min_parallelism
from bedwave.domain import PRESSURE_LABEL, FileSelection, ScanRules
from bedwave.operators import manifest
from bedwave.operators.batches import find_files_to_retry
from bedwave.operators.summary import with_file_outcomes, find_errors, with_coverage
from bedwave.plans import inbox
from bedwave.plans.scan import (
    ScanTargets,
    list_scan_files,
    run_scan,
    scan_files,
    write_scan,
)
from bedwave.sources.manifest import read_manifest, write_manifest
from bedwave.sources.storage import new_shared_subdir, materialize, resolve_output_path
from bedwave.sources.store import BatchStore
from bedwave.sources.tables import load, write_table


def get_manifest_csv_path(spark: SparkSession, data_dir: str) -> str:
    """Write the manifest table as CSV, the format scan jobs expect, and return its path."""
    manifest_path = new_shared_subdir(spark, "manifest")
    write_manifest(load(spark, data_dir, "wave_manifest"), manifest_path)
    return manifest_path


def _load_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(load(spark, data_dir, "inbox_files"), "file_path")


def select_scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pressure exports to scan, with cluster-accessible paths."""
    manifest_df = read_manifest(spark, get_manifest_csv_path(spark, data_dir))
    return manifest.select_files(manifest_df, FileSelection(label=PRESSURE_LABEL))


def scan_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the ICP verdict, ICP time, encounters and locations per manifest file and label."""
    targets = ScanTargets.under(out_dir or new_shared_subdir(spark, "scan"))
    messages = load(spark, data_dir, "wave_messages")
    return run_scan(
        spark, get_manifest_csv_path(spark, data_dir), targets, messages=messages
    ).summary


def scan_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the failure reason for each manifest file that cannot be summarized."""
    files = list_scan_files(spark, get_manifest_csv_path(spark, data_dir))
    messages = load(spark, data_dir, "wave_messages")
    targets = ScanTargets.under(out_dir or new_shared_subdir(spark, "scan"))
    return write_table(find_errors(messages, files=files), targets.errors)


def scan_pressure_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the scan outcome per file listed with the pressure label, decoding only that label."""
    scan = run_scan(
        spark,
        get_manifest_csv_path(spark, data_dir),
        ScanTargets.under(out_dir or new_shared_subdir(spark, "scan")),
        messages=load(spark, data_dir, "wave_messages"),
        selection=FileSelection(label=PRESSURE_LABEL),
        rules=ScanRules(labels=(PRESSURE_LABEL,), require_labels=True),
    )
    summarized = scan.summary.selectExpr(
        "file_path",
        "verdict AS outcome",
        "start_time",
        "end_time",
        "bigint(size(channel_ids)) AS n_channels",
        "icp_time_us",
    )
    failed = scan.errors.selectExpr("file_path", "error_code AS outcome")
    return summarized.unionByName(failed, allowMissingColumns=True)


def trial_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_files: int = 5
) -> DataFrame:
    """Scan the first ``n_files`` files and add coverage, to tune settings before a full run."""
    scan = run_scan(
        spark,
        get_manifest_csv_path(spark, data_dir),
        ScanTargets.under(resolve_output_path(spark, out_dir, "trial")),
        messages=load(spark, data_dir, "wave_messages"),
        first_files=n_files,
    )
    return with_coverage(scan.summary).drop("file_span_us")


def retry_failed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rescan previously missing or unreadable files as a new batch and report which recovered."""
    errors = load(spark, data_dir, "stored_errors")
    summaries = load(spark, data_dir, "stored_summaries")
    batch_ids = errors.select("batch_id").union(summaries.select("batch_id"))
    next_batch_id = (batch_ids.agg(F.max("batch_id")).first()[0] or 0) + 1
    targets = ScanTargets.under(
        resolve_output_path(spark, out_dir, f"batch-{next_batch_id}")
    )

    files = materialize(find_files_to_retry(errors, summaries))
    scan = write_scan(
        scan_files(files, load(spark, data_dir, "wave_messages")), targets
    )
    is_recovered = F.col("error_code").isNull()
    metric_columns = ("n_recordings", "n_passing", "icp_time_us")
    return with_file_outcomes(files, scan).select(
        "file_path",
        "n_failed_runs",
        F.coalesce("error_code", F.lit("recovered")).alias("outcome"),
        *(F.when(is_recovered, F.col(name)).alias(name) for name in metric_columns),
    )


def validate_inbox_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check raw export files for corruption and schema drift before they are scanned."""
    files = _load_inbox_files(spark, data_dir)
    return inbox.validate_inbox(files, out_dir or new_shared_subdir(spark, "inbox"))


def ingest_inbox_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw export files with different schemas into a single message table."""
    store = BatchStore(spark, out_dir or new_shared_subdir(spark, "inbox"))
    return inbox.ingest_inbox(_load_inbox_files(spark, data_dir), store).messages


def scan_inbox_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the scan end to end, from raw export file bytes to the summary and error tables."""
    targets = ScanTargets.under(out_dir or new_shared_subdir(spark, "inbox"))
    return inbox.scan_inbox(_load_inbox_files(spark, data_dir), targets).summary


def manifest_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the manifest with the actual labels in the exports and write a new manifest."""
    actual_labels = materialize(
        manifest.list_labels(load(spark, data_dir, "wave_messages"))
    )
    manifest_path = resolve_output_path(spark, out_dir, "manifest")
    write_manifest(actual_labels.dropna(subset="wave_label"), manifest_path)
    manifest_df = manifest.rewrite_paths(load(spark, data_dir, "wave_manifest"))
    return manifest.reconcile_manifest(manifest_df, actual_labels)


def scan_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest file's scan status: summarized, failed, pending or excluded by date."""
    return manifest.get_scan_status(
        manifest.rewrite_paths(load(spark, data_dir, "wave_manifest")),
        load(spark, data_dir, "stored_summaries"),
        load(spark, data_dir, "stored_errors"),
    )
