"""Jobs that scan manifest files into summary and error tables, in one pass or in batches."""

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.distributed.ordering import with_global_index
from bedwave.distributed.tasks import finer_tasks, max_split_factor
from bedwave.domain import FileSelection, ScanRules
from bedwave.functions.paths import file_date
from bedwave.operators.manifest import (
    filter_manifest,
    limit_files,
    rewrite_paths,
    select_files,
)
from bedwave.operators.summary import (
    Scan,
    with_file_outcomes,
    compute_run_counts,
    summarize,
)
from bedwave.schemas import ERRORS, SUMMARY
from bedwave.sources.exports import read_messages
from bedwave.sources.localities import by_file_date
from bedwave.sources.manifest import read_manifest
from bedwave.sources.storage import materialize
from bedwave.sources.store import Batch, BatchStore, Table
from bedwave.sources.tables import (
    validate_overwrite_targets,
    validate_no_overlap,
    write_table,
)

log = logging.getLogger(__name__)

_SUMMARY = Table("summary", SUMMARY)
_ERRORS = Table("errors", ERRORS)
_FINISHED = Table("finished", {"file_path": "string"}, locality=by_file_date)


class ScanTargets(NamedTuple):
    """Output paths for a scan's summary and error tables."""

    summary: str
    errors: str

    @classmethod
    def under(cls, folder: str) -> "ScanTargets":
        return cls(f"{folder}/summary", f"{folder}/errors")


def scan_files(
    files: DataFrame, messages: DataFrame | None = None, rules: ScanRules = ScanRules()
) -> Scan:
    """Scan distinct files, reading from ``messages`` if given and from the file paths otherwise."""
    if messages is None:
        return summarize(read_messages(files), rules)
    return summarize(messages, rules, files)


def write_scan(scan: Scan, targets: ScanTargets) -> Scan:
    """Overwrite both tables, even with empty results, log counts and return the stored tables."""
    validate_no_overlap(scan.summary.sparkSession, targets.errors, [targets.summary])
    stored = Scan(*map(write_table, scan, targets))
    n_rows, n_failed, n_null_icp_time = compute_run_counts(stored).first()
    log.info("%d summary rows, %d failed files", n_rows, n_failed)
    if n_null_icp_time:
        log.warning(
            "%d rows have a null ICP time, since wild clocks overflow it",
            n_null_icp_time,
        )
    return stored


def list_scan_files(
    spark: SparkSession,
    manifest: str,
    selection: FileSelection = FileSelection(),
    first_files: int | None = None,
) -> DataFrame:
    """Return the files to scan from the CSV manifest, optionally limited to ``first_files``."""
    files = select_files(read_manifest(spark, manifest), selection).select("file_path")
    return materialize(
        files if first_files is None else limit_files(files, first_files)
    )


def run_scan(
    spark: SparkSession,
    manifest: str,
    targets: ScanTargets,
    *,
    messages: DataFrame | None = None,
    selection: FileSelection = FileSelection(),
    rules: ScanRules = ScanRules(),
    first_files: int | None = None,
) -> Scan:
    """Scan the exports listed in a manifest and write the summary and error tables.

    A missing or invalid file is rejected in full and does not fail the job.

    Args:
        manifest: path to the CSV manifest.
        messages: table containing the files' rows; if omitted, the files are read directly.
        first_files: maximum number of files to scan, for testing settings.
    """
    for target in targets:
        validate_no_overlap(spark, target, [manifest])
    validate_overwrite_targets(targets, messages)
    files = list_scan_files(spark, manifest, selection, first_files)
    return write_scan(scan_files(files, messages, rules), targets)


def audit_scan(
    spark: SparkSession,
    manifest: str,
    targets: ScanTargets,
    selection: FileSelection = FileSelection(),
    rules: ScanRules = ScanRules(),
) -> DataFrame:
    """Scan the source files directly and return an ``outcome`` for every listed file.

    The outcome is the file's error code or ``summarized``. Files that the date filter excludes
    from both tables are marked ``undated`` or ``before_cutoff``.
    """
    scan = run_scan(spark, manifest, targets, selection=selection, rules=rules)
    listed_files = filter_manifest(read_manifest(spark, manifest), selection.label)
    local_files = rewrite_paths(
        listed_files, selection.drive_prefix, selection.mount_point
    )
    date = file_date(F.col("file_path"))
    outcome = (
        F.when(date.isNull(), "undated")
        .when(date <= F.lit(selection.cutoff.isoformat()).cast("date"), "before_cutoff")
        .otherwise(F.coalesce("error_code", F.lit("summarized")))
    )
    return with_file_outcomes(
        local_files.select("file_path").dropna().distinct(), scan
    ).select(
        "file_path",
        outcome.alias("outcome"),
        "n_recordings",
        "n_passing",
        "icp_time_us",
    )


def add_scan(batch: Batch, files: DataFrame, scan: Scan) -> None:
    """Write the scan results and mark their files as completed in the same batch."""
    batch.write(_SUMMARY, scan.summary)
    batch.write(_ERRORS, scan.errors)
    batch.write(_FINISHED, files)


def read_scan(store: BatchStore) -> Scan:
    """Read the summary and error rows of all committed batches."""
    n_batches = store.count()
    return Scan(store.read(_SUMMARY, n_batches), store.read(_ERRORS, n_batches))


def read_completed_files(store: BatchStore, near: DataFrame | None = None) -> DataFrame:
    """Return the files of all committed batches, including those with no summary or error rows."""
    return store.read(_FINISHED, near=near)


def _slice_files(indexed_files: DataFrame, first: int, count: int) -> DataFrame:
    return indexed_files.filter(F.col("place").between(first, first + count - 1)).drop(
        "place"
    )


def _filter_by_path_range(scan: Scan, files: DataFrame) -> Scan:
    """Filter a scan to the inclusive path range spanned by ``files``, without a shuffle."""
    path = F.col("file_path")
    min_path, max_path, has_null = files.agg(
        F.min(path), F.max(path), F.max(path.isNull())
    ).first()
    in_range = F.coalesce(
        path.between(F.lit(min_path), F.lit(max_path)), F.lit(has_null)
    )
    return Scan(*(df.filter(in_range) for df in scan))


def _iter_batch_scans(
    indexed_files: DataFrame,
    offsets: range,
    messages: DataFrame | None,
    rules: ScanRules,
) -> Iterator[Scan]:
    """Lazily yield one scan per batch, for the batches starting at ``offsets``.

    A pass covering N batches uses N times as many tasks, keeping the data per task constant.
    """
    max_batches = (
        max_split_factor(messages) if messages is not None and len(offsets) > 2 else 1
    )
    batch_size, n_done = offsets.step, 0
    while pass_offsets := offsets[n_done : n_done + min(n_done + 1, max_batches)]:
        files = _slice_files(
            indexed_files, pass_offsets[0], len(pass_offsets) * batch_size
        )
        if len(pass_offsets) == 1:
            yield scan_files(files, messages, rules)
        else:
            with finer_tasks(messages, len(pass_offsets)):
                scan = scan_files(files, messages, rules)
            yield from (
                _filter_by_path_range(
                    scan, _slice_files(indexed_files, offset, batch_size)
                )
                for offset in pass_offsets
            )
        n_done += len(pass_offsets)


def scan_in_batches(
    files: DataFrame,
    store: BatchStore,
    batch_size: int,
    messages: DataFrame | None = None,
    rules: ScanRules = ScanRules(),
) -> Scan:
    """Scan the files not yet marked as completed in the store, ``batch_size`` at a time.

    Each batch covers a range of paths and is committed atomically, so the job can be interrupted
    at any point and resumed.

    A message table that is not clustered by path requires a full table scan for any batch.
    Successive passes therefore cover one batch, then two, then four and so on, up to the limit its
    row groups allow. An interruption loses only the current pass, which covers at most one batch
    more than this run has already committed.
    """
    if batch_size < 1:
        raise ValueError("a batch needs at least one file")
    pending_files = files.join(read_completed_files(store), "file_path", "left_anti")
    indexed_files = with_global_index(pending_files, ["file_path"], "place")
    offsets = range(0, indexed_files.count(), batch_size)
    scans = _iter_batch_scans(indexed_files, offsets, messages, rules)
    for offset in offsets:
        with store.new_batch() as batch:
            add_scan(
                batch, _slice_files(indexed_files, offset, batch_size), next(scans)
            )
        log.info("finished batch %s", batch.name)
    return read_scan(store)


def scan_resumably(
    files: DataFrame,
    folder: str,
    batch_size: int,
    messages: DataFrame | None = None,
    rules: ScanRules = ScanRules(),
) -> Scan:
    """Scan in batches checkpointed under ``folder``, then write both consolidated tables there."""
    targets = ScanTargets.under(folder)
    validate_overwrite_targets(targets, messages)
    store = BatchStore(files.sparkSession, f"{folder}/batches")
    return write_scan(
        scan_in_batches(files, store, batch_size, messages, rules), targets
    )
