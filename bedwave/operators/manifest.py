"""Select the files to scan from the manifest, and reconcile the manifest with the actual data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.joins import (
    DIGEST_BYTES,
    can_broadcast,
    join_digests,
    join_lookup,
)
from bedwave.domain import (
    CUTOFF,
    DRIVE_PREFIX,
    MOUNT_POINT,
    RECORDING_KEYS,
    FileSelection,
)
from bedwave.functions.conditions import is_pressure
from bedwave.functions.paths import file_date, local_path


def filter_manifest(manifest: DataFrame, label: str | None) -> DataFrame:
    """Keep the rows with exactly this label; ``None`` keeps all rows."""
    return manifest if label is None else manifest.filter(F.col("wave_label") == label)


def with_file_date(manifest: DataFrame) -> DataFrame:
    """Parse ``file_date`` from the end of each path, and drop rows without a date."""
    dated = manifest.withColumn("file_date", file_date(F.col("file_path")))
    return dated.filter(F.col("file_date").isNotNull())


def filter_after(manifest: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Keep the rows dated strictly after the cutoff."""
    return manifest.filter(F.col("file_date") > F.lit(cutoff.isoformat()).cast("date"))


def rewrite_paths(
    manifest: DataFrame,
    drive_prefix: str | None = DRIVE_PREFIX,
    mount_point: str = MOUNT_POINT,
) -> DataFrame:
    """Convert the manifest's Windows paths to local paths. Without a prefix, paths are unchanged."""
    if not drive_prefix:
        return manifest
    rewritten_path = local_path(F.col("file_path"), drive_prefix, mount_point)
    return manifest.withColumn("file_path", rewritten_path)


def select_files(
    manifest: DataFrame, selection: FileSelection = FileSelection()
) -> DataFrame:
    """Return the local ``file_path`` and ``file_date`` of the files to scan, deduplicated by local path."""
    dated = with_file_date(filter_manifest(manifest, selection.label))
    recent = filter_after(dated, selection.cutoff)
    local_manifest = rewrite_paths(
        recent, selection.drive_prefix, selection.mount_point
    )
    return local_manifest.select("file_path", "file_date").distinct()


def limit_files(files: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` files, ordered by path."""
    return files.orderBy("file_path").limit(n)


def prefilter_by_files(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Drop messages from other files as far as possible without shuffling the messages.

    The path range is pushed down to the Parquet scan, so a trial run or batch skips most of a table
    clustered by file. Path digests are broadcast if there are few enough. Rows from other files may
    remain and are best removed after the messages have been aggregated.
    """
    min_path, max_path, n_files = files.agg(
        F.min("file_path"), F.max("file_path"), F.count("*")
    ).first()
    candidates = messages.filter(
        F.col("file_path").between(F.lit(min_path), F.lit(max_path))
    )
    if can_broadcast(n_files * DIGEST_BYTES):
        return join_digests(candidates, files, ["file_path"], "left_semi")
    return candidates


def filter_by_files(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Keep exactly the messages that belong to the given files."""
    candidates = prefilter_by_files(messages, files)
    paths = files.select("file_path")
    return join_lookup(candidates, paths, ["file_path"], "left_semi", row_block_id())


def list_labels(messages: DataFrame) -> DataFrame:
    """Return the labels actually present in each file, including null, with their ``label_count``."""
    return messages.groupBy(*RECORDING_KEYS).agg(F.count("*").alias("label_count"))


def reconcile_manifest(local_manifest: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``finding`` for each file and label in the manifest or found by :func:`list_labels`."""
    expected = local_manifest.dropna(subset=list(RECORDING_KEYS)).select(
        *RECORDING_KEYS,
        F.lit(True).alias("is_listing"),
        F.col("label_count").alias("listed_count")
    )
    actual = labels.withColumnRenamed("label_count", "actual_count")
    combined = expected.unionByName(actual, allowMissingColumns=True)
    counts = combined.groupBy(*RECORDING_KEYS).agg(
        F.count("is_listing").alias("n_listings"),
        F.max("listed_count").alias("listed_count"),
        F.zeroifnull(F.max("actual_count")).alias("actual_count"),
    )
    n_file_messages = F.sum("actual_count").over(Window.partitionBy("file_path"))
    finding = (
        F.when(F.col("n_listings") == 0, "unlisted")
        .when(n_file_messages == 0, "file_absent")
        .when(F.col("actual_count") == 0, "label_absent")
        .when(F.col("listed_count").isNull(), "count_unknown")
        .when(F.col("listed_count") != F.col("actual_count"), "count_differs")
        .otherwise("match")
    )
    return counts.withColumn("finding", finding).filter(F.col("wave_label").isNotNull())


def get_scan_status(
    local_manifest: DataFrame,
    summaries: DataFrame,
    errors: DataFrame,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return the outcome of each manifest file's latest run, or why it has not been scanned yet."""
    manifest_rows = local_manifest.select(
        "file_path", is_pressure().eqNullSafe(True).alias("listed")
    )
    runs = [
        df.select(
            "file_path",
            F.struct("batch_id", F.lit(failed).alias("failed")).alias("run"),
        )
        for df, failed in ((summaries, False), (errors, True))
    ]
    combined = manifest_rows.unionByName(
        runs[0].union(runs[1]), allowMissingColumns=True
    )
    files = combined.groupBy("file_path").agg(
        F.max("listed").alias("has_pressure"), F.max("run").alias("run")
    )
    state = (
        F.when(F.col("run.failed"), "failed")
        .when(F.col("run").isNotNull(), "summarized")
        .when(F.col("file_date").isNull(), "undated")
        .when(
            F.col("file_date") <= F.lit(cutoff.isoformat()).cast("date"),
            "before_cutoff",
        )
        .otherwise("pending")
    )
    manifest_files = files.dropna(subset=["file_path", "has_pressure"])
    return manifest_files.withColumn("file_date", file_date(F.col("file_path"))).select(
        "file_path",
        "file_date",
        "has_pressure",
        F.col("run.batch_id").alias("last_batch_id"),
        state.alias("scan_state"),
    )
