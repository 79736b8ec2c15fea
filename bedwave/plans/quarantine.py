"""Jobs that quarantine invalid messages and recover the valid data from failed files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.operators.manifest import filter_by_files
from bedwave.operators.quality import with_rejection_reasons
from bedwave.operators.summary import with_file_outcomes, find_errors, summarize
from bedwave.sources.storage import materialize
from bedwave.sources.tables import split_unsorted, write_table


class QuarantineResult(NamedTuple):
    """Valid messages, and rejected messages with their rejection reasons."""

    clean: DataFrame
    rejected: DataFrame


def quarantine(messages: DataFrame, target: str) -> QuarantineResult:
    """Write each message unchanged to the ``status=clean`` or ``status=quarantined`` partition.

    A single write produces both partitions, so samples are decoded once and an interrupted job
    cannot leave a message in both or in neither.
    """
    status = F.when(F.col("reasons").isNull(), "clean").otherwise("quarantined")
    with split_unsorted(messages.sparkSession, n_folders=2):
        stored = write_table(
            with_rejection_reasons(messages).withColumn("status", status),
            target,
            "status",
        )
    return QuarantineResult(
        clean=stored.filter("status = 'clean'").select(messages.columns),
        rejected=stored.filter("status = 'quarantined'").drop("status"),
    )


def salvage(messages: DataFrame, output_dir: str) -> DataFrame:
    """Rescan failed files without their quarantined messages and report what was recovered.

    A regular scan rejects an entire file for one invalid token. Recovered rows are written to
    ``summary`` under ``output_dir``, separate from regular scan output, and the files' messages
    are written to ``messages``.
    """
    failed_files = materialize(
        find_errors(messages).selectExpr("file_path", "error_code AS fault")
    )
    clean, rejected = quarantine(
        filter_by_files(messages, failed_files), f"{output_dir}/messages"
    )
    scan = summarize(clean)
    scan = scan._replace(summary=write_table(scan.summary, f"{output_dir}/summary"))
    rejected_counts = rejected.groupBy("file_path").agg(
        F.count("*").alias("n_rejected")
    )
    return with_file_outcomes(
        failed_files.join(rejected_counts, "file_path"), scan
    ).select(
        "file_path", "fault", "n_rejected", "n_recordings", "n_passing", "icp_time_us"
    )
