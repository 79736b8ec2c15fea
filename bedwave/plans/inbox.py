"""Jobs for raw binary export files that have landed but are not yet in the manifest."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.domain import ScanRules
from bedwave.operators.summary import Scan, summarize
from bedwave.plans.scan import ScanTargets, write_scan
from bedwave.schemas import ERRORS, MESSAGES
from bedwave.sources.exports import check_inbox, read_inbox
from bedwave.sources.store import BatchStore, Table
from bedwave.sources.tables import validate_overwrite_targets, write_table

_MESSAGES = Table("messages", MESSAGES)
_FILES = Table("files", ERRORS, keys=("file_path",))


class IngestResult(NamedTuple):
    """All messages ingested so far, and the files that failed to load."""

    messages: DataFrame
    errors: DataFrame


def validate_inbox(inbox: DataFrame, output_dir: str) -> DataFrame:
    """Validate every file, writing all results to ``files`` and the failures to ``errors``."""
    validate_overwrite_targets([f"{output_dir}/errors"], inbox)
    results = write_table(check_inbox(inbox), f"{output_dir}/files")
    write_table(
        results.filter("error_code IS NOT NULL").select(*ERRORS), f"{output_dir}/errors"
    )
    return results.drop("error_code", "error_detail")


def scan_inbox(
    inbox: DataFrame, targets: ScanTargets, rules: ScanRules = ScanRules()
) -> Scan:
    """Scan the binary files, decompressing each once, and write the summary and error tables."""
    validate_overwrite_targets(targets, inbox)
    return write_scan(summarize(read_inbox(inbox), rules), targets)


def ingest_inbox(inbox: DataFrame, store: BatchStore) -> IngestResult:
    """Incrementally ingest messages from files that the store has not loaded yet.

    Previously failed files are retried, since a valid copy may have arrived in the meantime.
    """
    with store.new_batch() as batch:
        loaded_files = batch.before(_FILES).filter("error_code IS NULL")
        pending_files = inbox.join(loaded_files, "file_path", "left_anti")
        messages = batch.write(
            _MESSAGES, read_inbox(pending_files).filter("row_index IS NOT NULL")
        )
        files_with_messages = messages.filter(F.col("row_index") == 0).select(
            "file_path"
        )
        empty_or_failed = check_inbox(
            pending_files.join(files_with_messages, "file_path", "left_anti")
        )
        batch.write(
            _FILES,
            files_with_messages.unionByName(empty_or_failed, allowMissingColumns=True),
        )
    return IngestResult(
        store.read(_MESSAGES), store.read(_FILES).filter("error_code IS NOT NULL")
    )
