"""Maintenance jobs for the tables produced by scan runs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bedwave.domain import RECORDING_KEYS
from bedwave.operators.batches import dedup_rows, latest_summaries, union_batches
from bedwave.operators.reports import build_encounter_sketches, estimate_encounters
from bedwave.schemas import SUMMARY
from bedwave.sources.localities import by_file_date
from bedwave.sources.store import Batch, BatchStore, Table
from bedwave.sources.summaries import read_errors, read_summary
from bedwave.sources.tables import validate_no_overlap, write_table

log = logging.getLogger(__name__)

LATEST_SUMMARIES = Table(
    "latest_summaries", {"batch_id": "bigint", **SUMMARY}, RECORDING_KEYS, by_file_date
)
_SKETCHES = Table(
    "digests", {"batch_id": "bigint", "point_of_care": "string", "digest": "binary"}
)


def merge_summaries(
    spark: SparkSession, batches: Sequence[str], target: str
) -> DataFrame:
    """Union the summary tables at the given paths and write all rows to ``target``."""
    validate_no_overlap(spark, target, batches)
    return write_table(read_summary(spark, *batches), target)


def merge_errors(spark: SparkSession, batches: Sequence[str], target: str) -> DataFrame:
    """Union the error tables at the given paths and write all rows to ``target``."""
    validate_no_overlap(spark, target, batches)
    return write_table(read_errors(spark, *batches), target)


def write_deduplicated(summaries: DataFrame, target: str) -> DataFrame:
    """Write the deduplicated summaries and log the number of rows removed."""
    deduplicated = write_table(dedup_rows(summaries), target)
    n_rows = summaries.count()
    log.info("removed %d of %d rows", n_rows - deduplicated.count(), n_rows)
    return deduplicated


def merge_runs(batch: Batch, runs: DataFrame) -> DataFrame:
    """Upsert summaries into ``LATEST_SUMMARIES`` and return the affected recordings' current rows.

    Only the affected recordings are written. The highest ``batch_id`` takes precedence, whether
    existing or incoming, so the merge is idempotent and runs can be applied in any order.
    """
    recordings = runs.select(*RECORDING_KEYS).distinct()
    existing = batch.before(LATEST_SUMMARIES, near=runs).join(
        recordings, list(RECORDING_KEYS), "left_semi"
    )
    return batch.write(
        LATEST_SUMMARIES,
        latest_summaries(
            union_batches(existing, runs.select(*LATEST_SUMMARIES.schema))
        ),
    )


def upsert_runs(store: BatchStore, runs: DataFrame) -> DataFrame:
    """Upsert runs into the store's latest summaries and return the full table.

    The upsert is atomic: an interrupted job leaves the table unchanged.
    """
    with store.new_batch() as batch:
        merge_runs(batch, runs)
    return store.read(LATEST_SUMMARIES)


def count_encounters(store: BatchStore, new_runs: DataFrame) -> DataFrame:
    """Store sketches of the new runs and estimate the qualifying encounter count across all runs.

    Earlier runs are counted from their stored sketches only. Adding a run is idempotent.
    """
    with store.new_batch() as batch:
        batch.write(_SKETCHES, build_encounter_sketches(new_runs))
    return estimate_encounters(store.read(_SKETCHES))
